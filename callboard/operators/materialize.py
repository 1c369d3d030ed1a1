"""Writing an intermediate result to the shared checkpoint folder.

Multi-hop reports (listing → journal → updates page → detail page) use each
hop's result twice: to pick which pages to parse next and to join the parsed
fields back. Writing that small hop table once keeps every page kind parsed
once, cuts the lineage so a lost executor only recomputes the current hop,
and keeps the plans short.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ..session import checkpoint_dir


def materialize(df: DataFrame, label: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir``, with the writer's ``options``, and return the written table."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/callboard/{label}-{uuid.uuid4().hex}"
    df.write.options(**(options or {})).parquet(path)
    return spark.read.parquet(path)

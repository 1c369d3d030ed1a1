"""Helpers for operators that mark spans of text.

A span is (kind, start, end): code points, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"


def with_spans(frame: DataFrame, text: str, name: str, find: Callable[[str], list[tuple[str, int, int]]]) -> DataFrame:
    """``frame`` plus array column ``name``: what ``find`` returns for each text (null counts as empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find(t.as_py() or "")] for t in texts]
            spans = pa.array(found, pa.list_(item))
            yield pa.RecordBatch.from_arrays([*batch.columns, spans], [*batch.schema.names, name])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema.fields)
    return frame.mapInArrow(run, f"{fields}, `{name}` {SPANS_TYPE}")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def in_order(spans: list[tuple[str, int, int]], kinds: tuple[str, ...]) -> list[tuple[str, int, int]]:
    """Spans by start, then by the place of their kind in ``kinds``, then by end."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def summary(frame: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """doc_id, the number of spans of each of ``kinds``, a digest of those, and all spans written out.

    ``frame`` has doc_id and spans. Kinds beyond ``kinds`` only show in the
    last column.
    """
    listed = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return frame.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(written(listed), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )

"""Previous-row lookups over a key's history without one task per key.

Change detection needs, for every capture of a URL, the capture just before
it in (fetched_at, page_id) order. A window partitioned by URL alone would
send all captures of a polled page (a large share of the table) to a single
task. Here the history is split by day: a window per (key, day) finds the
previous row inside the day, and each day's first row takes the last row of
the key's latest earlier day, found on a small per-day table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    time_col: str = "fetched_at",
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for every column of ``order`` and ``carry``: that of the previous row of the key.

    Rows are ordered by ``order`` within ``key``; ``order[0]`` must be the
    time column ``time_col`` so day buckets follow the same order. The first
    row of a key gets nulls.
    """
    cols = list(dict.fromkeys([*order, *carry]))
    bucketed = df.withColumn("_day", F.to_date(F.col(time_col)))
    row = F.struct(*[F.col(c) for c in cols])
    in_day = Window.partitionBy(key, "_day").orderBy(*order)
    local = bucketed.withColumn("_prev", F.lag(row).over(in_day))
    last_per_day = bucketed.groupBy(key, "_day").agg(F.max(row).alias("_last"))
    days = Window.partitionBy(key).orderBy("_day")
    carried = last_per_day.select(key, "_day", F.lag("_last").over(days).alias("_prev_day"))
    joined = local.join(carried, [key, "_day"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day"))
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[prev[c].alias(prefix + c) for c in cols],
    )

"""The clean capture table and the current-pages table as they stood at the end of every month.

A capture belongs to every month end after it was fetched, and is the current
one of its URL until the end of the next month that has a capture of that URL.
So both facts are two month numbers on the capture's row. They are worked out
once, and each month's tables are plain filters on them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import url_origin
from ..functions.times import utc_day
from ..operators.materialize import materialize
from ..sources.captures import usable
from ..sources.publish import publish_once, published_rows, spread_by_size
from .captures import bad_reason, capture_rows

CLEAN, CURRENT = "clean_captures", "current_pages"


def _month(fetched_at: str) -> Column:
    """Number of the UTC month, counted from year 0."""
    day = utc_day(fetched_at)
    return F.year(day) * 12 + F.month(day) - 1


def _end_of(month: int) -> datetime:
    """First instant after the month."""
    return datetime((month + 1) // 12, (month + 1) % 12 + 1, 1, tzinfo=timezone.utc)


def _current_spans(captures: DataFrame) -> DataFrame:
    """``source, page_id, until`` of each capture that is its URL's current one at some month end.

    It is so from its own month to the one before ``until``; null means to this day.
    """
    # One row a URL and month is left before rows of a URL meet.
    last = captures.groupBy("source", "url", "month").agg(F.max(F.struct("fetched_at", "page_id")).alias("c"))
    following = F.lead("month").over(Window.partitionBy("source", "url").orderBy("month"))
    return last.select("source", F.col("c.page_id").alias("page_id"), following.alias("until"), F.lit(True).alias("latest"))


def _fingerprints(captures: DataFrame) -> dict[int, str]:
    """By month with captures: a digest of all captures up to its end, whatever their order."""
    row = [F.xxhash64(F.lit(seed), "source", "page_id", "url", "status", "fetched_at", "html_hash") for seed in (1, 2)]
    months = captures.groupBy("month").agg(*[F.sum(h.cast("decimal(38,0)")).alias(f"h{i}") for i, h in enumerate(row)])
    found, total = {}, [0, 0]
    for month, *sums in sorted(map(tuple, months.collect())):  # one row a calendar month
        total = [int(a + b) % 2**64 for a, b in zip(total, sums)]
        found[month] = "{:016x}{:016x}".format(*total)
    return found


def publish_months(snapshots: DataFrame, listings: DataFrame, path: str) -> DataFrame:
    """Publish both tables below ``path`` for each month with captures; count their rows by host.

    Returns ``table_name, version, as_of, host, row_count``; version 1 is the
    first month's. A version is named for its month and the captures it was
    made from: publishing the same input again writes nothing, new months add
    versions, and a month that got late captures is published anew beside its
    earlier version.
    """
    spark = snapshots.sparkSession
    captures = materialize(
        capture_rows(snapshots, listings, F.xxhash64("html").alias("html_hash")).withColumn("month", _month("fetched_at")),
        "dated-captures",
    )
    fingerprints = _fingerprints(captures)

    good = captures.where(bad_reason().isNull())
    clean = materialize(good.join(_current_spans(good), ["source", "page_id"], "left"), "captures-by-month")
    spans = _current_spans(captures.where("source = 'snapshots'")).select("page_id", "until")
    bodies = snapshots.where(usable()).select("url", url_origin("url").alias("host"), "page_id", "fetched_at", "html")
    pages = bodies.join(spans, "page_id").dropDuplicates(["page_id"]).withColumn("month", _month("fetched_at"))
    # Laid out for writing by host once; every month's table then is a filter without a shuffle of bodies.
    pages = materialize(spread_by_size(materialize(pages, "pages-by-month"), "host", F.octet_length("html")), "pages-by-host")

    names: dict[str, list[str]] = {CLEAN: [], CURRENT: []}
    for month, fingerprint in fingerprints.items():
        name = f"m{month // 12:04d}{month % 12 + 1:02d}-{fingerprint}"
        current = F.col("until").isNull() | (F.col("until") > month)
        rows = clean.where(F.col("month") <= month).select(
            "source", "page_id", "url", url_origin("url").alias("host"), "status", "fetched_at", "usable", "html_chars",
            (F.col("latest").isNotNull() & current).alias("is_current"),
        )
        rows = spread_by_size(rows, "host", F.length("url") + 50)
        names[CLEAN].append(publish_once(rows, f"{path}/{CLEAN}", name, ("host",)))
        rows = pages.where((F.col("month") <= month) & current).drop("month", "until")
        names[CURRENT].append(publish_once(rows, f"{path}/{CURRENT}", name, ("host",)))

    listed = [(t, v, n, _end_of(m)) for t, vs in names.items() for n, (m, v) in enumerate(zip(fingerprints, vs), 1)]
    if not listed:
        return spark.createDataFrame([], "table_name string, version int, as_of timestamp, host string, row_count bigint")
    versions = spark.createDataFrame(listed, "table_name string, v string, version int, as_of timestamp")
    counts = [published_rows(spark, f"{path}/{t}", vs, "host").withColumn("table_name", F.lit(t)) for t, vs in names.items()]
    return counts[0].unionByName(counts[1]).join(versions, ["table_name", "v"]).select(
        "table_name", "version", "as_of", "host", "row_count"
    )

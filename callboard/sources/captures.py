"""Capture tables: which capture of a URL is current, and which pages are usable.

A URL can be captured many times (one polled home page holds a large share
of all rows), captures can arrive late, and replayed rows repeat a capture
exactly. Every report reads a page through its *current* capture: the row
with the latest ``fetched_at``, ties broken by the highest ``page_id``. The
page is usable when that capture has status 200 and a body.

The current capture is chosen on narrow columns only (url, fetched_at,
page_id, usable) with a ``max(struct)`` aggregate. It combines map-side, so
a hot URL is reduced inside every map task before the shuffle, and no page
body travels through that shuffle. Bodies are then taken by a semi join on
``page_id``, which spreads evenly whatever the URL skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def usable(status: str = "status", html: str = "html") -> Column:
    """A capture is usable when its status is exactly 200 and it has a body."""
    return (F.col(status) == 200) & F.col(html).isNotNull()


def current_keys(captures: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per URL: the current capture's ``page_id``, ``fetched_at`` and ``usable``.

    ``extra`` names more narrow columns to carry from the current capture
    (for example ``status``); they never include the body.
    """
    narrow = captures.select(
        "url", "fetched_at", "page_id", usable().alias("usable"), *extra
    )
    return (
        narrow.groupBy("url")
        .agg(F.max(F.struct("fetched_at", "page_id", "usable", *extra)).alias("cur"))
        .select("url", "cur.*")
    )


def current_capture_summary(snapshots: DataFrame) -> DataFrame:
    """Per URL: current capture, whether it is usable, and capture and failure counts."""
    per_capture = snapshots.select(
        "url", "page_id", "fetched_at", "status", usable().alias("usable")
    ).dropDuplicates(["page_id"])
    return per_capture.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id", "status", "usable")).alias("cur"),
        F.count("*").alias("captures"),
        F.count_if(~F.col("usable")).alias("failed"),
        F.min("fetched_at").alias("first_fetched_at"),
    ).select(
        "url",
        F.col("cur.page_id").alias("page_id"),
        F.col("cur.fetched_at").alias("fetched_at"),
        F.col("cur.status").alias("status"),
        F.col("cur.usable").alias("usable"),
        "captures",
        "failed",
        "first_fetched_at",
    )

"""One list of calls from all reports, each report filling the others' gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.deadlines import deadline_date
from ..operators.export import REPORT_ORDER, with_listing_order
from ..operators.materialize import materialize
from .combined import all_cfps_from, layout_reports

# Whose values count first.
SOURCES = ("springer_search_cfps", "springer_seed_cfps", "elsevier_cfps", "ieee_cfps", "wiley_issues", "bigdata_special_issues")


def placed_reports(watchlist: DataFrame, searches: DataFrame, listings: DataFrame, snapshots: DataFrame) -> dict[str, DataFrame]:
    """The layout reports with ``place``: the source's rank, then the row's place in discovery order."""
    placed = {}
    for name, report in layout_reports(watchlist, searches, listings, snapshots).items():
        order = REPORT_ORDER[name]
        if "page_id" in order:
            report = with_listing_order(report, listings)
        text, numbers = [c for c in order if c == "url"], [c for c in order if c != "url"]
        numbers = [F.col(c).cast("long") for c in numbers] + [F.lit(0).cast("long")] * (4 - len(numbers))
        place = F.struct(
            F.lit(SOURCES.index(name)).alias("source"),
            (F.col("url") if text else F.lit("")).alias("url"),
            *(c.alias(f"n{i}") for i, c in enumerate(numbers)),
        )
        placed[name] = report.withColumn("place", place)
    return placed


def merge_calls(calls: DataFrame) -> DataFrame:
    """One row per link of ``calls`` (``source, journal, title, link, deadline, summary, place``).

    Each field is the first value by place that is neither null nor empty.
    """

    def first(name: str) -> Column:
        given = F.when(F.col(name) != "", F.struct("place", F.col(name).alias("value")))
        return F.min(given)["value"].alias(name)

    fields = ("journal", "title", "deadline", "summary")
    return calls.where("link is not null").groupBy("link").agg(
        *map(first, fields),
        F.array_sort(F.collect_set("date")).alias("deadline_dates"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.count("*").alias("listed"),
    )


def merged_call_list(watchlist: DataFrame, searches: DataFrame, listings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every linked call once, with the dates its deadlines name and the reports that list it."""
    reports = placed_reports(watchlist, searches, listings, snapshots)
    calls = materialize(all_cfps_from(reports, extra=("place",)), "placed-calls")
    return merge_calls(calls.withColumn("date", deadline_date(F.col("deadline"))))

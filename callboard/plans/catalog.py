"""The CFP catalog across runs: merge this run's calls, and keep the history of each call.

A run's calls are the link.sprhub search report and the scidirect report
rows with a real link, one row per link (the first by listing page, then
card position). The merge is a full outer join on the link, so every link of
the catalog or of the run gets exactly one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import utc, whole_days_between

from ..operators.materialize import materialize
from ..profiles import LABELS
from ..sources.captures import current_keys
from . import listings as L
from . import springer as S

RUN_TIME = "2026-07-04 00:00:00"


def run_calls(searches: DataFrame, listings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """This run's calls, one per link: ``link, layout, journal, title, deadline, summary``."""
    spr = S.springer_search_cfps(searches, listings, snapshots).select(
        "link",
        F.lit("springer").alias("layout"),
        "journal",
        "title",
        "deadline",
        found_summary(),
        F.struct("search_id", "page_no", "card_pos").alias("pos"),
    )
    pages = current_keys(listings, extra=("search_id", "page_no")).select("page_id", "search_id", "page_no")
    els = L.elsevier_cfps(listings, snapshots).where(
        F.col("link") != LABELS["elsevier_cfps"]["link"][0]
    ).join(pages, "page_id").select(
        "link",
        F.lit("elsevier").alias("layout"),
        "journal",
        "title",
        "deadline",
        found_summary(),
        F.struct("search_id", "page_no", "card_pos").alias("pos"),
    )
    return first_rows(spr.unionByName(els), "link")


def found_summary() -> Column:
    """A report's summary, null where it shows a missing-value label."""
    return F.when(F.col("summary_status").isin("ok", "fallback"), F.col("summary")).alias("summary")


def first_rows(calls: DataFrame, *keys: str) -> DataFrame:
    """The first row by ``pos`` of every key."""
    columns = ("layout", "journal", "title", "deadline", "summary")
    first = calls.groupBy(*keys).agg(F.min(F.struct("pos", *columns)).alias("r"))
    return first.select(*keys, *(f"r.{c}" for c in columns))


def cfp_catalog_upsert(
    catalog: DataFrame, searches: DataFrame, listings: DataFrame, snapshots: DataFrame, run_time: str = RUN_TIME
) -> DataFrame:
    """The merged catalog: run links inserted or refreshed, catalog-only links kept."""
    run = materialize(run_calls(searches, listings, snapshots), "run-calls")
    return merge_catalog(catalog, run, run_time)


def merge_catalog(catalog: DataFrame, run: DataFrame, run_time: str = RUN_TIME) -> DataFrame:
    t = utc(run_time)
    c = catalog.alias("c")
    r = run.alias("r")
    joined = c.join(r, F.col("c.link") == F.col("r.link"), "full_outer")
    in_run = F.col("r.link").isNotNull()
    in_cat = F.col("c.link").isNotNull()
    changed = ~(
        F.col("c.journal").eqNullSafe(F.col("r.journal"))
        & F.col("c.title").eqNullSafe(F.col("r.title"))
        & F.col("c.deadline").eqNullSafe(F.col("r.deadline"))
        & F.col("c.summary").eqNullSafe(F.col("r.summary"))
    )
    change = (
        F.when(in_run & ~in_cat, F.lit("inserted"))
        .when(in_run & changed, F.lit("updated"))
        .when(in_run, F.lit("unchanged"))
        .otherwise(F.lit("kept"))
    )

    def pick(col: str) -> F.Column:
        return F.when(in_run, F.col(f"r.{col}")).otherwise(F.col(f"c.{col}")).alias(col)

    return joined.select(
        F.coalesce("r.link", "c.link").alias("link"),
        F.when(in_cat, F.col("c.layout")).otherwise(F.col("r.layout")).alias("layout"),
        pick("journal"),
        pick("title"),
        pick("deadline"),
        pick("summary"),
        F.when(in_cat, F.col("c.first_seen_at")).otherwise(t).alias("first_seen_at"),
        F.when(in_run, t).otherwise(F.col("c.last_seen_at")).alias("last_seen_at"),
        change.alias("change"),
    )


def write_catalog(merged: DataFrame, path: str) -> str:
    """Publish the merged catalog as the new version (the previous one stays readable until then)."""
    from ..sources.publish import publish_table

    return publish_table(merged.drop("change"), path)


def new_cfps_since_catalog(catalog: DataFrame, searches: DataFrame, listings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """This run's calls whose link the catalog does not hold yet."""
    run = run_calls(searches, listings, snapshots)
    return run.join(catalog.select("link"), "link", "left_anti").select(
        "link", "layout", "journal", "title", "deadline"
    )


def vanished_catalog_cfps(
    catalog: DataFrame, searches: DataFrame, listings: DataFrame, snapshots: DataFrame, run_time: str = RUN_TIME
) -> DataFrame:
    """Catalog calls this run no longer finds, with whole days since they were last seen."""
    t = utc(run_time)
    run = run_calls(searches, listings, snapshots).select("link")
    days = whole_days_between(F.col("last_seen_at"), t)
    return catalog.join(run, "link", "left_anti").select(
        "link", "layout", "title", "last_seen_at", days.alias("days_unseen")
    )


def cfp_catalog_history(
    catalog: DataFrame, searches: DataFrame, listings: DataFrame, snapshots: DataFrame, run_time: str = RUN_TIME
) -> DataFrame:
    """Every version of each catalog call: version 1 from the catalog (or the run), version 2 on update."""
    t = utc(run_time)
    merged = cfp_catalog_upsert(catalog, searches, listings, snapshots, run_time).select(
        "link", "journal", "title", "deadline", "summary", "change"
    )
    cols = ["journal", "title", "deadline", "summary"]
    old = catalog.join(merged.select("link", "change"), "link", "left").select(
        "link",
        F.lit(1).alias("version"),
        *cols,
        F.col("first_seen_at").alias("valid_from"),
        F.when(F.col("change") == "updated", t).alias("valid_to"),
    )
    new = merged.where(F.col("change").isin("updated", "inserted")).select(
        "link",
        F.when(F.col("change") == "updated", F.lit(2)).otherwise(F.lit(1)).alias("version"),
        *cols,
        t.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )
    return old.unionByName(new).withColumn("is_current", F.col("valid_to").isNull()).withColumn(
        "version", F.col("version").cast("int")
    )

"""Ready-to-run jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet table per input (``snapshots``, ``listings``,
``searches``, ``watchlist``, ``cfp_catalog``). Every job reads what it needs
and returns a DataFrame; nothing is collected to the driver. The six layout
reports also write their sheets.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.export import check_sheet, report_export, sheet_lines, with_listing_order
from .operators.materialize import materialize
from .plans import backfill as B
from .plans import captures as C
from .plans import catalog as K
from .plans import combined as M
from .plans import crawl as W
from .plans import insights as I
from .plans import learning as G
from .plans import listings as L
from .plans import priorities as P
from .plans import search_run as R
from .plans import springer as S
from .plans import versions as V
from .plans import drift as D
from .plans.call_list import merged_call_list as merge_call_list
from .plans.watchlist import refreshed_watchlist
from .session import checkpoint_dir
from .sources import seeds
from .sources.publish import publish_table, read_published, spread_by_size
from .streaming import captures as SC
from .streaming import reports as SR
from .sources.tables import read_table


class Inputs:
    """Lazily read input tables of one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]


def _published(spark: SparkSession, table: DataFrame, name: str, row_bytes: Column | None = None) -> DataFrame:
    """Write ``table`` as the newest version of a published table and return that version, columns in order.

    With ``row_bytes``, the size of a row, it is written by host.
    """
    path = f"{checkpoint_dir(spark)}/callboard/{name}"
    if row_bytes is None:
        version = publish_table(table, path)
    else:
        version = publish_table(spread_by_size(materialize(table, name), "host", row_bytes), path, ("host",))
    return read_published(spark, path, version).select(*[F.col(f.name).cast(f.dataType) for f in table.schema])


def _sheet(spark: SparkSession, report: DataFrame, name: str, listings: DataFrame | None = None) -> tuple[DataFrame, str]:
    """Write ``report`` as a sheet with its headers, in discovery order, and return its rows and the sheet's path.

    Each run writes a new sheet below ``<checkpoint folder>/callboard/reports``.
    Reports on listing pages need ``listings`` for their order.
    """
    rows = materialize(report, name)
    path = f"{checkpoint_dir(spark)}/callboard/reports/{name}-{uuid.uuid4().hex}"
    report_export(rows if listings is None else with_listing_order(rows, listings), path, name)
    return rows, path


def _reported(spark: SparkSession, report: DataFrame, name: str, listings: DataFrame | None = None) -> DataFrame:
    """The rows of ``report``, after writing its sheet."""
    return _sheet(spark, report, name, listings)[0]


# --- sources -----------------------------------------------------------------


def seed_scan(spark: SparkSession, base: str) -> DataFrame:
    return seeds.seed_scan(Inputs(spark, base).watchlist)


def watchlist_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The next watch list, also written as text below ``<checkpoint folder>/callboard/watchlists``."""
    t = Inputs(spark, base)
    entries = materialize(refreshed_watchlist(t.watchlist, t.searches, t.listings, t.snapshots), "next-watchlist")
    seeds.write_seed_file(entries, f"{checkpoint_dir(spark)}/callboard/watchlists/{uuid.uuid4().hex}")
    return entries


def search_frontier(spark: SparkSession, base: str) -> DataFrame:
    return seeds.search_frontier(Inputs(spark, base).searches)


def snapshot_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The clean capture table; rows set apart are published as ``bad-captures``."""
    t = Inputs(spark, base)
    rows = materialize(C.capture_rows(t.snapshots, t.listings), "captures")
    _published(spark, C.ingest_quarantine(rows), "bad-captures")
    return _published(spark, C.clean_captures(rows), "clean-captures", F.length("url") + 50)


def capture_table_versions(spark: SparkSession, base: str) -> DataFrame:
    """Monthly versions of both tables below ``<checkpoint folder>/callboard/monthly``, with their rows by host."""
    t = Inputs(spark, base)
    return V.publish_months(t.snapshots, t.listings, f"{checkpoint_dir(spark)}/callboard/monthly")


def current_captures(spark: SparkSession, base: str) -> DataFrame:
    return C.current_captures(Inputs(spark, base).snapshots)


def current_pages_materialize(spark: SparkSession, base: str) -> DataFrame:
    return _published(spark, C.current_pages_table(Inputs(spark, base).snapshots), "current-pages", F.octet_length("html"))


def seed_page_pairs(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return W.seed_page_pairs(t.watchlist, t.snapshots)


# --- link.sprhub ---------------------------------------------------------------


def springer_home_cards(spark: SparkSession, base: str) -> DataFrame:
    return S.springer_home_cards(Inputs(spark, base).snapshots)


def springer_seed_cfps(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return _reported(spark, S.springer_seed_cfps(t.watchlist, t.snapshots), "springer_seed_cfps")


def springer_listing_journals(spark: SparkSession, base: str) -> DataFrame:
    return S.springer_listing_journals(Inputs(spark, base).listings)


def springer_update_cards(spark: SparkSession, base: str) -> DataFrame:
    return S.springer_update_cards(Inputs(spark, base).snapshots)


def springer_detail_fields(spark: SparkSession, base: str) -> DataFrame:
    return S.springer_detail_fields(Inputs(spark, base).snapshots)


def springer_detail_summaries(spark: SparkSession, base: str) -> DataFrame:
    return S.springer_detail_summaries(Inputs(spark, base).snapshots)


def pagination_cutoff(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return S.pagination_cutoff(t.searches, t.listings)


def springer_navigation(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return S.springer_navigation(t.searches, t.listings, t.snapshots)


def first_seen_updates(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return S.first_seen_updates(t.searches, t.listings, t.snapshots)


def springer_search_cfps(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return _reported(spark, S.springer_search_cfps(t.searches, t.listings, t.snapshots), "springer_search_cfps")


def teaser_deadlines(spark: SparkSession, base: str) -> DataFrame:
    return S.teaser_deadlines(Inputs(spark, base).snapshots)


# --- other layouts -------------------------------------------------------------


def elsevier_listing_cards(spark: SparkSession, base: str) -> DataFrame:
    return L.elsevier_listing_cards(Inputs(spark, base).listings)


def elsevier_detail_summaries(spark: SparkSession, base: str) -> DataFrame:
    return L.elsevier_detail_summaries(Inputs(spark, base).snapshots)


def elsevier_cfps(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return _reported(spark, L.elsevier_cfps(t.listings, t.snapshots), "elsevier_cfps", t.listings)


def ieee_cfps(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return _reported(spark, L.ieee_cfps(t.listings), "ieee_cfps", t.listings)


def wiley_issues(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return _reported(spark, L.wiley_issues(t.listings), "wiley_issues", t.listings)


def bigdata_special_issues(spark: SparkSession, base: str) -> DataFrame:
    return _reported(spark, L.bigdata_special_issues(Inputs(spark, base).snapshots), "bigdata_special_issues")


# --- across reports ------------------------------------------------------------


def report_exports(spark: SparkSession, base: str) -> DataFrame:
    """All six reports as sheets, and their lines as they read back; a sheet that lost something is an error."""
    t = Inputs(spark, base)
    reports = {
        "springer_seed_cfps": (S.springer_seed_cfps(t.watchlist, t.snapshots), None),
        "springer_search_cfps": (S.springer_search_cfps(t.searches, t.listings, t.snapshots), None),
        "elsevier_cfps": (L.elsevier_cfps(t.listings, t.snapshots), t.listings),
        "ieee_cfps": (L.ieee_cfps(t.listings), t.listings),
        "wiley_issues": (L.wiley_issues(t.listings), t.listings),
        "bigdata_special_issues": (L.bigdata_special_issues(t.snapshots), None),
    }
    sheets = []
    for name, (report, listings) in reports.items():
        rows, path = _sheet(spark, report, name, listings)
        lines = sheet_lines(spark, path)
        check_sheet(lines, rows, name)
        sheets.append(lines.select(F.lit(name).alias("report"), "row_no", "cells"))
    return reduce(DataFrame.unionByName, sheets)


def _all_cfps(t: Inputs) -> DataFrame:
    return M.all_cfps(t.watchlist, t.searches, t.listings, t.snapshots)


def all_cfps(spark: SparkSession, base: str) -> DataFrame:
    return _all_cfps(Inputs(spark, base))


def merged_call_list(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return merge_call_list(t.watchlist, t.searches, t.listings, t.snapshots)


def missing_field_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return M.missing_field_counts(t.watchlist, t.searches, t.listings, t.snapshots)


def summary_quality(spark: SparkSession, base: str) -> DataFrame:
    return M.summary_quality_from(_all_cfps(Inputs(spark, base)))


def deadline_dates(spark: SparkSession, base: str) -> DataFrame:
    return M.deadline_dates_from(_all_cfps(Inputs(spark, base)))


def upcoming_deadlines(spark: SparkSession, base: str) -> DataFrame:
    return M.upcoming_deadlines_from(_all_cfps(Inputs(spark, base)))


def cfps_per_journal(spark: SparkSession, base: str) -> DataFrame:
    return M.cfps_per_journal_from(_all_cfps(Inputs(spark, base)))


def cfps_by_deadline_month(spark: SparkSession, base: str) -> DataFrame:
    return M.cfps_by_deadline_month_from(_all_cfps(Inputs(spark, base)))


def top_journals_by_cfps(spark: SparkSession, base: str) -> DataFrame:
    return M.top_journals_by_cfps_from(_all_cfps(Inputs(spark, base)))


def duplicate_cfp_titles(spark: SparkSession, base: str) -> DataFrame:
    return M.duplicate_cfp_titles_from(_all_cfps(Inputs(spark, base)))


def near_duplicate_titles_per_journal(spark: SparkSession, base: str) -> DataFrame:
    return M.near_duplicate_titles_per_journal_from(_all_cfps(Inputs(spark, base)))


def title_term_counts(spark: SparkSession, base: str) -> DataFrame:
    return M.title_term_counts_from(_all_cfps(Inputs(spark, base)))


# --- captures --------------------------------------------------------------------


def fetch_status_by_host(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return C.fetch_status_by_host(t.snapshots, t.listings)


def extraction_drift(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return D.extraction_drift(t.snapshots, t.listings)


def capture_freshness(spark: SparkSession, base: str) -> DataFrame:
    return C.capture_freshness(Inputs(spark, base).snapshots)


def page_change_events(spark: SparkSession, base: str) -> DataFrame:
    return C.page_change_events(Inputs(spark, base).snapshots)


def hot_page_issue_history(spark: SparkSession, base: str) -> DataFrame:
    return C.hot_page_issue_history(Inputs(spark, base).snapshots)


def deadline_revisions(spark: SparkSession, base: str) -> DataFrame:
    return C.deadline_revisions(Inputs(spark, base).snapshots)


def snapshot_sample_audit(spark: SparkSession, base: str) -> DataFrame:
    return C.snapshot_sample_audit(Inputs(spark, base).snapshots)


def approx_page_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return C.approx_page_size_quantiles(t.snapshots, t.listings)


def approx_daily_distinct_urls(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return C.approx_daily_distinct_urls(t.snapshots, t.listings)


# --- link graph and crawl ------------------------------------------------------------


def page_paragraphs(spark: SparkSession, base: str) -> DataFrame:
    return W.page_paragraphs(Inputs(spark, base).snapshots)


def link_edges(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return W.link_edges(t.snapshots, t.listings)


def approx_distinct_links_by_host(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return I.approx_distinct_links_by_host(W.link_edges(t.snapshots, t.listings))


def approx_top_link_targets(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return I.top_link_targets(W.link_edges(t.snapshots, t.listings))


def reachable_pages(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return W.reachable_pages(t.watchlist, t.snapshots, t.listings)


def unreachable_captures(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return W.unreachable_captures(t.watchlist, t.snapshots, t.listings)


def pending_links(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return W.pending_links(t.watchlist, t.listings, t.snapshots)


def crawl_priorities(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return P.crawl_priorities(t.watchlist, t.listings, t.snapshots)


def pending_listing_pages(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return W.pending_listing_pages(t.searches, t.listings)


# --- catalog ---------------------------------------------------------------------


def cfp_catalog_upsert(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    merged = materialize(K.cfp_catalog_upsert(t.cfp_catalog, t.searches, t.listings, t.snapshots), "catalog-merge")
    K.write_catalog(merged, f"{checkpoint_dir(spark)}/callboard/cfp-catalog")
    return merged


def catalog_backfill(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return B.catalog_backfill(t.cfp_catalog, t.searches, t.listings, t.snapshots)


def new_cfps_since_catalog(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return K.new_cfps_since_catalog(t.cfp_catalog, t.searches, t.listings, t.snapshots)


def vanished_catalog_cfps(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return K.vanished_catalog_cfps(t.cfp_catalog, t.searches, t.listings, t.snapshots)


def cfp_catalog_history(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return K.cfp_catalog_history(t.cfp_catalog, t.searches, t.listings, t.snapshots)


# --- insights --------------------------------------------------------------------


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return I.run_summary(t.watchlist, t.snapshots)


def watchlist_health(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return I.watchlist_health(t.watchlist, t.snapshots)


def weekly_cfp_diff(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return I.weekly_cfp_diff(t.watchlist, t.snapshots)


def search_run_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return R.search_run_summary(t.searches, t.listings, t.snapshots)


def search_yield(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return I.search_yield(t.searches, t.listings, t.snapshots)


def search_overlap(spark: SparkSession, base: str) -> DataFrame:
    return I.search_overlap(Inputs(spark, base).listings)


def journal_directory(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return I.journal_directory(t.listings, t.snapshots)


def cross_listed_updates(spark: SparkSession, base: str) -> DataFrame:
    return I.cross_listed_updates(Inputs(spark, base).snapshots)


def joint_issue_groups(spark: SparkSession, base: str) -> DataFrame:
    return I.joint_issue_groups(Inputs(spark, base).snapshots)


def keyword_match_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return I.keyword_match_breakdown(Inputs(spark, base).snapshots)


def journal_update_activity(spark: SparkSession, base: str) -> DataFrame:
    return I.journal_update_activity(Inputs(spark, base).snapshots)


def guest_editor_index(spark: SparkSession, base: str) -> DataFrame:
    return I.guest_editor_index(Inputs(spark, base).snapshots)


def ieee_call_type_counts(spark: SparkSession, base: str) -> DataFrame:
    return I.ieee_call_type_counts(Inputs(spark, base).listings)


def wiley_volume_issue(spark: SparkSession, base: str) -> DataFrame:
    return I.wiley_volume_issue(Inputs(spark, base).listings)


def quarantined_cards(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return I.quarantined_cards(t.watchlist, t.searches, t.listings, t.snapshots)


# --- streaming ---------------------------------------------------------------------


def _stream_path(base: str, name: str) -> str:
    # A glob, so that the file-stream source also accepts a single-file table.
    return f"{base.rstrip('/')}/{name}.parquet*"


def stream_capture_dedup(spark: SparkSession, base: str) -> DataFrame:
    return SC.stream_capture_dedup(spark, _stream_path(base, "snapshots"))


def incremental_capture_load(spark: SparkSession, base: str) -> DataFrame:
    return SC.incremental_capture_load(spark, _stream_path(base, "snapshots"))


def stream_hourly_fetch_failures(spark: SparkSession, base: str) -> DataFrame:
    return SC.stream_hourly_fetch_failures(spark, _stream_path(base, "snapshots"))


def stream_new_cfp_alerts(spark: SparkSession, base: str) -> DataFrame:
    return SC.stream_new_cfp_alerts(spark, _stream_path(base, "snapshots"))


def stream_hot_page_changes(spark: SparkSession, base: str) -> DataFrame:
    return SC.stream_hot_page_changes(spark, _stream_path(base, "snapshots"))


def stream_watchlist_report(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return SR.stream_watchlist_report(spark, t.watchlist, _stream_path(base, "snapshots"))


# --- learned helpers ------------------------------------------------------------------


def cfp_title_classifier(spark: SparkSession, base: str) -> DataFrame:
    return G.cfp_title_classifier(Inputs(spark, base).snapshots)


def deadline_span_tagger(spark: SparkSession, base: str) -> DataFrame:
    t = Inputs(spark, base)
    return G.deadline_span_tagger(t.snapshots, t.listings)


def journal_topic_clusters(spark: SparkSession, base: str) -> DataFrame:
    return G.journal_topic_clusters(_all_cfps(Inputs(spark, base)))

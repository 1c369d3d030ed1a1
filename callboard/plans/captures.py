"""Capture-table queries: ingestion, current pages, fetch health and page history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import utc, utc_day, whole_days_between

from ..functions.deadlines import deadline_after_marker, deadline_date
from ..functions.text import url_origin
from ..operators.extract import explode_cards, parse_pages
from ..operators.ordered import with_previous
from ..profiles import DETAIL_DEADLINE_MARKERS, HOSTS, Hosts
from ..sources.captures import current_capture_summary, usable
from .pages import current_usable

AS_OF = "2026-07-04 00:00:00"


def _tagged(snapshots: DataFrame, listings: DataFrame, cols: list) -> DataFrame:
    """Both capture tables as one, with ``source`` naming the table."""
    return snapshots.select(F.lit("snapshots").alias("source"), *cols).unionByName(
        listings.select(F.lit("listings").alias("source"), *cols)
    )


# ---------------------------------------------------------------------------
# Ingestion


def capture_rows(snapshots: DataFrame, listings: DataFrame, *extra: F.Column) -> DataFrame:
    """Every capture of both tables once, without its body; ``extra`` columns can be drawn from the body."""
    cols = [
        "page_id",
        "url",
        "status",
        "fetched_at",
        usable().alias("usable"),
        F.length("html").cast("int").alias("html_chars"),
        *extra,
    ]
    # Replays are exact copies: one row per (source, page_id), html already reduced to its length.
    return _tagged(snapshots, listings, cols).dropDuplicates(["source", "page_id"])


def bad_reason() -> F.Column:
    """Why ingestion sets a capture apart; null for good ones."""
    url_ok = F.col("url").startswith("http://") | F.col("url").startswith("https://")
    return (
        F.when(F.col("url").isNull() | ~url_ok, F.lit("url is not http(s)"))
        .when(F.col("status").isNull() | (F.col("status") < 0) | (F.col("status") > 599), F.lit("status out of range"))
    )


def ingest_quarantine(rows: DataFrame) -> DataFrame:
    """Rows of ``capture_rows`` that ingestion sets apart, with the reason."""
    rows = rows.withColumn("reason", bad_reason())
    return rows.where(F.col("reason").isNotNull()).select("source", "page_id", "url", "status", "reason")


def clean_captures(rows: DataFrame) -> DataFrame:
    """The good rows of ``capture_rows``, with ``host`` and whether each is current within its table and URL."""
    good = rows.where(bad_reason().isNull())
    cur = good.groupBy("source", "url").agg(F.max(F.struct("fetched_at", "page_id")).alias("c")).select(
        "source", F.col("c.page_id").alias("page_id"), F.lit(True).alias("is_current")
    )
    return good.join(cur, ["source", "page_id"], "left").select(
        "source",
        "page_id",
        "url",
        url_origin("url").alias("host"),
        "status",
        "fetched_at",
        "usable",
        "html_chars",
        F.coalesce("is_current", F.lit(False)).alias("is_current"),
    )


# ---------------------------------------------------------------------------
# Current captures


def current_captures(snapshots: DataFrame) -> DataFrame:
    """Per captured URL: its current capture, whether usable, and capture and failure counts."""
    return current_capture_summary(snapshots)


def current_pages_table(snapshots: DataFrame) -> DataFrame:
    """The usable current capture of every page, with its host: the common input of all reports."""
    return current_usable(snapshots).select(
        "url", url_origin("url").alias("host"), "page_id", "fetched_at", "html"
    )


def snapshot_sample_audit(snapshots: DataFrame, rate: float = 0.01) -> DataFrame:
    """A repeatable sample of usable current pages: a URL is in iff its hash falls below the rate.

    The choice depends only on the URL, so reruns and grown tables keep the
    same URLs.
    """
    buckets = 1_000_000
    chosen = F.pmod(F.xxhash64(F.col("url")), F.lit(buckets)) < int(rate * buckets)
    pages = current_usable(snapshots.where(chosen))
    return pages.select(
        "url", "page_id", url_origin("url").alias("host"), F.length("html").cast("int").alias("html_chars")
    )


# ---------------------------------------------------------------------------
# Fetch health


def fetch_status_by_host(snapshots: DataFrame, listings: DataFrame) -> DataFrame:
    """Daily capture counts and failure kinds per host, over both capture tables."""
    cols = [
        "page_id",
        url_origin("url").alias("host"),
        utc_day("fetched_at").alias("day"),
        "status",
        F.col("html").isNull().alias("no_html"),
        (F.col("html") == "").alias("empty_html"),
    ]
    rows = _tagged(snapshots, listings, cols).dropDuplicates(["source", "page_id"])
    st = F.col("status")
    failed = F.count_if(st.between(400, 499)) + F.count_if(st.between(500, 599)) + F.count_if(st == 0)
    return rows.groupBy("host", "day").agg(
        F.count("*").alias("captures"),
        F.count_if((st == 200) & ~F.col("no_html")).alias("ok"),
        F.count_if((st == 200) & (F.col("no_html") | F.coalesce(F.col("empty_html"), F.lit(False)))).alias("empty_ok"),
        F.count_if(st.between(400, 499)).alias("failed_4xx"),
        F.count_if(st.between(500, 599)).alias("failed_5xx"),
        F.count_if(st == 0).alias("failed_net"),
        (failed / F.count("*")).alias("fail_rate"),
    )


def capture_freshness(snapshots: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per URL: last successful fetch, its age in days at the as-of time, staleness, current failure."""
    t = utc(as_of)
    per_url = snapshots.select("url", "page_id", "fetched_at", usable().alias("ok")).groupBy("url").agg(
        F.max(F.when(F.col("ok"), F.col("fetched_at"))).alias("last_ok_at"),
        F.max(F.struct("fetched_at", "page_id", "ok")).alias("cur"),
    )
    age = whole_days_between(F.col("last_ok_at"), t)
    return per_url.select(
        "url",
        "last_ok_at",
        age.alias("age_days"),
        (F.col("last_ok_at").isNull() | (age > 30)).alias("stale"),
        (~F.col("cur.ok")).alias("current_failed"),
    )


# ---------------------------------------------------------------------------
# Page history


def page_change_events(snapshots: DataFrame) -> DataFrame:
    """Captures whose body differs from the URL's previous successful capture.

    Bodies are compared by SHA-256 digest and length, computed where the
    page is read, so no body travels through the shuffles.
    """
    rows = snapshots.where(usable()).select(
        "page_id",
        "url",
        "fetched_at",
        F.sha2(F.col("html"), 256).alias("digest"),
        F.length("html").cast("int").alias("size"),
    ).dropDuplicates(["page_id"])
    prev = with_previous(rows, "url", ["fetched_at", "page_id"], ["digest", "size"])
    return prev.where(
        F.col("prev_page_id").isNotNull()
        & ((F.col("digest") != F.col("prev_digest")) | (F.col("size") != F.col("prev_size")))
    ).select(
        "page_id",
        "url",
        "fetched_at",
        "prev_page_id",
        ((F.unix_micros("fetched_at") - F.unix_micros("prev_fetched_at")) / 1_000_000).cast("bigint").alias("gap_seconds"),
        (F.col("size") - F.col("prev_size")).cast("int").alias("size_delta"),
    )


def bdpress_issue_sightings(snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Every issue link on every successful bdpress journal-home capture; an item can hold several."""
    caps = snapshots.where(F.col("url").startswith(hosts.bdpress_home_prefix()) & usable())
    # Replays are dropped after parsing, so that no page body is shuffled for it.
    docs = parse_pages(caps.select("page_id", "url", "fetched_at", "html"), "bdpress_home").dropDuplicates(["page_id"])
    items = explode_cards(docs.select("page_id", "url", "fetched_at", "doc.items"), "items", "item_pos", "item")
    kept = ("page_id", "url", "fetched_at", "item_pos", F.col("item.deadline").alias("deadline"))
    return items.select(*kept, F.posexplode("item.links").alias("link_pos", "l")).select(
        "page_id",
        "url",
        "fetched_at",
        "item_pos",
        "link_pos",
        F.col("l.href").alias("link"),
        F.col("l.title").alias("title"),
        "deadline",
    )


def hot_page_issue_history(snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """When each special issue appeared on and left each bdpress journal home."""
    seen = bdpress_issue_sightings(snapshots, hosts)
    return seen.groupBy("url", "link").agg(
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
        F.count_distinct("page_id").alias("captures_seen"),
        F.max_by(
            F.struct("title", "deadline"),
            F.struct("fetched_at", "page_id", (-F.col("item_pos")).alias("p"), (-F.col("link_pos")).alias("q")),
        ).alias("latest"),
        F.count_distinct(deadline_date(F.col("deadline"))).alias("deadline_dates"),
    ).select(
        "url", "link", "first_seen_at", "last_seen_at", "captures_seen", "latest.title", "latest.deadline", "deadline_dates"
    )


def deadline_revisions(snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Captures at which an update detail page moved its deadline to another date."""
    pattern = hosts.sprhub_detail_pattern()
    caps = snapshots.where(F.col("url").startswith(hosts.sprhub + "/journal/") & F.col("url").rlike(pattern) & usable())
    docs = parse_pages(caps.select("page_id", "url", "fetched_at", "html"), "sprhub_detail")
    dl = deadline_after_marker(F.col("doc.block"), DETAIL_DEADLINE_MARKERS)
    dated = docs.select("page_id", "url", "fetched_at", deadline_date(dl["deadline"]).alias("d")).where(
        F.col("d").isNotNull()
    ).dropDuplicates(["page_id"])
    prev = with_previous(dated, "url", ["fetched_at", "page_id"], ["d"])
    return prev.where(F.col("prev_d").isNotNull() & (F.col("d") != F.col("prev_d"))).select(
        "url",
        "page_id",
        "fetched_at",
        F.col("prev_d").alias("old_date"),
        F.col("d").alias("new_date"),
        F.datediff("d", "prev_d").cast("int").alias("shift_days"),
    )


# ---------------------------------------------------------------------------
# Approximate statistics


def approx_page_size_quantiles(snapshots: DataFrame, listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per host: exact usable-capture count and p50/p90/p99 page sizes (rank error 1/accuracy)."""
    cols = ["page_id", "url", F.length("html").cast("int").alias("size")]
    rows = _tagged(snapshots.where(usable()), listings.where(usable()), cols).dropDuplicates(["source", "page_id"])
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(url_origin("url").alias("host")).agg(F.count("*").alias("captures"), q.alias("q")).select(
        "host",
        "captures",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_daily_distinct_urls(snapshots: DataFrame, listings: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per UTC day: exact distinct captures and an HLL estimate of distinct URLs."""
    cols = ["page_id", "url", utc_day("fetched_at").alias("day")]
    rows = _tagged(snapshots, listings, cols)
    captures = rows.select("day", "source", "page_id").distinct().groupBy("day").agg(F.count("*").alias("captures"))
    urls = rows.groupBy("day").agg(F.approx_count_distinct("url", rsd).cast("double").alias("distinct_urls"))
    return captures.join(urls, "day")

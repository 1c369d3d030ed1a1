"""Operational insights over the reports: watch-list health, searches, journals and updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import utc

from ..functions.deadlines import deadline_after_marker, deadline_date
from ..functions.text import absolute_link, clean_text, is_cfp_title, url_origin
from ..operators.components import connected_components
from ..operators.extract import explode_cards
from ..operators.materialize import materialize
from ..profiles import CARD_DEADLINE_MARKERS, CFP_KEYWORDS, GUEST_EDITOR_MARKERS, HOSTS, Hosts
from ..sources.captures import current_keys, usable
from ..sources.seeds import seed_scan
from . import listings as L
from . import springer as S
from .pages import listing_pages, parsed, sprhub_home_pages, sprhub_updates_pages

OUTCOMES = ("blank", "repeat", "absent", "failed", "no_section", "ok")


# ---------------------------------------------------------------------------
# Watch list


def seed_page_states(watchlist: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per distinct cleaned seed URL: state of its page and its matching cards with href."""
    seeds = seed_scan(watchlist).select("url").distinct()
    keys = current_keys(snapshots).join(seeds, "url", "left_semi").select("url", "usable")
    homes = parsed(snapshots, "sprhub_home", only_urls=seeds).select(
        "url",
        F.col("doc.has_section").alias("has_section"),
        F.size(
            F.filter("doc.cards", lambda c: c["href"].isNotNull() & is_cfp_title(c["title"]))
        ).alias("cfp_cards"),
    )
    last_ok = (
        snapshots.join(seeds, "url", "left_semi")
        .where(usable())
        .groupBy("url")
        .agg(F.max("fetched_at").alias("last_ok_at"))
    )
    state = (
        F.when(F.col("usable").isNull(), F.lit("absent"))
        .when(~F.col("usable"), F.lit("failed"))
        .when(~F.col("has_section"), F.lit("no_section"))
        .otherwise(F.lit("ok"))
    )
    return (
        seeds.join(keys, "url", "left")
        .join(homes, "url", "left")
        .join(last_ok, "url", "left")
        .select(
            "url",
            state.alias("state"),
            F.when(state == "ok", F.col("cfp_cards")).otherwise(F.lit(0)).cast("bigint").alias("cfp_cards"),
            "last_ok_at",
        )
    )


def run_summary(watchlist: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Watch-list lines counted by outcome, with the report rows they produce."""
    lines = watchlist.select("line_no", clean_text("url").alias("url"))
    firsts = lines.where(F.col("url") != "").groupBy("url").agg(F.min("line_no").alias("first"))
    pages = materialize(seed_page_states(watchlist, snapshots), "seed-states")
    per_line = lines.join(firsts, "url", "left").join(pages, "url", "left")
    outcome = (
        F.when(F.col("url") == "", F.lit("blank"))
        .when(F.col("line_no") > F.col("first"), F.lit("repeat"))
        .otherwise(F.col("state"))
    )
    counted = per_line.select(outcome.alias("outcome"), F.coalesce("cfp_cards", F.lit(0)).alias("rows"))
    totals = counted.groupBy("outcome").agg(F.count("*").alias("lines"), F.sum("rows").alias("cfp_rows"))
    spark = watchlist.sparkSession
    names = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return names.join(totals, "outcome", "left").select(
        "outcome",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("cfp_rows", F.lit(0)).cast("bigint").alias("cfp_rows"),
    )


def watchlist_health(watchlist: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per distinct watched URL: listing count, page state, call cards and last good fetch."""
    seeds = seed_scan(watchlist)
    listed = seeds.groupBy("url").agg(F.min("line_no").alias("first_pos"), F.count("*").alias("listed"))
    pages = seed_page_states(watchlist, snapshots)
    return listed.join(pages, "url").select("url", "first_pos", "listed", "state", "cfp_cards", "last_ok_at")


def weekly_cfp_diff(
    watchlist: DataFrame,
    snapshots: DataFrame,
    before: str = "2026-06-27 00:00:00",
    after: str = "2026-07-04 00:00:00",
) -> DataFrame:
    """Call cards that appeared on or left the watched home pages between two as-of times."""

    def pairs_as_of(t: str) -> DataFrame:
        as_of = snapshots.where(F.col("fetched_at") <= utc(t))
        seeds = seed_scan(watchlist).select("url").distinct()
        homes = parsed(as_of, "sprhub_home", only_urls=seeds).select("url", "doc.cards")
        cards = explode_cards(homes, "cards").where(
            F.col("card.href").isNotNull() & is_cfp_title("card.title")
        )
        return cards.select(
            F.col("url").alias("journal_url"),
            absolute_link("card.href", HOSTS.sprhub).alias("link"),
            F.col("card.title").alias("title"),
        ).groupBy("journal_url", "link").agg(F.min("title").alias("title"))

    a = pairs_as_of(before).alias("a")
    b = pairs_as_of(after).alias("b")
    cond = (F.col("a.journal_url") == F.col("b.journal_url")) & (F.col("a.link") == F.col("b.link"))
    j = a.join(b, cond, "full_outer")
    return j.where(F.col("a.link").isNull() | F.col("b.link").isNull()).select(
        F.coalesce("b.journal_url", "a.journal_url").alias("journal_url"),
        F.coalesce("b.link", "a.link").alias("link"),
        F.when(F.col("a.link").isNull(), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.coalesce("b.title", "a.title").alias("title"),
    )


# ---------------------------------------------------------------------------
# Searches and journals


def search_yield(
    searches: DataFrame, listings: DataFrame, snapshots: DataFrame, hosts: Hosts = HOSTS
) -> DataFrame:
    """Per saved search: pages captured and usable, result cards, kept pages and reported calls."""
    keys = current_keys(listings, extra=("search_id", "page_no"))
    pages = keys.groupBy("search_id").agg(
        F.count_distinct("page_no").alias("pages_captured"),
        F.count_distinct(F.when(F.col("usable"), F.col("page_no"))).alias("pages_usable"),
    )
    kinds = (
        (hosts.sprhub, "sprhub_listing"),
        (hosts.scidirect, "scidirect_listing"),
        (hosts.compsoc, "compsoc_listing"),
        (hosts.onlinelib, "onlinelib_listing"),
    )
    card_counts = None
    for origin, kind in kinds:
        docs = listing_pages(listings, origin, kind).select("search_id", "page_id", F.size("doc.cards").alias("n"))
        card_counts = docs if card_counts is None else card_counts.unionByName(docs)
    docs = materialize(card_counts, "listing-card-counts")
    cards = docs.groupBy("search_id").agg(F.sum("n").alias("cards"))
    cut = S.pagination_cutoff(searches, listings, hosts).select("search_id", "kept_pages")
    spr = S.springer_search_cfps(searches, listings, snapshots).groupBy("search_id").agg(F.count("*").alias("c"))
    by_page = docs.select("search_id", "page_id")
    others = (
        L.elsevier_cfps(listings, snapshots).select("page_id")
        .unionByName(L.ieee_cfps(listings).select("page_id"))
        .unionByName(L.wiley_issues(listings).select("page_id"))
        .join(by_page, "page_id")
        .groupBy("search_id")
        .agg(F.count("*").alias("c"))
    )
    calls = spr.unionByName(others).groupBy("search_id").agg(F.sum("c").alias("calls"))
    return (
        searches.select("search_id")
        .join(pages, "search_id", "left")
        .join(cards, "search_id", "left")
        .join(cut, "search_id", "left")
        .join(calls, "search_id", "left")
        .select(
            "search_id",
            F.coalesce("pages_captured", F.lit(0)).cast("bigint").alias("pages_captured"),
            F.coalesce("pages_usable", F.lit(0)).cast("bigint").alias("pages_usable"),
            F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards"),
            F.col("kept_pages").cast("int"),
            F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"),
        )
    )


def search_overlap(listings: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Journal links listed by two or more searches, and where each was first listed."""
    j = S.springer_listing_journals(listings, hosts).where(F.col("journal_link").isNotNull())
    return (
        j.groupBy("journal_link")
        .agg(
            F.count_distinct("search_id").alias("searches"),
            F.count("*").alias("listings"),
            F.min(F.struct("search_id", "page_no", "journal_pos")).alias("first"),
        )
        .where(F.col("searches") >= 2)
        .select(
            "journal_link",
            "searches",
            "listings",
            F.col("first.search_id").alias("first_search_id"),
            F.col("first.page_no").alias("first_page_no"),
            F.col("first.journal_pos").alias("first_pos"),
        )
    )


def journal_directory(listings: DataFrame, snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Journal names seen on any layout, with the smallest known URL and the mention count."""
    spr_list = S.springer_listing_journals(listings, hosts).select(
        F.lit("springer").alias("layout"), clean_text("journal").alias("journal"), F.col("journal_link").alias("journal_url")
    )
    spr_home = sprhub_home_pages(snapshots, hosts).select(
        F.lit("springer").alias("layout"), clean_text("doc.journal").alias("journal"), F.col("url").alias("journal_url")
    )
    els = L.elsevier_listing_cards(listings, hosts).select(
        F.lit("elsevier").alias("layout"), clean_text("journal").alias("journal"), F.lit(None).cast("string").alias("journal_url")
    )
    wiley = L.wiley_journal_mentions(listings, hosts).select(F.lit("wiley").alias("layout"), "journal", "journal_url")
    mentions = spr_list.unionByName(spr_home).unionByName(els).unionByName(wiley).where(
        F.col("journal").isNotNull() & (F.col("journal") != "")
    )
    return mentions.groupBy("layout", "journal").agg(
        F.min("journal_url").alias("journal_url"), F.count("*").alias("mentions")
    )


# ---------------------------------------------------------------------------
# Updates pages


def cross_listed_updates(snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Update links listed on the updates pages of two or more journals."""
    cards = S.springer_update_cards(snapshots, hosts).where(F.col("link").isNotNull())
    return (
        cards.groupBy("link")
        .agg(
            F.count_distinct("url").alias("pages"),
            F.array_sort(F.collect_set("url")).alias("page_urls"),
            F.max(F.col("is_cfp").cast("int")).cast("boolean").alias("any_cfp"),
        )
        .where(F.col("pages") >= 2)
    )


def joint_issue_groups(snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Connected components of updates pages joined by shared update links, to any depth.

    The smallest page URL of a component is its group id.
    """
    edges = materialize(
        S.springer_update_cards(snapshots, hosts)
        .where(F.col("link").isNotNull())
        .select(F.col("url").alias("page"), "link")
        .distinct(),
        "page-link-edges",
    )
    # Pages sort before links, so a component is named after a page.
    sides = edges.select(F.concat(F.lit("0"), "page").alias("a"), F.concat(F.lit("1"), "link").alias("b"))
    found = connected_components(sides).where(F.col("node").startswith("0"))
    labels = materialize(found.select(F.substr("node", F.lit(2)).alias("page"), F.substr("component", F.lit(2)).alias("label")), "labels")
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    per_link = edges.join(labels, "page").groupBy("label", "link").agg(F.count("*").alias("n"))
    shared = per_link.where(F.col("n") >= 2).groupBy("label").agg(F.count("*").alias("shared_links"))
    return (
        labels.join(sizes, "label")
        .where(F.col("group_size") >= 2)
        .join(shared, "label", "left")
        .select(
            F.col("page").alias("page_url"),
            F.col("label").alias("group_id"),
            "group_size",
            F.coalesce("shared_links", F.lit(0)).cast("bigint").alias("shared_links"),
        )
    )


def keyword_match_breakdown(snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Per call keyword: titles containing it, those where it only occurs inside words, and sole matches."""
    titles = (
        S.springer_home_cards(snapshots, hosts).select("title")
        .unionByName(S.springer_update_cards(snapshots, hosts).select("title"))
        .where(F.col("title").isNotNull())
        .select(F.lower("title").alias("t"))
    )
    parts = []
    for kw in CFP_KEYWORDS:
        others = [k for k in CFP_KEYWORDS if k != kw]
        standalone = r"(?<!\p{L})" + r"\Q" + kw + r"\E" + r"(?!\p{L})"
        has = F.col("t").contains(kw)
        parts.append(
            titles.agg(
                F.count_if(has).alias("titles"),
                F.count_if(has & ~F.col("t").rlike(standalone)).alias("inside_word"),
                F.count_if(has & ~F.col("t").contains(others[0]) & ~F.col("t").contains(others[1])).alias("only_this"),
            ).select(F.lit(kw).alias("keyword"), "titles", "inside_word", "only_this")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def journal_update_activity(snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Per updates page: cards, call cards, cards with link, and teasers with a deadline."""
    pages = sprhub_updates_pages(snapshots, hosts).select("url", "doc.cards")
    cards = F.col("cards")
    return pages.select(
        "url",
        F.size(cards).cast("bigint").alias("cards"),
        F.size(F.filter(cards, lambda c: is_cfp_title(c["title"]))).cast("bigint").alias("cfp_cards"),
        F.size(F.filter(cards, lambda c: c["href"].isNotNull())).cast("bigint").alias("with_link"),
        F.size(
            F.filter(cards, lambda c: deadline_after_marker(c["teaser"], CARD_DEADLINE_MARKERS)["status"] == "ok")
        ).cast("bigint").alias("teaser_deadlines"),
    )


def guest_editor_index(snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Guest editor names from update teasers, with the calls naming them."""
    cards = S.springer_update_cards(snapshots, hosts).where(F.col("link").isNotNull() & F.col("teaser").isNotNull())
    marker = "(?:" + "|".join(r"\Q" + m + r"\E" for m in GUEST_EDITOR_MARKERS) + ")"
    with_marker = cards.where(F.col("teaser").rlike(marker))
    rest = F.regexp_extract("teaser", "(?s)" + marker + "(.*)", 1)
    names = with_marker.select("link", F.explode(F.split(rest, ",")).alias("raw"))
    cleaned = F.regexp_replace(clean_text("raw"), r"\.$", "")
    return (
        names.select("link", cleaned.alias("editor"))
        .where(F.col("editor") != "")
        .groupBy("editor")
        .agg(F.count_distinct("link").alias("calls"), F.min("link").alias("first_link"))
    )


# ---------------------------------------------------------------------------
# Single-layout counts


def ieee_call_type_counts(listings: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    rows = L.ieee_cfps(listings, hosts)
    return rows.groupBy("call_type").agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("deadline") != "No deadline").alias("with_deadline"),
        F.count_distinct(F.when(F.col("link") != "No link", F.col("link"))).alias("distinct_links"),
    )


def wiley_volume_issue(listings: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Volume, issue and online date split out of each onlinelib hit's details text."""
    rows = L.wiley_issues(listings, hosts)
    d = F.when(~F.col("details").isin("Data não encontrada", ""), F.col("details"))
    vol = F.regexp_extract(d, r"Volume ([0-9]+)", 1)
    iss = F.regexp_extract(d, r"Issue ([0-9]+)", 1)
    return rows.select(
        "page_id",
        "card_pos",
        F.when(vol != "", vol.cast("int")).alias("volume"),
        F.when(iss != "", iss.cast("int")).alias("issue"),
        deadline_date(d).alias("online_date"),
    )


def quarantined_cards(
    watchlist: DataFrame, searches: DataFrame, listings: DataFrame, snapshots: DataFrame, hosts: Hosts = HOSTS
) -> DataFrame:
    """Cards the reports set apart because their link anchor has no href."""
    return (
        S.seed_quarantine(watchlist, snapshots, hosts)
        .unionByName(S.search_quarantine(searches, listings, snapshots, hosts))
        .unionByName(L.ieee_quarantine(listings, hosts))
        .unionByName(L.bigdata_quarantine(snapshots, hosts))
    )



# ---------------------------------------------------------------------------
# Link graph statistics


def approx_distinct_links_by_host(edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per target host: exact edge count and an HLL estimate of distinct target URLs."""
    e = edges.where(F.col("to_url").isNotNull()).withColumn("target_host", url_origin("to_url"))
    return e.groupBy("target_host").agg(
        F.count("*").alias("edges"),
        F.approx_count_distinct("to_url", rsd).cast("double").alias("distinct_targets"),
    )


def top_link_targets(edges: DataFrame, k: int = 20) -> DataFrame:
    """The k URLs linked from the most distinct pages.

    In-degrees are exact: distinct (from, to) pairs are counted per target
    with map-side partial counts, and the top k is taken per partition
    before the final merge.
    """
    pairs = edges.where(F.col("to_url").isNotNull()).select("from_url", "to_url").distinct()
    degree = pairs.groupBy("to_url").agg(F.count("*").cast("double").alias("est_pages"))
    return degree.orderBy(F.desc("est_pages"), F.asc("to_url")).limit(k)

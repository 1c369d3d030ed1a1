"""link.sprhub reports: watch-list home pages, and searches followed to update details.

Two entry points produce call-for-papers reports from this publisher:

* the watch list: each listed journal home page's updates section, filtered
  by the call keywords, with the deadline cut from the card teaser;
* saved searches: listing pages (cut at the first bad page) lead to journal
  homes, their updates pages and each call's detail page, which supplies the
  summary and, when the card has no teaser, the deadline.

Each page kind is parsed once; navigation between pages is an equi-join on
URL, and "first seen" ordering is an aggregate over explicit positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.deadlines import deadline_after_marker
from ..functions.summaries import sprhub_summary
from ..functions.text import absolute_link, is_cfp_title, url_origin
from ..operators.extract import explode_cards
from ..profiles import (
    CARD_DEADLINE_MARKERS,
    DETAIL_DEADLINE_MARKERS,
    HOSTS,
    LABELS,
    SEED_DEADLINE_GATE,
    SEED_DEADLINE_MARKERS,
    Hosts,
)
from ..operators.materialize import materialize
from ..sources.captures import current_keys
from ..sources.seeds import search_frontier, seed_scan
from .pages import (
    listing_pages,
    parsed,
    sprhub_detail_pages,
    sprhub_home_pages,
    sprhub_updates_pages,
)

QUARANTINE_REASON = "anchor without href"


def _card_columns(prefix: str = "card") -> list:
    return [
        F.col(f"{prefix}.title").alias("title"),
        F.col(f"{prefix}.has_anchor").alias("has_anchor"),
        F.col(f"{prefix}.href").alias("href"),
        F.col(f"{prefix}.teaser").alias("teaser"),
    ]


# ---------------------------------------------------------------------------
# Journal home pages


def springer_home_cards(snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Every card of the first updates section of each current journal home page, unfiltered."""
    homes = sprhub_home_pages(snapshots, hosts).select("url", "doc.journal", "doc.cards")
    cards = explode_cards(homes, "cards").select("url", "card_pos", "journal", *_card_columns())
    return cards.drop("has_anchor")


def matching_home_cards(homes: DataFrame) -> DataFrame:
    """Keyword-matching cards of parsed journal homes: ``url, card_pos, journal, title, href, teaser``."""
    cards = explode_cards(homes.select("url", "doc.journal", "doc.cards"), "cards").select(
        "url", "card_pos", "journal", *_card_columns()
    )
    return cards.where(is_cfp_title("title"))


def seed_home_cards(watchlist: DataFrame, snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Matching cards of the seed pages, once per page: ``url, card_pos, journal, title, href, teaser``.

    Seeds are matched to captures by exact URL; only seeds with a usable
    current capture give cards. Cards are those of the first updates
    section whose title holds a call keyword.
    """
    seeds = seed_scan(watchlist)
    return matching_home_cards(parsed(snapshots, "sprhub_home", only_urls=seeds))


def seed_report_rows(cards: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Report columns of matching home cards (per page), with ``url`` and ``has_href``."""
    labels = LABELS["springer_seed_cfps"]
    dl = deadline_after_marker(F.col("teaser"), SEED_DEADLINE_MARKERS, gate=SEED_DEADLINE_GATE)
    status = dl["status"]
    deadline = (
        F.when(status == "ok", dl["deadline"])
        .when(status == "no_marker", F.lit(labels["deadline"][0]))
        .otherwise(F.lit(labels["deadline"][1]))
    )
    return cards.select(
        "url",
        "card_pos",
        F.coalesce("journal", F.lit(labels["journal"][0])).alias("journal"),
        "title",
        absolute_link("href", hosts.sprhub).alias("link"),
        deadline.alias("deadline"),
        status.alias("deadline_status"),
        F.col("href").isNotNull().alias("has_href"),
    )


def springer_seed_cfps_cards(watchlist: DataFrame, snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Report rows per seed line before quarantine, with ``has_href`` and ``url``."""
    seeds = seed_scan(watchlist)
    rows = seed_report_rows(seed_home_cards(watchlist, snapshots, hosts), hosts)
    return seeds.join(rows, "url", "inner")


def springer_seed_cfps(watchlist: DataFrame, snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Call cards with deadlines on the current home pages of the watch-list journals.

    One row per seed line and matching card; repeated seeds repeat their
    rows. Cards whose anchor has no href are left to ``seed_quarantine``.
    """
    return (
        springer_seed_cfps_cards(watchlist, snapshots, hosts)
        .where("has_href")
        .select("line_no", "card_pos", "journal", "title", "link", "deadline", "deadline_status")
    )


def seed_quarantine(watchlist: DataFrame, snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Matching seed-page cards without href, once per page and card."""
    cards = seed_home_cards(watchlist, snapshots, hosts)
    return cards.where(F.col("href").isNull()).select(
        F.lit("springer_seed_cfps").alias("job"),
        F.col("url").alias("page_url"),
        "card_pos",
        F.lit(QUARANTINE_REASON).alias("reason"),
    )


# ---------------------------------------------------------------------------
# Search listings and pagination


def sprhub_searches(searches: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    return searches.where(F.col("base_url").startswith(hosts.sprhub + "/"))


def sprhub_listing_docs(listings: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    return listing_pages(listings, hosts.sprhub, "sprhub_listing")


def springer_listing_journals(listings: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Journals listed on every current link.sprhub listing page (no pagination cut)."""
    docs = sprhub_listing_docs(listings, hosts).select(
        "url", "search_id", "page_no", "doc.cards"
    )
    cards = explode_cards(docs, "cards", "journal_pos")
    return cards.where("card.has_heading").select(
        "search_id",
        "page_no",
        "journal_pos",
        F.col("card.journal").alias("journal"),
        absolute_link("card.href", url_origin("url")).alias("journal_link"),
    )


def current_listing_keys(listings: DataFrame) -> DataFrame:
    """Current capture per listing URL, keyed by its search and page number."""
    return current_keys(listings, extra=("search_id", "page_no")).select(
        "search_id", "page_no", "page_id", "usable"
    )


def listing_page_states(searches: DataFrame, listings: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Every page a link.sprhub search asks for, with its state and parsed result cards.

    State is ``absent`` (never captured), ``failed`` (current capture
    unusable), ``empty`` (no result card) or ``ok``. ``stop_page`` is the
    search's first page that is not ``ok`` (null if none), found with a
    window over the search's own pages.
    """
    frontier = search_frontier(sprhub_searches(searches, hosts)).select("search_id", "page_no")
    sprhub = listings.where(F.col("url").startswith(hosts.sprhub + "/"))
    keys = current_listing_keys(sprhub)
    docs = sprhub_listing_docs(listings, hosts).select("page_id", "url", F.col("doc.cards").alias("cards"))
    pages = frontier.join(keys, ["search_id", "page_no"], "left").join(docs, "page_id", "left")
    state = (
        F.when(F.col("usable").isNull(), F.lit("absent"))
        .when(~F.col("usable"), F.lit("failed"))
        .when(F.coalesce(F.size("cards"), F.lit(0)) < 1, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    staged = pages.select("search_id", "page_no", "url", "cards", state.alias("state"))
    per_search = Window.partitionBy("search_id")
    return staged.withColumn(
        "stop_page", F.min(F.when(F.col("state") != "ok", F.col("page_no"))).over(per_search)
    )


def pagination_cutoff(searches: DataFrame, listings: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """First bad listing page of each link.sprhub search, and the pages kept before it."""
    states = listing_page_states(searches, listings, hosts)
    per_search = states.groupBy("search_id").agg(
        F.min(F.when(F.col("state") != "ok", F.struct("page_no", "state"))).alias("stop"),
        F.count_if((F.col("state") == "ok") & (F.col("page_no") > F.col("stop_page"))).alias("ignored"),
    )
    s = sprhub_searches(searches, hosts).select("search_id", "max_pages")
    return s.join(per_search, "search_id", "left").select(
        "search_id",
        F.coalesce(F.col("stop.page_no") - 1, F.col("max_pages")).cast("int").alias("kept_pages"),
        F.col("stop.page_no").cast("int").alias("stop_page"),
        F.col("stop.state").alias("stop_reason"),
        F.coalesce("ignored", F.lit(0)).cast("bigint").alias("ignored_with_cards"),
    )


def kept_listing_journals(searches: DataFrame, listings: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Journals (with a link) on the listing pages each search keeps before its first bad page."""
    states = listing_page_states(searches, listings, hosts).where(
        F.col("stop_page").isNull() | (F.col("page_no") < F.col("stop_page"))
    )
    cards = explode_cards(states.select("search_id", "page_no", "url", "cards"), "cards", "journal_pos")
    return cards.where("card.has_heading").select(
        "search_id",
        "page_no",
        "journal_pos",
        F.col("card.journal").alias("journal"),
        absolute_link("card.href", url_origin("url")).alias("journal_link"),
    ).where(F.col("journal_link").isNotNull())


# ---------------------------------------------------------------------------
# Journals → updates pages → update cards


def springer_navigation(
    searches: DataFrame, listings: DataFrame, snapshots: DataFrame, hosts: Hosts = HOSTS
) -> DataFrame:
    """Kept listing journals followed to their home pages' updates button and updates page.

    Each hop is written once (``materialize``) because it both selects the
    next pages to parse and is joined back to their fields.
    """
    journals = materialize(kept_listing_journals(searches, listings, hosts), "sprhub-journals")
    homes = parsed(
        snapshots, "sprhub_home", only_urls=journals.select(F.col("journal_link").alias("url"))
    ).select(
        F.col("url").alias("journal_link"),
        absolute_link("doc.button_href", url_origin("url")).alias("updates_link"),
    ).where(F.col("updates_link").isNotNull())
    hops = materialize(journals.join(homes, "journal_link"), "sprhub-hops")
    # Joined after the aggregate: before it, the join would shuffle page bodies.
    update_ids = current_keys(snapshots).join(
        hops.select(F.col("updates_link").alias("url")).distinct(), "url", "left_semi"
    ).where("usable").select(F.col("url").alias("updates_link"), F.col("page_id").alias("updates_page_id"))
    return hops.join(update_ids, "updates_link").select(
        "search_id", "page_no", "journal_pos", "journal", "journal_link", "updates_link", "updates_page_id"
    )


def _navigation_and_cards(
    searches: DataFrame, listings: DataFrame, snapshots: DataFrame, hosts: Hosts
) -> tuple[DataFrame, DataFrame]:
    """Navigation rows, and the keyword-matching cards of the updates pages they reach."""
    nav = materialize(springer_navigation(searches, listings, snapshots, hosts), "sprhub-navigation")
    updates = parsed(snapshots, "sprhub_updates", only_urls=nav.select(F.col("updates_link").alias("url")))
    cards = explode_cards(updates.select("page_id", "url", "doc.cards"), "cards").select(
        F.col("page_id").alias("updates_page_id"),
        F.col("url").alias("updates_url"),
        "card_pos",
        *_card_columns(),
    )
    return nav, cards.where(is_cfp_title("title"))


def update_visits(
    searches: DataFrame, listings: DataFrame, snapshots: DataFrame, hosts: Hosts = HOSTS
) -> DataFrame:
    """Every visit of a matching update card with an href, in search/page/journal/card terms."""
    nav, cards = _navigation_and_cards(searches, listings, snapshots, hosts)
    linked = cards.where(F.col("href").isNotNull()).withColumn(
        "link", absolute_link("href", url_origin("updates_url"))
    )
    return nav.join(linked, "updates_page_id")


def first_seen_updates(
    searches: DataFrame, listings: DataFrame, snapshots: DataFrame, hosts: Hosts = HOSTS
) -> DataFrame:
    """Each matching update link once, at its first visit; ``visits`` counts all of them."""
    visits = update_visits(searches, listings, snapshots, hosts)
    first = visits.groupBy("link").agg(
        F.min(F.struct("search_id", "page_no", "journal_pos", "card_pos", "title")).alias("v"),
        F.count("*").alias("visits"),
    )
    return first.select(
        "link", "v.search_id", "v.page_no", "v.journal_pos", "v.card_pos", "v.title", "visits"
    )


def search_quarantine(
    searches: DataFrame, listings: DataFrame, snapshots: DataFrame, hosts: Hosts = HOSTS
) -> DataFrame:
    """Matching update cards without href on the updates pages the search report visits."""
    nav, cards = _navigation_and_cards(searches, listings, snapshots, hosts)
    visited = cards.join(nav.select("updates_page_id").distinct(), "updates_page_id", "left_semi")
    return visited.where(F.col("href").isNull()).select(
        F.lit("springer_search_cfps").alias("job"),
        F.col("updates_url").alias("page_url"),
        "card_pos",
        F.lit(QUARANTINE_REASON).alias("reason"),
    ).distinct()


# ---------------------------------------------------------------------------
# Update detail pages


def springer_update_cards(snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Every card of each current journal updates page, with absolute link and keyword flag."""
    updates = sprhub_updates_pages(snapshots, hosts).select("url", "doc.cards")
    return explode_cards(updates, "cards").select(
        "url",
        "card_pos",
        F.col("card.title").alias("title"),
        absolute_link("card.href", url_origin("url")).alias("link"),
        F.col("card.teaser").alias("teaser"),
        is_cfp_title("card.title").alias("is_cfp"),
    )


def detail_fields(details: DataFrame) -> DataFrame:
    """Deadline, readiness and body paragraphs of parsed detail pages."""
    dl = deadline_after_marker(F.col("doc.block"), DETAIL_DEADLINE_MARKERS)
    return details.select(
        "url",
        "page_id",
        dl["deadline"].alias("deadline"),
        dl["status"].alias("deadline_status"),
        F.col("doc.has_ready").alias("has_ready"),
        F.col("doc.body_paras").alias("body_paras"),
        F.col("doc.page_paras").alias("page_paras"),
    )


def springer_detail_fields(snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Deadline text, readiness and body paragraphs of each current update detail page."""
    return detail_fields(sprhub_detail_pages(snapshots, hosts)).select(
        "url", "deadline", "deadline_status", "has_ready", "body_paras"
    )


def detail_summaries(details: DataFrame) -> DataFrame:
    s = sprhub_summary(F.col("doc.has_ready"), F.col("doc.body_paras"), F.col("doc.page_paras"))
    return details.select("url", s["summary"].alias("summary"), s["status"].alias("summary_status"))


def springer_detail_summaries(snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Summary of each current update detail page under the link.sprhub policy."""
    return detail_summaries(sprhub_detail_pages(snapshots, hosts))


# ---------------------------------------------------------------------------
# The search report


def springer_search_cfps(
    searches: DataFrame, listings: DataFrame, snapshots: DataFrame, hosts: Hosts = HOSTS
) -> DataFrame:
    """Searches → journals → updates → first-seen calls, with deadline and summary.

    The deadline comes from the card teaser; only a card without a teaser
    element takes it from the detail page. The summary always comes from
    the detail page; a missing or failed detail page keeps the card with
    its labels.
    """
    visits = update_visits(searches, listings, snapshots, hosts)
    first = visits.groupBy("link").agg(
        F.min(
            F.struct(
                "search_id", "page_no", "journal_pos", "card_pos", "journal", "journal_link", "title", "teaser"
            )
        ).alias("v")
    ).select("link", "v.*")
    first = materialize(first, "sprhub-first-seen")
    details = parsed(snapshots, "sprhub_detail", only_urls=first.select(F.col("link").alias("url")), fields=detail_answers())
    joined = first.join(details.drop("page_id", "fetched_at").withColumnRenamed("url", "link"), "link", "left")
    return joined.select(
        "search_id", "page_no", "journal_pos", "card_pos", "journal", "journal_link", "title", "link", *search_answers()
    )


def detail_answers() -> list[Column]:
    """What a parsed detail page (column ``doc``) tells about its call."""
    dl = deadline_after_marker(F.col("doc.block"), DETAIL_DEADLINE_MARKERS)
    sm = sprhub_summary(F.col("doc.has_ready"), F.col("doc.body_paras"), F.col("doc.page_paras"))
    return [
        F.lit(True).alias("fetched"),
        dl["deadline"].alias("detail_deadline"),
        sm["summary"].alias("detail_summary"),
        sm["status"].alias("detail_summary_status"),
    ]


def search_answers() -> list[Column]:
    """Deadline and summary, each with its status, of a card joined with ``detail_answers`` (null without a usable page)."""
    labels = LABELS["springer_search_cfps"]
    card_dl = deadline_after_marker(F.col("teaser"), CARD_DEADLINE_MARKERS)
    has_teaser = F.col("teaser").isNotNull()
    fetched = F.coalesce(F.col("fetched"), F.lit(False))
    deadline_status = (
        F.when(has_teaser, card_dl["status"])
        .when(F.col("detail_deadline").isNotNull(), F.lit("ok"))
        .otherwise(F.lit("no_block"))
    )
    deadline = (
        F.when(has_teaser & (card_dl["status"] == "ok"), card_dl["deadline"])
        .when(has_teaser, F.lit(labels["deadline"][0]))
        .when(F.col("detail_deadline").isNotNull(), F.col("detail_deadline"))
        .otherwise(F.lit(labels["deadline"][1]))
    )
    summary_status = F.when(~fetched, F.lit("fetch_error")).otherwise(F.col("detail_summary_status"))
    summary = F.when(
        fetched & F.col("detail_summary_status").isin("ok", "fallback"), F.col("detail_summary")
    ).otherwise(F.lit(labels["summary"][0]))
    return [
        deadline.alias("deadline"),
        deadline_status.alias("deadline_status"),
        summary.alias("summary"),
        summary_status.alias("summary_status"),
    ]


# ---------------------------------------------------------------------------
# Teaser deadlines under both marker rules


def teaser_deadlines(snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Deadline of every update teaser under the watch-list rule and the search rule."""
    home = springer_home_cards(snapshots, hosts).select(F.lit("home").alias("kind"), "url", "card_pos", "teaser")
    upd = springer_update_cards(snapshots, hosts).select(F.lit("updates").alias("kind"), "url", "card_pos", "teaser")
    cards = home.unionByName(upd).where(F.col("teaser").isNotNull())
    seed = deadline_after_marker(F.col("teaser"), SEED_DEADLINE_MARKERS, gate=SEED_DEADLINE_GATE)
    search = deadline_after_marker(F.col("teaser"), CARD_DEADLINE_MARKERS)
    return cards.select(
        "kind",
        "url",
        "card_pos",
        seed["deadline"].alias("seed_deadline"),
        seed["status"].alias("seed_status"),
        search["deadline"].alias("search_deadline"),
        search["status"].alias("search_status"),
    )

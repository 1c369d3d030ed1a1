"""Listing-page reports of scidirect, compsoc and onlinelib, and bdpress journal homes.

These layouts need one page kind each (plus scidirect's detail pages for the
summary). Each report keeps every card it finds and labels missing values;
only a compsoc or bdpress card whose link anchor has no href is set apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.deadlines import deadline_from_blocks
from ..functions.summaries import scidirect_summary
from ..functions.text import absolute_link, clean_text, journal_name, url_origin
from ..operators.extract import explode_cards
from ..operators.materialize import materialize
from ..profiles import HOSTS, LABELS, Hosts
from .pages import bdpress_home_pages, listing_pages, parsed, scidirect_detail_pages

QUARANTINE_REASON = "anchor without href"


# ---------------------------------------------------------------------------
# scidirect


def elsevier_listing_cards(listings: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Title, journal, deadline and absolute link of every card on current scidirect listings."""
    return scidirect_cards(listing_pages(listings, hosts.scidirect, "scidirect_listing"))


def scidirect_cards(pages: DataFrame) -> DataFrame:
    """The cards of parsed scidirect listing pages."""
    cards = explode_cards(pages.select("page_id", "url", "doc.cards"), "cards")
    return cards.select(
        "page_id",
        "card_pos",
        F.col("card.title").alias("title"),
        journal_name("card.journal_text").alias("journal"),
        deadline_from_blocks(F.col("card.blocks")).alias("deadline"),
        absolute_link("card.href", url_origin("url")).alias("link"),
    )


def scidirect_summary_fields() -> list[Column]:
    """``summary, summary_status, summary_source`` of a parsed scidirect detail page (column ``doc``)."""
    s = scidirect_summary(
        F.col("doc.has_container"),
        F.col("doc.container_paras"),
        F.col("doc.first_para"),
        F.col("doc.updates_first_para"),
    )
    return [s["summary"].alias("summary"), s["status"].alias("summary_status"), s["source"].alias("summary_source")]


def scidirect_detail_summary(details: DataFrame) -> DataFrame:
    """``url, summary, summary_status, summary_source`` of parsed scidirect detail pages."""
    return details.select("url", *scidirect_summary_fields())


def elsevier_detail_summaries(snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Summary of each current scidirect call detail page under the scidirect policy."""
    return scidirect_detail_summary(scidirect_detail_pages(snapshots, hosts))


def elsevier_cfps(listings: DataFrame, snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Every call on the current scidirect listings, with a summary from its detail page.

    No filter or dedup. A missing or failed detail page keeps the card,
    labelled ``fetch_error``; a card without link gets ``no_block``.
    """
    cards = materialize(elsevier_listing_cards(listings, hosts), "scidirect-cards")
    links = cards.select(F.col("link").alias("url"))
    details = parsed(snapshots, "scidirect_detail", only_urls=links, fields=scidirect_summary_fields())
    summaries = details.drop("page_id", "fetched_at").withColumnRenamed("url", "link")
    joined = cards.join(summaries.withColumn("fetched", F.lit(True)), "link", "left")
    return joined.select("page_id", "card_pos", *scidirect_answers())


def scidirect_answers() -> list[Column]:
    """Report columns of a scidirect card joined with its detail page's summary (``fetched`` is null without a usable page)."""
    labels = LABELS["elsevier_cfps"]
    status = (
        F.when(F.col("link").isNull(), F.lit("no_block"))
        .when(F.col("fetched").isNull(), F.lit("fetch_error"))
        .otherwise(F.col("summary_status"))
    )
    summary = (
        F.when(status == "ok", F.col("summary"))
        .when(status == "fetch_error", F.lit(labels["summary"][2]))
        .when(status == "no_text", F.lit(labels["summary"][1]))
        .otherwise(F.lit(labels["summary"][0]))
    )
    return [
        F.coalesce("title", F.lit(labels["title"][0])).alias("title"),
        F.coalesce("journal", F.lit(labels["journal"][0])).alias("journal"),
        F.coalesce("deadline", F.lit(labels["deadline"][0])).alias("deadline"),
        F.coalesce("link", F.lit(labels["link"][0])).alias("link"),
        summary.alias("summary"),
        status.alias("summary_status"),
    ]


# ---------------------------------------------------------------------------
# compsoc


def compsoc_cards(listings: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    docs = listing_pages(listings, hosts.compsoc, "compsoc_listing").select("page_id", "url", "doc.cards")
    return explode_cards(docs, "cards")


def ieee_cfps(listings: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Every call card on the current compsoc listings, with type, title, link, summary and deadline."""
    labels = LABELS["ieee_cfps"]
    cards = compsoc_cards(listings, hosts)
    link = F.when(F.col("card.has_anchor"), F.col("card.href")).otherwise(F.lit(labels["link"][0]))
    return cards.where(~F.col("card.has_anchor") | F.col("card.href").isNotNull()).select(
        "page_id",
        "card_pos",
        F.coalesce("card.call_type", F.lit(labels["call_type"][0])).alias("call_type"),
        F.coalesce("card.title", F.lit(labels["title"][0])).alias("title"),
        link.alias("link"),
        F.coalesce("card.summary", F.lit(labels["summary"][0])).alias("summary"),
        F.coalesce("card.deadline", F.lit(labels["deadline"][0])).alias("deadline"),
    )


def ieee_quarantine(listings: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    return compsoc_cards(listings, hosts).where(
        F.col("card.has_anchor") & F.col("card.href").isNull()
    ).select(
        F.lit("ieee_cfps").alias("job"),
        F.col("url").alias("page_url"),
        "card_pos",
        F.lit(QUARANTINE_REASON).alias("reason"),
    )


# ---------------------------------------------------------------------------
# onlinelib


def onlinelib_cards(listings: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    docs = listing_pages(listings, hosts.onlinelib, "onlinelib_listing").select("page_id", "url", "doc.cards")
    return explode_cards(docs, "cards")


def wiley_issues(listings: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Every search hit on the current onlinelib listings, with journal, title, link and details."""
    labels = LABELS["wiley_issues"]
    cards = onlinelib_cards(listings, hosts)
    return cards.select(
        "page_id",
        "card_pos",
        F.coalesce("card.journal", F.lit(labels["journal"][0])).alias("journal"),
        F.coalesce("card.title", F.lit(labels["title"][0])).alias("title"),
        F.coalesce(absolute_link("card.href", hosts.onlinelib), F.lit(labels["link"][0])).alias("link"),
        F.coalesce("card.details", F.lit(labels["details"][0])).alias("details"),
    )


# ---------------------------------------------------------------------------
# bdpress


def bdpress_items(snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    homes = bdpress_home_pages(snapshots, hosts).select("url", "doc.items")
    return explode_cards(homes, "items", "item_pos", "item")


def bigdata_special_issues(snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Open special issues listed on the current capture of each bdpress journal home."""
    labels = LABELS["bigdata_special_issues"]
    return bdpress_items(snapshots, hosts).where("item.has_href").select(
        "url",
        "item_pos",
        F.col("item.title").alias("title"),
        F.col("item.href").alias("link"),
        F.coalesce("item.deadline", F.lit(labels["deadline"][0])).alias("deadline"),
    )


def bigdata_quarantine(snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    return bdpress_items(snapshots, hosts).where(~F.col("item.has_href")).select(
        F.lit("bigdata_special_issues").alias("job"),
        F.col("url").alias("page_url"),
        F.col("item_pos").alias("card_pos"),
        F.lit(QUARANTINE_REASON).alias("reason"),
    )


def wiley_journal_mentions(listings: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Journal names and absolute links of onlinelib hits (for the journal directory)."""
    return onlinelib_cards(listings, hosts).select(
        clean_text("card.journal").alias("journal"),
        absolute_link("card.journal_href", hosts.onlinelib).alias("journal_url"),
    )

"""Whether each page layout still yields cards, titles and links, week by week.

When a publisher changes its markup, the extractions return nothing and the
reports run empty without an error. These counts show it: they cover every
successful capture, not only current ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import utc_day
from ..operators.materialize import materialize
from ..profiles import HOSTS, Hosts
from ..sources.captures import usable
from .pages import parsed_captures


def _weekly_yield(captures: DataFrame, name: str, page_kind: str, cards: str, title: str) -> DataFrame:
    """Counts of one layout. Pages with the same body are parsed once, however often they were captured."""
    week = F.date_sub(F.next_day(utc_day("fetched_at"), "Mon"), 7)
    seen = captures.where(usable()).select("page_id", week.alias("week"), F.sha2("html", 256).alias("body"))
    weekly = materialize(
        seen.dropDuplicates(["page_id"]).groupBy("body", "week").agg(F.count("*").alias("pages"), F.min("page_id").alias("page_id")),
        f"drift-{name}",
    )
    chosen = weekly.groupBy("body").agg(F.min("page_id").alias("page_id"))
    listed = F.coalesce(F.col(f"doc.{cards}"), F.array())
    count = lambda test: F.size(F.filter("cards", test))
    per_body = (
        parsed_captures(captures, chosen, page_kind)
        .select("page_id", listed.alias("cards"))
        .select(
            "page_id",
            F.size("cards").alias("n"),
            count(lambda c: F.coalesce(c[title], F.lit("")) == "").alias("no_title"),
            count(lambda c: c["href"].isNull()).alias("no_link"),
        )
        .join(chosen, "page_id")
        .drop("page_id")
    )
    total = lambda per_page: F.sum(F.col("pages") * per_page).cast("bigint")
    return (
        weekly.join(per_body, "body")
        .groupBy(F.lit(name).alias("kind"), "week")
        .agg(
            F.sum("pages").alias("pages"),
            total((F.col("n") == 0).cast("int")).alias("pages_without_cards"),
            total(F.col("n")).alias("cards"),
            total(F.col("no_title")).alias("without_title"),
            total(F.col("no_link")).alias("without_link"),
        )
    )


def extraction_drift(snapshots: DataFrame, listings: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """``kind, week, pages, pages_without_cards, cards, without_title, without_link``; week is its Monday (UTC).

    Replayed rows count once. Cards that a report leaves out for a missing
    heading or href count here; an empty or cut page counts with what it holds.
    """
    url: Column = F.col("url")
    journals = snapshots.where(url.startswith(hosts.sprhub + "/journal/"))
    site = lambda origin: listings.where(url.startswith(origin + "/"))
    layouts = [
        (journals.where(url.rlike(hosts.sprhub_home_pattern())), "springer_home_cards", "sprhub_home", "cards", "title"),
        (journals.where(url.rlike(hosts.sprhub_updates_pattern())), "springer_update_cards", "sprhub_updates", "cards", "title"),
        (site(hosts.sprhub), "springer_listing_journals", "sprhub_listing", "cards", "journal"),
        (site(hosts.scidirect), "elsevier_listing_cards", "scidirect_listing", "cards", "title"),
        (site(hosts.compsoc), "ieee_cfps", "compsoc_listing", "cards", "title"),
        (site(hosts.onlinelib), "wiley_issues", "onlinelib_listing", "cards", "title"),
        (snapshots.where(url.startswith(hosts.bdpress_home_prefix())), "bigdata_special_issues", "bdpress_home", "items", "title"),
    ]
    return reduce(DataFrame.unionByName, [_weekly_yield(*layout) for layout in layouts])

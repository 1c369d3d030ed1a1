"""The next watch list: what is watched today, then the journals with calls that the searches found."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_cfp_title
from ..operators.materialize import materialize
from ..operators.numbering import number_in_order
from ..profiles import HOSTS, Hosts
from ..sources.seeds import seed_scan
from .pages import parsed
from .springer import springer_navigation


def refreshed_watchlist(
    watchlist: DataFrame, searches: DataFrame, listings: DataFrame, snapshots: DataFrame, hosts: Hosts = HOSTS
) -> DataFrame:
    """``line_no, url, origin`` of the next list; line_no runs from 1 without gaps.

    Entries of today's list come first (``kept``), cleaned and each url once,
    in their order and whether captured or not. Then come journals that a
    search led to and whose updates page shows a call with a link (``found``),
    by where the searches met them first. Refreshing the result over the same
    captures changes nothing.
    """
    place = lambda *parts: F.array(*[F.col(p).cast("bigint") if isinstance(p, str) else F.lit(p).cast("bigint") for p in parts])
    kept = seed_scan(watchlist).select("url", place(0, "line_no").alias("place"))

    visits = materialize(springer_navigation(searches, listings, snapshots, hosts), "sprhub-navigation")
    pages = snapshots.where(F.col("url").rlike(hosts.sprhub_updates_pattern()))
    shows_call = F.exists("doc.cards", lambda card: is_cfp_title(card["title"]) & card["href"].isNotNull())
    with_calls = parsed(pages, "sprhub_updates", only_urls=visits.select(F.col("updates_link").alias("url"))).where(shows_call)
    found = visits.join(with_calls.select(F.col("url").alias("updates_link")), "updates_link", "left_semi").select(
        F.col("journal_link").alias("url"), place(1, "search_id", "page_no", "journal_pos").alias("place")
    )
    # Places of today's entries are the smaller ones, so an entry found again stays where it is.
    entries = kept.unionByName(found).groupBy("url").agg(F.min("place").alias("place"))
    origin = F.when(F.col("place")[0] == 0, F.lit("kept")).otherwise(F.lit("found"))
    return number_in_order(entries, ["place"], "line_no").select("line_no", "url", origin.alias("origin"))

"""What a run of the link.sprhub searches met: every page, journal and card by its outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import absolute_link, is_cfp_title, url_origin
from ..operators.extract import explode_cards
from ..operators.materialize import materialize
from ..profiles import HOSTS, Hosts
from .pages import parsed
from .springer import listing_page_states, sprhub_searches

OUTCOMES = {
    "page": ("kept", "absent", "failed", "empty", "ignored"),
    "journal": ("no_link", "home_failed", "no_button", "updates_failed", "visited"),
    "card": ("other", "no_href", "duplicate", "kept"),
}


def search_run_summary(searches: DataFrame, listings: DataFrame, snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """search_id, stage, outcome and n, also where n is 0.

    Pages after the one that stops a search are ignored. Journals and cards
    count again at each visit; a link is kept at its first visit by any search
    and a duplicate later on, as in the search report.
    """
    pages = materialize(listing_page_states(searches, listings, hosts), "search-pages")
    before_stop = F.col("stop_page").isNull() | (F.col("page_no") < F.col("stop_page"))
    page = F.when(before_stop, "kept").when(F.col("page_no") == F.col("stop_page"), F.col("state")).otherwise("ignored")
    cards = explode_cards(pages.where(before_stop).select("search_id", "page_no", "url", "cards"), "cards", "journal_pos")
    journal_link = F.when(F.col("card.has_heading"), absolute_link("card.href", url_origin("url")))
    journals = materialize(cards.select("search_id", "page_no", "journal_pos", journal_link.alias("journal_link")), "search-journals")

    links = journals.where("journal_link is not null").select(F.col("journal_link").alias("url"))
    homes = parsed(snapshots, "sprhub_home", only_urls=links)
    button = absolute_link("doc.button_href", url_origin("url")).alias("updates_link")
    homes = materialize(homes.select(F.col("url").alias("journal_link"), button, F.lit(True).alias("home")), "search-homes")
    updates = parsed(snapshots, "sprhub_updates", only_urls=homes.where("updates_link is not null").select(F.col("updates_link").alias("url")))
    updates = materialize(updates.select(F.col("url").alias("updates_link"), F.col("doc.cards").alias("cards")), "search-updates")
    # Cards without a link stay out of the joins, where they would all meet in one task.
    linked = journals.where("journal_link is not null").join(homes, "journal_link", "left")
    reached = updates.select("updates_link", F.lit(True).alias("reached"))
    visits = materialize(linked.join(reached, "updates_link", "left"), "search-visits")
    journal = F.when(F.col("home").isNull(), "home_failed").when(F.col("updates_link").isNull(), "no_button").when(F.col("reached").isNull(), "updates_failed").otherwise("visited")

    met = visits.where("reached").join(
        explode_cards(updates, "cards").select("updates_link", "card_pos", F.col("card.title").alias("title"), absolute_link("card.href", url_origin("updates_link")).alias("link")),
        "updates_link",
    )
    is_call = F.coalesce(is_cfp_title("title"), F.lit(False))
    met = materialize(met.select("search_id", "page_no", "journal_pos", "card_pos", "link", is_call.alias("is_call")), "search-cards")
    first = met.where("is_call and link is not null").groupBy("link").agg(F.min(F.struct("search_id", "page_no", "journal_pos", "card_pos")).alias("v"))
    kept = first.select("v.search_id", F.lit("kept").alias("outcome"), F.lit(1).alias("n"))
    # Every visit of a linked call is counted as a duplicate first, then the kept ones are taken off.
    card = F.when(~F.col("is_call"), "other").when(F.col("link").isNull(), "no_href").otherwise("duplicate")
    one = F.lit(1).alias("n")
    found = [
        ("page", pages.select("search_id", page.alias("outcome"), one)),
        ("journal", journals.where("journal_link is null").select("search_id", F.lit("no_link").alias("outcome"), one)),
        ("journal", visits.select("search_id", journal.alias("outcome"), one)),
        ("card", met.select("search_id", card.alias("outcome"), one)),
        ("card", kept),
        ("card", kept.select("search_id", F.lit("duplicate").alias("outcome"), F.lit(-1).alias("n"))),
    ]
    stages = F.array(*(F.struct(F.lit(s).alias("stage"), F.lit(o).alias("outcome")) for s, names in OUTCOMES.items() for o in names))
    rows = sprhub_searches(searches, hosts).select("search_id", F.explode(stages).alias("s")).select("search_id", "s.*", F.lit(0).alias("n"))
    for stage, part in found:
        rows = rows.unionByName(part.withColumn("stage", F.lit(stage)))
    return rows.groupBy("search_id", "stage", "outcome").agg(F.sum("n").alias("n"))

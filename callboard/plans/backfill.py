"""The catalog that weekly runs over all captures so far would have left.

A run at time T knows the captures fetched up to T. Instead of repeating the
reports for every run, each capture gets the runs at which it is its URL's
current one. Only captures that are current at some run are parsed, once each;
their cards are then followed from page to page run by run. Per link, the runs
that report it are compared in order, which gives what the merges would have
written one after the other.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import absolute_link, is_cfp_title, url_origin
from ..operators.extract import explode_cards
from ..operators.materialize import materialize
from ..profiles import HOSTS, LABELS, Hosts
from ..sources.captures import usable
from ..sources.seeds import search_frontier
from .catalog import found_summary, first_rows
from .listings import scidirect_answers, scidirect_cards, scidirect_detail_summary
from .pages import parsed_captures
from .springer import detail_answers, search_answers, sprhub_searches

WEEK_MICROS = 7 * 86_400_000_000


@dataclass(frozen=True)
class WeeklyRuns:
    """Runs a week apart, numbered from 0; both ends are UTC wall-clock times."""

    first: str = "2026-01-10 00:00:00"
    last: str = "2026-07-04 00:00:00"

    @property
    def start(self) -> int:
        return int(datetime.fromisoformat(self.first).replace(tzinfo=timezone.utc).timestamp()) * 1_000_000

    @property
    def last_number(self) -> int:
        end = int(datetime.fromisoformat(self.last).replace(tzinfo=timezone.utc).timestamp()) * 1_000_000
        return (end - self.start) // WEEK_MICROS

    def time(self, run: Column) -> Column:
        return F.timestamp_micros(F.lit(self.start) + run * F.lit(WEEK_MICROS))

    def first_knowing(self, fetched_at: Column) -> Column:
        """The first run at or after a time."""
        late = F.unix_micros(fetched_at) - F.lit(self.start)
        return F.greatest(-F.floor(-late / F.lit(WEEK_MICROS)), F.lit(0)).cast("int")


def current_by_run(captures: DataFrame, runs: WeeklyRuns, extra: tuple[str, ...] = ()) -> DataFrame:
    """url, run, page_id, usable and ``extra`` of the capture that is current at each run that knows the URL."""
    known = captures.select("url", runs.first_knowing(F.col("fetched_at")).alias("since"), "fetched_at", "page_id", usable().alias("usable"), *extra)
    # A URL has one row for each week with a capture at most, however often it was polled.
    latest = known.where(F.col("since") <= runs.last_number).groupBy("url", "since").agg(
        F.max(F.struct("fetched_at", "page_id", "usable", *extra)).alias("c")
    )
    until = F.coalesce(F.lead("since").over(Window.partitionBy("url").orderBy("since")) - 1, F.lit(runs.last_number))
    return latest.withColumn("until", until).select("url", F.explode(F.sequence("since", "until")).alias("run"), "c.page_id", "c.usable", *(f"c.{e}" for e in extra))


def _visited(captures: DataFrame, runs: WeeklyRuns, hops: DataFrame, link: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """``hops`` with the page_id of the usable capture current at their run behind ``link``, and those captures parsed."""
    wanted = hops.select(F.col(link).alias("url")).distinct()
    pages = current_by_run(captures.join(wanted, "url", "left_semi"), runs).where("usable")
    reached = materialize(hops.join(pages.select(F.col("url").alias(link), "run", "page_id"), [link, "run"]), f"{kind}-by-run")
    return reached, parsed_captures(captures, reached.select("page_id").distinct(), kind)


def search_calls_by_run(searches: DataFrame, listings: DataFrame, snapshots: DataFrame, runs: WeeklyRuns, hosts: Hosts = HOSTS) -> DataFrame:
    """The link.sprhub search report at every run: ``run, link, journal, title``, its position, deadline and summary."""
    own = listings.where(F.col("url").startswith(hosts.sprhub + "/"))
    states = materialize(current_by_run(own, runs, ("search_id", "page_no")), "listings-by-run")
    docs = parsed_captures(own, states.where("usable").select("page_id").distinct(), "sprhub_listing")
    docs = materialize(docs.select("page_id", F.col("url").alias("listing_url"), F.col("doc.cards").alias("cards")), "listing-cards")
    sizes = docs.select("page_id", F.coalesce(F.size("cards"), F.lit(0)).alias("size"))
    asked = search_frontier(sprhub_searches(searches, hosts)).select("search_id", "page_no", F.explode(F.sequence(F.lit(0), F.lit(runs.last_number))).alias("run"))
    pages = asked.join(states.where("usable").drop("url", "usable"), ["search_id", "page_no", "run"], "left").join(sizes, "page_id", "left")
    # A search ends at its first page that is absent, failed or without a card.
    stop = F.min(F.when(F.coalesce("size", F.lit(0)) < 1, F.col("page_no"))).over(Window.partitionBy("search_id", "run"))
    kept = pages.withColumn("stop", stop).where("stop is null or page_no < stop").select("search_id", "page_no", "run", "page_id")
    journals = explode_cards(docs, "cards", "journal_pos").where("card.has_heading").select(
        "page_id",
        "journal_pos",
        F.col("card.journal").alias("journal"),
        absolute_link("card.href", url_origin("listing_url")).alias("journal_link"),
    )
    journals = materialize(kept.join(journals.where("journal_link is not null"), "page_id").drop("page_id"), "journals-by-run")
    homes, docs = _visited(snapshots, runs, journals, "journal_link", "sprhub_home")
    buttons = docs.select("page_id", absolute_link("doc.button_href", url_origin("url")).alias("updates_link"))
    hops = homes.join(buttons.where("updates_link is not null"), "page_id").drop("page_id")
    updates, docs = _visited(snapshots, runs, materialize(hops, "hops-by-run"), "updates_link", "sprhub_updates")
    cards = explode_cards(docs.select("page_id", "url", "doc.cards"), "cards").select(
        "page_id", "card_pos", F.col("card.title").alias("title"), absolute_link("card.href", url_origin("url")).alias("link"), F.col("card.teaser").alias("teaser")
    )
    visits = updates.join(cards.where(is_cfp_title("title") & F.col("link").isNotNull()), "page_id")
    place = ("search_id", "page_no", "journal_pos", "card_pos")
    first = visits.groupBy("run", "link").agg(F.min(F.struct(*place, "journal", "title", "teaser")).alias("v"))
    first = materialize(first.select("run", "link", "v.*"), "first-seen-by-run")
    details, docs = _visited(snapshots, runs, first.select("run", "link"), "link", "sprhub_detail")
    answers = details.join(docs.select("page_id", *detail_answers()), "page_id").drop("page_id")
    return first.join(answers, ["run", "link"], "left").select("run", "link", *place, "journal", "title", *search_answers())


def scidirect_calls_by_run(listings: DataFrame, snapshots: DataFrame, runs: WeeklyRuns, hosts: Hosts = HOSTS) -> DataFrame:
    """The scidirect report at every run, with the position of each card."""
    own = listings.where(F.col("url").startswith(hosts.scidirect + "/"))
    states = materialize(current_by_run(own, runs, ("search_id", "page_no")).where("usable"), "scidirect-by-run")
    cards = scidirect_cards(parsed_captures(own, states.select("page_id").distinct(), "scidirect_listing")).where("link is not null")
    cards = materialize(states.drop("url", "usable").join(cards, "page_id").drop("page_id"), "scidirect-cards-by-run")
    details, docs = _visited(snapshots, runs, cards.select("run", "link").distinct(), "link", "scidirect_detail")
    summaries = scidirect_detail_summary(docs.drop("url").withColumnRenamed("page_id", "url")).withColumnRenamed("url", "page_id")
    answers = details.join(summaries.withColumn("fetched", F.lit(True)), "page_id").drop("page_id")
    return cards.join(answers, ["run", "link"], "left").select("run", "search_id", "page_no", "card_pos", *scidirect_answers())


def calls_by_run(searches: DataFrame, listings: DataFrame, snapshots: DataFrame, runs: WeeklyRuns) -> DataFrame:
    """What every run reports, one row per run and link."""
    columns = ("run", "link", "journal", "title", "deadline", found_summary(), F.struct("search_id", "page_no", "card_pos").alias("pos"))
    both = search_calls_by_run(searches, listings, snapshots, runs).select(*columns, F.lit("springer").alias("layout"))
    other = scidirect_calls_by_run(listings, snapshots, runs).select(*columns, F.lit("elsevier").alias("layout"))
    return first_rows(both.unionByName(other.where(F.col("link") != LABELS["elsevier_cfps"]["link"][0])), "run", "link")


def replay_merges(catalog: DataFrame, reported: DataFrame, runs: WeeklyRuns) -> DataFrame:
    """The catalog after merging every run's rows (``run, link`` and values) into it, one run after the other."""
    values = ("journal", "title", "deadline", "summary")
    own = catalog.select("link", F.lit(-1).alias("run"), "layout", F.struct(*values).alias("value"), "first_seen_at", "last_seen_at")
    time = runs.time(F.col("run"))
    rows = own.unionByName(reported.select("link", "run", "layout", F.struct(*values).alias("value"), time.alias("first_seen_at"), time.alias("last_seen_at")))
    # A link has one row for each run and one from the catalog at most.
    before = F.lag("value").over(Window.partitionBy("link").orderBy("run"))
    rows = rows.withColumn("revised", before.isNotNull() & ~before.eqNullSafe(F.col("value")))
    merged = rows.groupBy("link").agg(
        F.min(F.struct("run", "layout", "first_seen_at")).alias("first"),
        F.max(F.struct("run", "value", "last_seen_at")).alias("last"),
        F.count_if(F.col("run") >= 0).cast("int").alias("runs_seen"),
        F.count_if("revised").cast("int").alias("revisions"),
    )
    return merged.select("link", "first.layout", *(f"last.value.{v}" for v in values), "first.first_seen_at", "last.last_seen_at", "runs_seen", "revisions")


def catalog_backfill(catalog: DataFrame, searches: DataFrame, listings: DataFrame, snapshots: DataFrame, runs: WeeklyRuns = WeeklyRuns()) -> DataFrame:
    """The catalog after the last of ``runs``, with the number of runs that reported and that changed each call."""
    return replay_merges(catalog, materialize(calls_by_run(searches, listings, snapshots, runs), "calls-by-run"), runs)

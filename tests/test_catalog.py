"""The call catalog over several runs, on small hand-built captures (all made up for the tests)."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from callboard.plans import backfill as B
from callboard.plans import catalog as K
from callboard.plans.call_list import merge_calls

SPR, SCI = "https://link.sprhub.example", "https://www.scidirect.example"
SNAP = "page_id bigint, url string, html string, status int, error string, fetched_at timestamp"
SEARCH = "search_id bigint, base_url string, facets array<struct<name:string,value:string>>, max_pages int, created_at timestamp"
CATALOG = "link string, layout string, journal string, title string, deadline string, summary string, first_seen_at timestamp, last_seen_at timestamp"
START = datetime(2026, 1, 10, tzinfo=timezone.utc)


def day(n):
    return START + timedelta(days=n)


def journals(*names):
    return "".join(f'<li class="app-card-open"><h3 class="app-card-open__heading"><a href="/journal/{n}">J{n}</a></h3></li>' for n in names)


def updates(*cards):
    card = '<article class="app-card-highlight"><a class="app-card-highlight__heading-link" href="/u/{}">{}</a></article>'
    return "".join(card.format(*c) for c in cards)


BUTTON = '<a data-test="view-all-updates-button" href="/journal/{}/updates">All</a>'
DETAIL = (
    '<div class="app-page-content">Submission system closes: {}</div><ul class="c-list-bullets"></ul>'
    '<div class="c-list-bullets app-content-page app-coremedia-content-page"><p>{}</p></div>'
)
LOOSE = '<ul class="c-list-bullets"></ul>' "<p>First.</p><p>Second.</p>"
ITEM = '<li class="publication"><a class="anchor" href="/special-issue/3/x"><span class="anchor-text">{}</span></a></li>'


@pytest.fixture(scope="module")
def tables(spark):
    base = SPR + "/search?page="
    pages = [
        (base + "1", journals(1, 2), 200, day(-3), 7, 1),
        (base + "2", journals(3), 200, day(-3), 7, 2),
        (base + "2", None, 503, day(10), 7, 2),  # from here on the search ends at page 1
        (base + "2", journals(3), 200, day(15), 7, 2),
        (SCI + "/browse?page=1", ITEM.format("Edge"), 200, day(0), 8, 1),
        (SCI + "/browse?page=1", ITEM.format("Edge AI"), 200, day(8), 8, 1),
    ]
    listings = spark.createDataFrame([(i, u, h, s, None, f, q, n) for i, (u, h, s, f, q, n) in enumerate(pages)], SNAP + ", search_id bigint, page_no int")
    snaps = [(f"{SPR}/journal/{n}", BUTTON.format(n), 200, day(-4)) for n in (1, 2, 3)]
    snaps += [
        (SPR + "/journal/1/updates", updates((1, "CFP: A"), (2, "News")), 200, day(-2)),
        (SPR + "/journal/1/updates", updates((1, "CFP: A"), (2, "CFP: B")), 200, day(7)),  # known to the run at that very time
        (SPR + "/journal/1/updates", updates((2, "CFP: B")), 200, day(16)),
        (SPR + "/journal/2/updates", updates((1, "CFP: A again")), 200, day(3)),
        (SPR + "/journal/3/updates", updates((4, "CFP: D")), 200, day(-1)),
        (SPR + "/u/1", DETAIL.format("1 May 2026", "Scope."), 200, day(-1)),
        (SPR + "/u/1", DETAIL.format("1 June 2026", "Scope."), 200, day(12)),
        (SPR + "/u/4", LOOSE, 200, day(1)),
        (SCI + "/special-issue/3/x", '<div class="cfp-item"><p>Guest editors: X</p><p>Scope.</p></div>', 200, day(9)),
    ]
    snapshots = spark.createDataFrame([(i, u, h, s, None, f) for i, (u, h, s, f) in enumerate(snaps)], SNAP)
    searches = spark.createDataFrame([(7, SPR + "/search", [], 2, day(-9)), (8, SCI + "/browse", [], 1, day(-9))], SEARCH)
    old = [(SPR + "/u/1", "springer", "J1", "CFP: A", "1 May 2026", "Scope.", day(-30), day(-20)), ("gone", "elsevier", "J", "T", "-", None, day(-30), day(-20))]
    return spark.createDataFrame(old, CATALOG), searches, listings.unionAll(listings.limit(2)), snapshots.unionAll(snapshots)


def test_backfill_equals_separate_merges(tables):
    catalog, searches, listings, snapshots = tables
    runs = B.WeeklyRuns(last="2026-01-31 00:00:00")
    merged, seen, revised = catalog, {}, {}
    for n in range(4):
        known = [t.where(F.col("fetched_at") <= F.lit(day(7 * n))) for t in (listings, snapshots)]
        rows = K.cfp_catalog_upsert(merged, searches, *known, run_time=f"{day(7 * n):%Y-%m-%d %H:%M:%S}").collect()
        for r in rows:
            seen[r.link] = seen.get(r.link, 0) + (r.change != "kept")
            revised[r.link] = revised.get(r.link, 0) + (r.change == "updated")
        merged = catalog.sparkSession.createDataFrame([r[:-1] for r in rows], CATALOG)
    expected = sorted((*r, seen[r.link], revised[r.link]) for r in merged.collect())
    found = B.catalog_backfill(catalog, searches, listings, snapshots, runs).collect()
    assert sorted(map(tuple, found)) == expected
    by_link = {r.link: r for r in found}
    assert (by_link[SPR + "/u/1"].runs_seen, by_link[SPR + "/u/1"].revisions) == (4, 2)
    assert (by_link[SPR + "/u/4"].runs_seen, by_link["gone"].runs_seen) == (3, 0)


def test_catalog_keeps_fallback_summaries(tables):
    catalog, searches, listings, snapshots = tables
    rows = {r.link: r for r in K.cfp_catalog_upsert(catalog, searches, listings, snapshots).collect()}
    assert rows[SPR + "/u/4"].summary == "First. Second." and rows[SPR + "/u/4"].change == "inserted"
    assert (rows[SPR + "/u/1"].change, rows["gone"].change) == ("updated", "kept")
    again = catalog.sparkSession.createDataFrame([r[:-1] for r in rows.values()], CATALOG)
    second = K.cfp_catalog_upsert(again, searches, listings, snapshots).collect()
    assert {r[:-1] for r in second} == {r[:-1] for r in rows.values()} and {r.change for r in second} == {"unchanged", "kept"}


def test_merged_calls_fill_gaps_in_order(spark):
    schema = "source string, journal string, title string, link string, deadline string, summary string, date date, place struct<source:int,url:string,n0:bigint>"
    may = datetime(2026, 5, 1).date()
    rows = [
        ("b", "J", "late", "x", "1 May 2026", None, may, (1, "", 1)),
        ("a", None, "", "x", "soon", "S", None, (0, "", 2)),
        ("a", None, "first", "x", "", None, None, (0, "", 3)),
        ("b", "J", "T", None, None, None, None, (1, "", 2)),
    ]
    (row,) = merge_calls(spark.createDataFrame(rows[::-1], schema)).collect()
    assert tuple(row) == ("x", "J", "first", "soon", "S", [may], ["a", "b"], 3)

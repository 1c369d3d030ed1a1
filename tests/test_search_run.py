"""The account of a search run, and pages saved from a browser (all pages are made up for the tests)."""

from callboard.plans import listings as L
from callboard.plans import search_run as R
from callboard.plans import springer as S
from callboard.sources.saved_pages import read_saved_pages
from callboard.sources.tables import read_table
from test_catalog import BUTTON, SEARCH, SNAP, SPR, day, journals, updates


def test_summary_accounts_for_everything(spark):
    listing = [
        (SPR + "/search?page=1", journals(1, 2, 3) + '<li class="app-card-open">no heading</li>', 200, 7, 1),
        (SPR + "/search?page=2", journals(1, 4, 5), 200, 7, 2),
        (SPR + "/search?page=3", None, 503, 7, 3),
        (SPR + "/search?page=4", journals(1), 200, 7, 4),
        (SPR + "/search?q=b&page=1", journals(1), 200, 8, 1),
        (SPR + "/search?q=b&page=2", "<p>none</p>", 200, 8, 2),
    ]
    listings = spark.createDataFrame([(i, u, h, s, None, day(0), q, n) for i, (u, h, s, q, n) in enumerate(listing)], SNAP + ", search_id bigint, page_no int")
    pages = [
        ("1", BUTTON.format(1), 200),
        ("1/updates", updates((1, "CFP: A"), (2, "News"), (3, "Special issue: C")) + '<article class="app-card-highlight"><a class="app-card-highlight__heading-link">CFP: no link</a></article>', 200),
        ("2", "<p>no button</p>", 200),
        ("3", BUTTON.format(3), 200),
        ("3/updates", None, 404),
        ("4", None, 500),
    ]
    snapshots = spark.createDataFrame([(i, f"{SPR}/journal/{u}", h, s, None, day(0)) for i, (u, h, s) in enumerate(pages)], SNAP)
    searches = spark.createDataFrame([(7, SPR + "/search", [], 4, day(0)), (8, SPR + "/search", [("q", "b")], 2, day(0)), (9, "https://o.example/s", [], 2, day(0))], SEARCH)
    found = R.search_run_summary(searches, listings, snapshots).collect()
    assert len(found) == 2 * 14
    assert {(r.search_id, r.stage, r.outcome): r.n for r in found if r.n} == {
        (7, "page", "kept"): 2,
        (7, "page", "failed"): 1,
        (7, "page", "ignored"): 1,
        (7, "journal", "no_link"): 1,
        (7, "journal", "home_failed"): 2,
        (7, "journal", "no_button"): 1,
        (7, "journal", "updates_failed"): 1,
        (7, "journal", "visited"): 2,
        (7, "card", "other"): 2,
        (7, "card", "no_href"): 2,
        (7, "card", "duplicate"): 2,
        (7, "card", "kept"): 2,
        (8, "page", "kept"): 1,
        (8, "page", "empty"): 1,
        (8, "journal", "visited"): 1,
        (8, "card", "other"): 1,
        (8, "card", "no_href"): 1,
        (8, "card", "duplicate"): 2,
    }
    assert S.springer_search_cfps(searches, listings, snapshots).count() == 2


def test_saved_pages_feed_the_reports(spark, tmp_path):
    issues = '<div id="open+special+issues"><p><a class="is-external" href="https://example.org/6">Lakes</a></p></div>'
    texts = {"a.html": issues, "b.html": "", "c.html": " \r\n é日\n", "unlisted.html": "x"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    home = "https://www.bdpress.example/journals/"
    listed = spark.createDataFrame([(n, home + n[0]) for n in ("a.html", "b.html", "c.html")], "file string, url string")
    pages = read_saved_pages(listed, str(tmp_path))
    assert {r.file: (r.html, r.status) for r in pages.collect()} == {n: (texts[n], 200) for n in ("a.html", "b.html", "c.html")}
    assert [r.title for r in L.bigdata_special_issues(pages).collect()] == ["Lakes"]
    # A stored table without a status is accepted too.
    pages.drop("status", "error").write.parquet(str(tmp_path / "t" / "snapshots.parquet"))
    assert [r.title for r in L.bigdata_special_issues(read_table(spark, str(tmp_path / "t"), "snapshots")).collect()] == ["Lakes"]

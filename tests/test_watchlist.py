"""Seed files, the next watch list, sheets read back and extraction counts (all pages are made up for the tests)."""

import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from callboard import jobs
from callboard.operators.export import SheetMismatch, check_sheet, report_export, sheet_lines
from callboard.operators.numbering import number_in_order
from callboard.plans.drift import extraction_drift
from callboard.plans.watchlist import refreshed_watchlist
from callboard.profiles import REPORT_HEADERS
from callboard.sources.seeds import read_seed_file, seed_scan, write_seed_file
from test_catalog import BUTTON, SEARCH, SNAP, SPR, day, journals, updates

LISTED = SNAP + ", search_id bigint, page_no int"


def test_numbers_have_no_gaps(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(9)
    found = number_in_order(rows, ["v"], "n").collect()
    assert len(found) == 5000 and all(r.n == r.v + 1 for r in found)


def test_seed_file_keeps_every_line(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/seeds.txt"
    with open(path, "wb") as file:
        file.write("\n a \r\nb/\rb/ \n\n x\x0by\x85\nlast\n".encode())
    found = read_seed_file(spark, path).orderBy("line_no").collect()
    assert [tuple(r) for r in found] == list(enumerate(["", " a ", "b/", "b/ ", "", " x\x0by\x85", "last"]))


def test_long_seed_file_is_numbered_across_its_parts(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/seeds"
    lines = [f"https://a.example/{i}" for i in range(3000)]
    write_seed_file(spark.createDataFrame(list(enumerate(lines)), "line_no bigint, url string").repartition(5), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        found = read_seed_file(spark, path).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r) for r in found] == list(enumerate(lines))


@pytest.fixture(scope="module")
def captures(spark):
    pages = [
        ("1", BUTTON.format(1), 200, 0),
        ("1/updates", updates((1, "CFP: A"), (2, "News")), 200, 0),
        ("1/updates", updates((1, "CFP: A"), (2, "News")), 200, 1),
        ("1/updates", "", 200, 2),
        ("1/updates", updates((1, "CFP: A")) + '<article class="app-card-highlight"></article>', 200, 9),
        ("2", BUTTON.format(2), 200, 0),
        ("2/updates", updates((3, "News")), 200, 0),
        ("3", BUTTON.format(3), 200, 0),
        ("3/updates", updates((4, "Special issue: B")), 200, 0),
        ("3/updates", None, 500, -5),
    ]
    rows = [(i, f"{SPR}/journal/{u}", h, s, None, day(d)) for i, (u, h, s, d) in enumerate(pages)]
    listing = [(50, SPR + "/search?page=1", journals(3, 2, 1) + '<li class="app-card-open"><a href="x">y</a></li>', 200, None, day(0), 7, 1)]
    return (
        spark.createDataFrame([(7, SPR + "/search", [], 1, day(0))], SEARCH),
        spark.createDataFrame(listing, LISTED),
        spark.createDataFrame(rows + rows[1:2], SNAP),
    )


def test_next_watchlist(spark, captures):
    journal = SPR + "/journal/"
    lines = [(3, f" {journal}1 "), (5, journal + "9"), (6, " "), (8, journal + "1"), (9, journal + "9/")]
    today = spark.createDataFrame(lines, "line_no bigint, url string")
    entries = refreshed_watchlist(today, *captures)
    found = [tuple(r) for r in entries.orderBy("line_no").collect()]
    assert found == [(1, journal + "1", "kept"), (2, journal + "9", "kept"), (3, journal + "9/", "kept"), (4, journal + "3", "found")]
    path = tempfile.mkdtemp(prefix="run-") + "/next"
    write_seed_file(entries, path)
    again = refreshed_watchlist(read_seed_file(spark, path), *captures).orderBy("line_no").collect()
    assert [r.url for r in again] == [r[1] for r in found]
    assert seed_scan(read_seed_file(spark, path)).count() == 4


def test_drift_counts_every_capture_once(captures):
    _, listings, snapshots = captures
    found = {(r.kind, r.week): tuple(r)[2:] for r in extraction_drift(snapshots, listings).collect()}
    # 10 January 2026 is a Saturday.
    first, second, third = date(2026, 1, 5), date(2026, 1, 12), date(2026, 1, 19)
    assert found == {
        ("springer_home_cards", first): (3, 3, 0, 0, 0),
        ("springer_update_cards", first): (4, 0, 6, 0, 0),
        ("springer_update_cards", second): (1, 1, 0, 0, 0),
        ("springer_update_cards", third): (1, 0, 2, 1, 1),
        ("springer_listing_journals", first): (1, 0, 4, 1, 1),
    }


def test_sheet_lines_follow_the_report(spark):
    columns = "line_no bigint, card_pos int, journal string, title string, link string, deadline string"
    odd = ["\\N", "", " ", None, 'say "x", y', "two\r\nlines", "\\n", "a\rb"]
    rows = spark.createDataFrame([(i // 3, i, odd[i % len(odd)], f"t{i}", None, "") for i in range(500)], columns).repartition(7)
    for part in (rows, rows.limit(0)):
        path = tempfile.mkdtemp(prefix="run-") + "/sheet"
        report_export(part, path, "springer_seed_cfps")
        lines = sheet_lines(spark, path)
        check_sheet(lines, part, "springer_seed_cfps")
        found = [tuple(r) for r in lines.orderBy("row_no").collect()]
        expected = [[h for _, h in REPORT_HEADERS["springer_seed_cfps"]]]
        expected += [[r.journal, r.title, r.link, r.deadline] for r in part.orderBy("line_no", "card_pos").collect()]
        assert found == list(enumerate(expected))
    with pytest.raises(SheetMismatch):
        check_sheet(lines, rows, "springer_seed_cfps")


def test_exports_of_all_reports(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    lines = jobs.report_exports(spark, base).groupBy("report").agg(F.count("*").alias("n"), F.max("row_no").alias("last")).collect()
    assert {r.report for r in lines} == set(REPORT_HEADERS) and all(r.n == r.last + 1 for r in lines)

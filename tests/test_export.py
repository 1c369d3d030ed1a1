"""Report sheets: order, headers and an exact round trip (all rows are made up for the tests)."""

import tempfile

from callboard.operators.export import read_report, report_export, with_headers, with_listing_order

HITS = "page_id bigint, card_pos int, journal string, title string, link string, details string"


def test_sheet_reads_back_exactly(spark):
    odd = ["\\N", "\\\\N", "", " ", None, 'say "x", y', "two\nlines", "\\n"]
    rows = spark.createDataFrame([(1, i, v, f"t{i}", "l", "d") for i, v in enumerate(odd)], HITS)
    path = tempfile.mkdtemp(prefix="run-") + "/sheet"
    report_export(rows, path, "wiley_issues", order_by=("card_pos",))
    back = read_report(spark, path)
    assert back.columns == ["Revista", "Titulo", "Link", "detalhes"]
    assert {r.Titulo: r.Revista for r in back.collect()} == {f"t{i}": v for i, v in enumerate(odd)}


def test_listing_reports_follow_search_and_page_not_capture(spark):
    rows = spark.createDataFrame([(9, 1, "a", "first", "l", "d"), (4, 2, "a", "third", "l", "d"), (4, 1, "a", "second", "l", "d")], HITS)
    # Page 1 was captured again after page 2; one capture is replayed.
    pages = spark.createDataFrame([(9, 5, 1), (4, 5, 2), (4, 5, 2)], "page_id bigint, search_id bigint, page_no int")
    sheet = with_headers(with_listing_order(rows, pages), "wiley_issues")
    assert [r.Titulo for r in sheet.collect()] == ["first", "second", "third"]

"""Learned helpers on small made-up pages."""

from datetime import date, datetime

from callboard.plans.learning import deadline_span_tagger

SNAP = "page_id bigint, url string, html string, status int, error string, fetched_at timestamp"


def test_tagger_finds_deadlines_under_a_wording_without_marker(spark):
    """Trained on marked deadlines only; pages from 30 on use a wording that no rule knows."""
    rows = []
    for i in range(40):
        wording = "Submission deadline: " if i < 30 else "Papers are welcome until "
        text = f"Published online {i % 27 + 1} March 2025. {wording}{i % 27 + 1} June 2026. Journal news"
        html = f'<div class="app-page-content">{text}</div>'
        rows.append((i, f"https://link.sprhub.example/journal/1/updates/{i}", html, 200, None, datetime(2026, 1, 1)))
    snapshots = spark.createDataFrame(rows, SNAP)
    listings = spark.createDataFrame([], SNAP + ", search_id bigint, page_no int")
    found = {int(r.text_id.rsplit("/", 1)[1]): r for r in deadline_span_tagger(snapshots, listings).collect()}
    assert all(found[i].rule_date is None for i in range(30, 40))
    assert {i: r.deadline_date for i, r in found.items()} == {i: date(2026, 6, i % 27 + 1) for i in range(40)}

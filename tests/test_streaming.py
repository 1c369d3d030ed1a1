"""Streaming jobs over a folder of capture files that grows between runs (made-up captures)."""

import tempfile
from datetime import datetime

from callboard.streaming import captures as SC

SNAP = "page_id bigint, url string, html string, status int, error string, fetched_at timestamp"


def _write(spark, folder, rows, name):
    spark.createDataFrame(rows, SNAP).coalesce(1).write.parquet(f"{folder}/{name}")


def test_dedup_survives_restart_and_keeps_late_rows(spark):
    src = tempfile.mkdtemp(prefix="run-")
    out = tempfile.mkdtemp(prefix="run-")
    u = "https://h.example/a"
    _write(spark, src, [(1, u, "x", 200, None, datetime(2026, 3, 2)), (2, u, None, 500, "e", datetime(2026, 3, 3))], "f1")
    q = SC.start_capture_dedup(SC.capture_stream(spark, f"{src}/*"), f"{out}/sink", f"{out}/ck")
    SC.run_to_end(q)
    # a replay of page 1, and a late capture with an old fetch time
    _write(spark, src, [(1, u, "x", 200, None, datetime(2026, 3, 2)), (3, u, "y", 200, None, datetime(2026, 1, 1))], "f2")
    q = SC.start_capture_dedup(SC.capture_stream(spark, f"{src}/*"), f"{out}/sink", f"{out}/ck")
    SC.run_to_end(q)
    ids = sorted(r.page_id for r in spark.read.parquet(f"{out}/sink").collect())
    assert ids == [1, 2, 3]


def test_incremental_load_marks_current_after_late_arrival(spark):
    src = tempfile.mkdtemp(prefix="run-")
    folder = tempfile.mkdtemp(prefix="run-")
    u = "https://h.example/a"
    _write(spark, src, [(1, u, "x", 200, None, datetime(2026, 3, 2)), (2, "ftp://bad", "x", 200, None, datetime(2026, 3, 2))], "f1")
    SC.run_to_end(SC.start_capture_load(SC.capture_stream(spark, f"{src}/*"), folder))
    _write(spark, src, [(3, u, "z", 200, None, datetime(2026, 3, 5)), (1, u, "x", 200, None, datetime(2026, 3, 2))], "f2")
    SC.run_to_end(SC.start_capture_load(SC.capture_stream(spark, f"{src}/*"), folder))
    table = {r.page_id: r.is_current for r in SC.capture_table(spark, folder).collect()}
    assert table == {1: False, 3: True}
    assert [r.page_id for r in SC.capture_quarantine(spark, folder).collect()] == [2]


def _updates(*hrefs):
    return "".join(
        f'<article class="app-card-highlight"><a class="app-card-highlight__heading-link" href="{h}">Call for papers {h}</a></article>'
        for h in hrefs
    )


def test_alerts_come_once_across_restarts_and_replays(spark):
    src = tempfile.mkdtemp(prefix="run-")
    folder = tempfile.mkdtemp(prefix="run-")
    u = "https://link.sprhub.example/journal/1/updates"
    first = (1, u, _updates("/a", "/b"), 200, None, datetime(2026, 3, 2))
    _write(spark, src, [first], "f1")
    SC.run_to_end(SC.start_cfp_alerts(SC.capture_stream(spark, f"{src}/*"), folder))
    _write(spark, src, [first, (2, u, _updates("/b", "/c"), 200, None, datetime(2026, 3, 3))], "f2")
    SC.run_to_end(SC.start_cfp_alerts(SC.capture_stream(spark, f"{src}/*"), folder))
    assert spark.read.parquet(f"{folder}/alerts").count() == 3
    alerts = {r.link.rsplit("/", 1)[1]: r.first_page_id for r in SC.cfp_alerts_table(spark, folder).collect()}
    assert alerts == {"a": 1, "b": 1, "c": 2}


def test_registered_stream_resumes_and_sees_every_issue_link(spark):
    src = tempfile.mkdtemp(prefix="run-")
    u = "https://www.bdpress.example/journals/big-data"
    page = lambda *links: '<div id="open+special+issues"><p>' + "".join(
        f'<a class="is-external" href="{h}">{h}</a>' for h in links
    ) + "</p></div>"
    _write(spark, src, [(1, u, page("x", "y"), 200, None, datetime(2026, 3, 2))], "f1")
    assert SC.stream_hot_page_changes(spark, f"{src}/*").count() == 0
    _write(spark, src, [(2, u, page("x", "z"), 200, None, datetime(2026, 3, 3))], "f2")
    row = SC.stream_hot_page_changes(spark, f"{src}/*").first()
    assert (row.page_id, row.added, row.removed, row.open_count) == (2, ["z"], ["y"], 2)

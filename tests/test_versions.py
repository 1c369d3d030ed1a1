"""Monthly versions of the capture tables, against tables built from the rows known at each month's end."""

from datetime import datetime, timedelta, timezone

import pytest

from callboard.plans import versions
from callboard.plans.captures import capture_rows, clean_captures, current_pages_table
from callboard.plans.versions import publish_months
from callboard.sources.publish import complete_versions, read_published

SNAP = "page_id bigint, url string, html string, status int, error string, fetched_at timestamp"
A, B = "https://a.example/1", "https://B.example/2"


def at(month, day=1, micros=0):
    return datetime(2025 + month // 13, (month - 1) % 12 + 1, day, tzinfo=timezone.utc) + timedelta(microseconds=micros)


ROWS = [
    (1, A, "one", 200, None, at(11, 5)),
    (9, A, "late", 200, None, at(11, 6)),
    (2, A, None, 503, None, at(12, 5)),
    (3, A, "two", 200, None, at(14, 1, -1)),  # last instant of January
    (4, B, "", 200, None, at(14, 1)),
    (5, B, "tie", 200, None, at(14, 1)),
    (6, "ftp://c.example", "bad", 200, None, at(11, 5)),
    (7, A, None, 404, None, at(16, 2)),  # no capture in March
]


@pytest.fixture(scope="module")
def tables(spark):
    snapshots = spark.createDataFrame(ROWS + ROWS[:3], SNAP)
    return snapshots, spark.createDataFrame([(1, A, "x", 200, None, at(12, 9))], SNAP)


def expected(snapshots, listings, as_of):
    known = [t.where(t.fetched_at < as_of) for t in (snapshots, listings)]
    return clean_captures(capture_rows(*known)), current_pages_table(known[0])


def rows(df, columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_versions_equal_tables_of_their_time(spark, tables, tmp_path):
    path = str(tmp_path / "monthly")
    found = publish_months(*tables, path).collect()
    ends = {r.version: r.as_of.timestamp() for r in found}
    assert ends == {n: at(m).timestamp() for n, m in enumerate((12, 13, 14, 15, 17), 1)}
    for table, number in (("clean_captures", 0), ("current_pages", 1)):
        names = complete_versions(spark, f"{path}/{table}")
        assert len(names) == 5
        for version, name in enumerate(names, 1):
            want = expected(*tables, datetime.fromtimestamp(ends[version], timezone.utc))[number]
            assert rows(read_published(spark, f"{path}/{table}", name), want.columns) == rows(want, want.columns)
            counts = {(r["host"], r["count"]) for r in want.groupBy("host").count().collect()}
            assert {(r.host, r.row_count) for r in found if (r.table_name, r.version) == (table, version)} == counts


def test_publishing_again_adds_only_new_months(spark, tables, tmp_path):
    path = str(tmp_path / "monthly")
    snapshots, listings = tables
    publish_months(snapshots.where(snapshots.fetched_at < at(15)), listings, path)
    first = complete_versions(spark, f"{path}/clean_captures")
    publish_months(snapshots, listings, path)
    second = complete_versions(spark, f"{path}/clean_captures")
    assert len(first) == 4 and second[:4] == first and len(second) == 5
    again = publish_months(snapshots.repartition(3), listings, path)
    assert complete_versions(spark, f"{path}/clean_captures") == second and again.count() > 0


def test_bodies_are_laid_out_once_for_all_months(tables, tmp_path, monkeypatch):
    spread, own = [], versions.spread_by_size
    monkeypatch.setattr(versions, "spread_by_size", lambda table, *args: spread.append("html" in table.columns) or own(table, *args))
    publish_months(*tables, str(tmp_path / "monthly"))
    assert spread.count(True) == 1


def test_no_captures(spark, tables, tmp_path):
    snapshots, listings = (t.limit(0) for t in tables)
    assert publish_months(snapshots, listings, str(tmp_path / "none")).collect() == []

"""Spark jobs against SQL statements of their expected results, on the small tables."""

import duckdb
import pytest

from callboard import jobs
from callboard.sql import ORACLE_SQL

TABLES = ("snapshots", "listings", "searches", "watchlist", "cfp_catalog")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_job_matches_expected_sql(spark, data_dir, name, scale):
    base = f"{data_dir}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    expected = sorted(tuple(_norm(v) for v in row) for row in con.execute(ORACLE_SQL[name]).fetchall())
    df = getattr(jobs, name)(spark, base)
    got = sorted(tuple(_norm(v) for v in row) for row in df.collect())
    assert len(got) == len(expected)
    assert got == expected

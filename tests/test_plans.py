"""Plan shape: one Python parse per page kind, no cartesian products, filters reach the scan."""

import re

import pytest

from callboard import jobs


def _plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.fixture(autouse=True)
def unwritten(monkeypatch):
    """Reports as they are computed: their jobs return rows read back, whose plan is a scan."""
    monkeypatch.setattr(jobs, "_reported", lambda spark, report, *_: report)


@pytest.mark.parametrize(
    "name", ["springer_seed_cfps", "springer_home_cards", "elsevier_listing_cards", "ieee_cfps", "bigdata_special_issues"]
)
def test_single_parse_and_pushed_filters(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    tree = plan.split("\n\n")[0]
    assert tree.count("ArrowEvalPython") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EqualTo(status,200)" in plan


def test_search_report_final_plan_is_short(spark, data_dir):
    tree = _plan(jobs.springer_search_cfps(spark, f"{data_dir}/sf0.001")).split("\n\n")[0]
    assert tree.count("ArrowEvalPython") == 1
    assert tree.count("Scan parquet") <= 6


@pytest.mark.parametrize("name", ["springer_navigation", "seed_page_pairs", "watchlist_health"])
def test_no_page_body_is_shuffled(spark, data_dir, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffled and not [columns for columns in shuffled if "html#" in columns]

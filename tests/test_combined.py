"""Queries on the list of all calls. All calls are made up for the tests."""

from callboard.plans.combined import near_duplicate_titles_per_journal_from


def test_near_duplicate_titles_read_the_calls_once(spark, capsys):
    rows = [("s", "J", "Call on deep learning for small data", "a"), ("s", "J", "Call on deep learning for small data sets", "b"), ("s", "J", "Other", "c")]
    calls = spark.createDataFrame(rows, "source string, journal string, title string, link string")
    pairs = near_duplicate_titles_per_journal_from(calls)
    assert [(r.link_a, r.link_b, r.similarity) for r in pairs.collect()] == [("a", "b", 7 / 8)]
    pairs.explain()
    assert "ExistingRDD" not in capsys.readouterr().out  # all steps read the written words

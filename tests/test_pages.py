"""Reading and parsing page tables. All pages are made up for the tests."""

from datetime import datetime

import pandas as pd
from pyspark.sql import functions as F

from callboard.operators.extract import PAGES_AT_ONCE, page_udf
from callboard.plans.pages import _likely, parsed, sprhub_detail_pages

PAGE = "<html><body><p>call {}</p><a href='/x'>x</a></body></html>"


def test_a_worker_holds_the_fields_of_few_pages_at_a_time():
    pages = pd.Series([PAGE.format(i) for i in range(PAGES_AT_ONCE * 2 + 5)] + [None])
    parts = list(page_udf("generic").func(iter([pages, pages[:0]])))
    assert [len(p) for p in parts] == [PAGES_AT_ONCE, PAGES_AT_ONCE, 6]


def test_bodies_are_not_shuffled(spark, capsys):
    rows = [(i, f"u{i % 40}", PAGE.format(i), 200, datetime(2026, 1, 1 + i // 40)) for i in range(200)]
    rows += [rows[190], (None, "u1", "no id", 200, datetime(2026, 1, 1)), (300, "u2", None, 0, datetime(2026, 2, 1))]
    captures = spark.createDataFrame(rows, "page_id bigint, url string, html string, status int, fetched_at timestamp")
    urls = spark.createDataFrame([(f"u{i}",) for i in range(10)], "url string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pages = parsed(captures, "generic", only_urls=urls)
        pages.explain("formatted")
        found = {r.url: (r.page_id, r.text) for r in pages.select("url", "page_id", F.col("doc.paragraphs")[0]["text_outer"].alias("text")).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == {f"u{i}": (160 + i, f"call {160 + i}") for i in range(10) if i != 2}
    shuffles = [node for node in capsys.readouterr().out.split("\n\n") if ") Exchange" in node and "Input" in node]
    assert shuffles and not any("html" in node.split("Arguments")[0] for node in shuffles)


def test_map_of_wanted_pages_is_built_after_its_shuffle(spark, capsys):
    captures = spark.range(0, 4000).withColumnRenamed("id", "page_id")
    likely = _likely(captures, captures.where("page_id % 2 = 0"))
    found = {r.page_id for r in likely.collect()}
    assert found >= set(range(0, 4000, 2)) and len(found) < 2100
    likely.explain()
    lines = capsys.readouterr().out.split("Initial Plan")[-1].splitlines()
    place = lambda text: next(i for i, line in enumerate(lines) if text in line)
    assert place("partial_bitmap_construct_agg") < place("Exchange hashpartitioning(part")  # what runs first stands below


def test_detail_pages_give_only_the_fields_asked_for(spark):
    row = (1, "https://link.sprhub.example/journal/1000001/updates/30000000165", PAGE.format(1), 200, datetime(2026, 1, 1))
    captures = spark.createDataFrame([row], "page_id bigint, url string, html string, status int, fetched_at timestamp")
    pages = sprhub_detail_pages(captures, fields=[F.col("doc.page_paras").alias("paras")])
    assert [r.asDict() for r in pages.collect()] == [{"page_id": 1, "url": row[1], "fetched_at": row[4], "paras": ["call 1"]}]

"""Crawl priorities against the equations that define them, solved directly."""

import numpy as np

from callboard import jobs
from callboard.plans.priorities import link_scores


def solved(urls, links):
    """Scores of ``urls`` by solving the linear equations, jumps included."""
    place = {u: i for i, u in enumerate(sorted(urls))}
    n = len(place)
    follow = np.zeros((n, n))
    for source, target in links:
        follow[place[target], place[source]] = 1
    out = follow.sum(axis=0)
    follow = np.where(out > 0, follow / np.maximum(out, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * follow, np.full(n, 0.15 / n))
    return {u: scores[i] for u, i in place.items()}


def check(found, links):
    want = solved({r.url for r in found}, links)
    assert len(found) == len(want) and abs(sum(r.score for r in found) - 1) < 1e-9
    assert all(abs(r.score / want[r.url] - 1) < 1e-4 for r in found)


def test_scores_of_small_graphs(spark):
    ring = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "leaf"), ("a", "hub"), ("hub", "a")] + [(f"p{i}", "hub") for i in range(50)]
    urls = spark.createDataFrame([("alone", None), ("leaf", "journal_home"), ("a", None), ("a", None), *((u, None) for u, _ in ring)], "url string, need string")
    found = link_scores(urls, spark.createDataFrame(ring, "from_url string, to_url string")).collect()
    check(found, ring)
    assert len(found) == 56 and {r.url: r.need for r in found if r.need} == {"leaf": "journal_home"}
    urls = urls.where("url in ('a', 'alone', 'leaf')")
    found = link_scores(urls, spark.createDataFrame([], "from_url string, to_url string")).collect()
    assert sorted((r.url, round(r.score, 9)) for r in found) == [(u, round(1 / 3, 9)) for u in ("a", "alone", "leaf")]


def test_scores_of_captured_pages(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    found = jobs.crawl_priorities(spark, base).collect()
    edges = jobs.link_edges(spark, base).where("to_url <> from_url").select("from_url", "to_url").distinct()
    check(found, [tuple(r) for r in edges.collect()])
    pending = {r.link: r.need for r in jobs.pending_links(spark, base).collect()}
    assert {r.url: r.need for r in found if r.need} == pending

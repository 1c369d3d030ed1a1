"""Which URLs to crawl first: how strongly captured pages link to them.

A URL's score is the share of time that a reader spends on it who follows a
random link of the page at hand, or, with a chance of 15 in 100 and on every
page without links, goes to any known URL.

Jumps to any URL reach all URLs alike. So scores are in proportion to
``weight(u) = 1 + 0.85 * sum(weight(v) / links of v)`` over the pages v that
link to u, and only pages that have links themselves need repeated rounds; the
far more numerous other URLs get their weight in one last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from ..profiles import HOSTS, Hosts
from .crawl import link_edges, pending_links, usable_urls

FOLLOW = 0.85
STEPS = 4  # steps in each round, whose result is written


def page_weights(links: DataFrame, precision: float = 1e-5) -> DataFrame:
    """``url, share`` of every page in ``links``: the weight that it passes on over each of its links.

    ``links`` holds distinct pairs ``from_url, to_url`` of different URLs.
    Every weight is at most ``precision`` below the exact one.
    """
    pages = links.groupBy(F.col("from_url").alias("url")).agg((FOLLOW / F.count("*")).alias("part"))
    pages = materialize(pages.withColumn("id", F.monotonically_increasing_id()), "linking-pages")
    source = pages.select(F.col("url").alias("from_url"), "id", "part")
    target = pages.select(F.col("url").alias("to_url"), F.col("id").alias("to"))
    inner = materialize(links.join(source, "from_url").join(target, "to_url").select("id", "to", "part"), "links-among-pages")

    start = pages.select("id", F.lit(1.0).alias("weight"))
    weights = materialize(start, "page-weights")
    while True:
        following = weights
        for _ in range(STEPS):
            passed = inner.join(following, "id").select(F.col("to").alias("id"), (F.col("part") * F.col("weight")).alias("weight"))
            following = start.unionByName(passed).groupBy("id").agg(F.sum("weight").alias("weight"))
        following = materialize(following, "page-weights")
        before = weights.withColumnRenamed("weight", "before")
        gained = following.join(before, "id").agg(F.sum(F.col("weight") - F.col("before"))).first()[0] or 0.0
        weights = following
        # Each round gains at most FOLLOW ** STEPS of what the one before gained, over all pages.
        if gained * FOLLOW**STEPS / (1 - FOLLOW**STEPS) <= precision:
            return weights.join(pages, "id").select("url", (F.col("part") * F.col("weight")).alias("share"))


def link_scores(urls: DataFrame, links: DataFrame) -> DataFrame:
    """``url, need, score`` of every URL in ``urls`` (``url, need``) and every link's target; scores sum to 1.

    ``urls`` can repeat URLs and must hold all pages that links start from.
    """
    given = links.join(page_weights(links).withColumnRenamed("url", "from_url"), "from_url").select(
        F.col("to_url").alias("url"), F.lit(None).cast("string").alias("need"), "share"
    )
    known = urls.select("url", "need", F.lit(0.0).alias("share"))
    weights = known.unionByName(given).groupBy("url").agg(F.max("need").alias("need"), (1 + F.sum("share")).alias("weight"))
    weights = materialize(weights, "url-weights")
    total = weights.agg(F.sum("weight")).first()[0]
    return weights.select("url", "need", (F.col("weight") / F.lit(total)).alias("score"))


def crawl_priorities(watchlist: DataFrame, listings: DataFrame, snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Every captured, linked or needed URL with its score, and what the reports need it for if it is pending."""
    links = link_edges(snapshots, listings).where("to_url <> from_url").select("from_url", "to_url").distinct()
    pending = pending_links(watchlist, listings, snapshots, hosts).select(F.col("link").alias("url"), "need")
    captured = usable_urls(snapshots, listings).withColumn("need", F.lit(None).cast("string"))
    return link_scores(captured.unionByName(pending), materialize(links, "links"))

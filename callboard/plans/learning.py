"""Learned helpers: call-title classifier, deadline span tagger and journal topic clusters.

All three are Spark MLlib pipelines over DataFrames derived from the capture
tables. Labels come from the pages themselves (weak supervision): a detail
page whose text names a submission deadline marks its update as a call, and
a date that the marker rules pick is the deadline span of its text. The
models then reach titles and wordings the fixed rules miss.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    HashingTF,
    NGram,
    Normalizer,
    RegexTokenizer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.deadlines import DATE_FORMS, deadline_after_marker, deadline_date, deadline_from_blocks
from ..functions.text import absolute_link, is_cfp_title
from ..operators.extract import explode_cards
from ..operators.materialize import materialize
from ..profiles import CARD_DEADLINE_MARKERS, DETAIL_DEADLINE_MARKERS, HOSTS, Hosts
from . import springer as S
from .pages import listing_pages, sprhub_detail_pages

SEED = 42


def _text_features(input_col: str, prefix: str) -> list:
    tok = RegexTokenizer(inputCol=input_col, outputCol=f"{prefix}_tok", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    bi = NGram(n=2, inputCol=f"{prefix}_tok", outputCol=f"{prefix}_bi")
    tf1 = HashingTF(inputCol=f"{prefix}_tok", outputCol=f"{prefix}_tf1", numFeatures=1 << 12)
    tf2 = HashingTF(inputCol=f"{prefix}_bi", outputCol=f"{prefix}_tf2", numFeatures=1 << 12)
    return [tok, bi, tf1, tf2]


def labelled_update_titles(snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Update titles with a label from their detail page: 1 when it names a submission deadline."""
    cards = (
        S.springer_update_cards(snapshots, hosts)
        .select("url", "card_pos", "title", "link", "is_cfp")
        .unionByName(
            S.springer_home_cards(snapshots, hosts).select(
                "url", "card_pos", "title", absolute_link("href", hosts.sprhub).alias("link"),
                is_cfp_title("title").alias("is_cfp"),
            )
        )
        .where(F.col("title").isNotNull())
    )
    dl = deadline_after_marker(F.col("doc.block"), DETAIL_DEADLINE_MARKERS)
    details = sprhub_detail_pages(snapshots, hosts, [(dl["status"] == "ok").cast("double").alias("label")])
    labels = details.select(F.col("url").alias("link"), "label")
    return cards.join(labels, "link", "left")


def cfp_title_classifier(snapshots: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Score every update title with a classifier trained on detail-page labels.

    Output: ``url, card_pos, title, is_cfp`` (the keyword rule), ``label``
    (null where no detail page was captured), ``score`` (probability of a
    call) and ``predicted``; ``split`` tells training rows from held-out ones
    (a stable hash of the title), so accuracy can be read on unseen titles.
    """
    # Iterative training reads its input many times: write it once.
    data = materialize(
        labelled_update_titles(snapshots, hosts).withColumn(
            "split", F.when(F.pmod(F.xxhash64("title"), F.lit(5)) == 0, F.lit("held_out")).otherwise(F.lit("train"))
        ),
        "title-training",
    )
    stages = _text_features("title", "t")
    vec = VectorAssembler(inputCols=["t_tf1", "t_tf2"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01, standardization=False)
    model = Pipeline(stages=[*stages, vec, lr]).fit(
        data.where((F.col("split") == "train") & F.col("label").isNotNull())
    )
    scored = model.transform(data)
    return scored.select(
        "url",
        "card_pos",
        "title",
        "is_cfp",
        "label",
        "split",
        vector_to_array("probability")[1].alias("score"),
        (F.col("prediction") == 1.0).alias("predicted"),
    )


# ---------------------------------------------------------------------------
# Deadline spans


_ANY_DATE = "(?i)" + "|".join(rx.replace("(?i)", "") for _, rx in DATE_FORMS)


def _texts(snapshots: DataFrame, listings: DataFrame, hosts: Hosts) -> DataFrame:
    """Card teasers, detail blocks and the text blocks of listed calls, each with the date the marker rules find."""
    columns = ("url", "card_pos", "teaser")
    cards = S.springer_update_cards(snapshots, hosts).select(*columns).unionByName(
        S.springer_home_cards(snapshots, hosts).select(*columns)
    )
    teasers = cards.where(F.col("teaser").isNotNull()).select(
        F.concat_ws("#", "url", F.col("card_pos").cast("string")).alias("text_id"),
        F.lit("teaser").alias("kind"),
        F.col("teaser").alias("text"),
        deadline_date(deadline_after_marker(F.col("teaser"), CARD_DEADLINE_MARKERS)["deadline"]).alias("rule_date"),
    )
    details = sprhub_detail_pages(snapshots, hosts).where(F.col("doc.block").isNotNull()).select(
        F.col("url").alias("text_id"),
        F.lit("detail").alias("kind"),
        F.col("doc.block").alias("text"),
        deadline_date(deadline_after_marker(F.col("doc.block"), DETAIL_DEADLINE_MARKERS)["deadline"]).alias("rule_date"),
    )
    pages = listing_pages(listings, hosts.scidirect, "scidirect_listing").select("url", "doc.cards")
    listed = explode_cards(pages, "cards").select(
        F.concat_ws("#", "url", F.col("card_pos").cast("string")).alias("text_id"),
        F.lit("listing").alias("kind"),
        F.array_join(F.col("card.blocks")["text"], "\n").alias("text"),
        deadline_date(deadline_from_blocks(F.col("card.blocks"))).alias("rule_date"),
    )
    return teasers.unionByName(details).unionByName(listed)


def deadline_candidates(snapshots: DataFrame, listings: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Every date written in teasers, detail blocks and listed calls, with the words before it and a weak label.

    The words before a date reach back to the previous date, line or sentence end.
    """
    texts = _texts(snapshots, listings, hosts)
    last_part = lambda before: F.element_at(F.split(F.rtrim(before, F.lit(" \t\r\n\u00a0:")), r"[.;:\n]"), -1)
    ctx = F.transform(F.split("text", _ANY_DATE), last_part)
    dates = F.regexp_extract_all("text", F.lit(_ANY_DATE), F.lit(0))
    spans = texts.select(
        "text_id", "kind", "rule_date", F.posexplode(F.arrays_zip(ctx.alias("context"), dates.alias("span"))).alias("pos", "c")
    )
    cand = spans.select(
        "text_id", "kind", "rule_date", "pos", F.col("c.context").alias("context"), F.col("c.span").alias("span"),
        deadline_date(F.col("c.span")).alias("date"),
    ).where(F.col("date").isNotNull())
    return cand.withColumn(
        "label", F.when(F.col("rule_date").isNotNull(), (F.col("date") == F.col("rule_date")).cast("double"))
    )


def deadline_span_tagger(snapshots: DataFrame, listings: DataFrame, hosts: Hosts = HOSTS) -> DataFrame:
    """Per text, the date span a classifier on its preceding words rates most likely the deadline.

    Trained on texts where the marker rules found a date; applied to all
    texts, including wordings without a known marker. Output: ``text_id,
    kind, span, deadline_date, score, rule_date``.
    """
    cand = materialize(deadline_candidates(snapshots, listings, hosts), "deadline-candidates")
    stages = _text_features("context", "c")
    vec = VectorAssembler(inputCols=["c_tf1", "c_tf2"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01, standardization=False)
    model = Pipeline(stages=[*stages, vec, lr]).fit(cand.where(F.col("label").isNotNull()))
    scored = model.transform(cand).withColumn("score", vector_to_array("probability")[1])
    best = scored.groupBy("text_id", "kind").agg(
        F.max_by(F.struct("span", "date", "score"), F.struct("score", (-F.col("pos")).alias("p"))).alias("b"),
        F.first("rule_date").alias("rule_date"),
    )
    return best.select(
        "text_id", "kind", F.col("b.span").alias("span"), F.col("b.date").alias("deadline_date"),
        F.col("b.score").alias("score"), "rule_date",
    )


# ---------------------------------------------------------------------------
# Journal topics


def journal_topic_clusters(cfps: DataFrame, k: int = 8, top_terms: int = 6) -> DataFrame:
    """Cluster journals by the words of their call titles and summaries (TF-IDF + k-means).

    Output: ``journal, cluster, calls, top_terms`` where ``top_terms`` are the
    heaviest vocabulary words of the cluster centre.
    """
    docs = materialize(
        cfps.where(F.col("journal").isNotNull())
        .select("journal", F.concat_ws(" ", "title", "summary").alias("text"))
        .groupBy("journal")
        .agg(F.count("*").alias("calls"), F.concat_ws(" ", F.collect_list("text")).alias("text")),
        "journal-docs",
    )
    tok = RegexTokenizer(inputCol="text", outputCol="tok", pattern=r"[^\p{L}\p{N}]+", toLowercase=True, minTokenLength=3)
    cv = CountVectorizer(inputCol="tok", outputCol="tf", vocabSize=2**31 - 1, minDF=1.0)
    idf = IDF(inputCol="tf", outputCol="tfidf")
    norm = Normalizer(inputCol="tfidf", outputCol="features")
    km = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=SEED)
    model = Pipeline(stages=[tok, cv, idf, norm, km]).fit(docs)
    vocab = model.stages[1].vocabulary
    centers = model.stages[-1].clusterCenters()
    spark = cfps.sparkSession
    terms = spark.createDataFrame(
        [
            (i, [vocab[j] for j in sorted(range(len(c)), key=lambda j: -c[j])[:top_terms] if c[j] > 0])
            for i, c in enumerate(centers)
        ],
        "cluster int, top_terms array<string>",
    )
    return model.transform(docs).select("journal", "cluster", "calls").join(terms, "cluster")

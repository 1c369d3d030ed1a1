"""The stages of the corpus pipeline on made-up documents with repeated rows, missing ids and clashing columns."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from callboard.llm import near_duplicates, phrase_index

# Names that the operators use for columns of their own, and one with a backtick and a dot.
COLUMNS = ["doc_id", "text", "row", "check", "quality_stats", "pii_spans", "piece_ids", "a`b.c", "other_0"]


def prose(rng, n=80):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    return [prose(rng) for _ in range(6)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    a, b, c, d, e, f = texts
    leaked = f"{c} {d}"
    rows = [(1, a), (1, a), (None, a), (None, a), (1, b), (None, leaked), (2, leaked), (3, e + " write to jo.doe@mail.example"), (3, f), (4, None), (5, "")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    return frame.select("doc_id", "text", *[F.lit("kept").alias(c) for c in COLUMNS[2:]]).repartition(3)


def test_one_row_of_each_class_stays(documents, texts):
    kept = near_duplicates.keep_one(documents)
    assert kept.columns == COLUMNS
    found = sorted((r.text or "")[:200] for r in kept.collect())
    assert found == sorted({(r.text or "")[:200] for r in documents.collect()})
    assert near_duplicates.keep_one(documents.limit(0)).count() == 0


def test_contaminated_rows_go_whatever_their_id(spark, documents, texts):
    items = spark.createDataFrame([(7, " ".join(texts[3].split()[5:20]))], "item_id bigint, text string")
    clean = phrase_index.drop_contaminated(documents, items)
    assert clean.columns == COLUMNS
    kept = [r.text for r in clean.collect()]
    assert len(kept) == 9 and not any(texts[3] in (t or "") for t in kept)
    assert phrase_index.drop_contaminated(documents, items.limit(0)).count() == 11


def test_clean_texts_are_not_shuffled(spark, capsys):
    rng = random.Random(9)
    documents = spark.createDataFrame([(i, prose(rng, 4000)) for i in range(30)], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, prose(rng))], "item_id bigint, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50KB")
    try:
        phrase_index.drop_contaminated(documents, items).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in capsys.readouterr().out


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_all_stages(spark, documents, texts, tmp_path):
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id bigint, quality int")
    bench = spark.createDataFrame([(7, " ".join(texts[3].split()[5:20])), (8, None)], "item_id bigint, text string")
    for name, table in (("documents", documents), ("labels", labels), ("benchmark", bench)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    done = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(done.columns) == sorted(COLUMNS)
    rows = done.collect()
    assert sorted(r.text for r in rows) == sorted([texts[0], texts[1], texts[4] + " write to [email]", texts[5]])
    assert all(len(r.piece_ids) > 80 and r["a`b.c"] == "kept" for r in rows)
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tmp_path}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0

"""The text operators as jobs: functions of a session and the folder of the input tables.

The folder holds documents.parquet, benchmark.parquet, labels.parquet and
conversations.parquet. Tokenizer files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir, ship_package
from . import chat, language_model, near_duplicates, phrase_index, pii, piece_bpe, quality, secret_scan, token_counts, token_files, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return pii.report(_table(spark, folder, "documents"))


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as compact token files below the shared checkpoint folder, described as read back."""
    path = f"{checkpoint_dir(spark)}/callboard/tokens-{uuid.uuid4().hex}"
    documents = _table(spark, folder, "documents")
    # This tokenizer drops white space, so words can be encoded one by one.
    token_files.write_tokens(documents, _tokenizer("word_bpe_49k.json"), path, end_id=1, by_word=True)
    return token_files.read_tokens(spark, path)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, counted by distinct pre-token."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat passages of benchmark items, and how much of them."""
    return phrase_index.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded into pieces and decoded again."""
    return piece_bpe.round_trip(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones."""
    return toxicity.assess(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates.classes(_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of credentials in every document."""
    return secret_scan.report(_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    return quality.assess(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of word pairs, and under word counts alone."""
    return language_model.report(_table(spark, folder, "documents"))


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training, digested from what reads back."""
    return chat.round_trip(turns)

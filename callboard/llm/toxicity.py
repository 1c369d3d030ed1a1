"""Toxicity scores by a factorization machine over hashed terms.

Terms are words and word beginnings, known by 64-bit hashes. Besides a weight
per term the machine learns a vector per term; the products of two terms'
vectors add what a pair means together, such as an insult next to the name of
a group, which no sum of single weights can express.

The machine is fitted on at most ``MAX_ROWS`` labelled documents. A term takes
part if it occurs in enough of them and differs clearly between the labels, be
it in all documents or in those that hold another such term: the name of a
group says little alone, but much next to an insult. Scoring reads every whole
text once.

Nulls and odd rows: null and empty texts have no terms and get the score of
the bias; rows without a label are not learnt from; if only one label occurs,
that label's share is the score of every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from .batches import slices
from .word_arrays import cut

# Labelled documents that are learnt from, at most.
MAX_ROWS = 8_000
# How clearly a term must differ between the labels, alone or next to another term.
MIN_DOCUMENTS, MIN_CHI2, MIN_PAIR_CHI2 = 5, 30.0, 6.63
PREFIXES = (None, 4, 6)
FACTORS = 8


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, term hash) of the terms of each text, repeated as they occur."""
    words = cut(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    h = np.concatenate([words.hashes(p) ^ np.uint64(p or 0) for p in PREFIXES])
    return np.tile(text, len(PREFIXES)), h


def distinct(text: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, by text."""
    order = np.lexsort((term, text))
    text, term = text[order], term[order]
    new = np.append(True, (text[1:] != text[:-1]) | (term[1:] != term[:-1]))[: len(term)]
    return text[new], term[new]


class FactorizationMachine:
    """Score of a set of terms: bias, weights, and the products of their vectors, through a sigmoid."""

    def __init__(self, known: np.ndarray, bias: float, weights: np.ndarray, vectors: np.ndarray):
        order = np.argsort(known)
        self.known, self.weights, self.vectors, self.bias = known[order], weights[order], vectors[order], bias
        # A first look by 20 bits of the hash spares most words the search.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[known >> np.uint64(44)] = True

    @classmethod
    def fit(cls, known: np.ndarray, x: np.ndarray, y: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> FactorizationMachine:
        """Least log loss on rows ``x`` (0/1 by term) with labels ``y``, by full gradient steps."""
        rng = np.random.default_rng(1)
        share = np.clip(y.mean() if len(y) else 0.0, 1e-4, 1 - 1e-4)
        parts = [np.array([np.log(share / (1 - share))]), np.zeros(len(known)), rng.normal(0, 0.05, (len(known), FACTORS))]
        if len(known):
            first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
            x32 = x.astype(np.float32)
            for step in range(1, steps + 1):
                bias, weights, vectors = parts
                sums = x32 @ vectors.astype(np.float32)
                pairs = 0.5 * ((sums**2).sum(1) - x32 @ (vectors**2).sum(1).astype(np.float32))
                miss = (1 / (1 + np.exp(-np.clip(bias + x32 @ weights.astype(np.float32) + pairs, -30, 30))) - y) / len(y)
                by_term = x32.T @ miss.astype(np.float32)
                slopes = (
                    np.array([miss.sum()]),
                    by_term + penalty * weights,
                    x32.T @ (miss[:, None] * sums).astype(np.float32) - by_term[:, None] * vectors + penalty * vectors,
                )
                for p, slope, a, b in zip(parts, slopes, first, second):
                    a += 0.1 * (slope - a)
                    b += 0.001 * (slope**2 - b)
                    p -= 0.05 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
        return cls(known, float(parts[0][0]), parts[1], parts[2])

    def hits(self, text: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(text number, place of the term) of the known terms among ``h``, each once."""
        near = np.flatnonzero(self.maybe[h >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.known, h[near]), max(len(self.known) - 1, 0))
        right = self.known[at] == h[near] if len(self.known) else np.zeros(0, bool)
        return distinct(text[near][right], at[right])

    def score(self, texts: pa.Array) -> np.ndarray:
        text, at = self.hits(*terms(texts))
        n = len(texts)
        linear = np.bincount(text, self.weights[at], n)
        own = np.bincount(text, (self.vectors**2).sum(1)[at], n)
        sums = sum(np.bincount(text, v[at], n) ** 2 for v in self.vectors.T)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + 0.5 * (sums - own), -30, 30)))


def separation(n: np.ndarray, toxic: np.ndarray, rows: np.ndarray, toxic_rows: np.ndarray) -> np.ndarray:
    """Likelihood ratio statistic of terms in ``n`` of ``rows`` documents, ``toxic`` of them among the ``toxic_rows``.

    It follows the chi-squared distribution and, unlike Pearson's, stays small for one or two lucky documents.
    """
    share = toxic_rows / np.maximum(rows, 1)
    part = lambda seen, expected: seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-9))
    return 2 * (part(toxic, n * share) + part(n - toxic, n * (1 - share))) / (1 - n / (rows + 1))


def incidence(rows: DataFrame, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers in order, their labels, and which of the ascending ``known`` terms they hold (0/1, rows x terms)."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [np.flatnonzero(np.isin(known, t.values.to_numpy())).astype(np.int32) for t in batch.column("terms")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("label"), pa.array([p.tobytes() for p in places], pa.binary())], ["row", "label", "places"]
            )

    found = sorted(rows.mapInArrow(pick, "row bigint, label int, places binary").collect())
    x = np.zeros((len(found), len(known)), np.uint8)
    for i, r in enumerate(found):
        x[i, np.frombuffer(r["places"], np.int32)] = 1
    return np.array([r["row"] for r in found], np.int64), np.array([r["label"] for r in found], float), x


def companions(rows: DataFrame, known: np.ndarray) -> np.ndarray:
    """Terms that differ between the labels among the documents that hold one of the ``known`` terms."""
    numbers, labels, x = incidence(rows, known)
    shared = rows.sparkSession.sparkContext.broadcast((numbers, labels, x))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, labels, x = shared.value
        n_rows, toxic_rows = x.sum(0), x[labels == 1].sum(0)
        # Each further term to stand next to is a further chance to differ by luck.
        least = MIN_PAIR_CHI2 + 2 * np.log(x.shape[1])
        for batch in batches:
            kept = []
            for held in batch.column("rows"):
                at = np.searchsorted(numbers, held.values.to_numpy())
                both = x[at]
                kept.append(bool((separation(both.sum(0), both[labels[at] == 1].sum(0), n_rows, toxic_rows) >= least).any()))
            yield pa.RecordBatch.from_arrays([batch.column("term").filter(pa.array(kept, pa.bool_()))], ["term"])

    holders = rows.select("row", F.explode("terms").alias("term")).groupBy("term").agg(F.collect_list("row").alias("rows"))
    found = holders.where(F.size("rows") >= MIN_DOCUMENTS).mapInArrow(compare, "term bigint").collect()
    return np.array([r["term"] for r in found], np.int64)


def train(documents: DataFrame, labelled: DataFrame) -> FactorizationMachine:
    """Fit on ``labelled`` (doc_id, label 0/1): all of its rows, or ``MAX_ROWS`` of them chosen by a hash of doc_id."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, h = distinct(*terms(batch.column("text")))
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), h.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("label"), lists], ["label", "terms"])

    # The sample has at most MAX_ROWS rows of two numbers, so it may go to every task.
    sample = labelled.where("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("int"))
    sample = F.broadcast(sample.orderBy(F.xxhash64("doc_id"), "label").limit(MAX_ROWS))
    rows = documents.select("doc_id", "text").join(sample, "doc_id").select("label", "text")
    rows = rows.mapInArrow(gather, "label int, terms array<bigint>").withColumn("row", F.monotonically_increasing_id())
    rows = materialize(rows, "toxicity-terms")
    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    counts = rows.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    expected = F.col("n") * (toxic / max(n, 1))
    chi2 = (F.col("toxic") - expected) ** 2 / F.greatest(expected * (1 - toxic / max(n, 1)) * (1 - F.col("n") / (n + 1)), F.lit(1e-9))
    chosen = counts.where(F.col("n") >= MIN_DOCUMENTS).where(chi2 >= MIN_CHI2).select("term").collect()
    known = np.sort(np.array([r["term"] for r in chosen], np.int64))
    if len(known):
        known = np.union1d(known, companions(rows, known))
    _, labels, x = incidence(rows, known)
    return FactorizationMachine.fit(known.view(np.uint64), x, labels)


def with_scores(documents: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """(doc_id, score) for every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(machine.score(batch.column("text")))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def assess(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5) for every document; ``labels`` has doc_id and toxic."""
    learnt = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").alias("label"))
    scored = with_scores(documents, train(documents, learnt))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

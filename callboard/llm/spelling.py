"""Grouping of spelling variants: which frequent word is each rarer one most likely meant to be?

Two words are near if they differ by one inserted, deleted or replaced
character. A word's form is its most frequent near word, if that occurs at
least ``factor`` times as often; forms lead on to a root.

Near words are found without comparing all words. Words are kept in blocks of
equal length and equal numbers of letters of a few letter classes. One changed
character moves a word to one of few adjacent blocks, so only those meet. For
two blocks, one matrix product of their letter counts gives all squared
distances at once; near words are at most 2 apart. The pairs left are compared
letter by letter.

The more words there are, the more letter classes are told apart, so blocks
stay small; those that grow beyond ``BLOCK`` words are cut.

Null texts have no words. Repeated rows count again. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from .batches import slices

LETTERS = "A-Za-zÀ-ÿ"
BLOCK = 2048


def word_counts(documents: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """word, n: runs of letters of at least ``least_length`` characters, A-Z in lower case, that occur often enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A longer run is matched whole, a shorter one nowhere.
        find = re.compile(f"[{LETTERS}]{{{least_length},}}").findall
        for batch in slices(batches, "text", 32 << 20):
            found: Counter[str] = Counter()
            for text in batch.column("text"):
                # Bytes lower-case ASCII letters only.
                found.update(find((text.as_py() or "").encode().lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = documents.select("text").mapInArrow(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (in left, in right) of near words; rows hold code points.

    Right words are as long as left ones or longer by one. ``left is right``
    gives each pair once.
    """
    a, b = (_letter_counts(w) for w in (left, right))
    norms = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :]
    i, j = np.nonzero(norms - 2 * (a @ b.T) <= 2)
    if left is right:
        i, j = i[i < j], j[i < j]
    size = left.shape[1]
    x, y = left[i], right[j]
    if right.shape[1] == size:
        fits = (x != y).sum(1) == 1
    else:
        # The shared start and the shared end must cover the shorter word.
        start = np.logical_and.accumulate(x == y[:, :size], axis=1).sum(1)
        end = np.logical_and.accumulate((x == y[:, 1:])[:, ::-1], axis=1).sum(1)
        fits = start + end >= size
    return i[fits], j[fits]


def _letter_counts(words: np.ndarray) -> np.ndarray:
    """How often each of 32 groups of characters occurs; near words stay near when characters share a group."""
    counts = np.zeros((len(words), 32), np.float32)
    rows = np.arange(len(words))
    for column in words.T:
        counts[rows, column % 32] += 1
    return counts


def _code_points(joined: str, length: int) -> np.ndarray:
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32).reshape(-1, length)


def near_words(words: DataFrame) -> DataFrame:
    """word, near, near_n for every ordered pair of near words; ``words`` has distinct ``word`` and ``n``."""
    classes = max(len(str(words.count())) - 1, 2)
    listed = [chr(c) for c in range(ord("a"), ord("z") + 1)]
    size = F.length("word")
    # Letters outside the listed classes only show in the length.
    shape = [size, *(size - F.length(F.translate("word", "".join(listed[k::classes]), "")) for k in range(classes - 1))]
    shaped = words.where(size > 0).select("word", "n", F.array(*shape).alias("shape"))
    parts = shaped.groupBy("shape").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    blocks = materialize(
        shaped.join(parts, "shape")
        .groupBy("shape", F.pmod(F.xxhash64("word"), F.col("parts")).alias("part"))
        .agg(F.collect_list(F.struct("word", "n")).alias("held"))
        .select("shape", "part", F.array_join("held.word", "").alias("joined"), F.col("held.n").alias("ns")),
        "word-blocks",
    )

    def moved(*changes: tuple[int, int]) -> list[int]:
        step = [0] * classes
        for place, by in changes:
            step[place] += by
        return step

    # Class 0 stands for the length: one letter more, of any class; or one letter of another class.
    longer = [moved((0, 1)), *(moved((0, 1), (k, 1)) for k in range(1, classes))]
    swapped = [moved((k, 1)) for k in range(1, classes)] + [moved((k, 1), (m, -1)) for k in range(1, classes) for m in range(1, k)]
    steps = F.array(*(F.array(*map(F.lit, step)) for step in [moved(), *swapped, *longer]))
    targets = F.transform(steps, lambda step: F.zip_with("shape", step, lambda a, b: a + b))
    left = blocks.select(F.explode(targets).alias("target"), F.col("shape").alias("from"), F.col("part").alias("from_part"), *(F.col(c).alias(f"from_{c}") for c in ("joined", "ns")))
    same = F.col("target") == F.col("from")
    meetings = left.join(blocks, F.col("target") == F.col("shape")).where(~same | (F.col("from_part") <= F.col("part")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                a, b = row["from_length"], row["length"]
                left = _code_points(row["from_joined"], a)
                right = left if row["itself"] else _code_points(row["joined"], b)
                i, j = near_pairs(left, right)
                if not len(i):
                    continue
                x = [row["from_joined"][k * a : k * a + a] for k in i.tolist()]
                y = [row["joined"][k * b : k * b + b] for k in j.tolist()]
                n, m = np.array(row["from_ns"])[i], np.array(row["ns"])[j]
                columns = [pa.array(x + y), pa.array(y + x), pa.array(np.concatenate((m, n)), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["word", "near", "near_n"])

    return meetings.select(
        F.col("from")[0].alias("from_length"),
        "from_joined",
        "from_ns",
        F.col("shape")[0].alias("length"),
        "joined",
        "ns",
        (same & (F.col("from_part") == F.col("part"))).alias("itself"),
    ).mapInArrow(run, "word string, near string, near_n bigint")


def variants(words: DataFrame, factor: int = 10) -> DataFrame:
    """word, form, root, n, n_near, form_n for every row of ``words`` (distinct ``word``, and ``n``).

    form is null for words without a near word that occurs ``factor`` times as
    often; of equally frequent ones the first in order of characters counts.
    root is the last form that forms lead to, or the word itself.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    strong = F.col("form_n") >= factor * F.col("n")
    found = materialize(
        found.select(
            "word",
            F.when(strong, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(strong, F.col("form_n")).alias("form_n"),
        ),
        "word-forms",
    )
    # Each round doubles the steps taken; counts grow on the way, so there is no circle.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def report(documents: DataFrame) -> DataFrame:
    """``variants`` of the words of all ``text``."""
    return variants(materialize(word_counts(documents), "word-counts"))

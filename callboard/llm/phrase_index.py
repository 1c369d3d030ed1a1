"""Benchmark decontamination with a positional inverted index.

``build_index`` stores every word of the training documents as postings:
one row per segment of documents, with the segment's terms and, term by term,
the positions at which they occur. ``find_matches`` looks test items up in it.
An item is searched by windows of consecutive words. All windows are looked up
together: the positions of their first terms are kept where a second term of
such a window follows, then a third, and so on. So a segment takes about the
same time however many items there are. With ``slop`` above 0 a term may also
stand that many words from its place (proximity). Then each window starts from
its rarest term, and the position lists of the other terms, moved by their
offset in the window, are intersected with it one by one.

Segments are independent, so the index is built and searched without a
shuffle and a phrase that many documents share burdens no single task. Test
items go to the tasks in blocks of a fixed number of words; however many
there are, the index is read once per block.

Nulls and odd rows: null and empty texts have no words; items without words
match nothing; items shorter than the window are one window; rows that share
an id are searched separately, and null item ids are reported as null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from .batches import plainly_named, slices
from .word_arrays import cut

ITEM_BLOCK_WORDS = 1_000_000
SEGMENT_BYTES = 2 << 20
# Segments are long rows; small row groups keep few of them in memory at a time.
ROW_GROUPS = {"parquet.block.row.count.limit": "8"}


def build_index(documents: DataFrame) -> DataFrame:
    """The index of column ``text``, written as a table.

    A row has segment, doc_ids, first (each document's first word position,
    then the number of words), terms, bounds (where each term's positions
    begin, then their number) and positions (32-bit integers, ascending by
    term).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for n, batch in enumerate(slices(batches, "text", SEGMENT_BYTES)):
            words = cut(batch.column("text"))
            coded = words.strings().dictionary_encode()
            codes = coded.indices.to_numpy()
            order = np.argsort(codes, kind="stable").astype(np.int32)
            bounds = np.searchsorted(codes[order], np.arange(len(coded.dictionary) + 1))
            lists = [batch.column("doc_id"), *map(pa.array, (words.first, bounds))]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([(part << 32) + n]),
                    *[pa.ListArray.from_arrays([0, len(v)], v) for v in (lists[0], lists[1], coded.dictionary, lists[2])],
                    pa.array([order.tobytes()], pa.binary()),
                ],
                ["segment", "doc_ids", "first", "terms", "bounds", "positions"],
            )

    schema = "segment bigint, doc_ids array<bigint>, first array<bigint>, terms array<string>, bounds array<bigint>, positions binary"
    return materialize(
        documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema), "phrase-index", ROW_GROUPS
    )


class _Windows:
    """Windows of a block of test items: rows of term numbers (-1 beyond the window's end) and each row's item."""

    def __init__(self, item_ids: list, texts: pa.Array, length: int):
        words = cut(texts)
        coded = words.strings().dictionary_encode()
        codes = coded.indices.to_numpy()
        sizes = np.diff(words.first)
        n_windows = np.where(sizes > 0, np.maximum(sizes - length, 0) + 1, 0)
        self.terms, self.item_ids = coded.dictionary, pa.array(item_ids, pa.int64())
        self.items = np.repeat(np.arange(len(sizes)), n_windows)
        self.sizes = np.minimum(sizes, length)[self.items]
        starts = words.first[:-1][self.items] + np.arange(len(self.items)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
        self.rows = np.full((len(starts), length), -1, np.int32)
        for k in range(length):
            there = self.sizes > k
            self.rows[there, k] = codes[starts[there] + k]

    def beginnings(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For 1, 2, ... words: the distinct beginnings of windows, then the windows of that size and their items.

        A beginning is the number of the one a word shorter, times the number
        of terms and one, plus the last term's number, from 1.
        """
        steps, number = [], np.zeros(len(self.rows), np.int64)
        for k in range(self.rows.shape[1]):
            there = np.flatnonzero(self.sizes > k)
            keys, number[there] = np.unique(number[there] * (len(self.terms) + 1) + self.rows[there, k] + 1, return_inverse=True)
            full = np.flatnonzero(self.sizes == k + 1)
            full = full[np.argsort(number[full], kind="stable")]
            steps.append((keys, number[full], self.items[full]))
        return steps


Found = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _search_exact(steps: list, item_terms: pa.Array, terms: pa.Array, bounds: np.ndarray, positions: np.ndarray, first: np.ndarray) -> Found:
    """Document, item, start and end of each window occurrence in a segment, in word positions of the segment."""
    numbers = pc.index_in(terms, item_terms).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    at = np.zeros(len(positions), np.int64)
    at[positions] = np.repeat(numbers, np.diff(bounds))
    starts = np.flatnonzero(at)
    begun = np.zeros(len(starts), np.int64)
    found = [np.zeros((4, 0), np.int64)]
    for k, (keys, full, items) in enumerate(steps):
        inside = starts + k < len(at)
        starts, begun = starts[inside], begun[inside]
        if not len(starts) or not len(keys):
            break
        wanted = begun * (len(item_terms) + 1) + at[starts + k]
        begun = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        same = keys[begun] == wanted
        starts, begun = starts[same], begun[same]
        low = np.searchsorted(full, begun)
        n = np.searchsorted(full, begun, side="right") - low
        start = np.repeat(starts, n)
        item = items[np.repeat(low - np.cumsum(n) + n, n) + np.arange(len(start))]
        document = np.searchsorted(first, start, side="right") - 1
        fits = start + k + 1 <= first[document + 1]
        found.append(np.array([document, item, start, start + k + 1])[:, fits])
    return tuple(np.concatenate(found, axis=1))


def _search_near(windows: _Windows, terms: pa.Array, bounds: np.ndarray, positions: np.ndarray, first: np.ndarray, slop: int) -> Found:
    """The same as ``_search_exact`` for windows whose words may stand up to ``slop`` words from their places."""
    hits = [np.zeros((4, 0), np.int64)]
    local = pc.index_in(windows.terms, terms).fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.where(windows.rows >= 0, local[windows.rows], -2)
    frequency = np.diff(bounds)
    for w in np.flatnonzero((rows != -1).all(1)):
        size = windows.sizes[w]
        by_rarity = np.argsort(frequency[rows[w, :size]], kind="stable")
        starts = None
        for offset in by_rarity:
            term = rows[w, offset]
            places = positions[bounds[term] : bounds[term + 1]]
            if starts is None:
                starts = places.astype(np.int64) - offset
                document = np.searchsorted(first, places, side="right") - 1
                fits = (starts >= first[document]) & (starts + size <= first[document + 1])
                starts, document = starts[fits], document[fits]
            else:
                there = starts + offset
                at = np.searchsorted(places, there - slop)
                found = (at < len(places)) & (places[np.minimum(at, len(places) - 1)] <= there + slop)
                starts, document = starts[found], document[found]
            if not len(starts):
                break
        hits.append(np.array([document, np.full(len(starts), windows.items[w]), starts, starts + size]))
    return tuple(np.concatenate(hits, axis=1))


def _stretches(document: np.ndarray, item: np.ndarray, start: np.ndarray, end: np.ndarray) -> Found:
    """Window occurrences with touching ones of an item, which are all of one size, joined."""
    order = np.lexsort((start, item, document))
    document, item, start, end = document[order], item[order], start[order], end[order]
    new = np.ones(len(order), bool)
    new[1:] = (document[1:] != document[:-1]) | (item[1:] != item[:-1]) | (start[1:] > end[:-1])
    last = np.append(new[1:], True)[: len(order)]
    return document[new], item[new], start[new], end[last]


def find_matches(index: DataFrame, items: DataFrame, length: int = 10, slop: int = 0) -> DataFrame:
    """Stretches of documents that windows of test items cover.

    ``items`` has item_id and text. Returns segment and document (the row of
    the index and the document's place in it), doc_id, item_id, start and end
    (in words of the document, end exclusive); touching windows of an item
    are one stretch.
    """

    def search(windows: _Windows):
        steps, item_terms, item_ids = windows.beginnings(), windows.terms, windows.item_ids
        windows = windows if slop else None

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {name: batch.column(name)[i] for name in batch.schema.names}
                    bounds, first = (row[k].values.to_numpy() for k in ("bounds", "first"))
                    lists = row["terms"].values, bounds, np.frombuffer(row["positions"].as_buffer(), np.int32), first
                    found = _search_near(windows, *lists, slop) if slop else _search_exact(steps, item_terms, *lists)
                    d, item, start, end = _stretches(*found)
                    if len(d):
                        columns = [
                            pa.array(np.full(len(d), row["segment"].as_py())),
                            pa.array(d),
                            row["doc_ids"].values.take(pa.array(d)),
                            item_ids.take(pa.array(item)),
                            pa.array(start - first[d]),
                            pa.array(end - first[d]),
                        ]
                        yield pa.RecordBatch.from_arrays(columns, ["segment", "document", "doc_id", "item_id", "start", "end"])

        return run

    schema = "segment bigint, document bigint, doc_id bigint, item_id bigint, start bigint, end bigint"
    found, ids, texts, size = None, [], [], 0

    def add_block():
        nonlocal found
        part = index.mapInArrow(search(_Windows(ids, pa.array(texts, pa.string()), length)), schema)
        found = part if found is None else found.unionByName(part)

    for row in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "") // 2
        if size >= ITEM_BLOCK_WORDS:
            add_block()
            ids, texts, size = [], [], 0
    if ids or found is None:
        add_block()
    return found


def _covered(stretches: Column) -> Column:
    """The number of words inside at least one of the stretches (start, end)."""
    step = lambda total, s: F.struct(
        (total["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], total["done"]))).alias("n"),
        F.greatest(total["done"], s["end"]).alias("done"),
    )
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("done"))
    return F.aggregate(F.array_sort(stretches), start, step, lambda total: total["n"])


def contamination(documents: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """For every document: its words, those inside occurrences of item windows, and which items occur."""
    index = build_index(documents)
    hits = (
        find_matches(index, items, length)
        .groupBy("segment", "document")
        .agg(
            _covered(F.collect_set(F.struct("start", "end"))).alias("n_hit"),
            F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
        )
    )
    all_documents = index.select(
        "segment",
        F.posexplode(F.arrays_zip("doc_ids", F.slice("first", 2, F.size("doc_ids")), F.slice("first", 1, F.size("doc_ids")))),
    ).select("segment", F.col("pos").cast("long").alias("document"), F.col("col.doc_ids").alias("doc_id"), (F.col("col.1") - F.col("col.2")).alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    found = F.coalesce("items", F.array().cast("array<string>"))
    return all_documents.join(hits, ["segment", "document"], "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(found).cast("long").alias("n_items"),
        F.sha2(F.array_join(found, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """``documents`` without those that hold a window of a test item; all columns as they came.

    Rows are told apart by a 64-bit hash of id and text, so rows without an id
    or with a shared one are judged by their own text.
    """
    plain, named_back = plainly_named(documents, "doc_id", "text")
    rows = plain.withColumn("row", F.xxhash64("doc_id", "text"))
    index = build_index(rows.select(F.col("row").alias("doc_id"), "text"))
    # Written first, so that Spark sees how few they are and need not shuffle the texts.
    hit = materialize(find_matches(index, items, length).select(F.col("doc_id").alias("row")).distinct(), "contaminated")
    return named_back(rows.join(hit, "row", "left_anti"))

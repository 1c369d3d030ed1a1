"""Near-duplicate documents by improved consistent weighted sampling.

A document is the weighted set of its five-word shingles; a shingle weighs its
count times its inverse document frequency. Documents are near duplicates when
their weighted Jaccard similarity is at least 0.8, directly or over others.

1. Document frequencies are counted over all documents in a hashed table of
   fixed size, so the table can go to every task.
2. Every document draws ``BANDS * ROWS`` consistent samples, whose agreement
   between two documents has the probability of their similarity. Documents
   that agree on a whole band meet in a bucket. Equal word sequences are one
   text from here on, and of buckets with the same texts one is kept.
3. Buckets are compared in blocks of bounded size, on full shingle sets. Links
   are passed on as spanning trees, never as all pairs.
4. Where a bucket of several blocks still holds more than one class, its
   blocks are compared with each other as well.

So a large group of copies is compared within blocks only, since other bands
mix its texts into other blocks, and yet no link that a band shows is lost.

The inverse document frequency is damped: in a large group of copies the
common shingles are frequent, and undamped weights would let a few changed
words outweigh them.

Nulls and odd rows: null and empty texts are equal texts; texts of one to four
words are one shingle; a document without doc_id belongs to its text's class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.materialize import materialize
from .batches import plainly_named, slices
from .word_arrays import Words, cut, mix

SHINGLE = 5
BANDS, ROWS = 20, 5
SIMILAR = 0.8
DAMPING = 0.1
# Document frequencies are kept for 2 ** 16 groups of shingles.
TABLE_BITS, CHUNK = 16, 1024
# Texts that buckets ask for, as bits of a fixed table.
WANTED_BITS = 25
COMPARE_BLOCK = 256
# Cutting and hashing a text takes some fifty times its size in memory.
SLICE_BYTES = 1 << 20


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, 32-bit shingle hash, count), ascending, of every distinct shingle of a batch of texts."""
    h, first = words.hashes(), words.first
    texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(h))
    factor = np.uint64(0x9E3779B97F4A7C15)
    total = np.zeros(len(h), np.uint64)
    for k in range(SHINGLE):
        part = np.zeros(len(h), np.uint64)
        part[: max(len(h) - k, 0)] = h[k:]
        total = total * factor + np.where(left > k, part, np.uint64(0))
    # Only a text's first word may begin a shorter shingle.
    whole = (left >= SHINGLE) | (np.arange(len(h)) == np.repeat(first[:-1], np.diff(first)))
    keys = np.sort((texts[whole].astype(np.uint64) << np.uint64(32)) | (mix(total[whole]) >> np.uint64(32)))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    keys, counts = keys[starts], np.diff(np.append(starts, len(keys)))
    return (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32), counts


def text_keys(words: Words) -> list[bytes]:
    """A 128-bit digest of each text's word sequence."""
    ends = np.concatenate(([0], words.ends))[words.first]
    data, lengths = words.data.tobytes(), np.diff(np.concatenate(([0], words.ends))).astype("<u4")
    return [
        hashlib.blake2b(data[a:b] + lengths[i:j].tobytes(), digest_size=16).digest()
        for a, b, i, j in zip(ends, ends[1:], words.first, words.first[1:])
    ]


def inverse_frequencies(documents: DataFrame) -> np.ndarray:
    """Damped inverse document frequency by the upper ``TABLE_BITS`` bits of a shingle's hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, n = np.zeros(1 << TABLE_BITS, np.int64), 0
        for batch in slices(batches, "text", SLICE_BYTES):
            _, h, _ = shingles(cut(batch.column("text")))
            table += np.bincount(h >> (32 - TABLE_BITS), minlength=len(table))
            n += batch.num_rows
        if n:
            parts = [p.tobytes() for p in table.reshape(-1, CHUNK)]
            yield pa.RecordBatch.from_pydict({"chunk": range(len(parts)), "n": [n] * len(parts), "counts": parts})

    def add(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in part["counts"])
        return pd.DataFrame({"chunk": [key[0]], "n": [part["n"].sum()], "counts": [total.tobytes()]})

    schema = "chunk bigint, n bigint, counts binary"
    parts = documents.select("text").mapInArrow(count, schema)
    # Summed in two steps, so that no task adds up the tables of all others.
    for keys in (("chunk", F.pmod(F.xxhash64("counts"), F.lit(16))), ("chunk",)):
        parts = parts.groupBy(*keys).applyInPandas(add, schema)
    rows = parts.collect()
    table, n = np.zeros((1 << TABLE_BITS) // CHUNK * CHUNK), max((r["n"] for r in rows), default=0)
    for r in rows:
        table[r["chunk"] * CHUNK : (r["chunk"] + 1) * CHUNK] = np.frombuffer(r["counts"], np.int64)
    # A long text can hold several shingles of a group: the count may pass n.
    return ((1 + np.log((1 + n) / (1 + np.minimum(table, n)))) ** DAMPING).astype(np.float32)


class Sampler:
    """Improved consistent weighted sampling for shingle hashes.

    The random variates r, c and beta of a shingle come from tables, by 16
    bits of its hash. A sample depends on a weight only through the step
    ``floor(log(weight) / r + beta)``. For single shingles that step is the
    same over the whole range of weights at most table places. Those places
    lead the tables in order of the value to be minimised, so there the least
    hash wins without a look at the tables; only the others, and repeated
    shingles, are worked out one by one.
    """

    def __init__(self, least: float, most: float, seed: int = 5):
        rng = np.random.default_rng(seed)
        size = 1 << 16
        r = (rng.gamma(2, 1, size) + 1e-6).astype(np.float32)
        beta = rng.random(size, np.float32)
        log_c = np.log(rng.gamma(2, 1, size)).astype(np.float32)
        step = np.floor(np.float32(np.log(least)) / r + beta)
        moves = step != np.floor(np.float32(np.log(most)) / r + beta)
        order = np.lexsort((log_c - r * (step - beta + 1), moves))
        self.r, self.beta, self.log_c, self.step = r[order], beta[order], log_c[order], step[order]
        self.value = self.log_c - self.r * (self.step - self.beta + 1)
        self.first_moving = np.uint32(int((~moves).sum()) << 16) if moves.any() else np.uint32(0xFFFFFFFF)
        self.salts = rng.integers(0, 1 << 32, BANDS * ROWS, np.uint32)
        self.factors = rng.integers(0, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)

    def draw(self, h: np.ndarray, counts: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Samples (texts x samples, 32-bit) of the texts that begin at ``starts`` in the shingle arrays."""
        out = np.empty((len(starts), len(self.salts)), np.uint32)
        text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(h))))
        repeated = counts > 1
        any_repeated = repeated.any()
        log_weight = np.log(weights).astype(np.float32)
        for k, (salt, factor) in enumerate(zip(self.salts, self.factors)):
            name = (h ^ salt) * factor
            best = np.minimum.reduceat(name, starts)
            open_ = name >= self.first_moving
            chosen = np.flatnonzero(open_ | repeated if any_repeated else open_)
            if len(chosen):
                own = name[chosen]
                at = own >> np.uint32(16)
                r, beta = self.r[at], self.beta[at]
                step = np.floor(log_weight[chosen] / r + beta)
                value = self.log_c[at] - r * (step - beta + 1)
                own = own + (step - self.step[at]).astype(np.int32).view(np.uint32) * np.uint32(0x9E3779B1)
                of = text[chosen]
                first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
                # The order of floats as integers; the name breaks ties.
                bits = value.view(np.int32)
                bits = (bits ^ ((bits >> 31) & 0x7FFFFFFF)).astype(np.int64) << 32
                least = np.minimum.reduceat(bits | own, first)
                of = of[first]
                plain = np.where(best[of] < self.first_moving, self.value[best[of] >> np.uint32(16)], np.float32(np.inf)).view(np.int32)
                plain = (plain ^ ((plain >> 31) & 0x7FFFFFFF)).astype(np.int64) << 32
                best[of] = np.minimum(least, plain | best[of]).astype(np.uint32)
            out[:, k] = best
        return out


def signatures(documents: DataFrame, idf: np.ndarray) -> DataFrame:
    """doc_id, text (digest of the words) and bands (64-bit bucket names; none for empty texts)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(float(idf.min()), float(idf.max()))
        multiply = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in slices(batches, "text", SLICE_BYTES):
            words = cut(batch.column("text"))
            text, h, count = shingles(words)
            weight = count * idf[h >> (32 - TABLE_BITS)]
            starts = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else np.zeros(0, np.int64)
            bands = np.zeros((len(starts), BANDS), np.int64)
            # A few texts at a time, so that the arrays stay in the processor's cache.
            low = 0
            while low < len(starts):
                high = max(low + 1, int(np.searchsorted(starts, starts[low] + 40_000)))
                end = starts[high] if high < len(starts) else len(h)
                part = slice(starts[low], end)
                drawn = sampler.draw(h[part], count[part], weight[part], starts[low:high] - starts[low]).astype(np.uint64)
                names = mix((mix(drawn + np.uint64(1)) * multiply).reshape(-1, BANDS, ROWS).sum(2))
                bands[low:high] = names.view(np.int64)
                low = high
            sizes = np.zeros(batch.num_rows + 1, np.int32)
            sizes[text[starts] + 1] = BANDS
            columns = [
                batch.column("doc_id"),
                pa.array(text_keys(words), pa.binary()),
                pa.ListArray.from_arrays(np.cumsum(sizes, dtype=np.int32), bands.ravel()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "bands"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, text binary, bands array<bigint>")


def shingle_sets(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """(text, shingles) of the texts in ``texts``: the hashes as bytes, repeated by count, ascending.

    The documents are read again rather than joined: a table of bits of fixed
    size tells the tasks which texts are asked for. A false hit of the table
    only costs a row.
    """
    # The place of a text is the first bits of its digest; Spark's bitmaps count places from 1.
    place = F.shiftright(F.conv(F.hex(F.substring("text", 1, 4)), 16, 10).cast("bigint"), 32 - WANTED_BITS) + 1
    bits = (
        texts.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
        .groupBy("bucket")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    table = np.zeros((1 << WANTED_BITS) // 8, np.uint8)
    for r in bits.collect():
        table[(r["bucket"] - 1) * 4096 : r["bucket"] * 4096] = np.frombuffer(r["bits"], np.uint8)
    wanted = documents.sparkSession.sparkContext.broadcast(table.tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = wanted.value, set()
        for batch in slices(batches, "text", SLICE_BYTES):
            fresh = {}
            for i, key in enumerate(text_keys(cut(batch.column("text")))):
                at = int.from_bytes(key[:4], "big") >> (32 - WANTED_BITS)
                if table[at >> 3] >> (at & 7) & 1 and key not in seen:
                    fresh[key] = i
            if fresh:
                seen.update(fresh)
                text, h, count = shingles(cut(batch.column("text").take(pa.array(list(fresh.values())))))
                ends = np.searchsorted(text, np.arange(len(fresh) + 1))
                sets = [np.repeat(h[a:b], count[a:b]).tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(list(fresh), pa.binary()), pa.array(sets, pa.binary())], ["text", "shingles"])

    return (
        documents.select("text")
        .mapInArrow(run, "text binary, shingles binary")
        .dropDuplicates(["text"])
    )


def similarities(sets: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of every two of some texts, from their repeated, ascending hashes."""
    m = len(sets)
    text, h = np.repeat(np.arange(m), [len(s) for s in sets]), np.concatenate(sets)
    # The n-th occurrence of a shingle is a feature of its own: the smaller
    # count of two texts is then the number of features they share.
    new = np.append(True, (h[1:] != h[:-1]) | (text[1:] != text[:-1]))[: len(h)]
    begin = np.flatnonzero(new)
    nth = np.arange(len(h)) - np.repeat(begin, np.diff(np.append(begin, len(h))))
    weight = idf[h >> (32 - TABLE_BITS)]
    total = np.bincount(text, weight, m)
    _, feature, times = np.unique((h.astype(np.int64) << 20) | nth, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times[feature] > 1)
    shared = shared[np.argsort(feature[shared], kind="stable")]
    common = np.zeros((m, m))
    place = np.cumsum(np.append(True, feature[shared][1:] != feature[shared][:-1]))[: len(shared)] - 1
    width = 4096
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, width):
        a, b = np.searchsorted(place, (low, low + width))
        grid = np.zeros((m, width), np.float32)
        grid[text[shared[a:b]], place[a:b] - low] = np.sqrt(weight[shared[a:b]])
        common += grid @ grid.T
    return common / np.maximum(total[:, None] + total - common, 1e-9)


def _links(blocks: DataFrame, keys: list[str], idf: np.ndarray) -> DataFrame:
    """Links (a, b) between similar texts of each block: a spanning tree of every class found there.

    ``blocks`` has ``keys``, text, shingles and class; texts of the same class
    are taken as linked already.
    """

    def compare(texts: list[bytes], sets: list[bytes], classes: list[bytes]) -> list[tuple[bytes, bytes]]:
        if len(set(classes)) < 2:
            return []
        similar = similarities([np.frombuffer(s, np.uint32) for s in sets], idf)
        root = {c: c for c in classes}

        def top(c: bytes) -> bytes:
            while root[c] != c:
                root[c] = c = root[root[c]]
            return c

        out = []
        for i, j in np.argwhere(np.triu(similar >= SIMILAR - 1e-6, 1)).tolist():
            a, b = top(classes[i]), top(classes[j])
            if a != b:
                root[max(a, b)] = min(a, b)
                out.append((texts[i], texts[j]))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, []
        for batch in batches:
            found = []
            for *key, text, shingle_set, group in zip(*(c.to_pylist() for c in batch.columns)):
                if key != now:
                    found += compare(*map(list, zip(*rows))) if len(rows) > 1 else []
                    now, rows = key, []
                rows.append((text, shingle_set, group))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*found)], ["a", "b"])
        if len(rows) > 1 and (found := compare(*map(list, zip(*rows)))):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*found)], ["a", "b"])

    return (
        blocks.select(*keys, "text", "shingles", "class")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "text")
        .mapInArrow(run, "a binary, b binary")
    )


def classes(documents: DataFrame) -> DataFrame:
    """doc_id, class_id (the smallest doc_id of its near duplicates, itself included) and class_size for every document."""
    idf = inverse_frequencies(documents)
    signed = materialize(signatures(documents, idf), "near-signatures")
    texts = signed.groupBy("text").agg(F.any_value("bands").alias("bands"))
    members = materialize(texts.select("text", F.explode("bands").alias("band")), "near-members")
    # Copies agree on many bands; of buckets with the same texts one is enough.
    buckets = (
        members.groupBy("band")
        .agg(F.count("*").alias("n"), F.sum(F.xxhash64("text").cast("decimal(38,0)")).alias("content"))
        .where("n > 1")
        .groupBy("n", "content")
        .agg(F.min("band").alias("band"))
        .select("band", F.ceil(F.col("n") / COMPARE_BLOCK).alias("n_blocks"))
    )
    held = materialize(members.join(materialize(buckets, "near-buckets"), "band"), "near-buckets")
    sets = shingle_sets(documents, held.select("text").distinct())
    block = F.pmod(F.xxhash64("text", "band"), F.col("n_blocks"))
    placed = materialize(held.join(sets, "text").select("band", "n_blocks", block.alias("block"), "text", "shingles"), "near-placed")
    links = materialize(_links(placed.withColumn("class", F.col("text")), ["band", "block"], idf), "near-links")
    group = connected_components(links)

    large = placed.where("n_blocks > 1")
    if not large.isEmpty():
        group = materialize(group.withColumnRenamed("node", "text"), "near-classes")
        large = large.join(group, "text", "left").withColumn("class", F.coalesce("component", "text"))
        mixed = large.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("band")
        large = large.join(materialize(mixed, "near-mixed"), "band")
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))
        crossed = large.withColumn("other", other).where("other <> block")
        crossed = crossed.select(
            "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "text", "shingles", "class"
        )
        more = materialize(_links(crossed, ["band", "low", "high"], idf), "near-links")
        group = connected_components(links.unionByName(more))

    named = signed.select("doc_id", "text").join(group.withColumnRenamed("node", "text"), "text", "left")
    named = materialize(named.select("doc_id", F.coalesce("component", "text").alias("class")), "near-named")
    sizes = named.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return named.join(materialize(sizes, "near-sizes"), "class").select("doc_id", "class_id", "class_size")


def keep_one(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each class; all columns as they came.

    Rows are told apart by two hashes of id and text, and the least hash of a
    class stays. So repeated rows, rows without an id and rows that share one
    are reduced like all others. Repeated rows are merged before the shuffle.
    """
    plain, named_back = plainly_named(documents, "doc_id", "text")
    rows = plain.withColumns({"row": F.xxhash64("doc_id", "text"), "check": F.xxhash64(F.lit(1), "text", "doc_id")})
    first = classes(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("class_id").alias("row")).distinct()
    stays = materialize(rows.select("row", "check").join(first, "row", "left_semi").distinct(), "near-kept")
    return named_back(rows.dropDuplicates(["row", "check"]).join(stays, ["row", "check"], "left_semi"))

"""A word-pair language model whose counts live in a log-frequency Bloom filter.

Tokens are words (runs of characters that are not white space, A-Z in lower
case) and an end mark after each text. The filter holds pairs of neighbouring
tokens with their counts rounded down to a power of two: ``2 ** p`` is stored
as the entries (pair, 1) to (pair, p). To read a count, the entries are probed
one after the other until one is missing. A probe can find an entry that was
never stored, never miss one that was. Pairs that occur once need no entry.

    P(word)         = (count(word) + 1) / (N + V + 1)
    P(word | prior) = (stored(prior word) + rest(prior) * P(word)) / (count(prior) + 1)

N is the number of tokens learnt from, V how many are distinct. rest(prior) is
what the stored pairs leave of count(prior) + 1, so chances add up to one.

The filter is cut into pieces of ``PIECE`` bytes by a hash of the pair, and
each piece is broadcast by itself. Workers hold one piece at a time next to a
block of texts. More text gives more pieces, not larger ones. Counts of single
words are a table that is joined to the distinct words of each block.

Learning counts each block by itself and sends its sorted hashes and counts as
arrays, cut by ranges of the hash; a task then merges one range at a time.

Words are told apart by 64-bit hashes. Null and empty texts hold the end mark
only. Repeated rows count again; rows without doc_id are learnt from and
scored; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from .batches import slices
from .word_arrays import mix, unmix

PIECE = 4 << 20
ENTRY_BITS = 12
PROBES = 5
BLOCK_BYTES = 8 << 20
# Hashing a text takes some thirty times its size in memory.
SLICE_BYTES = 1 << 20
PART_BYTES = 16 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.array([b + 33 if 65 <= b <= 90 else b + 1 for b in range(256)], np.uint64)
END = np.uint64(0x9E3779B97F4A7C15)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and the number of tokens of each text."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~_SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(raw)]  # a text's first byte can begin a word
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    words = np.diff(np.searchsorted(starts, offsets))
    tokens = np.full(len(starts) + len(texts), END, np.uint64)
    if len(starts):
        # A word's hash is the sum of its bytes times powers of an odd number, counted from its start.
        bounds = np.concatenate(([0], starts, [len(raw)]))
        place = np.arange(len(raw), dtype=np.int32) - np.repeat(bounds[:-1].astype(np.int32), np.diff(bounds))
        terms = _CODES[raw] * np.cumprod(np.full(int(place.max()) + 1, 0xD6E8FEB86659FD93, np.uint64))[place]
        terms[~inside] = 0
        is_word = np.ones(len(tokens), bool)
        is_word[np.cumsum(words + 1) - 1] = False
        tokens[is_word] = mix(np.add.reduceat(terms, starts))
    return tokens, words + 1


def token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """About ``BLOCK_BYTES`` of texts at a time: the other columns, the tokens' hashes and each text's number of them."""
    rest, tokens, sizes, read = [], [], [], 0
    for batch in slices(batches, "text", SLICE_BYTES):
        texts = batch.column(batch.schema.get_field_index("text"))
        found, counts = token_hashes(texts)
        rest.append(pa.Table.from_batches([batch]).drop_columns("text"))
        tokens.append(found)
        sizes.append(counts)
        read += texts.nbytes
        if read >= BLOCK_BYTES:
            yield pa.concat_tables(rest), np.concatenate(tokens), np.concatenate(sizes)
            rest, tokens, sizes, read = [], [], [], 0
    if rest:
        yield pa.concat_tables(rest), np.concatenate(tokens), np.concatenate(sizes)


def pair_keys(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A key for each token with the one before it, whose upper half is that of the token before.

    A text's first token follows an end mark.
    """
    prior = np.roll(tokens, 1)
    prior[np.cumsum(sizes) - sizes] = END
    pair = mix(prior * np.uint64(0xC2B2AE3D27D4EB4F) + tokens)
    return (prior & ~np.uint64(0xFFFFFFFF)) | (pair & np.uint64(0xFFFFFFFF))


def held_out(doc_id: Column, of: int = 7, rest: int = 2) -> Column:
    """Whether a document is kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % of == rest, F.lit(False))


def entries(keys: np.ndarray, power: int, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of its piece's ``n_cells`` 64-bit cells each entry (words, power) falls into, and its bits in there."""
    h = mix(keys + np.array([power], np.uint64) * END)
    bits = np.zeros(len(h), np.uint64)
    for i in range(PROBES):
        bits |= np.uint64(1) << (h >> np.uint64(6 * i) & np.uint64(63))
    return ((h >> np.uint64(32)) % np.uint64(n_cells)).astype(np.int64), bits


def piece_starts(pieces: int) -> np.ndarray:
    """The least hash that belongs to each piece."""
    return np.array([-(-(piece << 64) // pieces) for piece in range(pieces)], np.uint64)


@dataclass
class Model:
    """The filter's broadcast pieces, the table of single words, and how many tokens and distinct tokens were learnt from."""

    pieces: list[Broadcast]
    words: DataFrame  # key, n, stored (the sum of the stored counts of pairs that begin with the word)
    n_tokens: int
    n_words: int


def stored_counts(pieces: list[Broadcast], pairs: np.ndarray) -> np.ndarray:
    """The stored power of two of each pair key; 0 if there is none."""
    keys, back = np.unique(mix(pairs), return_inverse=True)
    powers = np.zeros(len(keys), np.uint8)
    places = np.append(np.searchsorted(keys, piece_starts(len(pieces))), len(keys))
    for piece, start, end in zip(pieces, places, places[1:]):
        cells, alive, power = _cells(piece), np.arange(start, end), 1
        while len(alive):
            cell, bits = entries(keys[alive], power, len(cells))
            alive = alive[cells[cell] & bits == bits]
            powers[alive] = power
            power += 1
    return powers[back]


def _cells(piece: Broadcast) -> np.ndarray:
    """A piece's cells, read through a copy of its handle, so that the worker doesn't keep all pieces it has read."""
    handle = object.__new__(Broadcast)
    vars(handle).update(vars(piece))
    return np.frombuffer(handle.value, np.uint64)


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where each distinct value of the sorted ``keys`` begins."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])


def _sliced(keys: np.ndarray, values: np.ndarray, parts: int) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Sorted hashes and their values cut by ``piece_starts(parts)``: the parts that have any, and their bytes."""
    cuts = np.append(np.searchsorted(keys, piece_starts(parts)), len(keys))
    used = np.flatnonzero(np.diff(cuts))
    binary = lambda v: pa.array([v[cuts[i] : cuts[i + 1]].tobytes() for i in used], pa.binary())
    return used, binary(keys), binary(values)


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    parts = column.cast(pa.large_binary()).combine_chunks()
    _, ends, data = parts.buffers()
    ends = np.frombuffer(ends, np.int64)[parts.offset : parts.offset + len(parts) + 1]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view(kind) if data else np.zeros(0, kind)


def _merged_counts(rows: pa.Table) -> pa.Table:
    """One part of all words or pairs with their counts summed up; see ``_COUNTS``."""
    if not len(rows):
        return pa.table({name: pa.array([], kind) for name, kind in _COUNTS.items()})
    pair, keys, n = rows["pair"][0].as_py(), _joined(rows["keys"], "<u8"), _joined(rows["n"], "<u4")
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    first = _runs(keys)
    keys, n, powers = keys[first], np.add.reduceat(n, first, dtype=np.int64), np.zeros(0, np.uint8)
    owners = keys
    if pair:
        keys, powers = keys[n > 1], (np.frexp(n[n > 1])[1] - 1).astype(np.uint8)
        halves = (unmix(keys).view(np.int64) >> 32)
        order = np.argsort(halves)
        first = _runs(halves[order])
        owners, n = halves[order][first], np.add.reduceat(np.int64(1) << powers[order].astype(np.int64), first) if len(first) else first
    values = [pair, int(powers.sum()), keys.tobytes() if pair else b"", powers.tobytes(), owners.view(np.int64), n]
    return pa.table({name: pa.array([v], kind) for (name, kind), v in zip(_COUNTS.items(), values)})


# Hashes and powers of the stored pairs, how many entries they need, and counts by owner: of words, by their
# hash; of pairs, the stored ones summed up by the upper half of their first word's hash.
_COUNTS = {
    "pair": pa.bool_(), "entries": pa.int64(), "keys": pa.binary(), "powers": pa.binary(),
    "owners": pa.list_(pa.int64()), "amounts": pa.list_(pa.int64()),
}


def _counted(documents: DataFrame) -> DataFrame:
    """All words and pairs with their counts, as arrays: a row for each part of the range of hashes."""
    # Parts hold about equally much, however long the texts are together.
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, sizes in token_blocks(batches):
            for pair in (False, True):
                keys = np.sort(mix(pair_keys(tokens, sizes)) if pair else tokens)
                first = _runs(keys)
                n = np.diff(np.append(first, len(keys))).astype("<u4")
                part, keys, n = _sliced(keys[first], n, parts)
                yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(pair), len(part)), pa.array(part), keys, n], ["pair", "part", "keys", "n"])

    counts = documents.select("text").mapInArrow(count, "pair boolean, part bigint, keys binary, n binary")
    schema = "pair boolean, entries bigint, keys binary, powers binary, owners array<bigint>, amounts array<bigint>"
    return materialize(counts.groupBy("pair", "part").applyInArrow(_merged_counts, schema), "ngram-counts")


def train(documents: DataFrame, piece_bytes: int = PIECE) -> Model:
    """Learn the words and word pairs of column ``text`` of all rows."""
    counted = _counted(documents)
    owned = counted.select("pair", F.explode(F.arrays_zip("owners", "amounts")).alias("o")).select("pair", "o.owners", "o.amounts")
    stored = owned.where("pair").groupBy(F.col("owners").alias("half")).agg(F.sum("amounts").cast("double").alias("stored"))
    words = owned.where("not pair").select(F.col("owners").alias("key"), F.col("amounts").alias("n"))
    words = words.join(stored, F.shiftright("key", 32) == F.col("half"), "left")
    words = materialize(words.select("key", "n", F.least(F.coalesce("stored", F.lit(0.0)), "n").alias("stored")), "word-counts")
    size = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    n_entries = counted.agg(F.coalesce(F.sum("entries"), F.lit(0))).first()[0]
    n_pieces = max(-(-n_entries * ENTRY_BITS // (8 * piece_bytes)), 1)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, powers in zip(*batch.columns):
                columns = _sliced(np.frombuffer(keys.as_py(), "<u8"), np.frombuffer(powers.as_py(), np.uint8), n_pieces)
                yield pa.RecordBatch.from_arrays([pa.array(columns[0]), *columns[1:]], ["piece", "keys", "powers"])

    def build(rows: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({"piece": pa.array([], pa.int64()), "cells": pa.array([], pa.binary())})
        keys, powers, cells = _joined(rows["keys"], "<u8"), _joined(rows["powers"], "u1"), np.zeros(piece_bytes // 8, np.uint64)
        for power in range(1, int(powers.max()) + 1):
            np.bitwise_or.at(cells, *entries(keys[powers >= power], power, len(cells)))
        return pa.table({"piece": rows["piece"][:1], "cells": pa.array([cells.tobytes()], pa.binary())})

    built = counted.where("pair").select("keys", "powers").mapInArrow(spread, "piece bigint, keys binary, powers binary")
    built = materialize(built.groupBy("piece").applyInArrow(build, "piece bigint, cells binary"), "count-filter")
    pieces = []
    for piece in range(n_pieces):  # the driver holds one piece at a time
        rows = built.where(F.col("piece") == piece).collect()
        cells = bytes(rows[0]["cells"]) if rows else bytes(piece_bytes)
        pieces.append(documents.sparkSession.sparkContext.broadcast(cells))
    return Model(pieces, words, size[1], size[0])


def _squeezed(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte, compressed."""
    return zlib.compress(numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes(), 1)


def _restored(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(size, -1).T).view(kind).ravel()


def _coded(documents: DataFrame, pieces: list[Broadcast]) -> DataFrame:
    """Blocks of documents: their tokens as codes of the block's distinct tokens, and the stored counts of their pairs."""
    longs = pa.list_(pa.int64())
    fields = {"block": pa.int64(), "doc_id": longs, "n_tokens": longs, "codes": pa.binary(), "powers": pa.binary(), "keys": longs}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for n, (rest, tokens, sizes) in enumerate(token_blocks(batches)):
            powers = _squeezed(stored_counts(pieces, pair_keys(tokens, sizes)))
            keys, codes = np.unique(tokens, return_inverse=True)
            values = [(part << 32) + n, rest["doc_id"].to_pylist(), sizes, _squeezed(codes.astype("<u4")), powers, keys.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, fields.values())], [*fields])

    schema = "block bigint, doc_id array<bigint>, n_tokens array<bigint>, codes binary, powers binary, keys array<bigint>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Every document's doc_id, n_tokens, n_known (tokens that were learnt) and two logarithms (base 10) of its probability.

    base_score goes by the counts of single words alone, score by the model.
    """
    blocks = materialize(_coded(documents, model.pieces), "token-codes")
    listed = blocks.select(F.col("block").alias("owner"), F.posexplode("keys").alias("code", "key"))
    known = listed.join(model.words, "key").select("owner", "code", "n", "stored")
    total = model.n_tokens + model.n_words + 1

    def run(block: pa.Table, known: pa.Table) -> pa.Table:
        if not len(block):
            return pa.table({name: pa.array([], kind) for name, kind in fields.items()})
        row = block.to_batches()[0]
        codes, powers = (_restored(row[name][0].as_py(), kind) for name, kind in (("codes", "<u4"), ("powers", "u1")))
        n, stored = np.zeros((2, int(codes.max()) + 1))
        at = known["code"].to_numpy()
        n[at], stored[at] = known["n"].to_numpy(), known["stored"].to_numpy()
        sizes = row["n_tokens"][0].values.to_numpy()
        first = np.cumsum(sizes) - sizes
        prior = np.roll(codes, 1)
        prior[first] = codes[first + sizes - 1]  # the end mark
        alone = ((n + 1) / total)[codes]
        pair = np.where(powers > 0, 2.0**powers, 0)
        # A false entry can lift a pair above its first word.
        chance = (np.minimum(pair, n[prior]) + (n - stored + 1)[prior] * alone) / (n + 1)[prior]
        sums = [np.add.reduceat(v, first) for v in ((n > 0)[codes].astype(np.int64), np.log10(alone), np.log10(chance))]
        return pa.table(dict(zip(fields, [row["doc_id"][0].values, sizes, *sums])))

    fields = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    return blocks.drop("keys").groupBy("block").cogroup(known.groupBy("owner")).applyInArrow(run, schema)


def report(documents: DataFrame, piece_bytes: int = PIECE) -> DataFrame:
    """``score`` of every document by a model of those not held out, with held_out and train_tokens."""
    held = held_out(F.col("doc_id"))
    model = train(documents.where(~held), piece_bytes)
    return score(documents, model).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )

"""Token ids as compact binary files: patched frame-of-reference blocks.

``write_tokens`` encodes documents in ascending doc_id order and writes flat
binary files; ``read_tokens`` reads them back. Both go through Spark's own
writer and reader, so files reach any store Spark knows and a lost task
leaves nothing behind.

A file is a series of records, each followed by a line end. All numbers are
little-endian. A record holds

* ``PFR1``, then as unsigned 32-bit integers the number of documents, of
  tokens and of payload bytes;
* for every document its id (signed 64-bit), whether it has one (8-bit) and
  its number of tokens (unsigned 32-bit);
* for every block of ``BLOCK`` tokens its start in the payload (unsigned
  32-bit), its minimum (unsigned 32-bit), the bit width of its offsets from
  that minimum (8-bit) and its number of exceptions (8-bit);
* the payload: per block the offsets packed at that width, then the places
  (8-bit) and the offsets (unsigned 32-bit) of the exceptions.

The width holds 90 in 100 offsets of the block; the others are exceptions.
Because block starts are indexed, any token range can be read alone.

Nulls and odd rows: null texts count as empty; rows without doc_id come
first; rows that share a doc_id are ordered by a hash of their text.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from .batches import Memo, slices

MAGIC = b"PFR1"
BLOCK = 256
PERCENTILE = 90
RECORDS_PER_FILE = 16
RECORD_BYTES = 4 << 20
LATIN = [n for n in (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)) if chr(n).isalpha()]


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64 values below ``2 ** width`` as rows of ``width`` 64-bit words."""
    columns = np.ascontiguousarray(values.T, np.uint64)
    out = np.zeros((width, len(values)), np.uint64)
    for i, column in enumerate(columns if width else ()):
        word, shift = divmod(i * width, 64)
        out[word] |= column << np.uint64(shift)
        if shift + width > 64:
            out[word + 1] |= column >> np.uint64(64 - shift)
    return np.ascontiguousarray(out.T)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    """What ``_pack`` packed."""
    columns = np.ascontiguousarray(words.T)
    out = np.zeros((64, len(words)), np.uint64)
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        out[i] = columns[word] >> np.uint64(shift)
        if shift + width > 64:
            out[i] |= columns[word + 1] << np.uint64(64 - shift)
    return out.T & np.uint64((1 << width) - 1)


_INDEX = np.dtype([("start", "<u4"), ("least", "<u4"), ("width", "u1"), ("exceptions", "u1")])
_DOCS = np.dtype([("id", "<i8"), ("known", "u1"), ("tokens", "<u4")])


def _width(limit: np.ndarray) -> np.ndarray:
    """Bits that hold each number."""
    return np.ceil(np.log2(limit.astype(np.float64) + 1)).astype(np.int64)


def encode_blocks(ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Block index and payload for token ids (unsigned 32-bit)."""
    n_blocks = -(-len(ids) // BLOCK)
    index = np.zeros(n_blocks, _INDEX)
    if not n_blocks:
        return index, b""
    # The last block is filled up with its own last value.
    blocks = np.pad(ids, (0, n_blocks * BLOCK - len(ids)), mode="edge").reshape(n_blocks, BLOCK)
    index["least"] = blocks.min(1)
    offsets = blocks - index["least"][:, None]
    place = BLOCK * PERCENTILE // 100
    width = _width(np.partition(offsets, place, axis=1)[:, place])
    beyond = offsets >= (np.uint64(1) << width.astype(np.uint64))[:, None]
    index["width"], index["exceptions"] = width, beyond.sum(1)
    sizes = width * (BLOCK // 8) + index["exceptions"].astype(np.int64) * 5
    starts = np.cumsum(sizes) - sizes
    index["start"] = starts
    payload = np.zeros(int(sizes.sum()), np.uint8)
    packed = np.where(beyond, 0, offsets)
    for w in np.unique(width):
        chosen = np.flatnonzero(width == w)
        words = _pack(packed[chosen].reshape(-1, 64), int(w)).view(np.uint8).reshape(len(chosen), -1)
        payload[starts[chosen, None] + np.arange(words.shape[1])] = words
    block, place = np.nonzero(beyond)
    count = index["exceptions"].astype(np.int64)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(count) - count, count)
    tail = starts + width * (BLOCK // 8)
    payload[tail[block] + nth] = place
    at = tail[block] + count[block] + 4 * nth
    payload[at[:, None] + np.arange(4)] = offsets[block, place].astype("<u4")[:, None].view(np.uint8)
    return index, payload.tobytes()


def decode_blocks(index: np.ndarray, payload: np.ndarray, n_tokens: int) -> np.ndarray:
    """Token ids from (a run of) blocks; ``payload`` is the record's whole payload as bytes."""
    out = np.zeros((len(index), BLOCK), np.uint32)
    starts, width = index["start"].astype(np.int64), index["width"].astype(np.int64)
    for w in np.unique(width):
        chosen = np.flatnonzero(width == w)
        raw = payload[starts[chosen, None] + np.arange(int(w) * BLOCK // 8)]
        words = np.ascontiguousarray(raw).view(np.uint64).reshape(-1, int(w)) if w else np.zeros((len(chosen) * 4, 0), np.uint64)
        out[chosen] = _unpack(words, int(w)).reshape(-1, BLOCK)
    count = index["exceptions"].astype(np.int64)
    block = np.repeat(np.arange(len(index)), count)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(count) - count, count)
    tail = starts + width * (BLOCK // 8)
    at = tail[block] + count[block] + 4 * nth
    patches = np.ascontiguousarray(payload[at[:, None] + np.arange(4)]).view("<u4").ravel()
    out[block, payload[tail[block] + nth]] = patches
    return (out + index["least"][:, None]).ravel()[:n_tokens]


def encode_record(doc_ids: list[int | None], counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One record for consecutive documents with the given token counts."""
    docs = np.zeros(len(doc_ids), _DOCS)
    docs["id"] = [d or 0 for d in doc_ids]
    docs["known"] = [d is not None for d in doc_ids]
    docs["tokens"] = counts
    index, payload = encode_blocks(ids)
    head = np.array([len(docs), len(ids), len(payload)], "<u4")
    return b"".join((MAGIC, head.tobytes(), docs.tobytes(), index.tobytes(), payload))


def read_records(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(documents, token ids) of each record of a file's content."""
    at = 0
    while at < len(data):
        if data[at : at + 4] != MAGIC:
            raise ValueError(f"no record at byte {at}")
        n_docs, n_tokens, n_payload = map(int, np.frombuffer(data, "<u4", 3, at + 4))
        docs = np.frombuffer(data, _DOCS, n_docs, at + 16)
        at += 16 + docs.nbytes
        index = np.frombuffer(data, _INDEX, -(-n_tokens // BLOCK), at)
        at += index.nbytes
        yield docs, decode_blocks(index, np.frombuffer(data, np.uint8, n_payload, at), n_tokens)
        at += n_payload + 1


class TextEncoder:
    """Ids by the tokenizers library, as little-endian unsigned 32-bit integers.

    With ``by_word`` the tokenizer must drop white space, part letters from
    punctuation and keep runs of letters whole: texts are then cut at spaces and
    line ends, commas and full stops are cut off words, and each distinct cut is
    encoded once. Cuts of Latin letters alone go straight to the tokenizer's
    model. Known cuts are kept as arrays; of more than two halves the half that
    was used last stays.
    """

    HALF = 250_000
    TOGETHER = 200

    def __init__(self, tokenizer: str, by_word: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.own, self.by_word = Tokenizer.from_str(tokenizer), by_word
        self.known, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.uint32()))
        self.used, self.turn = np.zeros(0, np.int64), 0
        self.plain_end = Memo(self.ends_plainly)
        zero = self.own.encode("\0", add_special_tokens=False).ids
        self.zero = zero[0] if len(zero) == 1 else -1
        self.model, self.letters = self.own.model, self._letters() if by_word else {}
        self.only_letters = re.compile(f"[{''.join(map(chr, self.letters))}]+").fullmatch if self.letters else lambda word: None

    def _letters(self) -> dict[int, str]:
        """What the tokenizer makes of each Latin letter before its model sees it."""
        normal, parted = self.own.normalizer, self.own.pre_tokenizer
        pieces = {c: parted.pre_tokenize_str(normal.normalize_str(c) if normal else c) for c in map(chr, LATIN)}
        return {ord(c): found[0][0] for c, found in pieces.items() if len(found) == 1}

    def encode_all(self, text: str) -> bytes:
        return np.array(self.own.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, from one text of all words with zero bytes between them; much faster than word by word."""
        ids = np.array(self.own.encode_batch_fast([" \0 ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(ids == self.zero)
        if len(ends) != len(words) - 1:  # a word holds a zero byte itself
            return [self.encode_all(w) for w in words]
        starts, data = [0, *(4 * ends + 4).tolist()], ids.tobytes()
        return [data[a:b] for a, b in zip(starts, [*(4 * ends).tolist(), len(data)])]

    @staticmethod
    def ends_plainly(letter: str) -> bool:
        """Whether ``letter`` is one and its normal, lower-cased form also ends with one (a mark would join what follows)."""
        return letter.isalpha() and all(unicodedata.normalize(form, letter).lower()[-1].isalpha() for form in ("NFC", "NFKC"))

    def encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words that consist of ``letters``."""
        tokenize = self.model.tokenize
        return [array("I", [t.id for t in tokenize(w)]).tobytes() for w in " ".join(words).translate(self.letters).split(" ")]

    def encode_new(self, cuts: list[str]) -> dict[str, bytes]:
        """Ids of cuts, and of what they consist of where they end with a comma or full stop."""
        marked = [w for w in cuts if w[-1:] in (",", ".") and len(w) > 1 and self.plain_end[w[-2]]]
        needed = set(cuts).difference(marked).union(w[:-1] for w in marked) | {",", "."}
        letters = [w for w in needed if self.only_letters(w)]
        found = {}
        for words, encode in ((letters, self.encode_letters), (list(needed.difference(letters)), self.encode_words)):
            for start in range(0, len(words), self.TOGETHER):
                portion = words[start : start + self.TOGETHER]
                found.update(zip(portion, encode(portion)))
        for word in marked:
            found[word] = found[word[:-1]] + found[word[-1]]
        return found

    def look_up(self, cuts: pa.Array) -> np.ndarray:
        """The place of each of some distinct cuts among the known ones; new cuts are added."""
        if len(self.known) > 2 * self.HALF:
            last = pa.array(np.argsort(self.used, kind="stable")[-self.HALF :])
            self.known, self.ids, self.used = self.known.take(last), self.ids.take(last), self.used[last]
        found = pc.index_in(cuts, value_set=self.known)
        at = found.fill_null(0).to_numpy().copy()
        if found.null_count:
            fresh = cuts.filter(found.is_null()).to_pylist()
            new = self.encode_new(fresh)
            place = dict(zip(new, range(len(self.known), len(self.known) + len(new))))
            at[found.is_null().to_numpy(zero_copy_only=False)] = [place[w] for w in fresh]
            ends = np.cumsum([0, *map(len, new.values())], dtype=np.int64) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(new.values()), "<u4"))
            self.known, self.ids = pa.concat_arrays([self.known, pa.array(new, pa.string())]), pa.concat_arrays([self.ids, ids])
            self.used = np.append(self.used, np.zeros(len(new), np.int64))
        self.turn += 1
        self.used[at] = self.turn
        return at

    def encode_array(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each text has, and the ids of all texts; ``end_id`` follows each text."""
        texts = texts.fill_null("")
        if not self.by_word:
            found = [self.encode_all(t) + end_id.to_bytes(4, "little") for t in texts.to_pylist()]
            return np.array([len(f) // 4 for f in found], np.int64), np.frombuffer(b"".join(found), "<u4")
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        places = self.look_up(coded.dictionary)[coded.indices.to_numpy()]
        lasts = np.cumsum(words.value_lengths().to_numpy(), dtype=np.int64)
        ids = pa.concat_arrays([self.ids, pa.array([[end_id]], self.ids.type)])
        ids = ids.take(pa.array(np.insert(places, lasts, len(self.ids))))
        ends = ids.offsets.to_numpy()[lasts + np.arange(1, len(texts) + 1)]
        return np.diff(ends, prepend=0), ids.flatten().to_numpy()

    def encode(self, texts: list[str], end_id: int) -> list[bytes]:
        """Ids of each text, followed by ``end_id``."""
        counts, ids = self.encode_array(pa.array(texts, pa.string()), end_id)
        return [part.tobytes() for part in np.split(ids, np.cumsum(counts)[:-1])]


@functools.lru_cache(maxsize=2)
def encoder(tokenizer: str, by_word: bool) -> TextEncoder:
    """One encoder per worker, so that its known words serve all tasks."""
    return TextEncoder(tokenizer, by_word)


def write_tokens(documents: DataFrame, tokenizer_file: str, path: str, end_id: int, by_word: bool = False) -> None:
    """Encode ``text`` of every document and write the ids below ``path``, in ascending doc_id order."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    json.loads(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", RECORD_BYTES):
            counts, ids = encoder(tokenizer, by_word).encode_array(batch.column("text"), end_id)
            record = encode_record(batch.column("doc_id").to_pylist(), counts, ids)
            yield pa.RecordBatch.from_arrays([pa.array([record], pa.binary())], ["record"])

    keys = ("doc_id", "text_hash")
    (
        documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("doc_id", "text")
        .mapInArrow(run, "record binary")
        # The text writer writes a value's bytes as they are.
        .select(F.col("record").cast("string").alias("value"))
        .write.option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per written document: doc_id, start (tokens before it in all files), n_tokens, ids_crc32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                before = 0
                for docs, ids in read_records(content.as_py()):
                    ends = np.cumsum(docs["tokens"], dtype=np.int64)
                    starts = ends - docs["tokens"]
                    sums = [zlib.crc32(ids[a:b].astype("<u4", copy=False)) for a, b in zip(starts, ends)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([name.as_py()] * len(docs)),
                            pa.array(docs["id"], mask=docs["known"] == 0),
                            pa.array(before + starts),
                            pa.array(docs["tokens"].astype(np.int64)),
                            pa.array(sums, pa.int64()),
                        ],
                        ["file", "doc_id", "start", "n_tokens", "ids_crc32"],
                    )
                    before += int(ends[-1])

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    docs = materialize(
        files.mapInArrow(run, "file string, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"), "token-files"
    )
    # One row per file is left to number in a single task. File names hold the task's number and the file's within it.
    number = lambda pattern: F.regexp_extract(F.regexp_extract("file", "[^/]*$", 0), pattern, 1).cast("long")
    earlier = Window.orderBy(number("^part-([0-9]+)"), number("-c([0-9]+)")).rowsBetween(Window.unboundedPreceding, -1)
    totals = docs.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    offsets = totals.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    return docs.join(offsets, "file").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")

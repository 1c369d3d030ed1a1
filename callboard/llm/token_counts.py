"""Token counts without token ids.

A byte-level tokenizer splits text into pre-tokens and encodes each by
itself, so a document has as many tokens as its pre-tokens have pieces.
Three steps:

1. Blocks of documents become sparse rows: the distinct pre-tokens of the
   block, and per document how often each occurs.
2. The blocks' pre-tokens are shuffled and sorted, so that equal ones meet and
   each is counted once by the tokenizer. Its piece count goes back to the
   blocks that hold it, packed by block.
3. Each block multiplies its frequencies by the piece counts.

A pre-token appears once per block, however common it is, and streams through
its task, so common words need no more memory than others.

Null and empty texts have no tokens. Special strings inside a text count as
the one token the tokenizer makes of them.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from .batches import slices

# The split pattern of byte-level tokenizers.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 32 << 20


@functools.lru_cache(maxsize=2)
def _tokenizer(content: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content)


def _squeezed(numbers: list[int]) -> bytes:
    """Unsigned 32-bit integers, byte by byte, compressed."""
    return zlib.compress(np.array(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _restored(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _blocks(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Sparse frequency rows: block, documents with their number of distinct pre-tokens, codes, frequencies, words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        specials = [t.content for t in _tokenizer(tokenizer).get_added_tokens_decoder().values()]
        split = regex.compile("|".join([*map(regex.escape, specials), PRE_TOKEN]))
        if specials:
            # A special string ends the pre-token before it.
            cut = regex.compile(f"({'|'.join(map(regex.escape, specials))})")
            words_of = lambda text: [w for part in cut.split(text) for w in ([part] if part in specials else split.findall(part))]
        else:
            words_of = split.findall
        known = set(specials)

        def rows(part: int, n: int) -> pa.RecordBatch:
            # Sorted words compress better.
            words, old = sorted(index), np.array(codes, np.int64)
            place = np.empty(len(words), np.int64)
            place[[index[w] for w in words]] = np.arange(len(words))
            values = [(part << 32) + n, ids, sizes, distinct, _squeezed(place[old]), _squeezed(freqs), words]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        types = [pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary(), pa.binary(), pa.list_(pa.string())]
        names = ["block", "doc_ids", "sizes", "distinct", "codes", "freqs", "words"]
        part, n, read = TaskContext.get().partitionId(), 0, 0
        ids, sizes, distinct, codes, freqs = [], [], [], [], []
        index: defaultdict[str, int] = defaultdict(lambda: len(index))
        for batch in slices(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                found = text and Counter(words_of(text) if any(s in text for s in known) else split.findall(text))
                ids.append(doc_id)
                sizes.append(len(text.encode()))
                distinct.append(len(found))
                if found:
                    codes += map(index.__getitem__, found)
                    freqs += found.values()
                read += sizes[-1]
            if read >= BLOCK_BYTES:
                yield rows(part, n)
                n, read = n + 1, 0
                ids, sizes, distinct, codes, freqs = [], [], [], [], []
                index.clear()
        if ids:
            yield rows(part, n)

    schema = (
        "block bigint, doc_ids array<bigint>, sizes array<bigint>, distinct array<bigint>, "
        "codes binary, freqs binary, words array<string>"
    )
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) for every document."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _tokenizer(tokenizer)
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            owner, code, count = (np.concatenate(column) for column in zip(*held))
            order = np.lexsort((code, owner))
            blocks, first = np.unique(owner[order], return_index=True)
            # Codes are stored as steps from one to the next.
            steps = [np.diff(c, prepend=0) for c in np.split(code[order], first[1:])]
            columns = [blocks, [_squeezed(s) for s in steps], [_squeezed(c) for c in np.split(count[order], first[1:])]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["owner", "steps", "pieces"])

        for batch in batches:
            words = batch.column("word").dictionary_encode()  # rows are sorted by word
            found = own.encode_batch_fast(words.dictionary.to_pylist(), add_special_tokens=False)
            count = np.array([len(f) for f in found], np.int64)[words.indices.to_numpy()]
            held.append((batch.column("owner").to_numpy(), batch.column("code").to_numpy().astype(np.int64), count))
            size += len(count)
            if size > 2_000_000:
                yield packed()
                held, size = [], 0
        if size:
            yield packed()

    def total(key: tuple, block: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        codes = [np.cumsum(_restored(s), dtype=np.int64) for s in counted["steps"]]
        piece_count = np.zeros(sum(map(len, codes)), np.int64)
        for code, count in zip(codes, counted["pieces"]):
            piece_count[code] = _restored(count)
        sums = np.cumsum(np.append(0, piece_count[_restored(row["codes"])] * _restored(row["freqs"])))
        ends = np.cumsum(np.append(0, row["distinct"])).astype(np.int64)
        return pd.DataFrame({"doc_id": pd.array(row["doc_ids"], "Int64"), "n_bytes": row["sizes"], "n_tokens": np.diff(sums[ends])})

    blocks = materialize(_blocks(documents, tokenizer), "token-blocks")
    counted = (
        blocks.select(F.col("block").alias("owner"), F.posexplode("words").alias("code", "word"))
        .repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(pieces, "owner bigint, steps binary, pieces binary")
    )
    return (
        blocks.drop("words")
        .groupBy("block")
        .cogroup(counted.groupBy("owner"))
        .applyInPandas(total, "doc_id bigint, n_bytes bigint, n_tokens bigint")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )

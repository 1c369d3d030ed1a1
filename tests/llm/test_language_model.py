"""The language model against exact counts. All texts are made up for the tests."""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from callboard.llm import language_model as M
from callboard.llm.word_arrays import mix, unmix

SCHEMA = "doc_id bigint, text string, score int, block string"


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def rows(n):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdé") for _ in range(rng.randint(1, 5))) for _ in range(60)]
    out = []
    for i in range(n):
        at, text = rng.randrange(60), []
        for _ in range(rng.randint(0, 80)):
            at = (at * 7 + 3) % 60 if rng.random() < 0.7 else rng.randrange(60)
            text.append(vocabulary[at].upper() if rng.random() < 0.1 else vocabulary[at])
        out.append((i, rng.choice((" ", "\n", " \t ")).join(text), 0, ""))
    return out + [(n, None, 0, ""), (n + 1, " \x0b", 0, None), (None, "a b", 0, ""), (3, out[3][1], 0, ""), (n + 2, "日本\x1cB " * 3, 0, "")]


def test_tokens_are_told_apart():
    texts = ["Ab cd", "", None, " ab\tCD \n", "ab", "abcd", "b", " ", "cd"]
    found, sizes = M.token_hashes(pa.array(texts))
    expected = [t for text in texts for t in tokens(text)]
    assert sizes.tolist() == [len(tokens(t)) for t in texts]
    assert len(set(zip(found.tolist(), expected))) == len(set(expected)) == len(set(found.tolist()))


def test_scores_match_exact_counts(spark):
    data = rows(600)
    frame = spark.createDataFrame(data, SCHEMA).repartition(5)
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    words, pairs = Counter(), Counter()
    for i, text, *_ in data:
        if not held(i):
            words.update(tokens(text))
            pairs.update(zip([None, *tokens(text)], tokens(text)))
    n, v = words.total(), len(words)
    rounded = lambda count: 2 ** (count.bit_length() - 1) if count > 1 else 0

    stored = Counter()
    for (first, _), count in pairs.items():
        stored[first] += rounded(count)

    def model(text):
        total, prior = 0.0, None
        for t in tokens(text):
            alone = (words[t] + 1) / (n + v + 1)
            total += math.log10((rounded(pairs[prior, t]) + (words[prior] - stored[prior] + 1) * alone) / (words[prior] + 1))
            prior = t
        return total

    found = M.report(frame, piece_bytes=1 << 10).collect()  # several pieces
    assert Counter(r.doc_id for r in found) == Counter(i for i, *_ in data)
    texts, close = {i: text for i, text, *_ in data}, 0
    for r in found:
        own = tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held(r.doc_id), len(own), n)
        assert r.n_known == sum(words[t] > 0 for t in own)
        assert abs(r.base_score - sum(math.log10((words[t] + 1) / (n + v + 1)) for t in own)) < 1e-6
        close += abs(r.score - model(texts[r.doc_id])) < 1e-6
    assert close > 0.8 * len(found)  # the others met a false entry
    unseen = [r for r in found if r.held_out and r.n_tokens > 20]
    assert unseen and all(r.score > r.base_score for r in unseen)


def test_empty_table_and_plain_scores(spark):
    frame = spark.createDataFrame(rows(30), SCHEMA)
    assert M.report(frame.limit(0)).count() == 0
    assert M.score(frame, M.train(frame.limit(0))).count() == frame.count()


def test_filter_never_loses_an_entry(spark):
    texts = [(" ".join(f"w{i % 50}" for i in range(k)),) for k in range(1, 120)]
    model = M.train(spark.createDataFrame(texts, "text string"))
    exact = Counter(pair for (text,) in texts for pair in zip([None, *tokens(text)], tokens(text)))
    hashes, sizes = M.token_hashes(pa.array([texts[-1][0]]))
    found = M.stored_counts(model.pieces, M.pair_keys(hashes, sizes))
    own = tokens(texts[-1][0])
    assert all(power >= exact[pair].bit_length() - 1 for power, pair in zip(found.tolist(), zip([None, *own], own)))


def test_counts_are_sent_as_arrays(spark, monkeypatch):
    keys = np.random.default_rng(1).integers(0, 1 << 63, 1000, np.uint64) * np.uint64(2) + np.uint64(1)
    assert (unmix(mix(keys)) == keys).all()
    frame = spark.createDataFrame(rows(200), SCHEMA)
    whole = M.train(frame)
    monkeypatch.setattr(M, "PART_BYTES", 5_000)
    size = sum(len((text or "").encode()) for _, text, *_ in rows(200))
    assert 2 < M._counted(frame).count() <= 2 * (size // 5_000 + 1)  # thousands of words and pairs
    parted = M.train(frame)
    assert (whole.n_tokens, whole.n_words) == (parted.n_tokens, parted.n_words)
    assert [p.value for p in whole.pieces] == [p.value for p in parted.pieces]
    assert sorted(whole.words.collect()) == sorted(parted.words.collect())


def test_hashing_texts_takes_little_memory():
    texts = pa.array([f"word{i} and others " * 500 for i in range(1000)])
    tracemalloc.start()
    blocks = sum(len(rest) for rest, *_ in M.token_blocks(iter([pa.RecordBatch.from_pydict({"doc_id": range(1000), "text": texts})])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert blocks == 1000 and peak < 8 * texts.nbytes

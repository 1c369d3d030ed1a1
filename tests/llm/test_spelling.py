"""Spelling variants against comparing all words. All words are made up for the tests."""

import random
import re
from collections import Counter

from callboard.llm import spelling as S


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_variants_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(S, "BLOCK", 20)  # so that blocks are cut
    rng = random.Random(4)
    words = {"".join(rng.choice("abcdeéÀz") for _ in range(rng.randint(7, 8))): 10 ** rng.randint(0, 6) for _ in range(150)}
    for word in list(words):
        for _ in range(4):
            at = rng.randrange(len(word))
            words.setdefault(word[:at] + rng.choice(("", "a", "y", word[at] + "b")) + word[at + 1 :], 10 ** rng.randint(0, 4) * rng.randint(1, 3))
    frame = spark.createDataFrame(list(words.items()), "word string, n bigint")
    found = {r.word: r for r in S.variants(frame).collect()}
    assert found.keys() == words.keys()
    forms = {}
    for word, n in words.items():
        around = sorted((-words[w], w) for w in words if near(word, w))
        forms[word] = around[0][1] if around and -around[0][0] >= 10 * n else None
        assert (found[word].n, found[word].n_near, found[word].form) == (n, len(around), forms[word])
        assert found[word].form_n == (words[forms[word]] if forms[word] else None)
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root
    assert any(forms[w] and forms[forms[w]] for w in words)


def test_words_are_whole_runs(spark):
    texts = ["Abcdefgh abcdefgh,ABCDEFG", None, "", "abcdefg1 Éabcdefg Éabcdefg éabcdefg short", "x" * 5000 + " " + "x" * 5000]
    frame = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    expected = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) > 6)
    assert {r.word: r.n for r in S.word_counts(frame).collect()} == {w: n for w, n in expected.items() if n > 1}
    assert S.report(frame).count() == 4 and S.report(frame.limit(0)).count() == 0

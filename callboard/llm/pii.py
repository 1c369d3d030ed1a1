"""Personal data: fixed patterns plus a linear-chain conditional random field.

The patterns find addresses, card and phone numbers in their strict forms.
The field finds the looser forms around them: telephone numbers without a
country code, addresses written out ("jo at mail dot example"), identity
numbers. It reads word shapes, is trained on a small labelled table and is
decoded by Viterbi, many sequences at a time. Its sequences are the
surroundings of digits, at-signs and written-out at-signs and dots; a span holds a
digit or an "at". Model spans that touch a pattern span are left out.

Null and empty texts have no spans. Texts are read whole.
"""

from __future__ import annotations

import itertools
import random
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import plainly_named
from .spans import in_order, summary, with_spans

PATTERN_KINDS = ("email", "ip", "card", "phone")
MODEL_KINDS = ("phone_like", "email_like", "id_like")
KINDS = (*PATTERN_KINDS, *MODEL_KINDS)

# An address is a run of LOCAL characters, an at-sign and a DOMAIN.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# The look-behind changes no match; it spares retries inside long digit runs.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number is right."""
    doubled = [2 * int(d) - 9 * (d > "4") for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost matches of each pattern that pass its check; failing matches are dropped."""
    spans = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            spans.append(("email", start, done))
        at = text.find("@", max(done, at + 1))
    byte = lambda part: len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(map(byte, m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


# --- the conditional random field ---

TAGS = ("O", *(f"{place}-{kind}" for kind in MODEL_KINDS for place in "BI"))
N_FEATURES = 1 << 13
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\s]")
# The leading names of a run such as a.b.c.d; the last two tell enough, and an address takes in what stands before it.
READ = re.compile(rf"((?:[^\W\d_]+\.)+(?=[^\W\d_]+\.[^\W\d_]))|{TOKEN.pattern}")
# Digits, at-signs, and "at" and "dot" as words in any case, between blanks, brackets, hyphens or underscores.
TRIGGER = re.compile(
    r"[0-9@]|[\[({<]\s*[aA][tT]\s*[\])}>]|(?<![^\W_])(?:[dD][oO][tT](?![^\W_])|[aA][tT](?=[\W_][^\n]{1,253}?[\W_][dD][oO][tT](?![^\W_])|\s+[\w-]+\.\w))"
)
# What every loose form has in it: a digit or an "at" in any spelling.
ESSENTIAL = re.compile(r"[0-9@]|(?<![^\W_])[aA][tT](?![^\W_])")
# Characters read around a trigger, and on to the end of the word there.
CONTEXT = 40
# Long sequences are decoded in pieces that overlap; tags near a seam come from the piece that reads on there.
PIECE, SEAM = 1000, 50


def shape(token: str) -> str:
    """Digits by count, capitals and letters as classes, anything else as it is."""
    if token[0].isdigit():
        return f"9*{min(len(token), 12)}"
    if token.isalpha():
        return "AA" if token.isupper() else "Aa" if token[0].isupper() else "a"
    return token


def token_features(tokens: list[str]) -> np.ndarray:
    """Hashed features (tokens x features): shapes nearby, their pairs, and the words themselves."""
    shapes = ["^", "^", *map(shape, tokens), "$", "$"]
    words = ["^", *(t.lower() for t in tokens), "$"]
    rows = []
    for i in range(len(tokens)):
        a, b, c, d, e = shapes[i : i + 5]
        named = (c, b, d, f"{b} {c}", f"{c} {d}", f"{a} {b} {c}", f"{c} {d} {e}", f"{b} {c} {d}", *words[i : i + 3])
        rows.append([zlib.crc32(f"{k}={v}".encode()) % N_FEATURES for k, v in enumerate(named)])
    return np.array(rows, np.int32).reshape(len(tokens), 11)


class WordShapeField:
    """Linear-chain conditional random field; ``weights`` by feature and tag, ``moves`` from tag to tag."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    @staticmethod
    def allowed() -> np.ndarray:
        """0 where a tag may follow another, else a prohibitive score: I-x follows B-x or I-x only."""
        ok = np.zeros((len(TAGS), len(TAGS)))
        for j, tag in enumerate(TAGS):
            if tag[0] == "I":
                ok[:, j] = -1e4
                ok[[TAGS.index("B" + tag[1:]), j], j] = 0
        return ok

    @staticmethod
    def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(s) for s in sequences])
        out = np.full((len(sequences), lengths.max(), sequences[0].shape[1]), N_FEATURES, np.int32)
        for row, s in zip(out, sequences):
            row[: len(s)] = s
        return out, lengths

    @classmethod
    def train(cls, examples: Iterable[tuple[str, list[tuple[str, int, int]]]], steps: int = 60) -> WordShapeField:
        """Maximise the likelihood of labelled texts (text, spans) by gradient steps, with an L2 penalty."""
        features, tags = [], []
        for text, spans in examples:
            tokens = list(TOKEN.finditer(text))
            tag = ["O"] * len(tokens)
            for kind, start, end in spans:
                inside = [i for i, t in enumerate(tokens) if start <= t.start() < end]
                for i in inside:
                    tag[i] = ("B-" if i == inside[0] else "I-") + kind
            features.append(token_features([t[0] for t in tokens]))
            tags.append([TAGS.index(t) for t in tag])
        x, lengths = cls.padded(features)
        n, longest, _ = x.shape
        there = np.arange(longest) < lengths[:, None]
        gold = np.zeros((n, longest, len(TAGS)))
        for row, t in zip(gold, tags):
            row[np.arange(len(t)), t] = 1
        gold_moves = np.einsum("nla,nlb->ab", gold[:, :-1], gold[:, 1:])
        weights, moves = np.zeros((N_FEATURES + 1, len(TAGS))), np.zeros((len(TAGS), len(TAGS)))
        squares = [np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)]
        limits = cls.allowed()
        flat = x[there].ravel()
        # Rows of ``order`` that share a feature are summed in one sweep.
        order = np.argsort(flat, kind="stable")
        used, first = np.unique(flat[order], return_index=True)
        begin = np.array([tag[0] != "I" for tag in TAGS], float)
        for _ in range(steps):
            # Forward and backward sums, scaled to 1 at every token.
            scores = weights[x].sum(2)
            likely, step = np.exp(scores - scores.max(2, keepdims=True)), np.exp(moves + limits)
            ahead, behind = np.empty_like(likely), np.ones_like(likely)
            ahead[:, 0] = likely[:, 0] * begin
            for i in range(1, longest):
                ahead[:, i - 1] /= ahead[:, i - 1].sum(1, keepdims=True)
                ahead[:, i] = (ahead[:, i - 1] @ step) * likely[:, i]
            for i in range(longest - 2, -1, -1):
                back = (likely[:, i + 1] * behind[:, i + 1]) @ step.T
                behind[:, i] = np.where(there[:, i + 1, None], back / back.sum(1, keepdims=True), 1)
            share = ahead * behind
            share /= share.sum(2, keepdims=True)
            pairs = ahead[:, :-1, :, None] * step * (likely * behind)[:, 1:, None]
            pairs /= pairs.sum((2, 3), keepdims=True)
            expected = (pairs * there[:, 1:, None, None]).sum((0, 1))
            miss = np.repeat((gold - share)[there], x.shape[2], axis=0)[order]
            for array, square, slope in (
                (weights, squares[0], np.zeros_like(weights)),
                (moves, squares[1], gold_moves - expected),
            ):
                if array is weights:
                    slope[used] = np.add.reduceat(miss, first)
                slope -= 0.02 * array
                square += slope**2
                array += 0.4 * slope / np.sqrt(square)
            weights[N_FEATURES] = 0
        return cls(weights.astype(np.float32), (moves + limits).astype(np.float32))

    def decode(self, sequences: list[np.ndarray]) -> list[list[str]]:
        """The likeliest tags of each sequence. Sequences of like length share a batch."""
        out: list[list[str]] = [[] for _ in sequences]
        by_length = sorted((i for i, s in enumerate(sequences) if len(s)), key=lambda i: len(sequences[i]))
        for low in range(0, len(by_length), 256):
            chosen = by_length[low : low + 256]
            x, lengths = self.padded([sequences[i] for i in chosen])
            scores = self.weights[x].sum(2)
            best = scores[:, 0] + np.where(np.char.startswith(TAGS, "I"), -1e4, 0)
            back = np.zeros(scores.shape, np.int8)
            for i in range(1, x.shape[1]):
                step = best[:, :, None] + self.moves
                back[:, i] = step.argmax(1)
                best = np.where((i < lengths)[:, None], step.max(1) + scores[:, i], best)
            for row, (i, tag) in enumerate(zip(chosen, best.argmax(1))):
                path = [tag]
                for k in range(lengths[row] - 1, 0, -1):
                    path.append(back[row, k, path[-1]])
                out[i] = [TAGS[t] for t in reversed(path)]
        return out

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Model spans of a text, decoded around each trigger."""
        windows: list[list[int]] = []
        for m in TRIGGER.finditer(text):
            done = windows[-1][1] if windows else 0
            if m.end() + CONTEXT <= done:
                continue
            end = text.find(" ", min(len(text), m.end() + CONTEXT))
            start = m.start() - CONTEXT // 2
            for _ in range(2):  # a long word there has words before it that count too
                start = max(done, text.rfind(" ", done, max(done, start - CONTEXT // 2)) + 1)
            if windows and start <= done:
                windows[-1][1] = len(text) if end < 0 else end
            else:
                windows.append([start, len(text) if end < 0 else end])
        found: list[list] = []
        pieces = (piece for window in windows for piece in _pieces(text, *window))
        while batch := list(itertools.islice(pieces, 256)):
            for (tokens, skip, keep), tags in zip(batch, self.decode([token_features([t[0] for t in p[0]]) for p in batch])):
                for place, tag in zip(tokens[skip:keep], tags[skip:keep]):
                    if tag[0] == "B" or tag[0] == "I" and (not found or found[-1][0] != tag[2:]):
                        found.append([tag[2:], *place.span()])
                    elif tag[0] == "I":
                        found[-1][2] = place.end()
        for span in found:
            # An address takes in what stands right before it, as in "first.last at".
            while span[0] == "email_like" and span[1] and text[span[1] - 1] in LOCAL:
                span[1] -= 1
        return [tuple(f) for f in found if ESSENTIAL.search(text, f[1], f[2])]


def _pieces(text: str, start: int, end: int) -> Iterator[tuple[list[re.Match], int, int]]:
    """The tokens of a stretch of text in overlapping pieces, each with the range whose tags count."""
    held: list[re.Match] = []
    skip = 0
    for token in READ.finditer(text, start, end):
        if token[1]:
            continue
        held.append(token)
        if len(held) == PIECE:
            yield held, skip, PIECE - SEAM
            held, skip = held[-2 * SEAM :], SEAM
    if len(held) > skip:
        yield held, skip, len(held)


def example_table(rows: int = 600, seed: int = 7) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """The small labelled table the field is trained on: made-up sentences and their spans.

    Half of the values are personal data in loose forms; the others look
    alike and are not: versions, dates, prices, digests, strict forms that
    the patterns find.
    """
    rng = random.Random(seed)
    syllables = "an ber co da el fi gu ha in jo ka lo mi ne or pa ri so ta un ve wi".split()
    common = "at of in to the and at dot on for".split()
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 3)))
    filler = lambda: rng.choice(common) if rng.random() < 0.3 else word()
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    hexes = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    cased = lambda text: rng.choice([str, str, str.upper, str.title])(text)
    host = lambda: rng.choice([word(), word(), f"{word()}-{word()}"])
    ending = lambda: rng.choice(["com", "org", "net", "de", "fr", "example"])

    def written_out() -> str:
        """An address with "at" and "dot" as words, in any case and any brackets."""
        left, right = rng.choice([(" ", " "), (" ", " "), (" [", "] "), (" (", ") "), (" [ ", " ] "), (" ( ", " ) "), ("[", "]"), ("-", "-")])
        at, dot = rng.choice([("at", "dot"), ("at", "dot"), ("AT", "DOT"), ("At", "Dot")])
        at, dot = left + at + right, left + dot + right
        name = rng.choice([word(), word(), f"{word()}.{word()}", word() + dot + word()])
        return cased(name) + at + host() + rng.choice(["", "", dot + word()]) + dot + ending()

    personal = {
        "phone_like": [
            lambda: f"({digits(3)}) {digits(3)}-{digits(4)}",
            lambda: f"{digits(3)}-{digits(3)}-{digits(4)}",
            lambda: f"{digits(3)}.{digits(3)}.{digits(4)}",
            lambda: f"0{digits(3)} {digits(3)} {digits(4)}",
            lambda: f"0{digits(2)}/{digits(7)}",
        ],
        "email_like": [
            lambda: f"{word()} at {word()} dot {rng.choice(['com', 'org', 'net', 'example'])}",
            lambda: f"{word()}.{word()} [at] {word()} [dot] {rng.choice(['com', 'org', 'de'])}",
            lambda: f"{word()}(at){word()}.{rng.choice(['com', 'org', 'fr'])}",
            written_out,
            written_out,
            written_out,
        ],
        "id_like": [lambda: f"{digits(3)}-{digits(2)}-{digits(4)}"],
    }
    other = [
        lambda: f"version {rng.randint(1, 9)}.{rng.randint(0, 20)}",
        lambda: f"version {rng.randint(1, 9)}.",
        lambda: f"BY-NC {rng.randint(1, 5)}.0",
        lambda: f"{rng.randint(1900, 2050)}-{digits(2)}-{digits(2)}",
        lambda: f"{digits(2)}/{digits(2)}/{rng.randint(1900, 2050)}",
        lambda: f"{rng.randint(1, 999)},{digits(3)}.{digits(2)}",
        lambda: f'"{hexes(40)}"',
        lambda: f"{word()}={hexes(18)}",
        lambda: "AKIA" + "".join(rng.choice("ABCDEFGHIJKLMNOP234567") for _ in range(16)),
        lambda: digits(rng.randint(1, 9)),
        lambda: digits(16),
        lambda: f"{rng.randint(1, 255)}.{rng.randint(0, 255)}.{rng.randint(0, 255)}.{rng.randint(0, 255)}",
        lambda: f"{word()}.{digits(2)}@{word()}{digits(1)}.example.com",
        lambda: f"+{rng.randint(1, 99)} ({digits(3)}) {digits(3)}-{digits(4)}",
        lambda: f"{digits(2)} at {word()}",
        lambda: f"{digits(1)}:{digits(2)}",
    ]
    table = []
    for i in range(rows):
        before = " ".join(filler() + rng.choice(["", "", "", ",", "."]) for _ in range(rng.randint(0, 5)))
        after = " ".join(filler() + rng.choice(["", "", "", ",", "."]) for _ in range(rng.randint(0, 5)))
        kind = rng.choice(MODEL_KINDS) if i % 2 else None
        value = rng.choice(personal[kind])() if kind else rng.choice(other)()
        start = len(before) + bool(before)
        text = " ".join(filter(None, [before, value + rng.choice(["", "", ".", ","]), after]))
        table.append((text, [(kind, start, start + len(value))] if kind else []))
    return table


def find_personal(text: str, field: WordShapeField) -> list[tuple[str, int, int]]:
    """Pattern spans, and model spans that touch none of them, in order."""
    if not TRIGGER.search(text):
        return []
    strict = pattern_spans(text)
    loose = [s for s in field.spans(text) if all(s[2] <= p[1] or p[2] <= s[1] for p in strict)]
    return in_order(strict + loose, KINDS)


def scan(documents: DataFrame, examples: Iterable[tuple[str, list]] | None = None) -> DataFrame:
    """All columns of ``documents`` plus ``pii_spans``; the field is trained on ``examples`` first."""
    field = WordShapeField.train(example_table() if examples is None else examples)
    return with_spans(documents, "text", "pii_spans", lambda text: find_personal(text, field))


def report(documents: DataFrame) -> DataFrame:
    """Counts by pattern, a digest of the pattern spans and all spans, for every document."""
    found = scan(documents.select("doc_id", "text"))
    return summary(found.select("doc_id", F.col("pii_spans").alias("spans")), PATTERN_KINDS)


def mask(documents: DataFrame) -> DataFrame:
    """``documents`` with every span in ``text`` replaced by its kind, as in ``[phone]``.

    Documents without spans keep their text as it is, and null stays null. All
    columns come back under their names.
    """
    plain, named_back = plainly_named(documents, "text")
    found = scan(plain)
    # Overlapping spans (a card number inside a phone number) become one mask.
    merged = F.aggregate(
        "pii_spans",
        F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("done")),
        lambda a, s: F.when(s["end"] <= a["done"], a).otherwise(
            F.struct(
                F.concat(
                    a["out"],
                    F.when(
                        s["start"] >= a["done"],
                        F.concat(
                            F.substring(F.col("text"), a["done"] + 1, s["start"] - a["done"]),
                            F.lit("["),
                            s["kind"],
                            F.lit("]"),
                        ),
                    ).otherwise(""),
                ).alias("out"),
                s["end"].alias("done"),
            )
        ),
        lambda a: F.concat(a["out"], F.substring(F.col("text"), a["done"] + 1, F.length("text"))),
    )
    masked = F.when(F.size("pii_spans") > 0, merged).otherwise(F.col("text")).alias("text")
    return named_back(found.select(*[masked if c == "text" else c for c in plain.columns]))

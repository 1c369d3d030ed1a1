"""Secret scans: fixed patterns plus an assignment-aware reading of code and settings.

The scan reads ``name = value``, ``name: value``, ``"name": "value"`` and
``name := value`` wherever they stand, also with subscripts or a type after the
name (``env["NAME"] = value``, ``name: str = value``, ``name string = value``),
and the elements and key-value attributes of XML settings.
It resolves values that are the name of
an earlier constant (also ``$NAME`` and ``${NAME}``), and follows strings
joined by ``+``. Each literal gets the score of the most sensitive name it
reaches, times how much the literal looks like a credential. Literals from
``MIN_SCORE`` on are reported with kind ``literal``, next to the spans of the
fixed patterns, which always stay.

Null and empty texts have no spans. Each text is read whole, by itself.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame

from .spans import in_order, summary, with_spans

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal")
MIN_SCORE = 0.5

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")

# How sensitive a name is by the words in it; the highest counts.
NAME_SCORES = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "pwd": 0.9,
    "secret": 1.0,
    "credential": 0.9,
    "credentials": 0.9,
    "token": 0.9,
    "apikey": 1.0,
    "auth": 0.7,
    "bearer": 0.8,
    "signature": 0.6,
    "salt": 0.6,
}
# Names of two words that are sensitive together only.
PAIR_SCORES = {("api", "key"): 1.0, ("access", "key"): 0.9, ("private", "key"): 1.0, ("signing", "key"): 0.9}

_TERM = r"""(?:"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|\$\{?[A-Za-z_]\w*\}?|[^\s"',;(){}\[\]<>]+)"""
# Repeats that never give characters back (``*+``) keep long runs of blanks or letters to one pass.
_SUBSCRIPT = r"""\[[ \t]*+(?:"[^"\n]*+"|'[^'\n]*+'|[\w.$-]*+)[ \t]*+\]"""
# One type, such as str, &'static str, Optional[str], Map<string, string> or string | null.
_ONE_TYPE = r"""(?:&(?:'\w+[ \t]+)?(?:mut[ \t]+)?)?[A-Za-z_][\w.]*+(?:\[[^\]=\n:;"]*+\]+|<[^=\n>:;"]*+>+)?(?:\[\])?[?!]?"""
_TYPE_AFTER_COLON = rf""":[ \t]*{_ONE_TYPE}(?:[ \t]*\|[ \t]*{_ONE_TYPE})*(?:[ \t]+=(?![=>])|=(?=[ \t]*["']))"""
# Without a colon only types that hold text are told from other words.
_TYPE_AFTER_BLANK = r"""[ \t]+(?:(?i:as)[ \t]+)?(?:\*|\[\w*\])*(?i:string|byte|rune|text|n?(?:var)?char)\b(?:\(\w+\))?[ \t]*=(?![=>])"""
_ASSIGNMENT = re.compile(
    rf"""(?<![\w.-])["']?([A-Za-z_][\w.-]*+(?:{_SUBSCRIPT})*+)["']?\]?"""
    rf"""(?:{_TYPE_AFTER_BLANK}|[ \t]*(?:{_TYPE_AFTER_COLON}|:=|=>|=(?!=)|:(?!:|//)))"""
    rf"""[ \t]*({_TERM}(?:[ \t]*\+[ \t]*{_TERM})*)"""
)
# <name>value</name>, and key="name" value="value" inside a tag.
_ELEMENT = re.compile(r"<([A-Za-z_][\w.-]*+)(?:\s[^<>]*+)?>([^<>\s]++)</")
_SETTING = re.compile(r"""\b(?:key|name)=["']([^"'\n]*+)["']\s++value=["']([^"'\n]*+)["']""")
_TERMS = re.compile(_TERM)
_REFERENCE = re.compile(r"\$?\{?([A-Za-z_][\w.]*)\}?")
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def name_score(name: str) -> float:
    """Sensitivity of a variable, key or setting name, between 0 and 1."""
    words = [w.lower() for w in _WORDS.findall(name)]
    single = max((NAME_SCORES.get(w, 0.0) for w in words), default=0.0)
    return max([single, *(PAIR_SCORES.get(p, 0.0) for p in zip(words, words[1:]))])


def literal_score(value: str) -> float:
    """How much a literal looks like a credential: long, dense and without blanks."""
    if len(value) < 8 or re.search(r"\s", value) or value.isalpha() and value.islower():
        return 0.0
    counts, n = Counter(value), len(value)
    entropy = -sum(c / n * math.log2(c / n) for c in counts.values())
    return min(1.0, entropy / 3.0) * min(1.0, n / 12)


def assignments(text: str) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
    """Each assigned name with the literals (value, start, end) its value is made of.

    A value that names an earlier constant yields that constant's literals.
    """
    constants: dict[str, list[tuple[str, int, int]]] = {}
    for m in _ASSIGNMENT.finditer(text):
        literals = []
        for term in _TERMS.finditer(text, m.start(2), m.end(2)):
            word = term[0]
            reference = _REFERENCE.fullmatch(word)
            if word[0] in "\"'" and len(word) > 1:
                literals.append((word[1:-1], term.start() + 1, term.end() - 1))
            elif reference and reference[1] in constants:
                literals += constants[reference[1]]
            elif word != "+":
                literals.append((word, term.start(), term.end()))
        constants[m[1]] = literals
        yield m[1], literals
    for pattern in (_ELEMENT, _SETTING) if "<" in text else ():
        for m in pattern.finditer(text):
            yield m[1], [(m[2], *m.span(2))]


def sensitive_literals(text: str, min_score: float = MIN_SCORE) -> dict[tuple[int, int], float]:
    """Score of each literal (start, end) that some sensitive name is given."""
    scores: dict[tuple[int, int], float] = {}
    if "=" in text or ":" in text or "</" in text:
        for name, literals in assignments(text):
            if (sensitivity := name_score(name)) > 0:
                whole = literal_score("".join(value for value, _, _ in literals))
                if (score := sensitivity * whole) >= min_score:
                    for _, start, end in literals:
                        scores[start, end] = max(score, scores.get((start, end), 0.0))
    return scores


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans of all kinds in ``text``, in order."""
    spans = []
    if "=" in text or ":" in text:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans += [("literal", *place) for place in sensitive_literals(text)]
    return in_order(spans, KINDS)


def scan(documents: DataFrame) -> DataFrame:
    """doc_id and spans (array of kind, start, end) for every document."""
    return with_spans(documents.select("doc_id", "text"), "text", "spans", find_secrets).select("doc_id", "spans")


def report(documents: DataFrame) -> DataFrame:
    """Counts by pattern, a digest of the pattern spans and all spans, for every document."""
    return summary(scan(documents), PATTERN_KINDS)

"""Deadline columns: cutting the deadline text out of blocks, and reading it as a date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..profiles import DEADLINE_END
from .text import clean_text


def _alternation(markers: Sequence[str]) -> str:
    return "(?:" + "|".join(r"\Q" + m + r"\E" for m in markers) + ")"


def deadline_after_marker(
    text: Column, markers: Sequence[str], gate: Sequence[str] | None = None
) -> Column:
    """Struct ``(deadline, status)`` cut from a text block.

    The deadline is everything after the earliest marker (case ignored), cut
    before the first case-sensitive ``Guest Editors:``, and stripped; it runs
    across lines. ``gate`` optionally requires one of its case-sensitive forms
    to be present first. Status is ``ok``, ``no_marker`` or ``no_block``
    (no text at all). A marker followed by nothing gives ``''`` with ``ok``.
    """
    pattern = "(?is)" + _alternation(markers) + "(.*)"
    found = text.rlike("(?is)" + _alternation(markers))
    if gate:
        gated = F.lit(False)
        for g in gate:
            gated = gated | text.contains(g)
        found = found & gated
    rest = clean_text(F.regexp_extract(text, pattern, 1))
    value = clean_text(F.substring_index(rest, DEADLINE_END, 1))
    return (
        F.when(text.isNull(), F.struct(F.lit(None).cast("string").alias("deadline"), F.lit("no_block").alias("status")))
        .when(found, F.struct(value.alias("deadline"), F.lit("ok").alias("status")))
        .otherwise(F.struct(F.lit(None).cast("string").alias("deadline"), F.lit("no_marker").alias("status")))
    )


def deadline_from_blocks(blocks: Column) -> Column:
    """Deadline from a card's text blocks (``array<struct<text, has_strong, strong>>``).

    The first block whose text holds ``Submission deadline:`` and that has a
    ``strong`` gives that strong's text. Failing that, the first block holding
    ``Submission`` gives its text from that word on, after the last ``:``
    (all of it without one), stripped. Both tests are case-sensitive.
    """
    with_strong = F.get(
        F.filter(blocks, lambda b: b["text"].contains("Submission deadline:") & b["has_strong"]), 0
    )
    loose = F.get(F.filter(blocks, lambda b: b["text"].contains("Submission")), 0)["text"]
    from_word = F.substr(loose, F.instr(loose, "Submission"))
    after_colon = clean_text(F.substring_index(from_word, ":", -1))
    return F.when(with_strong.isNotNull(), with_strong["strong"]).otherwise(after_colon)


# Date forms read from free text; Month is an English month name, full or
# its first three letters, case ignored.
_MONTHS = (
    "january february march april may june july august september october november december"
).split()
_MONTH_ALT = "(" + "|".join(_MONTHS + [m[:3] for m in _MONTHS]) + ")"
_SP = r"[\s ]+"
DATE_FORMS = (
    # D Month YYYY
    ("dmy", r"(?i)(?<![0-9])([0-9]{1,2})" + _SP + _MONTH_ALT + r"(?![a-z])" + _SP + r"([0-9]{4})(?![0-9])"),
    # Month D, YYYY
    ("mdy", r"(?i)(?<![a-z])" + _MONTH_ALT + _SP + r"([0-9]{1,2}),[\s ]*([0-9]{4})(?![0-9])"),
    # YYYY-MM-DD
    ("iso", r"(?<![0-9])([0-9]{4})-([0-9]{2})-([0-9]{2})(?![0-9])"),
    # DD.MM.YYYY
    ("dot", r"(?<![0-9])([0-9]{2})\.([0-9]{2})\.([0-9]{4})(?![0-9])"),
)


def _month_number(name: Column) -> Column:
    abbrev = F.lower(F.substring(name, 1, 3))
    num = F.lit(None).cast("int")
    for i, m in enumerate(_MONTHS, start=1):
        num = F.when(abbrev == m[:3], F.lit(i)).otherwise(num)
    return num


def _ymd(y: Column, m: Column, d: Column) -> Column:
    s = F.concat_ws(
        "-",
        F.lpad(y.cast("string"), 4, "0"),
        F.lpad(m.cast("string"), 2, "0"),
        F.lpad(d.cast("string"), 2, "0"),
    )
    return F.try_to_date(s, "yyyy-MM-dd")


def deadline_date(text: Column) -> Column:
    """Calendar date written at the earliest position of a free-text deadline.

    Recognised forms: ``D Month YYYY``, ``Month D, YYYY``, ``YYYY-MM-DD`` and
    ``DD.MM.YYYY``; at equal positions the longer match wins. Surrounding
    words (``Extended to``, ``(extended)``, ``23:59 AoE``) are ignored. No
    date, or an impossible one (31 June), gives null.
    """
    candidates = []
    for kind, rx in DATE_FORMS:

        def g(i: int, rx: str = rx) -> Column:
            return F.regexp_extract(text, rx, i)

        if kind == "dmy":
            date = _ymd(g(3), _month_number(g(2)), g(1))
        elif kind == "mdy":
            date = _ymd(g(3), _month_number(g(1)), g(2))
        elif kind == "iso":
            date = _ymd(g(1), g(2), g(3))
        else:
            date = _ymd(g(3), g(2), g(1))
        pos = F.regexp_instr(text, F.lit(rx))
        candidates.append(
            F.when(
                pos > 0,
                F.struct(pos.alias("pos"), (-F.length(g(0))).alias("neg_len"), date.alias("date")),
            )
        )
    earliest = F.array_min(F.filter(F.array(*candidates), lambda c: c.isNotNull()))
    return F.when(text.isNotNull(), earliest["date"])

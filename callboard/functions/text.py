"""String column functions shared by the reports (all native Spark expressions)."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..profiles import CFP_KEYWORDS, UNICODE_WHITESPACE

# Scheme and authority of an absolute URL.
_ORIGIN_RE = r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_text(col: Column | str) -> Column:
    """Strip Unicode whitespace (Python's set) from both ends; inner whitespace stays."""
    return F.btrim(_c(col), F.lit(UNICODE_WHITESPACE))


def url_origin(url: Column | str) -> Column:
    """Scheme and host of a URL, lower-cased (``https://www.scidirect.example``); null if not absolute."""
    origin = F.regexp_extract(_c(url), _ORIGIN_RE, 1)
    return F.when(origin != "", F.lower(origin))


def is_absolute(href: Column | str) -> Column:
    h = _c(href)
    return h.startswith("http://") | h.startswith("https://")


def absolute_link(href: Column | str, origin: Column | str) -> Column:
    """Prefix the origin to a relative link; absolute links pass through; null stays null."""
    h = _c(href)
    base = F.lit(origin) if isinstance(origin, str) and "://" in origin else _c(origin)
    return F.when(h.isNull(), F.lit(None)).when(is_absolute(h), h).otherwise(F.concat(base, h))


def journal_name(text: Column | str) -> Column:
    """Text before the first bullet, stripped; the whole text if there is none."""
    return clean_text(F.substring_index(_c(text), "•", 1))


def contains_any(col: Column | str, terms: Iterable[str], ignore_case: bool = False) -> Column:
    c = F.lower(_c(col)) if ignore_case else _c(col)
    cond = F.lit(False)
    for t in terms:
        cond = cond | c.contains(t.lower() if ignore_case else t)
    return cond


def is_cfp_title(title: Column | str) -> Column:
    """True when the lower-cased title contains a call keyword as a substring (null title: false)."""
    t = _c(title)
    return F.coalesce(t.isNotNull() & contains_any(t, CFP_KEYWORDS, ignore_case=True), F.lit(False))


def truncate_text(col: Column | str, n: int, suffix: str = "") -> Column:
    """Cut to n characters, adding the suffix only when something was cut."""
    c = _c(col)
    cut = F.substring(c, 1, n)
    if suffix:
        cut = F.concat(cut, F.lit(suffix))
    return F.when(F.length(c) > n, cut).otherwise(c)


def form_encode(col: Column | str) -> Column:
    """HTML form encoding: ASCII letters, digits and ``-_.~`` stay, space is ``+``,
    every other byte of the UTF-8 form is ``%XX`` in upper-case hex.

    Spark's url_encode leaves ``*`` alone and escapes ``~``; both are fixed up.
    """
    enc = F.url_encode(_c(col))
    return F.replace(F.replace(enc, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


@F.pandas_udf(T.StringType())
def _normalize_titles(titles: pd.Series) -> pd.Series:
    return titles.map(
        lambda t: None if t is None else " ".join(unicodedata.normalize("NFKC", t).casefold().split())
    )


def normalize_title(col: Column | str) -> Column:
    """Unicode NFKC, full case folding, runs of Unicode whitespace to one space, stripped.

    Spark has no NFKC or full case folding, so this small step runs in an
    Arrow-batched Python UDF over title strings only.
    """
    return _normalize_titles(_c(col))

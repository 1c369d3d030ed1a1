"""Summary columns over ordered paragraph arrays (native higher-order functions).

A summary is built from a page's paragraphs: boilerplate paragraphs are
dropped, headings are skipped, then whole paragraphs are taken while their
lengths fit a character budget, with a short lead of paragraphs as the
fallback. Each publisher combines these steps under its own policy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..profiles import (
    SCIDIRECT_BOILERPLATE,
    SPRHUB_LEAD_PARAGRAPHS,
    SPRHUB_SUMMARY_TERMS,
    SPRHUB_TRUNCATION_SUFFIX,
    SUMMARY_BUDGET,
)
from .text import truncate_text


def _has_term(p: Column, terms: Sequence[str], ignore_case: bool) -> Column:
    text = F.lower(p) if ignore_case else p
    cond = F.lit(False)
    for t in terms:
        cond = cond | text.contains(t.lower() if ignore_case else t)
    return cond


def drop_boilerplate(paras: Column, terms: Sequence[str], ignore_case: bool = False) -> Column:
    """Remove paragraphs that contain any of the terms."""
    return F.filter(paras, lambda p: ~_has_term(p, terms, ignore_case))


def skip_headings(paras: Column, terms: Sequence[str]) -> Column:
    """Replace a paragraph that starts with a term (case ignored) by the next one.

    The replacement is not checked again, so of two headings in a row the
    second is kept; a heading in last position stays.
    """
    n = F.size(paras)

    def starts(p: Column) -> Column:
        low = F.lower(p)
        cond = F.lit(False)
        for t in terms:
            cond = cond | low.startswith(t.lower())
        return cond

    indexed = F.transform(paras, lambda p, i: F.struct(p.alias("p"), i.alias("i")))
    init = F.struct(
        F.array().cast("array<string>").alias("out"), F.lit(False).alias("skip")
    )

    def step(acc: Column, x: Column) -> Column:
        take_next = starts(x["p"]) & (x["i"] < n - 1)
        return (
            F.when(acc["skip"], F.struct(acc["out"].alias("out"), F.lit(False).alias("skip")))
            .when(
                take_next,
                F.struct(
                    F.array_append(acc["out"], F.element_at(paras, x["i"] + 2)).alias("out"),
                    F.lit(True).alias("skip"),
                ),
            )
            .otherwise(
                F.struct(F.array_append(acc["out"], x["p"]).alias("out"), F.lit(False).alias("skip"))
            )
        )

    return F.when(paras.isNotNull(), F.aggregate(indexed, init, step, lambda acc: acc["out"]))


def budget_count(paras: Column, budget: int = SUMMARY_BUDGET) -> Column:
    """How many leading whole paragraphs fit: lengths summed stay at most the budget.

    Joining spaces are not counted, and the walk stops at the first paragraph
    that overflows. Empty paragraphs count as taken.
    """
    init = F.struct(F.lit(0).alias("total"), F.lit(0).alias("n"), F.lit(False).alias("stop"))

    def step(acc: Column, p: Column) -> Column:
        total = acc["total"] + F.length(p)
        overflow = acc["stop"] | (total > budget)
        return F.when(
            overflow, F.struct(acc["total"].alias("total"), acc["n"].alias("n"), F.lit(True).alias("stop"))
        ).otherwise(F.struct(total.alias("total"), (acc["n"] + 1).alias("n"), F.lit(False).alias("stop")))

    return F.aggregate(paras, init, step, lambda acc: acc["n"])


def budget_summary(paras: Column, budget: int = SUMMARY_BUDGET) -> Column:
    """The budget prefix joined by one space; null when the prefix is empty or paras is null."""
    n = budget_count(paras, budget)
    return F.when(n > 0, F.array_join(F.slice(paras, 1, n), " "))


def lead_summary(paras: Column, k: int) -> Column:
    """The first k paragraphs joined by one space; null when there are none."""
    return F.when(F.size(paras) > 0, F.array_join(F.slice(paras, 1, k), " "))


def _pair(summary: Column, status: str, source: str | None = None) -> Column:
    return F.struct(
        summary.cast("string").alias("summary"),
        F.lit(status).alias("status"),
        F.lit(source).cast("string").alias("source"),
    )


def sprhub_summary(has_ready: Column, body_paras: Column, page_paras: Column) -> Column:
    """link.sprhub policy, as struct ``(summary, status, source)``.

    Not ready (no ``c-list-bullets`` element): null, ``not_ready``. Otherwise
    the body paragraphs with headings skipped, under the 500-character
    budget (``ok``); when that gives nothing, the first three page paragraphs
    free of the terms, cut to 500 characters plus ``...`` (``fallback``);
    else null, ``no_text``.
    """
    walked = skip_headings(body_paras, SPRHUB_SUMMARY_TERMS)
    n = F.coalesce(budget_count(walked), F.lit(0))
    main = F.array_join(F.slice(walked, 1, n), " ")
    rest = drop_boilerplate(page_paras, SPRHUB_SUMMARY_TERMS, ignore_case=True)
    lead = truncate_text(lead_summary(rest, SPRHUB_LEAD_PARAGRAPHS), SUMMARY_BUDGET, SPRHUB_TRUNCATION_SUFFIX)
    return (
        F.when(~has_ready, _pair(F.lit(None), "not_ready"))
        .when(body_paras.isNotNull() & (n > 0), _pair(main, "ok", "container"))
        .when(F.coalesce(F.size(rest), F.lit(0)) > 0, _pair(lead, "fallback", "page"))
        .otherwise(_pair(F.lit(None), "no_text"))
    )


def scidirect_summary(
    has_container: Column, container_paras: Column, first_para: Column, updates_first_para: Column
) -> Column:
    """scidirect policy, as struct ``(summary, status, source)``.

    No container: null, ``no_block`` (no fallback). Otherwise the container
    paragraphs without boilerplate under the 500-character budget
    (``ok``/``container``); when that prefix is empty, the page's first
    paragraph cut to 500 characters (``ok``/``page``), then the first
    paragraph of the updates body; else null, ``no_text``.
    """
    kept = drop_boilerplate(container_paras, SCIDIRECT_BOILERPLATE)
    n = F.coalesce(budget_count(kept), F.lit(0))
    main = F.array_join(F.slice(kept, 1, n), " ")
    return (
        F.when(~has_container, _pair(F.lit(None), "no_block"))
        .when(n > 0, _pair(main, "ok", "container"))
        .when(first_para.isNotNull(), _pair(truncate_text(first_para, SUMMARY_BUDGET), "ok", "page"))
        .when(updates_first_para.isNotNull(), _pair(truncate_text(updates_first_para, SUMMARY_BUDGET), "ok", "page"))
        .otherwise(_pair(F.lit(None), "no_text"))
    )

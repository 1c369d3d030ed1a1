"""Queries across the six layout reports: one call table and what is built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from ..functions.deadlines import deadline_date
from ..functions.text import clean_text, normalize_title
from ..profiles import LABELS
from . import listings as L
from . import springer as S

REPORT_NAMES = (
    "springer_seed_cfps",
    "springer_search_cfps",
    "elsevier_cfps",
    "ieee_cfps",
    "wiley_issues",
    "bigdata_special_issues",
)
SHARED_COLUMNS = ("journal", "title", "link", "deadline", "summary")
# Report columns that carry the call's deadline (Wiley's details is not one).
DEADLINE_COLUMN = {name: "deadline" for name in REPORT_NAMES if name != "wiley_issues"}


def layout_reports(
    watchlist: DataFrame, searches: DataFrame, listings: DataFrame, snapshots: DataFrame
) -> dict[str, DataFrame]:
    """The six layout reports over the same inputs, by report name."""
    return {
        "springer_seed_cfps": S.springer_seed_cfps(watchlist, snapshots),
        "springer_search_cfps": S.springer_search_cfps(searches, listings, snapshots),
        "elsevier_cfps": L.elsevier_cfps(listings, snapshots),
        "ieee_cfps": L.ieee_cfps(listings),
        "wiley_issues": L.wiley_issues(listings),
        "bigdata_special_issues": L.bigdata_special_issues(snapshots),
    }


def _unlabel(report: str, column: str, value) -> F.Column:
    labels = LABELS.get(report, {}).get(column, ())
    return F.when(~value.isin(*labels), value) if labels else value


def all_cfps_from(reports: dict[str, DataFrame], extra: tuple[str, ...] = ()) -> DataFrame:
    """Union of the reports on shared columns and ``extra``; missing-value labels become null."""
    parts = []
    for name in REPORT_NAMES:
        df = reports[name]
        cols = [F.lit(name).alias("source")]
        for col in SHARED_COLUMNS:
            if col == "deadline" and name not in DEADLINE_COLUMN:
                value = F.lit(None).cast("string")
            elif col in df.columns:
                value = _unlabel(name, col, F.col(col))
            else:
                value = F.lit(None).cast("string")
            cols.append(value.alias(col))
        parts.append(df.select(*cols, *extra))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def all_cfps(watchlist, searches, listings, snapshots) -> DataFrame:
    """Every call of the six layout reports in one table with shared columns."""
    return all_cfps_from(layout_reports(watchlist, searches, listings, snapshots))


def missing_field_counts(watchlist, searches, listings, snapshots) -> DataFrame:
    """Per report and string column: rows, label values, empty strings and nulls."""
    reports = layout_reports(watchlist, searches, listings, snapshots)
    parts = []
    for name in REPORT_NAMES:
        df = reports[name]
        string_cols = [
            f.name
            for f in df.schema.fields
            if f.dataType.simpleString() == "string" and not f.name.endswith("_status")
        ]
        aggs = [F.count("*").alias("rows")]
        for c in string_cols:
            labels = LABELS.get(name, {}).get(c, ())
            aggs += [
                F.count_if(F.col(c).isin(*labels) if labels else F.lit(False)).alias(f"{c}__labelled"),
                F.count_if(F.col(c) == "").alias(f"{c}__empty"),
                F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            ]
        wide = df.agg(*aggs)
        stack = ", ".join(
            f"'{c}', `{c}__labelled`, `{c}__empty`, `{c}__nulls`" for c in string_cols
        )
        parts.append(
            wide.selectExpr(
                f"'{name}' as source",
                "rows",
                f"stack({len(string_cols)}, {stack}) as (column_name, labelled, empty, nulls)",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "source",
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("labelled").cast("bigint"),
        F.col("empty").cast("bigint"),
        F.col("nulls").cast("bigint"),
    )


def summary_quality_from(cfps: DataFrame) -> DataFrame:
    rows = cfps.where(F.col("source").isin("springer_search_cfps", "elsevier_cfps", "ieee_cfps"))
    n = F.length("summary")
    return rows.groupBy("source").agg(
        F.count("*").alias("call_rows"),
        F.count("summary").alias("with_summary"),
        F.count_if(F.col("summary") == "").alias("empty"),
        F.avg(n).alias("avg_chars"),
        F.max(n).cast("int").alias("max_chars"),
        F.count_if(n > 500).alias("over_500"),
    )


def deadline_dates_from(cfps: DataFrame) -> DataFrame:
    """Each distinct non-null deadline text with the date read from it."""
    d = cfps.where(F.col("deadline").isNotNull()).select("deadline").distinct()
    return d.select("deadline", deadline_date(F.col("deadline")).alias("deadline_date")).withColumn(
        "parsed", F.col("deadline_date").isNotNull()
    )


def _dated(cfps: DataFrame) -> DataFrame:
    """Calls with the date read from their own deadline text; no join, as many calls share a text.

    The calls are written first, so that the date rules do not unfold inside
    the plan of each report.
    """
    return materialize(cfps, "calls").withColumn("deadline_date", deadline_date(F.col("deadline")))


def upcoming_deadlines_from(cfps: DataFrame, as_of: str = "2026-07-04", days: int = 60) -> DataFrame:
    start = F.to_date(F.lit(as_of))
    return _dated(cfps).where(
        (F.col("deadline_date") >= start) & (F.col("deadline_date") <= F.date_add(start, days))
    ).select(
        "source",
        "journal",
        "title",
        "link",
        "deadline",
        "deadline_date",
        F.datediff("deadline_date", start).cast("int").alias("days_left"),
    )


def cfps_per_journal_from(cfps: DataFrame) -> DataFrame:
    rows = cfps.where(F.col("journal").isNotNull()).withColumn("journal", clean_text("journal"))
    return _dated(rows).groupBy("journal").agg(
        F.count("*").alias("call_rows"),
        F.count_distinct("link").alias("distinct_links"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.count_if(F.col("deadline_date").isNotNull()).alias("with_deadline"),
    )


def cfps_by_deadline_month_from(cfps: DataFrame) -> DataFrame:
    dated = _dated(cfps).where(F.col("deadline_date").isNotNull())
    return dated.groupBy("source", F.trunc("deadline_date", "month").alias("month")).agg(
        F.count_distinct("link").alias("calls"), F.count("*").alias("call_rows")
    )


def top_journals_by_cfps_from(cfps: DataFrame, k: int = 10) -> DataFrame:
    rows = cfps.where(F.col("journal").isNotNull() & F.col("link").isNotNull()).withColumn(
        "journal", clean_text("journal")
    )
    counts = rows.groupBy("source", "journal").agg(F.count_distinct("link").alias("calls"))
    rank = F.row_number().over(Window.partitionBy("source").orderBy(F.desc("calls"), F.asc("journal")))
    return (
        counts.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("source", F.col("rank").cast("int"), "journal", "calls")
    )


def _normalized(cfps: DataFrame) -> DataFrame:
    return cfps.where(F.col("title").isNotNull() & F.col("link").isNotNull()).withColumn(
        "norm_title", normalize_title(F.col("title"))
    )


def duplicate_cfp_titles_from(cfps: DataFrame) -> DataFrame:
    rows = _normalized(cfps)
    return (
        rows.groupBy("norm_title")
        .agg(
            F.count_distinct("link").alias("links"),
            F.array_sort(F.collect_set("source")).alias("sources"),
            F.array_sort(F.collect_set("link")).alias("examples"),
        )
        .where(F.col("links") >= 2)
    )


def title_words(col: F.Column) -> F.Column:
    """Maximal runs of Unicode letters and digits."""
    return F.filter(F.split(col, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def title_term_counts_from(cfps: DataFrame, k: int = 50, min_len: int = 3) -> DataFrame:
    rows = _normalized(cfps).select("link", F.explode(title_words(F.col("norm_title"))).alias("term"))
    counts = (
        rows.where(F.length("term") >= min_len)
        .groupBy("term")
        .agg(F.count_distinct("link").alias("links"))
    )
    top = counts.orderBy(F.desc("links"), F.asc("term")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("links"), F.asc("term"))).cast("int").alias("rank"),
        "term",
        "links",
    )


def near_duplicate_titles_per_journal_from(cfps: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of links of one journal whose title word sets have Jaccard similarity >= threshold.

    Exact similarity join by prefix filtering: words are ordered by their
    frequency in the journal (rarest first), and each link indexes only its
    first ``n - ceil(threshold * n) + 1`` words. Two sets reaching the
    threshold always share a word of their prefixes, so candidates come from
    rare words only, never from all pairs of a journal. A size filter and an
    exact Jaccard check on the full word sets follow.
    """
    rows = _normalized(cfps).where(F.col("journal").isNotNull()).withColumn("journal", clean_text("journal"))
    # A link has one title, its smallest, in every journal that lists it.
    per_link = rows.groupBy("link").agg(F.min("norm_title").alias("norm_title"), F.collect_set("journal").alias("journals"))
    per_link = per_link.select(F.explode("journals").alias("journal"), "link", "norm_title")
    words = per_link.select(
        "journal", "link", F.array_distinct(title_words(F.col("norm_title"))).alias("words")
    ).withColumn("n", F.size("words")).where(F.col("n") > 0)
    # The words are read six times below; without this, so are the reports.
    words = materialize(words, "title-words")
    posting = words.select("journal", "link", "n", F.explode("words").alias("word"))
    freq = posting.groupBy("journal", "word").agg(F.count("*").alias("freq"))
    prefix_len = F.col("n") - F.ceil(F.col("n") * threshold - 1e-9) + 1
    ranked = posting.join(freq, ["journal", "word"]).withColumn(
        "r", F.row_number().over(Window.partitionBy("journal", "link").orderBy("freq", "word"))
    )
    prefix = ranked.where(F.col("r") <= prefix_len).select("journal", "link", "n", "word")
    a, b = prefix.alias("a"), prefix.alias("b")
    candidates = (
        a.join(
            b,
            (F.col("a.journal") == F.col("b.journal"))
            & (F.col("a.word") == F.col("b.word"))
            & (F.col("a.link") < F.col("b.link"))
            & (F.col("b.n") >= F.col("a.n") * threshold - 1e-9)
            & (F.col("a.n") >= F.col("b.n") * threshold - 1e-9),
        )
        .select(F.col("a.journal").alias("journal"), F.col("a.link").alias("link_a"), F.col("b.link").alias("link_b"))
        .distinct()
    )
    wa = words.select("journal", F.col("link").alias("link_a"), F.col("words").alias("wa"))
    wb = words.select("journal", F.col("link").alias("link_b"), F.col("words").alias("wb"))
    checked = candidates.join(wa, ["journal", "link_a"]).join(wb, ["journal", "link_b"])
    inter = F.size(F.array_intersect("wa", "wb"))
    union = F.size(F.array_union("wa", "wb"))
    return checked.select(
        "journal", "link_a", "link_b", (inter / union).alias("similarity")
    ).where(F.col("similarity") >= threshold - 1e-12)

"""Quality rules: text statistics, fixed limits and a learned decision list.

Everything on the data path is a Spark SQL expression. The decision list is
learned by sequential covering: a rule is a conjunction of thresholds on the
statistics that marks low-quality documents; it is grown on two thirds of the
labelled rows, pruned on the rest, and the rows it covers are set aside
before the next rule is grown. Spark counts labels by statistic and threshold
bin; only those counts (their number is fixed) reach the driver. The finished
list is an ordered ``CASE WHEN`` expression.

Nulls and odd rows: a null text has no words and fails the fixed limits;
labelled rows with a null label are ignored; without any labelled row the
list is empty and only the fixed limits decide.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from .batches import plainly_named

WHITE_SPACE = " \t\n\x0b\f\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# What a rule may put a threshold on; see ``features``.
FEATURES = (
    "symbol_share",
    "bang_share",
    "upper_share",
    "repeat_share",
    "dup_line_share",
    "mean_word_chars",
    "n_words",
)


def with_statistics(frame: DataFrame, text: str) -> DataFrame:
    """``frame`` plus a struct column ``quality_stats`` with the counts of column ``text``.

    Words are runs of anything but space, tab to carriage return.
    ``n_repeat_words`` counts the words inside three-word windows that occur
    at least twice in the text. Windows are compared by a 64-bit hash, and
    their positions are only sorted for texts in which a window repeats.
    """
    kept = frame.columns
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(WHITE_SPACE))
    step = frame.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        F.coalesce(F.col(text), F.lit("")).alias("body"),
        F.when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
        .alias("words"),
        F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]")).alias(
            "lines"
        ),
    )
    word = lambda i: F.get(F.col("words"), i)
    step = step.select(
        "*",
        F.when(
            F.size("words") >= 3,
            F.transform(
                F.slice("words", 1, F.size("words") - 2), lambda w, i: F.xxhash64(w, word(i + 1), word(i + 2))
            ),
        )
        .otherwise(F.array().cast("array<bigint>"))
        .alias("windows"),
    )
    step = step.select(
        "*",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).alias("by_hash"),
    )
    neighbour = lambda i: F.get(F.col("by_hash"), i)["h"]
    step = step.select(
        "*",
        F.array_sort(
            F.transform(
                F.filter(
                    "by_hash",
                    lambda p, i: F.coalesce(p["h"] == neighbour(i - 1), F.lit(False))
                    | F.coalesce(p["h"] == neighbour(i + 1), F.lit(False)),
                ),
                lambda p: p["i"],
            )
        ).alias("starts"),
    )
    # A window covers three words, less where the next one begins earlier.
    covered = F.aggregate(
        F.transform("starts", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1) - p, F.lit(3)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    return step.select(
        "row.*",
        F.struct(
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("body", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
            F.regexp_count("body", F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
            F.regexp_count("body", F.lit("!")).cast("long").alias("n_bangs"),
        ).alias("quality_stats"),
    )


def features(stats: str = "quality_stats") -> dict[str, Column]:
    """The values that rules compare with thresholds, from a statistics struct; never null."""
    s = lambda name: F.col(f"{stats}.{name}").cast("double")
    share = lambda part, whole: s(part) / F.greatest(s(whole), F.lit(1.0))
    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "bang_share": share("n_bangs", "word_chars"),
        "upper_share": share("n_upper", "word_chars"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "mean_word_chars": share("word_chars", "n_words"),
        "n_words": s("n_words"),
    }


def fails_limits(stats: str = "quality_stats") -> Column:
    """Fixed limits: fewer than 50 words, or more than half of them in repeated windows."""
    n = F.col(f"{stats}.n_words")
    return (n < 50) | (100 * F.col(f"{stats}.n_repeat_words") > 50 * n)


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` or, with ``above`` false, ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self, values: dict[str, Column]) -> Column:
        value = values[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """Documents that meet all conditions are of low quality."""

    conditions: tuple[Condition, ...]
    covered: int
    precision: float

    def __str__(self) -> str:
        parts = [f"{c.feature} {'>' if c.above else '<='} {c.threshold:.4g}" for c in self.conditions]
        return f"{' and '.join(parts)} -> low quality ({self.covered} rows, precision {self.precision:.3f})"


def verdict(rules: list[Rule], stats: str = "quality_stats") -> Column:
    """True where no rule applies: the list as one ordered conditional expression."""
    values, out = features(stats), None
    for rule in rules:
        meets = F.lit(True)
        for c in rule.conditions:
            meets = meets & c.column(values)
        out = F.when(meets, F.lit(False)) if out is None else out.when(meets, F.lit(False))
    return F.lit(True) if out is None else out.otherwise(F.lit(True))


def learn_rules(
    labelled: DataFrame,
    label: str,
    max_rules: int = 8,
    max_conditions: int = 3,
    bins: int = 32,
    min_precision: float = 0.95,
    min_covered: int = 5,
) -> list[Rule]:
    """Learn a decision list from rows with ``quality_stats`` and ``label`` (0 low, 1 good).

    A rule is kept when, on the rows held back for pruning, it is right at
    least ``min_precision`` of the time and covers ``min_covered`` rows.
    """
    values = features()
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        (F.col(label) == 0).cast("int").alias("bad"),
        *[values[f].alias(f) for f in FEATURES],
    )
    rows = materialize(rows, "quality-labelled")
    points = [(i + 0.5) / bins for i in range(bins)]
    # Thresholds come from both classes, so that a rare class has its own.
    cuts = rows.groupBy("bad").agg(*[F.percentile_approx(f, points, 10_000).alias(f) for f in FEATURES]).collect()
    if len(cuts) < 2:
        return []
    edges = {f: sorted({float(v) for r in cuts for v in r[f]}) for f in FEATURES}
    bin_of = lambda f: F.size(F.filter(F.array(*map(F.lit, edges[f])), lambda t: t < F.col(f)))
    # The split depends on the values only, so a rerun learns the same list.
    rows = materialize(
        rows.select(
            "bad",
            (F.pmod(F.xxhash64(*FEATURES, "bad"), F.lit(3)) == 0).alias("held"),
            *[bin_of(f).cast("short").alias(f) for f in FEATURES],
        )
        .groupBy("bad", "held", *FEATURES)
        .agg(F.count("*").alias("n")),
        "quality-binned",
    )

    # A condition on bins: (feature, above, k) holds for bin > k or bin <= k.
    test = lambda c: F.col(c[0]) > c[2] if c[1] else F.col(c[0]) <= c[2]

    def counts(left: Column, rule: list) -> dict:
        """(rows, bad rows) by split, feature and bin, among the rows left that meet ``rule``."""
        meets = left
        for c in rule:
            meets = meets & test(c)
        cells = F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.col(f).alias("b")) for f in FEATURES]))
        found = (
            rows.where(meets)
            .select("held", "bad", "n", cells.alias("cell"))
            .groupBy("held", "cell.f", "cell.b")
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("bad")).alias("bad"))
            .collect()
        )
        return {(r["held"], r["f"], r["b"]): (r["n"], r["bad"]) for r in found}

    def total(table: dict, held: bool, keep=lambda b: True, feature: str = FEATURES[0]) -> tuple[int, int]:
        hits = [v for (h, f, b), v in table.items() if h == held and f == feature and keep(b)]
        return sum(n for n, _ in hits), sum(bad for _, bad in hits)

    left, rules = F.lit(True), []
    while len(rules) < max_rules:
        rule, grown = [], []
        table = counts(left, rule)
        if not total(table, False)[1]:
            break
        while len(rule) < max_conditions:
            n0, bad0 = total(table, False)
            if bad0 == n0:
                break
            best = None
            for f in FEATURES:
                for k in range(len(edges[f])):
                    for above in (True, False):
                        n, bad = total(table, False, (lambda b, k=k, above=above: (b > k) == above), f)
                        if n == n0 or not bad:
                            continue
                        # Precision with a prior of two rows, then coverage.
                        score = (bad / (n + 2), bad)
                        if best is None or score > best[0]:
                            best = (score, (f, above, k))
            if best is None or (rule and best[0][0] <= bad0 / (n0 + 2)):
                break
            rule.append(best[1])
            table = counts(left, rule)
            grown.append((list(rule), total(table, True)))
        # Prune: the shortest prefix that is as precise on the held-back rows as any.
        good = [(bad / n, -len(r), r, n) for r, (n, bad) in grown if n >= min_covered and bad >= min_precision * n]
        if not good:
            break
        precision, _, chosen, covered = max(good, key=lambda g: g[:2])
        conditions = tuple(Condition(f, above, edges[f][k]) for f, above, k in chosen)
        rules.append(Rule(conditions, int(covered), float(precision)))
        meets = F.lit(True)
        for c in chosen:
            meets = meets & test(c)
        left = left & ~meets
    return rules


def assess(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """One row per document: counts, ``base_failed`` (fixed limits) and ``kept``.

    ``labels`` has doc_id and quality. The statistics are written once and
    serve both for learning and for the verdicts.
    """
    stats = materialize(
        with_statistics(documents.select("doc_id", "text"), "text").select("doc_id", "quality_stats"), "quality-stats"
    )
    rules = learn_rules(stats.join(labels.select("doc_id", "quality"), "doc_id"), "quality", **options)
    return stats.select(
        "doc_id",
        *[F.col(f"quality_stats.{c}") for c in COUNTS],
        fails_limits().alias("base_failed"),
        (~fails_limits() & verdict(rules)).alias("kept"),
    )


def keep_good(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that pass the fixed limits and the learned list, all columns as they came.

    Documents and statistics are written once and read again: Spark would
    otherwise push the filter into the statistics and work them out anew for
    every word.
    """
    plain, named_back = plainly_named(documents, "doc_id", "text")
    scored = materialize(with_statistics(plain, "text"), "quality-documents")
    rules = learn_rules(scored.select("doc_id", "quality_stats").join(labels.select("doc_id", "quality"), "doc_id"), "quality", **options)
    return named_back(scored.where(~fails_limits() & verdict(rules)))

"""Exporting a report with its sheet headers, in discovery order, and reading it back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..profiles import REPORT_HEADERS
from .numbering import number_as_read

# Discovery order of each report: seed or search page, then card.
REPORT_ORDER: dict[str, tuple[str, ...]] = {
    "springer_seed_cfps": ("line_no", "card_pos"),
    "springer_search_cfps": ("search_id", "page_no", "journal_pos", "card_pos"),
    "elsevier_cfps": ("search_id", "page_no", "page_id", "card_pos"),
    "ieee_cfps": ("search_id", "page_no", "page_id", "card_pos"),
    "wiley_issues": ("search_id", "page_no", "page_id", "card_pos"),
    "bigdata_special_issues": ("url", "item_pos"),
}

# CSV options that keep '' and ' ' apart from null and survive embedded newlines.
CSV_NULL = "\\N"
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "true",
    "nullValue": CSV_NULL,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": CSV_NULL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A text that looks like the null mark gets one more backslash in the file.
_LIKE_NULL = r"^\\+N$"


def with_listing_order(report: DataFrame, listings: DataFrame) -> DataFrame:
    """``report`` plus the search and page number of each row's listing page, which its order needs."""
    pages = listings.groupBy("page_id").agg(F.min(F.struct("search_id", "page_no")).alias("page"))
    return report.join(pages, "page_id").select(*[report[c] for c in report.columns], "page.search_id", "page.page_no")


def with_headers(df: DataFrame, report: str, order_by: Sequence[str] | None = None) -> DataFrame:
    """The report's columns renamed to its sheet headers, sorted in discovery order."""
    return df.orderBy(*(order_by or REPORT_ORDER[report])).select(*[F.col(c).alias(h) for c, h in REPORT_HEADERS[report]])


def report_export(df: DataFrame, path: str, report: str, fmt: str = "csv", order_by: Sequence[str] | None = None) -> None:
    """Write a report with its headers, no index column, in discovery order."""
    out = with_headers(df, report, order_by)
    if fmt == "csv":
        marked = {h: F.when(F.col(h).rlike(_LIKE_NULL), F.concat(F.lit("\\"), h)).otherwise(F.col(h)) for h in out.columns}
        out.withColumns(marked).write.options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        out.write.format(fmt).save(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A report written as CSV, with nulls, empty texts and white space as they were."""
    sheet = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    return sheet.withColumns(
        {h: F.when(F.col(h).rlike(_LIKE_NULL), F.substring(h, 2, 2**31 - 1)).otherwise(F.col(h)) for h in sheet.columns}
    )


class SheetMismatch(ValueError):
    """A sheet does not read back as the report it was written from."""


def sheet_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a report written as CSV: ``row_no, cells``; row 0 holds the headers, the others follow in sheet order."""
    sheet = read_report(spark, path)
    header = spark.range(1).select(F.col("id").alias("row_no"), F.array(*map(F.lit, sheet.columns)).alias("cells"))
    rows = sheet.select(F.array(*[F.col(f"`{c}`") for c in sheet.columns]).alias("cells"))
    return header.unionByName(number_as_read(rows, "row_no", first=1))


def check_sheet(lines: DataFrame, rows: DataFrame, report: str) -> None:
    """Raise ``SheetMismatch`` unless ``lines`` hold the headers of ``report`` and each of ``rows``, as often as it occurs."""
    columns, headers = zip(*REPORT_HEADERS[report])
    expected = rows.select(F.array(*columns).alias("cells"), F.lit(1).alias("n"))
    found = lines.select("cells", F.lit(-1).alias("n"))
    header = lines.sparkSession.range(1).select(F.array(*map(F.lit, headers)).alias("cells"), F.lit(1).alias("n"))
    wrong = expected.unionByName(header).unionByName(found).groupBy("cells").agg(F.sum("n").alias("n")).where("n <> 0")
    if not wrong.isEmpty():
        raise SheetMismatch(f"{report}: the sheet differs from the report, for example in {wrong.first()}")

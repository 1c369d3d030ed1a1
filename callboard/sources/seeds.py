"""Watch-list seeds and search frontiers: the URLs a report starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_text, form_encode
from ..operators.numbering import number_as_read


def seed_scan(watchlist: DataFrame) -> DataFrame:
    """Clean seeds ``(line_no, url)``: stripped of Unicode whitespace, blanks dropped.

    Order (``line_no``) and repeated URLs are kept; a trailing ``/`` or inner
    characters are not touched, so ``x/`` and ``x`` stay different seeds.
    """
    return (
        watchlist.select("line_no", clean_text("url").alias("url"))
        .where(F.col("url") != "")
    )


def read_seed_file(spark: SparkSession, path: str) -> DataFrame:
    """A watch list kept as text, one URL per line, as the table ``(line_no, url)`` that the reports read.

    ``line_no`` counts all lines from 0, blank ones too. A line ends at a line
    feed, a carriage return or both together; the rest of it stays as written
    (``seed_scan`` cleans it). ``path`` is a file, or a folder written by
    ``write_seed_file``.
    """
    return number_as_read(spark.read.text(path).select(F.col("value").alias("url")), "line_no")


def write_seed_file(watchlist: DataFrame, path: str) -> None:
    """Write the urls of a watch list in order of ``line_no``, one per line, as text below ``path``."""
    watchlist.orderBy("line_no").select("url").write.text(path)


def search_frontier(searches: DataFrame) -> DataFrame:
    """Expand each saved search into its listing page URLs ``(search_id, page_no, url)``.

    Page n of a search is ``base_url``, then ``&`` if it already holds a
    ``?`` else ``?``, then the facets in order as form-encoded ``name=value``
    pairs joined by ``&``, then ``&page=n`` (``page=n`` alone without facets).
    A literal ``{}`` in the base URL is kept as written.
    """
    pairs = F.transform(
        "facets", lambda f: F.concat(f["name"], F.lit("="), form_encode(f["value"]))
    )
    joined = F.array_join(pairs, "&")
    has_facets = F.coalesce(F.size("facets"), F.lit(0)) > 0
    sep = F.when(F.col("base_url").contains("?"), F.lit("&")).otherwise(F.lit("?"))
    prefix = F.concat(
        F.col("base_url"),
        sep,
        F.when(has_facets, F.concat(joined, F.lit("&page="))).otherwise(F.lit("page=")),
    )
    return (
        searches.where(F.col("max_pages") >= 1)
        .select("search_id", prefix.alias("prefix"), F.explode(F.sequence(F.lit(1), F.col("max_pages"))).alias("page_no"))
        .select(
            "search_id",
            F.col("page_no").cast("int").alias("page_no"),
            F.concat("prefix", F.col("page_no").cast("string")).alias("url"),
        )
    )

"""Pages saved from a browser as HTML files, read into the page table that the reports use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import with_capture_defaults


def read_saved_pages(listed: DataFrame, folder: str) -> DataFrame:
    """The files of ``folder`` that ``listed`` names (columns ``file``, ``url`` and any others), as captures.

    Adds page_id (a hash of the file's name), html (the file's UTF-8 text as it
    is), fetched_at (when the file was saved), status and error. Unlisted files
    are left out. Spark's reader passes over empty files, so a listed file that
    it does not return has the text '' and no fetched_at: list saved files only.
    """
    files = listed.sparkSession.read.format("binaryFile").load(folder).select(
        F.regexp_extract("path", "[^/]*$", 0).alias("file"),
        F.col("content").cast("string").alias("html"),
        F.col("modificationTime").alias("fetched_at"),
    )
    pages = listed.join(files, "file", "left").withColumns({"html": F.coalesce("html", F.lit("")), "page_id": F.xxhash64("file")})
    return with_capture_defaults(pages)

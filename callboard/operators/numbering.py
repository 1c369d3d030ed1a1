"""Numbering rows without gaps when no single task may hold them all.

Rows are written in pieces that follow each other: the ranges of a sort, or
the parts of the files they were read from. Each row carries its place in its
piece; only the pieces' sizes, one row each, are summed up in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .materialize import materialize


def _numbered(rows: DataFrame, piece: dict[str, Column], number: str, first: int, label: str) -> DataFrame:
    placed = rows.withColumn("_place", F.monotonically_increasing_id())
    # Written once: another run of the same plan may cut the pieces elsewhere.
    written = materialize(placed.withColumns(piece), label)
    sizes = written.groupBy(*piece).agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy(*piece).rowsBetween(Window.unboundedPreceding, -1))
    shifts = sizes.select(*piece, (F.coalesce(before, F.lit(0)) - F.col("_first") + first).alias("_shift"))
    return written.join(shifts, list(piece)).select(
        (F.col("_place") + F.col("_shift")).cast("bigint").alias(number), *[F.col(f"`{c}`") for c in rows.columns]
    )


def number_in_order(rows: DataFrame, order_by: Sequence[str], number: str, first: int = 1) -> DataFrame:
    """``rows`` with column ``number`` before them: ``first``, ``first`` + 1, … in the order of ``order_by``."""
    # The upper bits of a place name the range of the sort.
    return _numbered(rows.orderBy(*order_by), {"_range": F.shiftright("_place", 33)}, number, first, "numbered-rows")


def number_as_read(rows: DataFrame, number: str, first: int = 0) -> DataFrame:
    """Rows read from text or CSV files with column ``number`` before them, in the order in which they stand there.

    ``rows`` must come straight from the files, without filters. Files follow
    each other by the part number in their name, then by name.
    """
    file = F.input_file_name()
    piece = {
        "_part": F.coalesce(F.regexp_extract(file, r"part-(\d+)[^/]*$", 1).try_cast("bigint"), F.lit(0)),
        "_file": file,
        "_block": F.input_file_block_start(),
    }
    return _numbered(rows, piece, number, first, "numbered-lines")

"""Readers for the input tables, with the schema each report relies on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package

CAPTURE_COLUMNS = {
    "page_id": T.LongType(),
    "url": T.StringType(),
    "html": T.StringType(),
    "status": T.IntegerType(),
    "error": T.StringType(),
    "fetched_at": T.TimestampType(),
}
LISTING_COLUMNS = {**CAPTURE_COLUMNS, "search_id": T.LongType(), "page_no": T.IntegerType()}

SCHEMAS: dict[str, dict[str, T.DataType]] = {
    "snapshots": CAPTURE_COLUMNS,
    "listings": LISTING_COLUMNS,
    "searches": {
        "search_id": T.LongType(),
        "base_url": T.StringType(),
        "facets": T.ArrayType(
            T.StructType(
                [T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]
            )
        ),
        "max_pages": T.IntegerType(),
        "created_at": T.TimestampType(),
    },
    "watchlist": {"line_no": T.LongType(), "url": T.StringType()},
    "cfp_catalog": {
        "link": T.StringType(),
        "layout": T.StringType(),
        "journal": T.StringType(),
        "title": T.StringType(),
        "deadline": T.StringType(),
        "summary": T.StringType(),
        "first_seen_at": T.TimestampType(),
        "last_seen_at": T.TimestampType(),
    },
}


class SchemaMismatch(ValueError):
    """An input table lacks a column or carries it with another type."""


# Pages saved from a browser have no status; as they were shown, they count as fetched.
CAPTURE_DEFAULTS = {"status": 200, "error": None}


def with_capture_defaults(df: DataFrame) -> DataFrame:
    """A capture table with the columns that saved pages lack."""
    missing = {c: F.lit(v).cast(CAPTURE_COLUMNS[c]) for c, v in CAPTURE_DEFAULTS.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail fast when a table misses a required column or has the wrong type for it."""
    expected = SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for col, dtype in expected.items():
        if col not in actual:
            problems.append(f"missing column {col}")
        elif actual[col] != dtype and not _compatible(actual[col], dtype):
            problems.append(f"column {col} is {actual[col].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df


def _compatible(actual: T.DataType, expected: T.DataType) -> bool:
    # Struct field nullability and timestamp flavour do not matter to the reports.
    if isinstance(expected, T.TimestampType):
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    return actual.simpleString() == expected.simpleString()


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, check: bool = True) -> DataFrame:
    """Read ``<base>/<name>.parquet``; known tables are schema-checked."""
    ship_package(spark)
    df = spark.read.parquet(table_path(base, name))
    if name in ("snapshots", "listings"):
        df = with_capture_defaults(df)
    if check and name in SCHEMAS:
        check_schema(df, name)
    return df

"""Publishing a table as complete versions, so readers never see a half-written one.

A version is written to its own folder; only after the write succeeds is a
small marker file added under ``_versions``. Readers take the newest marker.
Nothing is deleted or overwritten, so a stop at any point leaves the last
complete version in place, and a rerun simply publishes another one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def publish_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of the table at ``path``; return the version name."""
    spark = df.sparkSession
    # Numbers rise with each version; the random part keeps writers apart
    # that publish at the same moment.
    newest = latest_version(spark, path)
    version = f"{int(newest.split('-')[0]) + 1 if newest else 1:012d}-{uuid.uuid4().hex[:12]}"
    _write_version(df, path, version, partition_by)
    return version


def publish_once(df: DataFrame, path: str, name: str, partition_by: Sequence[str] = ()) -> str:
    """The version of the table at ``path`` that was published as ``name``; ``df`` is written if there is none yet.

    Use it where ``name`` says what the version holds. Such a table has no
    newest version: read its versions by the names returned here.
    """
    spark = df.sparkSession
    versions = [v for v in complete_versions(spark, path) if v.rpartition("-")[0] == name]
    if versions:
        return versions[0]
    # The random part keeps a rerun clear of files that a stopped run left behind.
    version = f"{name}-{uuid.uuid4().hex[:12]}"
    _write_version(df, path, version, partition_by)
    return version


def _write_version(df: DataFrame, path: str, version: str, partition_by: Sequence[str]) -> None:
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path.rstrip('/')}/v={version}")
    fs, _, jvm = _fs(df.sparkSession, path)
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_versions/{version}")
    fs.create(marker, False).close()


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete versions, in order."""
    fs, _, jvm = _fs(spark, path)
    folder = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_versions")
    if not fs.exists(folder):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(folder))


def latest_version(spark: SparkSession, path: str) -> str | None:
    return (complete_versions(spark, path) or [None])[-1]


def read_published(spark: SparkSession, path: str, version: str | None = None) -> DataFrame:
    """Read a version of a published table, the newest complete one by default."""
    version = version or latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no published version under {path}")
    return spark.read.option("basePath", f"{path.rstrip('/')}/v={version}").parquet(
        f"{path.rstrip('/')}/v={version}"
    )


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All versions of a table together, for tables whose versions each add rows; empty if there are none."""
    versions = complete_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path.rstrip('/')}/v={v}" for v in versions])


def published_rows(spark: SparkSession, path: str, versions: Sequence[str], partition_by: str) -> DataFrame:
    """Rows of each version by value of a partition column: ``v`` (the version's name), the column and ``row_count``."""
    root = path.rstrip("/")
    # The schema is given, as versions can be empty.
    reader = spark.read.option("basePath", root).schema(f"page_id bigint, v string, {partition_by} string")
    tables = reader.parquet(*[f"{root}/v={v}" for v in versions])
    return tables.groupBy("v", partition_by).agg(F.count("*").alias("row_count"))


def spread_by_size(table: DataFrame, by: str, size: Column, part_bytes: int = 256 << 20) -> DataFrame:
    """``table`` repartitioned for writing by ``by``: each value gets as many parts as its bytes need.

    ``size`` is a row's bytes, about. A value that holds most of the table is
    thus written by many tasks, and a small one into a single file. ``table``
    is read twice, so it should be a written one; it needs a ``page_id``.
    """
    sizes = table.groupBy(F.col(by).alias("_value")).agg(F.ceil(F.sum(size) / part_bytes).alias("_parts"))
    spread = table.join(sizes, F.col(by).eqNullSafe(F.col("_value"))).drop("_value")
    # A fixed draw, so that a task run again sends its rows to the same parts.
    row = F.pmod(F.xxhash64("page_id"), F.greatest("_parts", F.lit(1)))
    return spread.withColumn("_part", row).repartition(by, "_part").drop("_parts", "_part")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was written at ``path`` yet."""
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)

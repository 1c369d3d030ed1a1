"""Spark session settings the jobs are written for."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings the plans rely on; a cluster's own settings take precedence when
# a session already exists.
DEFAULT_CONF = {
    # Timestamps in the capture tables are UTC.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: broadcast small join sides by measured size,
    # coalesce small shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Page bodies can be large: keep Arrow batches to the page parsers small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streams remember every capture id: keep that state on disk.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "callboard", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it. It must
    be set on the session (tests set their own temporary folder).
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        # Only a single-machine session gets here (clusters name a shared
        # folder): give it a fresh scratch folder of its own.
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        path = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    The package is zipped from its installed location and handed to
    ``addPyFile``, so executors started elsewhere can unpickle the page
    parsers and other Python UDFs.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = Path(__file__).resolve().parent
    folder = tempfile.mkdtemp(prefix="callboard-code-")
    archive = os.path.join(folder, "callboard.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for source in sorted(pkg_dir.rglob("*.py")):
            zf.write(source, source.relative_to(pkg_dir.parent).as_posix())
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)

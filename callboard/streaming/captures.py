"""Structured Streaming jobs over arriving captures.

Captures arrive as Parquet files in a folder. Every job reads them with a
file-stream source and drops replays by ``page_id``: every id seen stays in
the state, so a replay is recognised however late it comes and no late
capture is lost. The state holds one number per capture, spread over the
tasks; sessions of this library keep it on disk (RocksDB). Progress and
output lie in one folder per job and input, so a stopped job resumes where
it stopped.

Outputs are either a file sink (exactly-once appends) or a per-batch log
written by ``foreachBatch``: each micro-batch appends its rows tagged with the
batch id, and readers combine the log with an associative rule (sum, min,
latest batch wins). A batch replayed after a failure writes the same rows
again under the same id, which the readers ignore, so results never double.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import absolute_link, is_cfp_title, url_origin
from ..functions.times import utc_hour_start
from ..operators.extract import explode_cards, page_udf
from ..operators.ordered import with_previous
from ..plans.captures import bad_reason
from ..profiles import BDPRESS_POLLED_HOME, HOSTS, Hosts
from ..session import checkpoint_dir, ship_package
from ..sources.captures import usable
from ..sources.publish import path_exists
from ..sources.tables import SCHEMAS

LATE_AFTER_MICROS = 24 * 3_600_000_000


def _schema(name: str):
    from pyspark.sql import types as T

    return T.StructType([T.StructField(c, t, True) for c, t in SCHEMAS[name].items()])


def capture_stream(spark: SparkSession, path: str, table: str = "snapshots", files_per_batch: int = 1000) -> DataFrame:
    """Streaming read of capture files under ``path`` (a folder or a glob), in arrival order."""
    ship_package(spark)
    return spark.readStream.schema(_schema(table)).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def arrivals(stream: DataFrame) -> DataFrame:
    """Captures with replays dropped, whenever they arrive."""
    return stream.dropDuplicates(["page_id"])


def job_folder(spark: SparkSession, name: str, path: str) -> str:
    """The folder of a streaming job over the captures at ``path``: the same one in every run, so that runs resume."""
    return f"{checkpoint_dir(spark)}/callboard/streams/{name}-{hashlib.sha256(path.encode()).hexdigest()[:16]}"


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available, then stop (``availableNow`` trigger)."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A batch log with rows of retried batches counted once."""
    return spark.read.parquet(path).dropDuplicates()


# ---------------------------------------------------------------------------
# Replay-free capture stream and the incremental capture table


def start_capture_dedup(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each capture on once: ``page_id, url, status, fetched_at`` to a Parquet file sink."""
    writer = (
        arrivals(stream)
        .select("page_id", "url", "status", "fetched_at")
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out)


def stream_capture_dedup(spark: SparkSession, path: str) -> DataFrame:
    folder = job_folder(spark, "capture-dedup", path)
    run_to_end(start_capture_dedup(capture_stream(spark, path), f"{folder}/out", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/out")


def start_capture_load(stream: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Load arriving captures into ``<folder>/captures`` and bad rows into ``<folder>/quarantine``."""

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "page_id",
            "url",
            url_origin("url").alias("host"),
            "status",
            "fetched_at",
            usable().alias("usable"),
            F.length("html").cast("int").alias("html_chars"),
            bad_reason().alias("reason"),
            F.lit(batch_id).alias("_batch"),
        )
        rows.write.mode("append").partitionBy("_batch").parquet(f"{folder}/loaded")

    writer = arrivals(stream).writeStream.foreachBatch(load).option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def capture_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean capture table loaded so far, with ``is_current`` over all loaded rows."""
    loaded = spark.read.parquet(f"{folder}/loaded").drop("_batch").dropDuplicates(["page_id"])
    good = loaded.where(F.col("reason").isNull()).drop("reason")
    cur = good.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("c")).select(
        F.col("c.page_id").alias("page_id"), F.lit(True).alias("is_current")
    )
    return good.join(cur, "page_id", "left").select(
        "page_id", "url", "host", "status", "fetched_at", "usable", "html_chars",
        F.coalesce("is_current", F.lit(False)).alias("is_current"),
    )


def capture_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    loaded = spark.read.parquet(f"{folder}/loaded").drop("_batch").dropDuplicates(["page_id"])
    return loaded.where(F.col("reason").isNotNull()).select("page_id", "url", "status", "reason")


def incremental_capture_load(spark: SparkSession, path: str) -> DataFrame:
    folder = job_folder(spark, "capture-load", path)
    run_to_end(start_capture_load(capture_stream(spark, path), folder))
    return capture_table(spark, folder)


# ---------------------------------------------------------------------------
# Hourly fetch failures, counting late arrivals


def _late_flags(batch: DataFrame, prior_max: F.Column, bucket_size: int = 65536) -> DataFrame:
    """Flag rows whose fetched_at is over 24 h older than that of some earlier arrival.

    Earlier arrivals are earlier batches (``prior_max``) and rows of this
    batch with a smaller ``page_id``. The running maximum is computed per
    block of page ids, plus the maxima of all earlier blocks.
    """
    t = F.unix_micros("fetched_at")
    b = batch.withColumn("_blk", F.floor(F.col("page_id") / bucket_size)).withColumn("_t", t)
    blocks = b.groupBy("_blk").agg(F.max("_t").alias("_m"))
    before = blocks.select(
        "_blk", F.max("_m").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("_pm")
    )
    in_block = Window.partitionBy("_blk").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    flagged = b.join(before, "_blk").withColumn(
        "_prev_max", F.greatest(F.max("_t").over(in_block), F.col("_pm"), prior_max)
    )
    return flagged.withColumn("late", F.coalesce(F.col("_prev_max") - F.col("_t") > LATE_AFTER_MICROS, F.lit(False)))


def start_hourly_failures(stream: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    spark = stream.sparkSession

    def count(batch: DataFrame, batch_id: int) -> None:
        prior_max = None
        if path_exists(spark, f"{folder}/maxima"):
            prior = spark.read.parquet(f"{folder}/maxima").where(F.col("_batch") < batch_id)
            prior_max = prior.agg(F.max("max_t")).first()[0]
        rows = _late_flags(batch.select("page_id", "url", "status", "html", "fetched_at"), F.lit(prior_max).cast("long"))
        rows = rows.select(
            url_origin("url").alias("host"),
            utc_hour_start("fetched_at").alias("window_start"),
            (~usable()).alias("failed"),
            "late",
            "_t",
        ).cache()
        counts = rows.groupBy("host", "window_start").agg(
            F.count("*").alias("captures"), F.count_if("failed").alias("failures"), F.count_if("late").alias("late")
        )
        counts.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(f"{folder}/counts")
        rows.agg(F.max("_t").alias("max_t")).withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(
            f"{folder}/maxima"
        )
        rows.unpersist()

    writer = arrivals(stream).writeStream.foreachBatch(count).option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_failures_table(spark: SparkSession, folder: str) -> DataFrame:
    log = read_log(spark, f"{folder}/counts")
    return log.groupBy("host", "window_start").agg(
        F.sum("captures").cast("bigint").alias("captures"),
        F.sum("failures").cast("bigint").alias("failures"),
        F.sum("late").cast("bigint").alias("late"),
    )


def stream_hourly_fetch_failures(spark: SparkSession, path: str) -> DataFrame:
    folder = job_folder(spark, "hourly-failures", path)
    run_to_end(start_hourly_failures(capture_stream(spark, path), folder))
    return hourly_failures_table(spark, folder)


# ---------------------------------------------------------------------------
# New call alerts from updates pages


def start_cfp_alerts(stream: DataFrame, folder: str, hosts: Hosts = HOSTS, available_now: bool = True) -> StreamingQuery:
    pages = arrivals(stream).where(
        F.col("url").startswith(hosts.sprhub + "/journal/")
        & F.col("url").rlike(hosts.sprhub_updates_pattern())
        & usable()
    )
    docs = pages.select("page_id", "fetched_at", "url", page_udf("sprhub_updates")(F.col("html")).alias("doc"))
    cards = explode_cards(docs.select("page_id", "fetched_at", "url", "doc.cards"), "cards")
    links = cards.where(F.col("card.href").isNotNull() & is_cfp_title("card.title")).select(
        absolute_link("card.href", hosts.sprhub).alias("link"),
        F.struct(
            "page_id", "card_pos", "fetched_at", F.col("url").alias("page_url"), F.col("card.title").alias("title")
        ).alias("first"),
    )

    spark = stream.sparkSession

    def alert(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy("link").agg(F.min("first").alias("first"))
        if path_exists(spark, f"{folder}/alerts"):
            # Links already alerted stay silent, also when a batch is retried;
            # only an earlier capture that arrives late corrects its alert.
            known = spark.read.parquet(f"{folder}/alerts").groupBy("link").agg(F.min("first.page_id").alias("known"))
            new = new.join(known, "link", "left").where(
                F.col("known").isNull() | (F.col("first.page_id") < F.col("known"))
            ).drop("known")
        new.write.mode("append").parquet(f"{folder}/alerts")

    writer = links.writeStream.foreachBatch(alert).option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def cfp_alerts_table(spark: SparkSession, folder: str) -> DataFrame:
    log = spark.read.parquet(f"{folder}/alerts")
    first = log.groupBy("link").agg(F.min("first").alias("f"))
    return first.select(
        "link",
        F.col("f.page_id").alias("first_page_id"),
        F.col("f.fetched_at").alias("first_fetched_at"),
        F.col("f.page_url").alias("page_url"),
        F.col("f.title").alias("title"),
    )


def stream_new_cfp_alerts(spark: SparkSession, path: str) -> DataFrame:
    folder = job_folder(spark, "cfp-alerts", path)
    run_to_end(start_cfp_alerts(capture_stream(spark, path), folder))
    return cfp_alerts_table(spark, folder)


# ---------------------------------------------------------------------------
# Changes of the polled journal home's open special issues


def start_hot_page_sets(stream: DataFrame, folder: str, url: str = BDPRESS_POLLED_HOME, available_now: bool = True) -> StreamingQuery:
    pages = arrivals(stream).where((F.col("url") == url) & usable())
    docs = pages.select("page_id", "fetched_at", page_udf("bdpress_home")(F.col("html")).alias("doc"))
    sets = docs.select(
        "page_id",
        "fetched_at",
        F.array_sort(
            F.array_distinct(F.flatten(F.transform("doc.items", lambda i: i["links"]["href"])))
        ).alias("links"),
    )
    writer = sets.writeStream.format("parquet").option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(f"{folder}/sets")


def hot_page_changes_table(spark: SparkSession, folder: str) -> DataFrame:
    """Set differences between consecutive captures in event-time order (late captures fall into place)."""
    sets = spark.read.parquet(f"{folder}/sets").dropDuplicates(["page_id"]).withColumn("key", F.lit(1))
    prev = with_previous(sets, "key", ["fetched_at", "page_id"], ["links"])
    changed = prev.where(
        F.col("prev_page_id").isNotNull() & (F.col("links") != F.col("prev_links"))
    )
    return changed.select(
        "page_id",
        "fetched_at",
        F.array_sort(F.array_except("links", "prev_links")).alias("added"),
        F.array_sort(F.array_except("prev_links", "links")).alias("removed"),
        F.size("links").cast("int").alias("open_count"),
    )


def stream_hot_page_changes(spark: SparkSession, path: str) -> DataFrame:
    folder = job_folder(spark, "hot-page", path)
    run_to_end(start_hot_page_sets(capture_stream(spark, path), folder))
    return hot_page_changes_table(spark, folder)

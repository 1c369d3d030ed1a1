"""The watch-list CFP report kept current as captures stream in.

The watch list is read once. For every watched URL the stream keeps the
newest capture seen so far (latest ``fetched_at``, then highest
``page_id``) in its state; a late capture with an older ``fetched_at`` does
not replace it. Each micro-batch re-derives the report rows of the URLs
whose newest capture changed and logs them as that URL's rows; a newer
failed capture logs an empty set, removing the page's rows. Reading the log
takes, per URL, the rows of its latest batch (an upsert keyed by page, then
by line and card through the seed join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.extract import page_udf
from ..plans.springer import matching_home_cards, seed_report_rows
from ..profiles import HOSTS, Hosts
from ..sources.captures import usable
from ..sources.seeds import seed_scan
from .captures import arrivals, capture_stream, job_folder, run_to_end

REPORT_COLUMNS = ("line_no", "card_pos", "journal", "title", "link", "deadline", "deadline_status")


def start_watchlist_report(
    stream: DataFrame, watchlist: DataFrame, folder: str, hosts: Hosts = HOSTS, available_now: bool = True
) -> StreamingQuery:
    seeds = seed_scan(watchlist).select("url").distinct()
    caps = arrivals(stream).join(seeds, "url", "left_semi")
    newest = caps.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id", usable().alias("usable"), "html")).alias("c")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        pages = batch.select("url", F.col("c.usable").alias("usable"), F.col("c.html").alias("html"))
        docs = pages.where("usable").select("url", page_udf("sprhub_home")(F.col("html")).alias("doc"))
        rows = seed_report_rows(matching_home_cards(docs), hosts).where("has_href").drop("has_href")
        touched = pages.select("url", F.lit(batch_id).alias("_batch"))
        # Rows first: a stop in between leaves the page's earlier rows in force.
        rows.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(f"{folder}/rows")
        touched.write.mode("append").parquet(f"{folder}/touched")

    writer = (
        newest.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def watchlist_report_table(spark: SparkSession, watchlist: DataFrame, folder: str) -> DataFrame:
    """Current report: per URL the rows of its latest batch, repeated for each of its seed lines."""
    touched = spark.read.parquet(f"{folder}/touched")
    latest = touched.groupBy("url").agg(F.max("_batch").alias("_batch"))
    rows = spark.read.parquet(f"{folder}/rows").dropDuplicates(["url", "card_pos", "_batch"])
    current = rows.join(latest, ["url", "_batch"])
    return seed_scan(watchlist).join(current, "url").select(*REPORT_COLUMNS)


def stream_watchlist_report(spark: SparkSession, watchlist: DataFrame, path: str) -> DataFrame:
    folder = job_folder(spark, "watchlist-report", path)
    run_to_end(start_watchlist_report(capture_stream(spark, path), watchlist, folder))
    return watchlist_report_table(spark, watchlist, folder)

"""Streaming ingestion of fetched responses."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators import extract
from quotelake.session import materialize
from quotelake.sources import lake, responses, warehouse
from quotelake.streaming.common import read_stream, run_until_caught_up
from quotelake.tables import RESPONSE_SCHEMA


def ingest_bronze(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Land valid quotes of a response stream in ``out/bronze`` and failures in ``out/quarantine``.

    Two file-sink streams over the same source, each with its own
    checkpoint: the sink's commit log makes every micro-batch land exactly
    once, also when a batch is retried after a stop, and readers of the
    output folders see committed files only.  Bronze is appended
    partitioned by feed and source date.
    """
    valid = responses.valid_quotes(read_stream(spark, source, RESPONSE_SCHEMA, max_files_per_trigger))
    rejected = responses.quarantine(read_stream(spark, source, RESPONSE_SCHEMA, max_files_per_trigger))
    run_until_caught_up(valid.writeStream.format("parquet").outputMode("append").partitionBy("feed", "fecha")
                        .option("path", os.path.join(out, "bronze"))
                        .option("checkpointLocation", os.path.join(out, "_checkpoint_bronze")))
    run_until_caught_up(rejected.writeStream.format("parquet").outputMode("append").partitionBy("feed")
                        .option("path", os.path.join(out, "quarantine"))
                        .option("checkpointLocation", os.path.join(out, "_checkpoint_quarantine")))


def feed_health(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Hourly per-feed fetch, failure and valid-quote counts from a response stream.

    A stateful aggregation without a watermark, so no row is dropped as
    late; each micro-batch appends the windows it updated with its batch
    id, and readers take the newest row of every window.
    """
    stream = read_stream(spark, source, RESPONSE_SCHEMA, max_files_per_trigger)
    counts = responses.health_counts(stream, F.window("fetched_at", "1 hour"))
    shaped = counts.select("feed", F.col("_period.start").alias("window_start"), "responses", "failed",
                           "quotes_valid")

    def save(batch: DataFrame, batch_id: int) -> None:
        # a retried batch appends the same rows again; readers keep the newest per window
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(
            os.path.join(out, "updates"))

    run_until_caught_up(shaped.writeStream.outputMode("update").foreachBatch(save)
                        .option("checkpointLocation", os.path.join(out, "_checkpoint")))


def read_feed_health(spark: SparkSession, out: str) -> DataFrame:
    """Current hourly counts: the newest update of every (feed, window)."""
    updates = spark.read.parquet(os.path.join(out, "updates"))
    newest = updates.groupBy("feed", "window_start").agg(
        F.max(F.struct("batch_id", "responses", "failed", "quotes_valid")).alias("_u"))
    return newest.select("feed", "window_start", "_u.responses", "_u.failed", "_u.quotes_valid")


INCREMENTAL_COLUMNS = ["response_id", "pos", "feed", "casa", "moneda", "compra", "venta",
                       "fechaActualizacion", "fecha", "hora"]
INCREMENTAL_SCHEMA = T.StructType([lake.LANDED_SCHEMA[c] for c in INCREMENTAL_COLUMNS])
NEWEST_SCHEMA = T.StructType([lake.LANDED_SCHEMA[c] for c in [*extract.INCREMENTAL_KEY, "fechaActualizacion"]])


def incremental_extract(spark: SparkSession, source: str, feeds: DataFrame, out: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Land incremental-mode feeds from a response stream.

    Each micro-batch adds its part to ``out/appended`` and then brings
    ``out/newest``, the latest appended update time of every key, up to date.
    Both are published under the batch id, so a batch that is replayed after a
    stop goes on where it ended, and nothing lands twice.  Within a batch, keys
    with very many quotes are split over tasks.
    """
    stream = read_stream(spark, source, RESPONSE_SCHEMA, max_files_per_trigger)
    chosen = F.broadcast(feeds.where(F.col("mode") == "incremental").select("feed"))
    appended, newest = os.path.join(out, "appended"), os.path.join(out, "newest")

    def land(batch: DataFrame, batch_id: int) -> None:
        label, before = f"batch-{batch_id:010d}", warehouse.read_current(spark, newest, NEWEST_SCHEMA)
        if not warehouse.published_through(spark, appended, batch_id):
            quotes = materialize(responses.valid_quotes(batch.join(chosen, "feed", "left_semi")))  # the scan reads them several times
            fresh = extract.incremental_append(quotes, before, order=["response_id", "pos"])
            warehouse.publish(fresh.select(*INCREMENTAL_COLUMNS), appended, last_run=batch_id, label=label)
        if not warehouse.published_through(spark, newest, batch_id):
            part = warehouse.read_current(spark, appended, INCREMENTAL_SCHEMA).select(*NEWEST_SCHEMA.names)
            known = part if before is None else before.unionByName(part)
            latest = known.groupBy(*extract.INCREMENTAL_KEY).agg(F.max("fechaActualizacion").alias("fechaActualizacion"))
            warehouse.publish(latest, newest, last_run=batch_id, label=label)

    run_until_caught_up(stream.writeStream.foreachBatch(land).option("checkpointLocation", os.path.join(out, "_checkpoint")))


def read_incremental(spark: SparkSession, out: str) -> DataFrame:
    """All quotes that the incremental stream has landed."""
    return warehouse.read_parts(spark, os.path.join(out, "appended"), INCREMENTAL_SCHEMA)

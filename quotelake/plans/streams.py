"""Streaming jobs run over the quote tables until caught up, then read back.

Each job reads its table as a file stream, checkpoints in a fresh
workspace folder and returns what the stream published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.plans.workspace import workspace
from quotelake.sources import lake
from quotelake.sources.responses import LANDED_COLUMNS
from quotelake.streaming import dimensions, ingest
from quotelake.streaming.common import stream_path
from quotelake.tables import (
    API_RESPONSES, BRONZE_QUOTES, DIM_RATES_CURRENT, DIM_RATES_HISTORY, RATE_FEEDS, SCD1_COLUMNS, SCD1_SCHEMA,
    SCD2_COLUMNS, SCD2_SCHEMA, STAGED_QUOTES, read_table,
)

LATEST_COLUMNS = ["casa", "moneda", "seq", "feed", "compra", "venta", "fechaActualizacion", "fecha", "hora"]


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land valid quotes from the response stream; failures go to the quarantine."""
    out = workspace(spark, "stream-bronze")
    ingest.ingest_bronze(spark, stream_path(folder, API_RESPONSES), out)
    return lake.read_landed(spark, f"{out}/bronze").select(*LANDED_COLUMNS)


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-feed health counts maintained from the response stream."""
    out = workspace(spark, "stream-health")
    ingest.feed_health(spark, stream_path(folder, API_RESPONSES), out)
    return ingest.read_feed_health(spark, out)


def stream_incremental_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental-mode landing from the response stream, continuing from each key's latest appended quote."""
    out = workspace(spark, "stream-incremental")
    ingest.incremental_extract(spark, stream_path(folder, API_RESPONSES), read_table(spark, folder, RATE_FEEDS), out)
    return ingest.read_incremental(spark, out)


def stream_latest_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Newest quote per key maintained from the bronze stream."""
    out = workspace(spark, "stream-latest")
    schema = read_table(spark, folder, BRONZE_QUOTES).schema
    dimensions.latest_rates(spark, stream_path(folder, BRONZE_QUOTES), schema, out)
    return dimensions.read_published(spark, out, "latest", None, LATEST_COLUMNS)


def stream_scd1_load(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-value dimension loaded from the staged-run stream."""
    out = workspace(spark, "stream-scd1")
    dimensions.scd1_load(spark, stream_path(folder, STAGED_QUOTES), read_table(spark, folder, DIM_RATES_CURRENT), out)
    return dimensions.read_published(spark, out, "dimension", SCD1_SCHEMA, SCD1_COLUMNS)


def stream_scd2_load(spark: SparkSession, folder: str) -> DataFrame:
    """History dimension loaded from the staged-run stream with the correct merge."""
    out = workspace(spark, "stream-scd2")
    dimensions.scd2_load(spark, stream_path(folder, STAGED_QUOTES), read_table(spark, folder, DIM_RATES_HISTORY), out)
    return dimensions.read_published(spark, out, "dimension", SCD2_SCHEMA, SCD2_COLUMNS)


def stream_quotes_to_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Both dimensions maintained from the bronze stream; returns the history as published."""
    out = workspace(spark, "stream-quotes-dims")
    schema = read_table(spark, folder, BRONZE_QUOTES).schema
    dimensions.quotes_to_dimensions(spark, stream_path(folder, BRONZE_QUOTES), schema,
                                    read_table(spark, folder, RATE_FEEDS), read_table(spark, folder, DIM_RATES_CURRENT),
                                    read_table(spark, folder, DIM_RATES_HISTORY), out)
    return dimensions.read_published(spark, out, "dim_rates_history", SCD2_SCHEMA, SCD2_COLUMNS)

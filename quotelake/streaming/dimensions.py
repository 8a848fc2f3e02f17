"""Streaming maintenance of the latest rates and the two dimensions."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators import bronze, scd1, scd2, staging, targets
from quotelake.session import materialize
from quotelake.sources import warehouse
from quotelake.streaming.common import read_stream, run_until_caught_up
from quotelake.tables import SCD1_COLUMNS, SCD1_SCHEMA, SCD2_COLUMNS, SCD2_SCHEMA, STAGED_SCHEMA


def latest_rates(spark: SparkSession, source: str, schema: T.StructType, out: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Keep the newest quote of every (casa, moneda) from a stream of landed quotes.

    The state store holds one newest-quote struct per key, so arrival order
    does not matter and an older late quote never replaces a newer one.
    Each micro-batch publishes the full table as a snapshot named by its
    batch id; a replayed batch that was already published is skipped.
    """
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    newest = bronze.latest_per_key(stream)
    table = os.path.join(out, "latest")

    def publish(batch: DataFrame, batch_id: int) -> None:
        if not warehouse.published_through(spark, table, batch_id):
            warehouse.publish(batch, table, last_run=batch_id, label=f"batch-{batch_id:010d}")

    run_until_caught_up(newest.writeStream.outputMode("complete").foreachBatch(publish)
                        .option("checkpointLocation", os.path.join(out, "_checkpoint")))


def _load_runs(spark: SparkSession, source: str, start: DataFrame, out: str, apply, schema, columns,
               max_files_per_trigger: int | None) -> None:
    stream = read_stream(spark, source, STAGED_SCHEMA, max_files_per_trigger)
    table = os.path.join(out, "dimension")

    def load(batch: DataFrame, batch_id: int) -> None:
        if warehouse.published_through(spark, table, batch_id):
            return
        entry = warehouse.latest_entry(spark, table)
        base = warehouse.read_current(spark, table, schema) if entry else start
        staging.rejected_runs(batch).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode(
            "append").parquet(os.path.join(out, "rejected"))
        loaded = apply(base.select(*columns), staging.valid_rows(batch), staging.runs(batch))
        warehouse.publish(loaded.select(*columns), table, last_run=batch_id, label=f"batch-{batch_id:010d}")

    run_until_caught_up(stream.writeStream.foreachBatch(load)
                        .option("checkpointLocation", os.path.join(out, "_checkpoint")))


def scd1_load(spark: SparkSession, source: str, current: DataFrame, out: str,
              max_files_per_trigger: int | None = None) -> None:
    """Apply staged runs to the latest-value dimension as they arrive.

    A micro-batch holds whole runs; they are validated and applied in run
    order, and the result is published as a snapshot named by batch id.
    """
    _load_runs(spark, source, current, out, lambda base, rows, _: scd1.apply_runs(base, rows),
               SCD1_SCHEMA, SCD1_COLUMNS, max_files_per_trigger)


def scd2_load(spark: SparkSession, source: str, history: DataFrame, out: str,
              max_files_per_trigger: int | None = None) -> None:
    """Apply staged runs to the history dimension as they arrive, with the correct merge."""
    _load_runs(spark, source, history, out, scd2.apply_runs, SCD2_SCHEMA, SCD2_COLUMNS, max_files_per_trigger)


def read_published(spark: SparkSession, out: str, name: str, schema: T.StructType | None, columns) -> DataFrame:
    """The current snapshot published by a streaming job."""
    return warehouse.read_current(spark, os.path.join(out, name), schema).select(*columns)


def quotes_to_dimensions(spark: SparkSession, source: str, schema: T.StructType, feeds: DataFrame,
                         current: DataFrame, history: DataFrame, out: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Apply each micro-batch of landed quotes to both dimensions.

    Per batch: the newest quote of every (casa, moneda) among the feeds of
    each target becomes a staged run with filled prices; quotes that the
    warehouse would refuse are written to ``refused`` with a reason.  The
    latest-value dimension takes an upsert and the history dimension the
    correct merge, both on the business key, and ids stay as they are.  Each table is published as a snapshot named by batch id,
    so a replayed batch is skipped.
    """
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    scd1_table, scd2_table = os.path.join(out, "dim_rates_current"), os.path.join(out, "dim_rates_history")

    def load(batch: DataFrame, batch_id: int) -> None:
        run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        before = warehouse.read_current(spark, scd1_table, SCD1_SCHEMA) if warehouse.latest_entry(
            spark, scd1_table) else current
        versions = warehouse.read_current(spark, scd2_table, SCD2_SCHEMA) if warehouse.latest_entry(
            spark, scd2_table) else history
        targets.refused_quotes(batch).write.mode("overwrite").parquet(os.path.join(out, "refused", f"batch_id={batch_id}"))
        staged = materialize(targets.with_new_ids(targets.newest_quotes(batch, feeds, run_ts), before, versions))
        for table, columns, load_table, base in ((scd1_table, SCD1_COLUMNS, targets.load_current, before),
                                                 (scd2_table, SCD2_COLUMNS, targets.load_history, versions)):
            if not warehouse.published_through(spark, table, batch_id):
                warehouse.publish(load_table(base.select(*columns), staged).select(*columns), table,
                                  last_run=batch_id, label=f"batch-{batch_id:010d}")

    run_until_caught_up(stream.writeStream.foreachBatch(load)
                        .option("checkpointLocation", os.path.join(out, "_checkpoint")))

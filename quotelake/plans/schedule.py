"""Daily runs of the whole pipeline on one lasting lake and warehouse.

A ledger under the target folder has one line per finished batch of runs: the
last day it includes and the folders that hold its part of the lake, the newest
quotes and both dimensions.  A batch counts once its line is written, so a stop
anywhere leaves lake and dimensions as the last finished batch left them, and the
next start takes up the days after it.  Readers follow the ledger and see both
dimensions change at once.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators import daily_runs as daily
from quotelake.plans.workspace import workspace
from quotelake.session import fresh_path, materialize
from quotelake.sources import lake, responses
from quotelake.tables import API_RESPONSES, RATE_FEEDS, read_table

LEDGER = "_ledger"
LEDGER_SCHEMA = T.StructType([T.StructField("last_day", T.DateType()), T.StructField("folder", T.StringType())])
# Tables that each batch leaves: its own part of the first three, the whole of the others.
PARTS, WHOLES = ["lake", "quarantine", "refused"], ["newest", "latest", "versions"]


def _ledger(spark: SparkSession, root: str) -> list:
    """The finished batches, oldest first; one small row each."""
    lines = lake.read_if_written(spark, os.path.join(root, LEDGER), LEDGER_SCHEMA)
    return lines.orderBy("last_day").collect() if lines is not None else []


def read_lake(spark: SparkSession, root: str, table: str = "lake") -> DataFrame:
    """What all finished batches have landed, put in quarantine or refused.

    Of a full feed only the latest pull belongs to the lake.
    """
    rows = spark.read.parquet(*[os.path.join(line.folder, table) for line in _ledger(spark, root)])
    if table != "lake":
        return rows
    last = rows.where("mode = 'full'").groupBy("feed").agg(F.max(F.struct("fetched_at", "response_id"))["response_id"].alias("_last"))
    return rows.join(F.broadcast(last), "feed", "left").where("_last is null or response_id = _last").drop("_last")


def read_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """All rows of both dimensions as the last finished batch left them."""
    lines = _ledger(spark, root)
    if not lines:
        return spark.createDataFrame([], daily.DIMENSION)
    return spark.read.schema(daily.DIMENSION).parquet(*[os.path.join(lines[-1].folder, name) for name in ("latest", "versions")])


def apply_days(spark: SparkSession, folder: str, root: str, through: dt.date | None = None) -> bool:
    """Run all days after the last finished one, up to ``through``; False if there are none."""
    done = _ledger(spark, root)
    fetched = daily.with_run_date(read_table(spark, folder, API_RESPONSES))
    if done:
        fetched = fetched.where(F.col("run_date") > F.lit(done[-1].last_day))
    if through:
        fetched = fetched.where(F.col("run_date") <= F.lit(through))
    last_day = fetched.agg(F.max("run_date")).first()[0]
    if last_day is None:
        return False

    valid, failed = responses.split_batch(fetched.drop("run_date"))
    feeds = read_table(spark, folder, RATE_FEEDS).select("feed", "mode", "target")
    quotes = daily.with_run_date(valid).join(F.broadcast(feeds), "feed")
    before = {name: spark.read.parquet(os.path.join(done[-1].folder, name)) for name in WHOLES} if done else {}
    no_quotes = spark.createDataFrame([], T.StructType([quotes.schema[c] for c in [*daily.RUN_KEY, *daily.QUOTE]]))
    no_rows = spark.createDataFrame([], daily.DIMENSION)
    newest = before.get("newest", no_quotes)

    batch = fresh_path(root, f"through-{last_day}")
    landed = os.path.join(batch, "lake")
    daily.landed_quotes(quotes, newest).write.parquet(landed)
    landed = spark.read.schema(quotes.schema).parquet(landed)
    days = materialize(daily.daily_newest(landed, newest))
    tables = {
        "quarantine": failed,
        "refused": landed.withColumn("reason", daily.refusal()).where("reason is not null"),
        "newest": daily.newest_landed(newest, days),
        "latest": daily.load_latest(before.get("latest", no_rows), days),
        "versions": daily.load_versions(before.get("versions", no_rows), days),
    }
    for name, rows in tables.items():
        rows.write.parquet(os.path.join(batch, name))
    line = spark.createDataFrame([(last_day, batch)], LEDGER_SCHEMA)
    line.coalesce(1).write.mode("append").parquet(os.path.join(root, LEDGER))
    return True


def scheduled_feed_runs(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run every day of fetched responses that the lake and warehouse in ``target`` lack; returns both dimensions."""
    root = workspace(spark, "scheduled", target)
    apply_days(spark, folder, root)
    return read_dimensions(spark, root)

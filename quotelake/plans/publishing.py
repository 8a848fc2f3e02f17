"""Warehouse table management jobs: declared tables and atomic snapshots."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.text import too_long
from quotelake.operators import staging
from quotelake.plans.workspace import workspace
from quotelake.sources import warehouse
from quotelake.tables import (
    DIM_RATES_CURRENT, DIM_RATES_HISTORY, SCD1_COLUMNS, SCD2_COLUMNS, STAGED_QUOTES, TEXT_WIDTH, read_table,
)


def ensure_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the staging, latest-value and history tables and load them from the given tables.

    The tables are created with their declared types (text columns bounded
    to 50 characters) unless they exist, in a database of this run.  They
    are then loaded: staging with the last staged run if it is valid, the
    dimensions with their current snapshots.  Rows whose text the declared
    columns would refuse are left out and counted.  One row per table:
    declared columns, loaded rows and refused rows.
    """
    root = workspace(spark, "warehouse")
    database = "quotelake_" + os.path.basename(root).replace("-", "_")
    names = warehouse.ensure_tables(spark, root, database)
    warehouse.ensure_tables(spark, root, database)
    staged = staging.staging_rows(staging.select_run(read_table(spark, folder, STAGED_QUOTES)))
    sources = [staged, read_table(spark, folder, DIM_RATES_CURRENT), read_table(spark, folder, DIM_RATES_HISTORY)]
    fits = ~too_long("casa", TEXT_WIDTH) & ~too_long("moneda", TEXT_WIDTH)
    reports = []
    for name, source in zip(names, sources):
        columns = [c for c in spark.table(name).columns]
        source.where(fits).select(*columns).write.insertInto(name)
        refused = source.where(~fits).agg(F.count(F.lit(1)).alias("refused_rows"))
        loaded = spark.table(name).agg(F.count(F.lit(1)).alias("loaded_rows"))
        reports.append(loaded.crossJoin(refused).select(
            F.lit(name.split(".")[-1]).alias("table"), F.lit(len(columns)).alias("declared_columns"),
            "loaded_rows", "refused_rows"))
    out = reports[0]
    for frame in reports[1:]:
        out = out.unionByName(frame)
    return out


def atomic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both dimensions as new snapshots and list what readers now see.

    Each table is published on its own: its snapshot is written to a fresh
    folder and becomes current only after the write committed, so a failed
    write leaves the previous snapshot readable.  A second publish of the
    same table shows the version moving on.
    """
    root = workspace(spark, "published")
    sources = {"dim_rates_current": (DIM_RATES_CURRENT, SCD1_COLUMNS),
               "dim_rates_history": (DIM_RATES_HISTORY, SCD2_COLUMNS)}
    seen = []
    for view, (table, columns) in sources.items():
        target = os.path.join(root, view)
        data = read_table(spark, folder, table).select(*columns)
        warehouse.publish(data, target)
        warehouse.publish(data, target)
        warehouse.expose(spark, target, f"{view}_published")
        entry = warehouse.latest_entry(spark, target)
        seen.append(spark.table(f"{view}_published").agg(F.count(F.lit(1)).alias("rows"))
                    .select(F.lit(view).alias("table"), F.lit(entry.version).alias("version"), "rows"))
    out = seen[0]
    for frame in seen[1:]:
        out = out.unionByName(frame)
    return out

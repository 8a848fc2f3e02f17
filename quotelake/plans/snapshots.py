"""Jobs on lasting tables that are kept small and readable: packed bronze, and the dimension at every month end."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators import scd1, staging
from quotelake.plans.workspace import workspace
from quotelake.session import materialize
from quotelake.sources.parts import ROWS_PER_FILE, PartedTable
from quotelake.tables import BRONZE_QUOTES, DIM_RATES_CURRENT, SCD1_COLUMNS, SCD1_SCHEMA, STAGED_QUOTES, read_table

# Parts of the latest-value dimension; a load rewrites those that hold its ids.
BUCKETS = 64
BUCKET = "_bucket"


def land_and_pack(table: PartedTable, landings: list[DataFrame], rows_per_file: int = ROWS_PER_FILE) -> int:
    """Add each landing as a snapshot of its own, then pack what they left; returns the packed parts."""
    for landed in landings:
        table.publish(table.parts() + table.write(landed.hint("rebalance", table.by), rows_per_file))
    packed = table.pack("seq", rows_per_file)
    table.sweep()
    return packed


def lake_files(table: PartedTable) -> DataFrame:
    """Rows, data files and latest landing of each source date, measured in the lake itself."""
    per_file = (table.read().groupBy("fecha", "_metadata.file_path")
                .agg(F.count(F.lit(1)).alias("rows"), F.max("landed_at").alias("last_landed")))
    return per_file.groupBy("fecha").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"),
                                         F.max("last_landed").alias("last_landed"))


def pack_bronze(spark: SparkSession, folder: str, landings: int = 3, target: str | None = None) -> DataFrame:
    """Land bronze in several runs, in landing order, and pack the small files they leave in each source date.

    One row per date with its rows, data files and latest landing.
    """
    bronze = read_table(spark, folder, BRONZE_QUOTES)
    borders = bronze.approxQuantile("seq", [i / landings for i in range(1, landings)], 0.01)
    run = sum((F.when(F.col("seq") > b, 1).otherwise(0) for b in borders), F.lit(0))
    table = PartedTable(spark, workspace(spark, "packed", target), bronze.schema, "fecha")
    land_and_pack(table, [bronze.where(run == i) for i in range(landings)])
    return lake_files(table)


PACK_BRONZE_SQL = f"""
SELECT fecha, count(*) AS rows, CAST(ceil(count(*) / {ROWS_PER_FILE}) AS BIGINT) AS files, max(landed_at) AS last_landed
FROM bronze_quotes GROUP BY fecha
"""


def keep_month_ends(table: PartedTable, staged: DataFrame, current: DataFrame, buckets: int = BUCKETS) -> None:
    """Apply staged runs to the dimension in ``table``, keeping a snapshot of every month end.

    The snapshots are labelled with the first day of their month.  A later call goes on with
    the newest month, whose runs are all still to be staged; earlier month ends stay as they are.
    """
    def bucket():
        return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")

    runs = materialize(staging.runs(staged).withColumn("month", F.trunc("run_ts", "MM")).drop("run_ord"))
    rows = materialize(staging.valid_rows(staged).drop("run_ts").join(runs, "run_id").withColumn(BUCKET, bucket()))
    first, last = runs.agg(F.min("month"), F.max("month")).first()
    kept = [label for label in table.snapshots().values() if label]
    if not table.snapshots():
        table.publish(table.write(current.withColumn(BUCKET, bucket()).repartition(BUCKET)))
    if first is None:
        return
    touched = {}
    for r in rows.groupBy("month").agg(F.collect_set(F.col(BUCKET).cast("string")).alias("parts")).collect():
        touched[r.month.isoformat()] = set(r.parts)
    start = max([first.isoformat(), *kept])
    year, month = int(start[:4]), int(start[5:7])
    while (label := f"{year:04d}-{month:02d}-01") <= last.isoformat():
        parts, hit = table.parts(), touched.get(label, set())
        if hit:
            before = table.read(p for p in parts if p.part in hit)
            loaded = scd1.apply_runs(before, rows.where(F.col("month") == F.lit(label).cast("date")))
            parts = [p for p in parts if p.part not in hit] + table.write(
                loaded.withColumn(BUCKET, bucket()).repartition(BUCKET))
        table.publish(parts, label)
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    newest = {label: version for version, label in table.snapshots().items() if label}
    table.sweep(newest.values())


def dimension_month_ends(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The latest-value dimension as it stood at the end of every month that runs were staged in or between."""
    root = workspace(spark, "month-ends", target)
    staged = read_table(spark, folder, STAGED_QUOTES)
    staging.rejected_runs(staged).write.mode("append").parquet(os.path.join(root, "rejected"))
    schema = T.StructType([*SCD1_SCHEMA.fields, T.StructField(BUCKET, T.IntegerType())])
    table = PartedTable(spark, os.path.join(root, "dimension"), schema, BUCKET)
    keep_month_ends(table, staged, read_table(spark, folder, DIM_RATES_CURRENT))
    return table.read_labelled().select(F.col("label").cast("date").alias("month"), *SCD1_COLUMNS)


DIMENSION_MONTH_ENDS_SQL = """
WITH runs AS (SELECT run_id, max(run_ts) AS applied, count(*) = count(DISTINCT id)
                     AND coalesce(max(length(casa)), 0) <= 50 AND coalesce(max(length(moneda)), 0) <= 50 AS valid
              FROM staged_quotes GROUP BY run_id),
months AS (SELECT unnest(generate_series(date_trunc('month', min(applied)), date_trunc('month', max(applied)), INTERVAL 1 MONTH)) AS m FROM runs),
states AS (SELECT id, casa, moneda, compra, venta, fecha, hora, applied AS stamp, applied, run_id FROM staged_quotes JOIN runs USING (run_id) WHERE valid
           UNION ALL
           SELECT id, casa, moneda, compra, venta, fecha, hora, fecha_actualizacion_dwh, TIMESTAMP '0001-01-01', NULL FROM dim_rates_current)
SELECT DISTINCT ON (m, id) CAST(m AS DATE) AS month, id, casa, moneda, compra, venta, fecha, hora, stamp AS fecha_actualizacion_dwh
FROM months JOIN states ON applied < m + INTERVAL 1 MONTH ORDER BY m, id, applied DESC, run_id DESC
"""

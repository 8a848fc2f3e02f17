"""Warehouse tables on Parquet: declared DDL, atomic snapshot publishing,
and export to an external database.

Plain Parquet tables support no MERGE or UPDATE, so every load writes a
complete new snapshot into a fresh folder.  A snapshot becomes visible only
when its row lands in the table's manifest, which happens after the
snapshot's write committed; a failed write therefore leaves the previous
snapshot current and readable.  Each table assumes a single writer.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.sources.lake import read_if_written
from quotelake.tables import SCD1_SCHEMA, SCD2_SCHEMA, STAGING_SCHEMA, TEXT_WIDTH

MANIFEST = "_manifest"
MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("last_run", T.LongType()),
    T.StructField("runs", T.StringType()),
])
RUNS_SCHEMA = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("run_ts", T.TimestampNTZType())])

# Declared types of the warehouse tables (text columns are bounded).
TABLE_DDL = {
    "stg_rates": f"""id BIGINT, casa VARCHAR({TEXT_WIDTH}), moneda VARCHAR({TEXT_WIDTH}), compra DOUBLE,
                    venta DOUBLE, fecha DATE, hora INT""",
    "dim_rates_scd1": f"""id BIGINT, casa VARCHAR({TEXT_WIDTH}), moneda VARCHAR({TEXT_WIDTH}), compra DOUBLE,
                         venta DOUBLE, fecha DATE, hora INT, fecha_actualizacion_dwh TIMESTAMP_NTZ""",
    "dim_rates_scd2": f"""id_scd2 BIGINT, id BIGINT, casa VARCHAR({TEXT_WIDTH}), moneda VARCHAR({TEXT_WIDTH}),
                         compra DOUBLE, venta DOUBLE, fecha_inicio DATE, fecha_fin DATE, es_actual BOOLEAN""",
}
TABLE_SCHEMAS = {"stg_rates": STAGING_SCHEMA, "dim_rates_scd1": SCD1_SCHEMA, "dim_rates_scd2": SCD2_SCHEMA}


def read_manifest(spark: SparkSession, root: str) -> DataFrame | None:
    """Published snapshots of the table at ``root``, or None before the first publish."""
    return read_if_written(spark, os.path.join(root, MANIFEST), MANIFEST_SCHEMA)


def latest_entry(spark: SparkSession, root: str):
    """The newest manifest row (a small Row) or None."""
    manifest = read_manifest(spark, root)
    if manifest is None:
        return None
    return manifest.orderBy(F.col("version").desc()).first()


def publish(df: DataFrame, root: str, last_run: int | None = None, label: str | None = None,
            runs: DataFrame | None = None) -> str:
    """Write ``df`` as the table's next snapshot and make it current; returns its folder.

    The folder is named by ``label`` when given (a stream names it by batch
    id), else by the next version number, plus a unique suffix: a write
    that failed midway leaves a folder no manifest row points to, and the
    retry writes beside it instead of over it.  ``runs`` lists every run the
    snapshot includes (``run_id``, ``run_ts``) and becomes current with it.
    """
    spark = df.sparkSession
    entry = latest_entry(spark, root)
    version = (entry.version + 1) if entry else 1
    name = label or f"v{version:010d}"
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.mode("errorifexists").parquet(path)
    if runs is not None:
        runs.write.mode("errorifexists").parquet(f"{path}-runs")
    row = [(version, path, dt.datetime.now(dt.timezone.utc), last_run, f"{path}-runs" if runs is not None else None)]
    spark.createDataFrame(row, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(root, MANIFEST))
    return path


def read_current(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The current snapshot of the table at ``root`` (None before the first publish)."""
    entry = latest_entry(spark, root)
    if entry is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(entry.path)


def published_through(spark: SparkSession, root: str, run: int) -> bool:
    """True if the table at ``root`` has a snapshot of ``run`` or a later one."""
    entry = latest_entry(spark, root)
    return entry is not None and entry.last_run is not None and entry.last_run >= run


def read_parts(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All snapshots of the table at ``root`` together, for a table that each run adds its own part to."""
    manifest = read_manifest(spark, root)
    paths = [r.path for r in manifest.select("path").collect()] if manifest is not None else []
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def applied_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs that the current snapshot of the table at ``root`` includes (none before the first publish)."""
    entry = latest_entry(spark, root)
    if entry is None or entry.runs is None:
        return spark.createDataFrame([], RUNS_SCHEMA)
    return spark.read.schema(RUNS_SCHEMA).parquet(entry.runs)


def expose(spark: SparkSession, root: str, view: str) -> None:
    """Point a temporary view at the table's current snapshot."""
    entry = latest_entry(spark, root)
    if entry is not None:
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {view} AS SELECT * FROM parquet.`{entry.path}`")


def ensure_tables(spark: SparkSession, root: str, database: str | None = None) -> list[str]:
    """Create the staging, latest-value and history tables unless they exist."""
    created = []
    prefix = f"{database}." if database else ""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{os.path.join(root, '_database')}'")
    for name, columns in TABLE_DDL.items():
        location = os.path.join(root, name)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {prefix}{name} ({columns}) USING parquet LOCATION '{location}'")
        created.append(f"{prefix}{name}")
    return created


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000, num_partitions: int | None = None) -> None:
    """Append a snapshot to a database table in batched inserts.

    Each partition writes over its own connection and commits on its own,
    so export into a staging table and swap on the database side, never
    straight into a live dimension.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.jdbc(url, table, mode="append", properties=props)

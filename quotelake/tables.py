"""Table names, declared schemas and readers for the quote lake.

Each table is one Parquet dataset named ``<name>.parquet`` under a folder
(or any folder of Parquet files given directly).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATE_FEEDS = "rate_feeds"
API_RESPONSES = "api_responses"
BRONZE_QUOTES = "bronze_quotes"
STAGED_QUOTES = "staged_quotes"
DIM_RATES_CURRENT = "dim_rates_current"
DIM_RATES_HISTORY = "dim_rates_history"

# Column lists of the warehouse tables, in table order.
STAGING_COLUMNS = ["id", "casa", "moneda", "compra", "venta", "fecha", "hora"]
SCD1_COLUMNS = STAGING_COLUMNS + ["fecha_actualizacion_dwh"]
SCD2_COLUMNS = ["id_scd2", "id", "casa", "moneda", "compra", "venta",
                "fecha_inicio", "fecha_fin", "es_actual"]
# Declared width of the text columns of the warehouse tables.
TEXT_WIDTH = 50

STAGING_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("casa", T.StringType()),
    T.StructField("moneda", T.StringType()),
    T.StructField("compra", T.DoubleType()),
    T.StructField("venta", T.DoubleType()),
    T.StructField("fecha", T.DateType()),
    T.StructField("hora", T.IntegerType()),
])

SCD1_SCHEMA = T.StructType(STAGING_SCHEMA.fields + [
    T.StructField("fecha_actualizacion_dwh", T.TimestampNTZType()),
])

SCD2_SCHEMA = T.StructType([
    T.StructField("id_scd2", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("casa", T.StringType()),
    T.StructField("moneda", T.StringType()),
    T.StructField("compra", T.DoubleType()),
    T.StructField("venta", T.DoubleType()),
    T.StructField("fecha_inicio", T.DateType()),
    T.StructField("fecha_fin", T.DateType()),
    T.StructField("es_actual", T.BooleanType()),
])

SILVER_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("casa", T.StringType()),
    T.StructField("moneda", T.StringType()),
    T.StructField("compra", T.DoubleType()),
    T.StructField("venta", T.DoubleType()),
    T.StructField("fecha", T.TimestampNTZType()),
    T.StructField("hora", T.IntegerType()),
])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

STAGED_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_ts", T.TimestampNTZType()),
] + STAGING_SCHEMA.fields)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))

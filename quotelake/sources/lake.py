"""The quote lake on Parquet: bronze landing modes, silver, quarantine.

Bronze is partitioned by ``feed`` and ``fecha`` (the written source date).
Writes use dynamic partition overwrite, so a batch replaces exactly the
(feed, date) partitions it carries and every other partition survives.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quotelake.tables import BRONZE_QUOTES, SILVER_SCHEMA, table_path

LANDED_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("casa", T.StringType()),
    T.StructField("moneda", T.StringType()),
    T.StructField("nombre", T.StringType()),
    T.StructField("compra", T.DoubleType()),
    T.StructField("venta", T.DoubleType()),
    T.StructField("fechaActualizacion", T.TimestampType()),
    T.StructField("hora", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("meta_src", T.StringType()),
    T.StructField("meta_rev", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("fecha", T.DateType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("feed", T.StringType()),
])


def read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The rows under ``path``, or None while nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def bronze_location(folder: str) -> str:
    return table_path(folder, BRONZE_QUOTES)


def read_bronze(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """All bronze partitions, with partition values (``fecha``) recovered from folder names.

    ``merge_schema`` reconciles files written under drifting payload schemas;
    it reads every footer, so it is off unless asked for.
    """
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def write_partitioned(df: DataFrame, path: str, partitions: list[str], mode: str = "overwrite") -> None:
    """Write ``df`` partitioned by ``partitions``; ``overwrite`` replaces only the partitions present.

    Rows are first rebalanced on the partition columns: each output
    partition is written by few tasks (few files), while adaptive execution
    splits a hot partition over several tasks and merges tiny ones.
    """
    (df.hint("rebalance", *partitions).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def write_bronze(landed: DataFrame, path: str) -> None:
    """Land valid quotes, replacing only the (feed, date) partitions present in the batch."""
    cols = [f.name for f in LANDED_SCHEMA.fields]
    write_partitioned(landed.select(*cols), path, ["feed", "fecha"])


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed bronze rows written by :func:`write_bronze`."""
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Append rejected responses and elements, partitioned by feed."""
    cols = [f.name for f in QUARANTINE_SCHEMA.fields]
    rejected.select(*cols).hint("rebalance", "feed").write.mode("append").partitionBy("feed").parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def write_silver(silver: DataFrame, path: str) -> None:
    """Replace each feed's silver dataset, coerced to the declared silver schema."""
    typed = silver.select(*[f.name for f in SILVER_SCHEMA.fields]).to(SILVER_SCHEMA)
    write_partitioned(typed, path, ["feed"])


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver rows with the declared schema, columns in declared order."""
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*[f.name for f in SILVER_SCHEMA.fields])

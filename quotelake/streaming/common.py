"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_path(folder: str, name: str) -> str:
    """Source path for streaming table ``name``: its folder, or a pattern matching its single file."""
    path = os.path.join(folder, f"{name}.parquet")
    if os.path.isdir(path):
        return path
    return os.path.join(folder, f"{name}.parque[t]")


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``source`` with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run_until_caught_up(writer) -> None:
    """Start a writer with an available-now trigger and wait for it to drain the source."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))

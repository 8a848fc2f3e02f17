"""Where jobs write: the given target, or a fresh folder per run under the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from quotelake.session import fresh_path, shared_root


def workspace(spark: SparkSession, name: str, target: str | None = None) -> str:
    """``target``, on which later runs build; without one a new folder for this run alone."""
    root = shared_root(spark)
    return target or fresh_path(root, name)

"""Spark session settings and shared-storage helpers.

Operators never depend on the session time zone: instants are handled as
instants and calendar parts are derived from written text or epoch
arithmetic.  The settings below are what the jobs are tuned for.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this library is written against.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "quotelake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Number of shuffle partitions configured on the session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _context(spark: SparkSession):
    """The SparkContext of a classic session, or None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:  # remote sessions expose no SparkContext
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for this session.

    The cluster names it in ``spark.checkpoint.dir``.  When the setting is
    missing and Spark runs in local mode (where the local disk is the only
    storage every executor shares), a new temporary folder is taken and
    recorded as the checkpoint folder.  On a cluster a missing setting is an
    error.
    """
    sc = _context(spark)
    conf = spark.conf.get("spark.checkpoint.dir", None) or (sc.getCheckpointDir() if sc else None)
    if not conf:
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name shared storage")
        conf = tempfile.mkdtemp(prefix="quotelake-")
        spark.conf.set("spark.checkpoint.dir", conf)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(conf)
    return checkpoint_root(spark)


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    CPU-heavy per-row work (JSON parsing) on a few large row groups would
    otherwise run in a few tasks.  Large inputs already arrive in many
    partitions and are returned unchanged, so no big shuffle is added.
    Spark sorts rows before a round-robin repartition, so retried tasks see
    the same rows.
    """
    sc = _context(df.sparkSession)
    if sc is None:
        return df
    cores = sc.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from there.

    Used where a derived frame feeds several branches of a plan: the
    branches then read the written rows instead of recomputing the lineage,
    and a lost executor does not rerun it.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables (``spark.checkpoint.dir``)."""
    sc = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or (sc.getCheckpointDir() if sc else None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def fresh_path(root: str, name: str) -> str:
    """A new, unused folder name under ``root`` for one run's output."""
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")

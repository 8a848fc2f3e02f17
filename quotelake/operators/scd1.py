"""Latest-value (Type 1) dimension: one row per key, overwritten by loads.

A load overwrites every attribute of a matched key (changed or not) and
stamps it with the run time, inserts new keys and leaves other keys
alone; nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.tables import SCD1_COLUMNS

ATTRIBUTES = ["casa", "moneda", "compra", "venta", "fecha", "hora"]


def upsert(current: DataFrame, run_rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Merge one validated run (with ``run_ts``) into the dimension.

    An anti join plus a union, rather than a full outer join, so the
    (usually small) run side can be broadcast when adaptive execution finds
    it small.
    """
    keys = keys or ["id"]
    stamped = run_rows.select("id", *ATTRIBUTES, F.col("run_ts").alias("fecha_actualizacion_dwh"))
    kept = current.join(stamped.select(*keys), keys, "left_anti")
    return kept.select(*SCD1_COLUMNS).unionByName(stamped.select(*SCD1_COLUMNS))


def change_summary(current: DataFrame, run_rows: DataFrame) -> DataFrame:
    """Classify each staged row as insert, same or update against the dimension."""
    old = current.select("id", F.lit(True).alias("_present"), *[F.col(a).alias(f"_old_{a}") for a in ATTRIBUTES])
    joined = run_rows.where(F.col("id").isNotNull()).join(old, "id", "left")
    same = F.lit(True)
    for a in ATTRIBUTES:
        same = same & F.col(a).eqNullSafe(F.col(f"_old_{a}"))
    action = (F.when(F.col("_present").isNull(), F.lit("insert"))
              .when(same, F.lit("same")).otherwise(F.lit("update")))
    return joined.select("id", action.alias("action"), F.col("_old_venta").alias("old_venta"),
                         F.col("venta").alias("new_venta"))


def apply_runs(current: DataFrame, valid_rows: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """Apply many validated runs in run order in one pass.

    The last run holding a key wins, so each key takes its row from the
    newest run by (``run_ts``, ``run_id``): a partial aggregate, no loop.
    ``applied`` lists runs (``run_ts``) loaded before; what those among them
    wrote that are later than a key's newest row here stays.
    """
    newest = F.max(F.struct("run_ts", "run_id", *ATTRIBUTES))
    last = valid_rows.groupBy("id").agg(newest.alias("_r"))
    loaded = last.select("id", *[F.col(f"_r.{a}").alias(a) for a in ATTRIBUTES],
                         F.col("_r.run_ts").alias("fecha_actualizacion_dwh"))
    if applied is not None:
        written = (current.join(applied.select(F.col("run_ts").alias("fecha_actualizacion_dwh")).distinct(),
                                "fecha_actualizacion_dwh", "left_semi")
                   .select("id", F.col("fecha_actualizacion_dwh").alias("_written")))
        loaded = loaded.join(written, "id", "left").where(
            F.col("_written").isNull() | (F.col("_written") <= F.col("fecha_actualizacion_dwh")))
    kept = current.join(loaded.select("id"), "id", "left_anti")
    return kept.select(*SCD1_COLUMNS).unionByName(loaded.select(*SCD1_COLUMNS))

"""Loading many staged runs into the dimensions, restartably.

Runs are applied in (run_ts, run_id) order.  Instead of one merge job per
run, pending runs are applied in chunks; each chunk's result is published as
a snapshot together with the ids of all runs it includes.  A stop leaves the
last published snapshot current, and a restart applies the staged runs that
it does not include, so no run is applied twice or left out, whatever has
been removed from staging or arrived late since.  Refused runs are appended
to a ``rejected`` log with their violations (a run is logged again only if a
stop fell between logging and publishing it).
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators import scd1, scd2, staging
from quotelake.operators.folds import fold_by_key
from quotelake.session import materialize
from quotelake.sources import warehouse
from quotelake.tables import SCD1_COLUMNS, SCD1_SCHEMA, SCD2_COLUMNS, SCD2_SCHEMA

# Runs applied in one pass and published together; a stop loses at most their work.
RUNS_PER_PUBLISH = 200


def _load(spark: SparkSession, staged: DataFrame, start: DataFrame, root: str,
          apply: Callable[[DataFrame, DataFrame, DataFrame, DataFrame], DataFrame], schema, columns,
          runs_per_publish: int) -> DataFrame:
    table = os.path.join(root, "dimension")
    applied = warehouse.applied_runs(spark, table)
    pending = materialize(staging.runs(staged.join(applied, "run_id", "left_anti")))
    count = pending.count()
    if not count and warehouse.latest_entry(spark, table) is None:
        warehouse.publish(start.select(*columns), table, runs=applied)
    if count:
        # Checked once for all chunks.
        staged = staged.join(pending.select("run_id", "run_ord"), "run_id")
        staging.rejected_runs(staged).write.mode("append").parquet(os.path.join(root, "rejected"))
        valid = materialize(staging.valid_rows(staged))
    for first in range(1, count + 1, runs_per_publish):
        in_chunk = F.col("run_ord").between(first, first + runs_per_publish - 1)
        chunk, rows = pending.where(in_chunk), valid.where(in_chunk).drop("run_ord")
        base = warehouse.read_current(spark, table, schema)
        base = (start if base is None else base).select(*columns)
        loaded = apply(base, rows, chunk, applied)
        warehouse.publish(loaded.select(*columns), table, runs=applied.union(chunk.select("run_id", "run_ts")))
        applied = warehouse.applied_runs(spark, table)
    return warehouse.read_current(spark, table, schema).select(*columns)


def load_scd1_runs(spark: SparkSession, staged: DataFrame, current: DataFrame, root: str,
                   runs_per_publish: int = RUNS_PER_PUBLISH) -> DataFrame:
    """Apply every valid run, in run order, to the latest-value dimension.

    A run that arrives late never replaces what a later run has written.
    """
    return _load(spark, staged, current, root, lambda base, rows, _, applied: scd1.apply_runs(base, rows, applied),
                 SCD1_SCHEMA, SCD1_COLUMNS, runs_per_publish)


def load_scd2_runs(spark: SparkSession, staged: DataFrame, history: DataFrame, root: str,
                   runs_per_publish: int = RUNS_PER_PUBLISH) -> DataFrame:
    """Apply every valid run, in run order, to the history with the correct merge; a late run comes last."""
    return _load(spark, staged, history, root, lambda base, rows, order, _: scd2.apply_runs(base, rows, order),
                 SCD2_SCHEMA, SCD2_COLUMNS, runs_per_publish)


# --- literal replay -------------------------------------------------------

REPLAY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("casa", T.StringType()),
    T.StructField("moneda", T.StringType()),
    T.StructField("compra", T.DoubleType()),
    T.StructField("venta", T.DoubleType()),
    T.StructField("fecha_inicio", T.DateType()),
    T.StructField("fecha_fin", T.DateType()),
    T.StructField("es_actual", T.BooleanType()),
    T.StructField("copies", T.StringType()),
])
_ATTRS = ["casa", "moneda", "compra", "venta", "fecha_inicio", "fecha_fin", "es_actual"]


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and v != v)


def _differs(a, b) -> bool:
    return not (_missing(a) or _missing(b)) and a != b


def _replay_key(rows: list[dict]) -> list[dict]:
    """Run the literal two-step load for one id over its staged rows, counting identical versions."""
    ident = rows[0]["id"]
    table = [{a: r[a] for a in _ATTRS} | {"copies": int(r["copies"])} for r in rows if r["kind"] == 0]
    for s in (r for r in rows if r["kind"] == 1):
        if not table:
            table.append({"casa": s["casa"], "moneda": s["moneda"], "compra": s["compra"], "venta": s["venta"],
                          "fecha_inicio": s["fecha"], "fecha_fin": None, "es_actual": True, "copies": 1})
        else:
            for r in table:
                if r["es_actual"] and _differs(s["venta"], r["venta"]):
                    r["fecha_fin"], r["es_actual"] = s["run_date"], False
        reopened = sum(r["copies"] for r in table if not r["es_actual"] and _differs(s["venta"], r["venta"]))
        if reopened:
            table.append({"casa": s["casa"], "moneda": s["moneda"], "compra": s["compra"], "venta": s["venta"],
                          "fecha_inicio": s["run_date"], "fecha_fin": None, "es_actual": True, "copies": reopened})
        merged: dict = {}
        for r in table:
            k = tuple(None if _missing(r[a]) else r[a] for a in _ATTRS)
            if k in merged:
                merged[k]["copies"] += r["copies"]
            else:
                merged[k] = r
        table = list(merged.values())
    return [{"id": ident, **r, "copies": str(r["copies"])} for r in table]


def literal_replay(spark: SparkSession, staged: DataFrame, history: DataFrame, root: str) -> DataFrame:
    """The literal two-step load applied run after run, per id in one pass.

    The literal load adds one open version per differing closed version,
    so a key's rows can double with every price change; the result is
    therefore kept as distinct versions with their number of ``copies``
    rather than one row per copy.  The number outgrows every numeric type, so
    it is written out in digits.  Surrogate keys are not reproduced.
    """
    order = staging.runs(staged)
    valid = staging.valid_rows(staged).join(order.select("run_id", "run_ord"), "run_id")
    rows = valid.select("id", "casa", "moneda", "compra", "venta", F.lit(None).cast("date").alias("fecha_inicio"),
                        F.lit(None).cast("date").alias("fecha_fin"), F.lit(None).cast("boolean").alias("es_actual"),
                        F.lit(None).cast("string").alias("copies"), F.lit(1).alias("kind"), "run_ord",
                        F.to_date("run_ts").alias("run_date"), "fecha")
    touched = rows.select("id").distinct()
    versions = history.join(touched, "id", "left_semi").select(
        "id", "casa", "moneda", "compra", "venta", "fecha_inicio", "fecha_fin", "es_actual",
        F.lit("1").alias("copies"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("run_ord"),
        F.lit(None).cast("date").alias("run_date"), F.lit(None).cast("date").alias("fecha"))
    replayed = fold_by_key(versions.unionByName(rows), "id", ["kind", "run_ord"], _replay_key, REPLAY_SCHEMA)
    untouched = history.join(touched, "id", "left_anti").select(
        "id", *_ATTRS, F.lit("1").alias("copies"))
    out = os.path.join(root, f"replay-{uuid.uuid4().hex[:12]}")
    untouched.unionByName(replayed).write.mode("errorifexists").parquet(out)
    return spark.read.schema(REPLAY_SCHEMA).parquet(out)

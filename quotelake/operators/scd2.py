"""Full-history (Type 2) dimension: versions with validity dates.

A version is open (``es_actual``) until a change closes it; intervals are
``[fecha_inicio, fecha_fin)``.  Two loads are offered:

* the *literal* two-step load (close changed open versions and seed unseen
  keys, then open one version per differing closed version), kept for
  parity with existing warehouses, flaw included: a key gains several open
  versions once it has changed;
* the *correct* merge: close the changed open version and open exactly one
  successor, idempotent under reruns.

New versions get surrogate keys above every existing one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.operators.numbering import as_versions, dense_number
from quotelake.operators.ordered import DEFAULT_TARGET_ROWS, add_splits, key_struct, with_neighbours
from quotelake.session import materialize
from quotelake.tables import SCD2_COLUMNS

NEW_VALUES = ["id", "casa", "moneda", "compra", "venta"]


def _max_key(history: DataFrame) -> DataFrame:
    return history.agg(F.coalesce(F.max("id_scd2"), F.lit(0)).cast("long").alias("_base"))


def with_surrogate_keys(history: DataFrame, new_rows: DataFrame, order: list[str]) -> DataFrame:
    """Give ``new_rows`` ``id_scd2`` values above the largest in ``history``, in ``order``."""
    numbered = dense_number(materialize(new_rows), [], order, out="_k")  # numbering reads the rows several times
    base = F.broadcast(_max_key(history))
    return numbered.crossJoin(base).withColumn("id_scd2", F.col("_base") + F.col("_k")).drop("_k", "_base")


def surrogate_keys(history: DataFrame, run_rows: DataFrame) -> DataFrame:
    """Ids of a run with no version yet, ascending, with their new surrogate keys."""
    unseen = (run_rows.where(F.col("id").isNotNull()).select("id").distinct()
              .join(history.select("id"), "id", "left_anti"))
    return with_surrogate_keys(history, unseen, ["id"]).select("id", "id_scd2")


def _opened(rows: DataFrame, start) -> DataFrame:
    return rows.select(*NEW_VALUES, start.cast("date").alias("fecha_inicio"),
                       F.lit(None).cast("date").alias("fecha_fin"), F.lit(True).alias("es_actual"))


def _run_date(run_date):
    return F.to_date(F.col("run_ts")) if run_date is None else run_date


def close_and_seed(history: DataFrame, run_rows: DataFrame, run_date=None) -> DataFrame:
    """Literal step one: close open versions whose sell price changed (both
    prices known, exact) on ``run_date``, and insert keys never seen,
    starting at their source date.  ``run_rows`` is a validated run;
    ``run_date`` defaults to the date of its ``run_ts``."""
    run_date = _run_date(run_date)
    staged = run_rows.select("id", F.col("venta").alias("_staged_venta"), "run_ts")
    joined = history.join(staged, "id", "left")
    changed = (F.col("es_actual") & F.col("_staged_venta").isNotNull() & F.col("venta").isNotNull()
               & (F.col("_staged_venta") != F.col("venta")))
    updated = joined.select(
        "id_scd2", "id", "casa", "moneda", "compra", "venta", "fecha_inicio",
        F.when(changed, run_date.cast("date")).otherwise(F.col("fecha_fin")).alias("fecha_fin"),
        F.when(changed, F.lit(False)).otherwise(F.col("es_actual")).alias("es_actual"))
    unseen = run_rows.join(history.select("id"), "id", "left_anti")
    seeded = with_surrogate_keys(history, _opened(unseen, F.col("fecha")).withColumn("_o", F.col("id")), ["_o"])
    return updated.select(*SCD2_COLUMNS).unionByName(seeded.select(*SCD2_COLUMNS))


def reopen_literal(step_one: DataFrame, run_rows: DataFrame, run_date=None) -> DataFrame:
    """Literal step two: one new open version per (staged row, closed version
    of its id with a different sell price) pair, starting on ``run_date``."""
    run_date = _run_date(run_date)
    closed = step_one.where(~F.col("es_actual")).select("id", F.col("venta").alias("_closed_venta"),
                                                         F.col("id_scd2").alias("_closed_key"))
    pairs = run_rows.join(closed, "id").where(
        F.col("venta").isNotNull() & F.col("_closed_venta").isNotNull() & (F.col("venta") != F.col("_closed_venta")))
    opened = (
        pairs.select(*NEW_VALUES, "_closed_key", run_date.cast("date").alias("fecha_inicio"),
                     F.lit(None).cast("date").alias("fecha_fin"), F.lit(True).alias("es_actual")))
    added = with_surrogate_keys(step_one, opened, ["id", "_closed_key"])
    return step_one.select(*SCD2_COLUMNS).unionByName(added.select(*SCD2_COLUMNS))


def literal_load(history: DataFrame, run_rows: DataFrame, run_date=None) -> DataFrame:
    """Both literal steps, the second reading the first one's result."""
    return reopen_literal(close_and_seed(history, run_rows, run_date), run_rows, run_date)


def merge(history: DataFrame, run_rows: DataFrame, keys: list[str] | None = None,
          effective: str = "fecha", tracked: str = "venta") -> DataFrame:
    """Correct merge of one validated run (at most one row per key).

    Per staged row with effective date E and the key's newest open version
    V: no open version opens one at E; E before V's start is ignored; a
    null-safe change of ``tracked`` closes every open version of the key at
    E and opens one at E; no change does nothing.  Rerunning is a no-op.
    """
    keys = keys or ["id"]
    hist = history.withColumn("_key", key_struct(keys))
    newest = (hist.where("es_actual").groupBy("_key")
              .agg(F.max(F.struct("fecha_inicio", "id_scd2", tracked)).alias("_v")))
    staged = run_rows.withColumn("_key", key_struct(keys)).withColumn("_e", F.col(effective).cast("date"))
    decided = staged.join(newest, "_key", "left")
    v = F.col("_v")
    opens_first = v.isNull()
    changes = v.isNotNull() & (F.col("_e") >= v["fecha_inicio"]) & ~F.col(tracked).eqNullSafe(v[tracked])
    closing = decided.where(changes).select("_key", F.col("_e").alias("_close_at"))
    updated = hist.join(closing, "_key", "left").select(
        "id_scd2", "id", "casa", "moneda", "compra", "venta", "fecha_inicio",
        F.when(F.col("es_actual") & F.col("_close_at").isNotNull(), F.col("_close_at"))
         .otherwise(F.col("fecha_fin")).alias("fecha_fin"),
        F.when(F.col("_close_at").isNotNull(), F.lit(False)).otherwise(F.col("es_actual")).alias("es_actual"))
    opened = _opened(decided.where(opens_first | changes), F.col("_e")).withColumn("_o", F.col("id"))
    added = with_surrogate_keys(history, opened, ["_o"])
    return updated.select(*SCD2_COLUMNS).unionByName(added.select(*SCD2_COLUMNS))


# Hash buckets per run when numbering a run's new versions.
_RUN_BUCKETS = 1024


def _openings(rows: Column, newest: Column) -> Column:
    """The staged rows, out of one key's in run order, that open a version; ``newest`` is its newest open version."""
    state = F.struct(newest.isNotNull().alias("open"), newest["fecha_inicio"].alias("start"),
                     newest["venta"].alias("venta"), F.slice(rows, 1, 0).alias("opened"))

    def step(at: Column, row: Column) -> Column:
        changes = (row["fecha"] >= at["start"]) & ~row["venta"].eqNullSafe(at["venta"])
        return F.when(~at["open"] | changes, F.struct(
            F.lit(True).alias("open"), row["fecha"].alias("start"), row["venta"].alias("venta"),
            F.concat(at["opened"], F.array(row)).alias("opened"))).otherwise(at)

    return F.aggregate(rows, state, step, lambda at: at["opened"])


def apply_runs(history: DataFrame, valid_rows: DataFrame, run_order: DataFrame) -> DataFrame:
    """Apply many validated runs in run order with the correct merge, in one pass.

    What a staged row does depends on the version the rows before it left
    open, so each key's staged rows are folded in run order.  A valid run
    carries a key at most once, so a key has at most one staged row per run.
    The first version opened closes the key's open versions, and every later
    one closes its predecessor.  New surrogate keys grow with run order.
    """
    staged = (valid_rows.join(run_order.select("run_id", "run_ord"), "run_id").groupBy("id")
              .agg(F.array_sort(F.collect_list(F.struct("run_ord", "casa", "moneda", "compra", "venta", "fecha"))).alias("_rows")))
    newest = (history.where("es_actual").groupBy("id")
              .agg(F.max(F.struct("fecha_inicio", "id_scd2", "venta")).alias("_newest")))
    # Written once, since both the closed and the new versions come from it.
    opened = materialize(staged.join(newest, "id", "left").select("id", _openings(F.col("_rows"), F.col("_newest")).alias("_opened"))
                         .where(F.size("_opened") > 0))
    first = opened.select("id", F.lit(True).alias("_closes"), F.col("_opened")[0]["fecha"].alias("_close_at"))
    closes = F.col("es_actual") & F.col("_closes").isNotNull()
    updated = history.join(first, "id", "left").select(
        "id_scd2", "id", "casa", "moneda", "compra", "venta", "fecha_inicio",
        F.when(closes, F.col("_close_at")).otherwise(F.col("fecha_fin")).alias("fecha_fin"),
        F.when(closes, F.lit(False)).otherwise(F.col("es_actual")).alias("es_actual"))
    new = (opened.select("id", F.posexplode("_opened").alias("_at", "_row"), F.col("_opened"))
           .withColumn("_next", F.get("_opened", F.col("_at") + 1))
           .select("id", "_row.run_ord", "_row.casa", "_row.moneda", "_row.compra", "_row.venta",
                   F.col("_row.fecha").alias("fecha_inicio"), F.col("_next.fecha").alias("fecha_fin"),
                   F.col("_next").isNull().alias("es_actual")))
    # New keys grow with run order; inside a run the order is free, so a hash
    # bucket of the id joins the leading sort value and a run with many new
    # versions still spreads over many splits.
    new = new.withColumn("_run_bucket", F.col("run_ord") * F.lit(_RUN_BUCKETS) + F.pmod(F.xxhash64("id"), F.lit(_RUN_BUCKETS)))
    fresh = with_surrogate_keys(history, new, ["_run_bucket", "id"])
    return updated.unionByName(fresh.select(*SCD2_COLUMNS))


def rebuild_by_id(history: DataFrame, valid_rows: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Each id's versions as its prices followed each other by source date, however late a run staged them.

    Stored versions and staged rows form one series per id: by date, on one date
    stored versions first, then staged rows by hour and run.  A version starts
    at the first of them and wherever the sell price differs from the one before.
    """
    def series(rows: DataFrame, date: str, **places) -> DataFrame:
        order = {name: F.lit(None) for name in _SERIES} | {name: F.col(column) for name, column in places.items()}
        return rows.select(*NEW_VALUES, F.col(date).alias("fecha_inicio"), F.lit("run_id" in places).alias("_staged"),
                           *[order[name].cast(kind).alias(name) for name, kind in _SERIES.items()])

    seen = series(history, "fecha_inicio", id_scd2="id_scd2").unionByName(
        series(valid_rows, "fecha", hora="hora", run_ts="run_ts", run_id="run_id"))
    order = ["fecha_inicio", "_staged", *_SERIES]
    scanned = with_neighbours(add_splits(seen, ["id"], "fecha_inicio", target_rows), order, ["venta"])
    starts = scanned.where(F.col("_prev").isNull() | ~F.col("venta").eqNullSafe(F.col("_prev.venta")))
    return as_versions(starts.select(*NEW_VALUES, *order), ["id"], order).select(
        "id", "version", "casa", "moneda", "compra", "venta", "fecha_inicio", "fecha_fin", "es_actual")


# What orders the rows of one date: stored versions by surrogate key, staged rows by the rest.
_SERIES = {"id_scd2": "long", "hora": "int", "run_ts": "timestamp_ntz", "run_id": "long"}

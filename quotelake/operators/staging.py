"""Staged load runs: validation, run selection and reporting.

``staged_quotes`` holds the rows each load run staged; all rows of a run
share ``run_ts``.  Runs are applied in (``run_ts``, ``run_id``) order.  A
run is *valid* when none of its ids is null, no id occurs twice in it and
every non-null ``casa`` and ``moneda`` fits the warehouse text width;
invalid runs are refused whole, as a failing database load would be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.prices import is_missing_price
from quotelake.functions.text import too_long
from quotelake.tables import STAGING_COLUMNS, TEXT_WIDTH

RUN_ORDER = ["run_ts", "run_id"]


def runs(staged: DataFrame) -> DataFrame:
    """One row per run with its rank ``run_ord`` (1 = first) in run order.

    The run list is load metadata (one row per scheduled load, growing with
    time rather than with data volume), so it is ranked with a plain
    ordered window after the per-run aggregate.
    """
    distinct = staged.groupBy("run_id").agg(F.max("run_ts").alias("run_ts"))
    in_order = Window.orderBy(*RUN_ORDER)
    return distinct.withColumn("run_ord", F.row_number().over(in_order).cast("long"))


def last_run(staged: DataFrame) -> DataFrame:
    """One-row frame naming the last run in run order."""
    newest = staged.agg(F.max(F.struct(*RUN_ORDER)).alias("_r"))
    return newest.select(F.col("_r.run_id").alias("run_id"), F.col("_r.run_ts").alias("run_ts"))


def select_run(staged: DataFrame, run_id: int | None = None) -> DataFrame:
    """Rows of one run: ``run_id``, or by default the last run in run order."""
    if run_id is not None:
        return staged.where(F.col("run_id") == F.lit(run_id))
    return staged.join(F.broadcast(last_run(staged).select("run_id")), "run_id", "left_semi")


def run_checks(staged: DataFrame, width: int = TEXT_WIDTH, keys: list[str] | None = None) -> DataFrame:
    """Per run: counts of null keys, repeated keys and over-long texts, and ``valid``.

    ``keys`` is the merge key (default ``id``); with several columns a key
    is null when any of them is.
    """
    keys = keys or ["id"]
    key = F.struct(*[F.col(k) for k in keys])
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    per_key = (staged.withColumn("_k", F.when(~null_key, key))
               .groupBy("run_id", "_k").agg(F.count(F.lit(1)).alias("_n"),
                                            F.max(F.char_length("casa")).alias("_casa_len"),
                                            F.max(F.char_length("moneda")).alias("_moneda_len")))
    checks = per_key.groupBy("run_id").agg(
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
        F.count(F.when(F.col("_k").isNotNull() & (F.col("_n") > 1), 1)).alias("repeated_keys"),
        F.coalesce(F.max("_casa_len"), F.lit(0)).alias("max_casa_length"),
        F.coalesce(F.max("_moneda_len"), F.lit(0)).alias("max_moneda_length"))
    valid = ((F.col("null_keys") == 0) & (F.col("repeated_keys") == 0)
             & (F.col("max_casa_length") <= width) & (F.col("max_moneda_length") <= width))
    return checks.withColumn("valid", valid)


def valid_rows(staged: DataFrame, width: int = TEXT_WIDTH, keys: list[str] | None = None) -> DataFrame:
    """Rows of the runs that pass validation."""
    good = run_checks(staged, width, keys).where("valid").select("run_id")
    return staged.join(good, "run_id", "left_semi")


def rejected_runs(staged: DataFrame, width: int = TEXT_WIDTH, keys: list[str] | None = None) -> DataFrame:
    """Refused runs with their violations, for the load log."""
    checks = run_checks(staged, width, keys).where(~F.col("valid"))
    reasons = F.concat_ws(",",
                          F.when(F.col("null_keys") > 0, F.lit("null_key")),
                          F.when(F.col("repeated_keys") > 0, F.lit("repeated_key")),
                          F.when(F.col("max_casa_length") > width, F.lit("casa_too_long")),
                          F.when(F.col("max_moneda_length") > width, F.lit("moneda_too_long")))
    return checks.withColumn("violations", reasons).drop("valid")


def conform(staged: DataFrame, width: int = TEXT_WIDTH) -> DataFrame:
    """One row per staged row and broken text-width rule, with the offending length."""
    rules = F.array(
        F.when(too_long("casa", width), F.struct(F.lit("casa_too_long").alias("rule"),
                                                 F.char_length("casa").alias("length"))),
        F.when(too_long("moneda", width), F.struct(F.lit("moneda_too_long").alias("rule"),
                                                   F.char_length("moneda").alias("length"))))
    broken = staged.select("run_id", "id", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("_r"))
    return broken.select("run_id", "id", F.col("_r.rule").alias("rule"), F.col("_r.length").cast("int").alias("length"))


def key_violations(staged: DataFrame) -> DataFrame:
    """Per run, every id that occurs more than once and the null id, with their row counts."""
    counts = staged.groupBy("run_id", "id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("id").isNull() | (F.col("rows") > 1))


def missing_price_report(staged: DataFrame) -> DataFrame:
    """Per run, null (or NaN) and zero buy and sell prices."""
    def n(cond):
        return F.count(F.when(cond, 1))
    return staged.groupBy("run_id").agg(
        F.max("run_ts").alias("run_ts"), F.count(F.lit(1)).alias("rows"),
        n(is_missing_price("compra")).alias("null_compra"), n(F.col("compra") == 0.0).alias("zero_compra"),
        n(is_missing_price("venta")).alias("null_venta"), n(F.col("venta") == 0.0).alias("zero_venta"))


def staging_rows(run_rows: DataFrame, width: int = TEXT_WIDTH) -> DataFrame:
    """Contents of the staging table after reloading it with one run: its rows if valid, else none."""
    return valid_rows(run_rows, width).select(*STAGING_COLUMNS)

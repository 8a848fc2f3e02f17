"""Reading and checking the history dimension.

Versions of an id are ordered by (``fecha_inicio``, ``id_scd2``); a version
is valid on day D when ``fecha_inicio <= D < fecha_fin`` (an open end never
ends).  When several are valid the one latest in that order wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.ordered import DEFAULT_TARGET_ROWS, add_splits, with_neighbours
from quotelake.session import materialize

VERSION_ORDER = ["fecha_inicio", "id_scd2"]


def _valid_on(day) -> F.Column:
    return (F.col("fecha_inicio") <= day) & (F.col("fecha_fin").isNull() | (day < F.col("fecha_fin")))


def newest(versions: DataFrame, columns: list[str], keys: list[str] | None = None) -> DataFrame:
    """The latest version per key by (fecha_inicio, id_scd2), as a partial aggregate."""
    keys = keys or ["id"]
    rest = [c for c in columns if c not in keys + VERSION_ORDER]
    best = versions.groupBy(*keys).agg(F.max(F.struct(*VERSION_ORDER, *rest)).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in columns if c not in keys])


def as_of(history: DataFrame, day: str) -> DataFrame:
    """The version of every id valid on ``day``; ids with none are left out."""
    valid = history.where(_valid_on(F.lit(day).cast("date")))
    return newest(valid, ["id", "id_scd2", "casa", "moneda", "compra", "venta", "fecha_inicio", "fecha_fin"])


def to_current(history: DataFrame) -> DataFrame:
    """Latest-value view: the newest open version of every id."""
    return newest(history.where("es_actual"),
                  ["id", "id_scd2", "casa", "moneda", "compra", "venta", "fecha_inicio"])


def version_counts(history: DataFrame) -> DataFrame:
    """Open and closed versions per id and the newest open surrogate key."""
    newest_open = F.max(F.when(F.col("es_actual"), F.struct(*VERSION_ORDER)))
    return history.groupBy("id").agg(
        F.count(F.when(F.col("es_actual"), 1)).alias("open_versions"),
        F.count(F.when(~F.col("es_actual"), 1)).alias("closed_versions"),
        newest_open["id_scd2"].alias("newest_open_id_scd2"))


def reconcile(current: DataFrame, history: DataFrame) -> DataFrame:
    """Ids where the latest-value dimension and the open history disagree."""
    summary = history.groupBy("id").agg(
        F.count(F.when(F.col("es_actual"), 1)).alias("open_versions"),
        F.max(F.when(F.col("es_actual"), F.struct(*VERSION_ORDER, "venta"))).alias("_v"))
    cur = current.select("id", F.col("venta").alias("current_venta"), F.lit(True).alias("_in_current"))
    hist = summary.select("id", "open_versions", F.col("_v.venta").alias("history_venta"),
                          F.lit(True).alias("_in_history"))
    both = cur.join(hist, "id", "full_outer")
    in_current = F.coalesce(F.col("_in_current"), F.lit(False))
    in_history = F.coalesce(F.col("_in_history"), F.lit(False))
    opens = F.coalesce(F.col("open_versions"), F.lit(0)).cast("long")
    disagree = (~in_current | ~in_history | (opens != 1)
                | ~F.col("current_venta").eqNullSafe(F.col("history_venta")))
    return both.where(disagree).select("id", in_current.alias("in_current"), in_history.alias("in_history"),
                                       opens.alias("open_versions"), "current_venta", "history_venta")


def integrity(history: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """One row per broken version and problem (extra open rows, bad end
    dates, gaps or overlaps, repeated prices)."""
    last_open = (history.where("es_actual").groupBy("id")
                 .agg(F.max(F.struct(*VERSION_ORDER)).alias("_last_open")))
    split = add_splits(history.join(last_open, "id", "left"), ["id"], "fecha_inicio", target_rows)
    scanned = with_neighbours(split, VERSION_ORDER, ["venta"], prev=True, nxt=True)
    prev, nxt = F.col("_prev"), F.col("_next")
    this = F.struct(*VERSION_ORDER)
    problems = F.array(
        F.when(F.col("es_actual") & (this != F.col("_last_open")), F.lit("extra_open")),
        F.when(F.col("es_actual") & F.col("fecha_fin").isNotNull(), F.lit("open_with_end")),
        F.when(~F.col("es_actual") & F.col("fecha_fin").isNull(), F.lit("closed_without_end")),
        F.when(F.col("fecha_fin") < F.col("fecha_inicio"), F.lit("inverted")),
        F.when(F.col("fecha_fin").isNotNull() & nxt.isNotNull() & (nxt["fecha_inicio"] != F.col("fecha_fin")),
               F.lit("not_abutting")),
        F.when(prev.isNotNull() & prev["venta"].eqNullSafe(F.col("venta")), F.lit("repeat_price")))
    found = scanned.select("id", "id_scd2", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))
    return found


def repair(history: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Keep each id's first version and every real price change; re-derive ends and the open flag."""
    split = add_splits(history, ["id"], "fecha_inicio", target_rows)
    scanned = with_neighbours(split, VERSION_ORDER, ["venta"])
    prev = F.col("_prev")
    kept = materialize(scanned.where(prev.isNull() | ~prev["venta"].eqNullSafe(F.col("venta"))).select(
        "id_scd2", "id", "casa", "moneda", "compra", "venta", "fecha_inicio"))
    resplit = add_splits(kept, ["id"], "fecha_inicio", target_rows)
    linked = with_neighbours(resplit, VERSION_ORDER, [], prev=False, nxt=True)
    nxt = F.col("_next")
    return linked.select("id_scd2", "id", "casa", "moneda", "compra", "venta", "fecha_inicio",
                         nxt["fecha_inicio"].alias("fecha_fin"), nxt.isNull().alias("es_actual"))


def rate_as_of_date(staged: DataFrame, history: DataFrame) -> DataFrame:
    """For every staged row, the version of its id valid on the row's ``fecha``.

    A range lookup without pairing each row with every version of its id:
    versions are listed once per calendar month they cover (open ends stop
    at the id's last asked day) and joined on (id, month) to the distinct
    (id, day) pairs asked for; the exact validity test then runs inside
    each (id, month) bucket, which holds at most a month of asked days.
    """
    rows = staged.where(F.col("id").isNotNull())
    asked = rows.select("id", "fecha").distinct().withColumn("_month", F.trunc("fecha", "month"))
    last_day = asked.groupBy("id").agg(F.max("fecha").alias("_last"))
    spans = history.join(last_day, "id").withColumn(
        "_end", F.least(F.coalesce(F.col("fecha_fin"), F.date_add("_last", 1)), F.date_add("_last", 1)))
    months = spans.where(F.col("_end") > F.col("fecha_inicio")).select(
        "id", "id_scd2", "venta", "fecha_inicio", "fecha_fin",
        F.explode(F.sequence(F.trunc("fecha_inicio", "month"), F.trunc(F.date_sub("_end", 1), "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("_month"))
    hits = asked.join(months, ["id", "_month"]).where(_valid_on(F.col("fecha"))).groupBy("id", "fecha").agg(
        F.max(F.struct("fecha_inicio", "id_scd2", "venta")).alias("_v"))
    answer = hits.select("id", "fecha", F.col("_v.id_scd2").alias("id_scd2"), F.col("_v.venta").alias("version_venta"))
    return rows.join(answer, ["id", "fecha"], "left").select(
        "run_id", "id", "fecha", F.col("venta").alias("staged_venta"), "id_scd2", "version_venta")


def match_keys(run_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Every staged row of a run paired with every version of its id."""
    versions = history.select("id", "id_scd2", F.col("venta").alias("version_venta"), "es_actual")
    return run_rows.where(F.col("id").isNotNull()).join(versions, "id").select(
        "id", "id_scd2", F.col("venta").alias("staged_venta"), "version_venta", "es_actual")


def _differing(run_rows: DataFrame, history: DataFrame, open_versions: bool, name: str) -> DataFrame:
    flag = F.col("es_actual") if open_versions else ~F.col("es_actual")
    versions = history.where(flag).select("id", "id_scd2", F.col("venta").alias(name))
    pairs = run_rows.join(versions, "id")
    return pairs.where(F.col("venta").isNotNull() & F.col(name).isNotNull() & (F.col("venta") != F.col(name))).select(
        "id", "id_scd2", F.col("venta").alias("staged_venta"), name)


def changed_rows(run_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Staged rows paired with open versions of their id whose sell price differs."""
    return _differing(run_rows, history, True, "version_venta")


def history_join(run_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Staged rows paired with every closed version of their id whose sell price differs."""
    return _differing(run_rows, history, False, "closed_venta")


def new_keys(run_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Ids of a run with no version at all, with the run's row count for each."""
    counts = run_rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(history.select("id"), "id", "left_anti")

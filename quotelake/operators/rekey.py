"""Moving dimensions from ids that are row positions to one lasting id per business key.

A business key is the quote type, without surrounding white space and in lower case,
with the currency as stored; null is a value of its own in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.text import normalized_key
from quotelake.operators.numbering import as_versions, dense_number
from quotelake.operators.ordered import DEFAULT_TARGET_ROWS, KEY, add_splits, key_struct, with_neighbours
from quotelake.tables import SCD1_COLUMNS, SCD2_COLUMNS

BUSINESS_KEY = ["casa", "moneda"]
ID_MAP = "old_id bigint, old_casa string, moneda string, casa string, id bigint"


def _by_business_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("casa", normalized_key("casa"))


def _ids(id_map: DataFrame) -> DataFrame:
    return id_map.groupBy(key_struct(BUSINESS_KEY).alias(KEY)).agg(F.min("id").alias("id"))


def extend_id_map(id_map: DataFrame, current: DataFrame, history: DataFrame) -> DataFrame:
    """``id_map`` with every old id and name of both dimensions; keys that it knows keep their ids, others get higher ones."""
    named = ["id", *BUSINESS_KEY]
    met = current.select(*named).unionByName(history.select(*named)).distinct().select(
        F.col("id").alias("old_id"), F.col("casa").alias("old_casa"), "moneda", normalized_key("casa").alias("casa"))
    place = F.pmod(F.xxhash64(*BUSINESS_KEY), F.lit(1 << 40))  # any fixed order will do
    unknown = met.select(*BUSINESS_KEY).distinct().withColumn(KEY, key_struct(BUSINESS_KEY)).join(_ids(id_map), KEY, "left_anti")
    numbered = dense_number(unknown.drop(KEY).withColumn("_place", place), [], ["_place", *BUSINESS_KEY], out="_n")
    highest = id_map.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_highest"))
    added = numbered.crossJoin(F.broadcast(highest)).select(key_struct(BUSINESS_KEY).alias(KEY), (F.col("_highest") + F.col("_n")).alias("id"))
    placed = met.withColumn(KEY, key_struct(BUSINESS_KEY)).join(_ids(id_map).unionByName(added), KEY).drop(KEY)
    return id_map.unionByName(placed).distinct()


def _with_new_ids(rows: DataFrame, id_map: DataFrame) -> DataFrame:
    return rows.withColumn(KEY, key_struct(BUSINESS_KEY)).join(_ids(id_map), KEY).drop(KEY)


def rekey_current(current: DataFrame, id_map: DataFrame) -> DataFrame:
    """One row per business key: the one loaded last, of these the one with the largest old id."""
    values = [c for c in SCD1_COLUMNS if c not in ("id", *BUSINESS_KEY)]
    last = F.max(F.struct("fecha_actualizacion_dwh", "id", *[c for c in values if c != "fecha_actualizacion_dwh"]))
    newest = _by_business_key(current).groupBy(*BUSINESS_KEY).agg(last.alias("_row"))
    return _with_new_ids(newest.select(*BUSINESS_KEY, *[f"_row.{c}" for c in values]), id_map).select(*SCD1_COLUMNS)


def rekey_history(history: DataFrame, id_map: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """One history per business key, from its versions under all old ids in order of their start.

    A version begins wherever the sell price differs from the version before, and ends where the next one begins.
    """
    order = ["fecha_inicio", "id_scd2"]
    split = add_splits(_by_business_key(history).drop("id"), BUSINESS_KEY, "fecha_inicio", target_rows)
    scanned = with_neighbours(split, order, ["venta"])
    starts = scanned.where(F.col("_prev").isNull() | ~F.col("_prev.venta").eqNullSafe(F.col("venta")))
    versions = as_versions(starts.select(*BUSINESS_KEY, "compra", "venta", *order), BUSINESS_KEY, order)
    return _with_new_ids(versions, id_map).select(*SCD2_COLUMNS, "version")

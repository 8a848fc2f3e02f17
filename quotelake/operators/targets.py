"""Stage landed quotes for the dimensions they feed, under lasting warehouse ids.

Quotes carry no warehouse id: they are matched by quote type and currency, where
null is a value of its own.  A quote of a known pair takes over the id the
dimension has for it, else the one the other dimension has.  A pair that neither
knows gets an id above all ids in use, the same in both dimensions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.prices import fill_price
from quotelake.functions.text import too_long
from quotelake.operators import scd1, scd2
from quotelake.operators.numbering import dense_number
from quotelake.operators.ordered import KEY, key_struct
from quotelake.tables import TEXT_WIDTH

BUSINESS_KEY = ["casa", "moneda"]


def _refusal():
    """Why the warehouse would refuse a quote, or null."""
    return (F.when(too_long("casa", TEXT_WIDTH), F.lit("casa_too_long"))
            .when(too_long("moneda", TEXT_WIDTH), F.lit("moneda_too_long")))


def refused_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes that no dimension can take, once each, with the reason."""
    return quotes.withColumn("reason", _refusal()).where("reason is not null").select(
        "seq", "feed", *BUSINESS_KEY, "compra", "venta", "fechaActualizacion", "reason").dropDuplicates(["seq"])


def newest_quotes(quotes: DataFrame, feeds: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Per target dimension and business key the newest quote by update time, then landing order, prices filled."""
    targeted = quotes.where(_refusal().isNull()).join(F.broadcast(feeds.select("feed", "target")), "feed")
    newest = targeted.groupBy("target", *BUSINESS_KEY).agg(
        F.max(F.struct("fechaActualizacion", "seq", "compra", "venta", "fecha", "hora")).alias("q"))
    return newest.select(
        "target", *BUSINESS_KEY, F.lit(run_ts.isoformat()).cast("timestamp_ntz").alias("run_ts"),
        fill_price("q.compra").alias("compra"), fill_price("q.venta").alias("venta"),
        F.col("q.fecha").alias("fecha"), F.col("q.hora").alias("hora"))


def _newest_ids(history: DataFrame) -> DataFrame:
    """The id of each business key's newest version, open ones first."""
    newest = F.max(F.struct("es_actual", "fecha_inicio", "id_scd2", "id"))
    return history.groupBy(key_struct(BUSINESS_KEY).alias(KEY)).agg(newest["id"].alias("id"))


def _ids_of_other(known: DataFrame, own: DataFrame) -> DataFrame:
    """Ids that the other dimension has ``known`` keys by, as far as they are free in this one, each for one key."""
    free = known.join(own.select("id").distinct(), "id", "left_anti")
    return free.groupBy("id").agg(F.min(KEY).alias(KEY)).select(KEY, F.col("id").alias("_known"))


def with_new_ids(newest: DataFrame, current: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``id``, for business keys that a row's target dimension doesn't know yet.

    It is the id of the key in the other dimension, unless this one uses it for
    another key, and else a number above all ids of both.
    """
    in_current = current.groupBy(key_struct(BUSINESS_KEY).alias(KEY)).agg(F.min("id").alias("id"))
    known = (_ids_of_other(_newest_ids(history), current).withColumn("target", F.lit("scd1"))
             .unionByName(_ids_of_other(in_current, history).withColumn("target", F.lit("scd2"))))
    largest = current.select("id").union(history.select("id")).agg(F.coalesce(F.max("id"), F.lit(0)).alias("_largest"))
    place = F.pmod(F.xxhash64(*BUSINESS_KEY), F.lit(1 << 40))  # any fixed order will do
    keyed = newest.withColumn(KEY, key_struct(BUSINESS_KEY))
    numbered = dense_number(keyed.select(*BUSINESS_KEY).distinct().withColumn("_place", place), [], ["_place", *BUSINESS_KEY], out="_n")
    numbered = numbered.select(key_struct(BUSINESS_KEY).alias(KEY), "_n")
    return (keyed.join(numbered, KEY).join(known, [KEY, "target"], "left").crossJoin(F.broadcast(largest))
            .withColumn("id", F.coalesce("_known", F.col("_largest") + F.col("_n"))).drop("_known", "_largest", "_n", KEY))


def _with_known_ids(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Rows under the ids that their dimension has for their business keys, once for each."""
    known = known.withColumnRenamed("id", "_own")
    return rows.withColumn(KEY, key_struct(BUSINESS_KEY)).join(known, KEY, "left").withColumn("id", F.coalesce("_own", "id")).drop("_own", KEY)


def load_current(current: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert the latest-value dimension; every row of a matched business key is updated and keeps its id."""
    known = current.select(key_struct(BUSINESS_KEY).alias(KEY), "id")
    return scd1.upsert(current, _with_known_ids(staged.where(F.col("target") == "scd1"), known))


def load_history(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Merge the history dimension; a new version keeps the id of its business key's newest version."""
    placed = _with_known_ids(staged.where(F.col("target") == "scd2"), _newest_ids(history))
    return scd2.merge(history, placed, keys=BUSINESS_KEY)

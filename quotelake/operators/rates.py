"""Reports on sell prices over time: monthly averages, the gap to the official price, late
corrections, and feeds that disagree.

Rows with equal ``seq`` are copies of one quote and count once.  Quotes without
a sell price don't count.  Where a report speaks of quote *types*, names that
differ only in case or surrounding white space are one type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.prices import is_missing_price
from quotelake.functions.text import normalized_key
from quotelake.functions.timeparts import utc_date
from quotelake.operators.ordered import DEFAULT_TARGET_ROWS, KEY, SPLIT, add_splits, with_neighbours

MICROS_PER_HOUR = 3_600_000_000
OFFICIAL = "official"


def _priced(bronze: DataFrame) -> DataFrame:
    return bronze.where(~is_missing_price("venta"))


def _midnight(day: Column) -> Column:
    """The first instant of a UTC day, in microseconds."""
    return F.unix_date(day).cast("long") * 24 * MICROS_PER_HOUR


def monthly_average_rates(bronze: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Time-weighted average and closing price of each type and currency in every month that a price held in.

    A price holds from its quote's update time to the next quote's, the last one
    to the newest update time of the whole table, so months without a quote
    carry on the price before them.
    """
    newest = bronze.agg(F.unix_micros(F.max("fechaActualizacion")).alias("_newest"))
    quotes = _priced(bronze).where("fechaActualizacion is not null").select(
        normalized_key("casa").alias("casa"), "moneda", "fechaActualizacion", "seq", "venta")
    split = add_splits(quotes, ["casa", "moneda"], "fechaActualizacion", target_rows)
    scanned = with_neighbours(split, ["fechaActualizacion", "seq"], [], nxt=True).crossJoin(F.broadcast(newest))
    until = F.coalesce(F.unix_micros("_next.fechaActualizacion"), F.col("_newest"))
    held = scanned.select("casa", "moneda", "seq", "venta", F.unix_micros("fechaActualizacion").alias("_from"), until.alias("_until"),
                          F.coalesce(F.col("_prev.seq") != F.col("seq"), F.lit(True)).alias("_first_copy"))
    first, last = (F.trunc(utc_date(F.timestamp_micros(c)), "MM") for c in ("_from", "_until"))
    months = held.select("*", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    inside = F.least("_until", _midnight(F.add_months("month", 1))) - F.greatest("_from", _midnight(F.col("month")))
    counted = F.col("_first_copy") & (F.col("_from") >= _midnight(F.col("month")))
    months = months.withColumn("_held", inside)
    return (months.groupBy("casa", "moneda", "month")
            .agg(F.try_divide(F.sum(F.col("venta") * F.col("_held")), F.sum("_held")).alias("avg_venta"),
                 (F.sum("_held") / MICROS_PER_HOUR).alias("hours_held"),
                 F.max(F.when(F.col("_held") > 0, F.struct("_from", "seq", "venta")))["venta"].alias("close_venta"),
                 F.count(F.when(counted, 1)).alias("quotes"))
            .where("hours_held > 0"))


def official_rate_gap(bronze: DataFrame, official: str = OFFICIAL) -> DataFrame:
    """Each type's price of a day beside the official one in the same currency, of that day or the last one before it.

    Official prices are carried forward over the days that the currency has any
    price on, one row a day, and then joined by currency and day.
    """
    newest = F.max(F.struct("fechaActualizacion", "seq", "venta"))
    daily = (_priced(bronze).groupBy(normalized_key("casa").alias("casa"), "moneda", "fecha").agg(newest.alias("_q"))
             .select("casa", "moneda", "fecha", F.col("_q.venta").alias("venta")))
    price = F.max(F.when(F.col("casa") == official, F.struct(F.col("venta").alias("official_venta"), F.col("fecha").alias("official_fecha"))))
    known = Window.partitionBy("moneda").orderBy("fecha")
    days = (daily.where("moneda is not null").groupBy("moneda", "fecha").agg(price.alias("_o"))
            .select("moneda", "fecha", F.last("_o", ignorenulls=True).over(known).alias("_o")))
    compared = daily.where(~F.col("casa").eqNullSafe(official)).join(days, ["moneda", "fecha"], "left")
    gap = F.when(F.col("_o.official_venta") != 0, (F.col("venta") / F.col("_o.official_venta") - 1) * 100)
    return compared.select("casa", "moneda", "fecha", "venta", "_o.official_venta", "_o.official_fecha", gap.alias("gap_pct"))


def close_restatements(bronze: DataFrame, published_at: dt.timedelta = dt.timedelta(days=1, hours=12)) -> DataFrame:
    """Daily closing prices that quotes landed after publication have changed.

    A day is published ``published_at`` after its start in UTC.  One aggregate
    gives the price known then and the price known now.
    """
    deadline = F.timestamp_micros(_midnight(F.col("fecha")) + F.lit(published_at // dt.timedelta(microseconds=1)))
    quote = F.struct("fechaActualizacion", "seq", "venta", "landed_at")
    in_time = F.col("landed_at") < deadline
    closes = _priced(bronze).groupBy("casa", "moneda", "fecha").agg(
        F.max(F.when(in_time, quote)).alias("_then"), F.max(quote).alias("_now"),
        F.countDistinct(F.when(~in_time, F.col("seq"))).alias("late_quotes"))
    return closes.where(~F.col("_then.venta").eqNullSafe(F.col("_now.venta"))).select(
        "casa", "moneda", "fecha", F.col("_then.venta").alias("published_venta"), F.col("_now.venta").alias("final_venta"),
        "late_quotes", F.col("_now.landed_at").alias("settled_at"))


def feed_disagreement(bronze: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """How long, and by how much at most, the prices of two feeds differed for the same type and currency.

    A feed's price holds until its next quote, the last one to the newest update
    time of the whole table.  Every instant with quotes carries the price of each
    feed before and after it, one column per configured feed.  Hours add up from
    the changes alone: what begins at an instant counts from there to the end,
    and what ends there is taken off again.
    """
    feeds = sorted(r.feed for r in bronze.select("feed").distinct().collect() if r.feed is not None)
    price = [f"_price{i}" for i in range(len(feeds))]
    newest = bronze.agg(F.unix_micros(F.max("fechaActualizacion")).alias("_newest"))
    instants = (_priced(bronze).where("fechaActualizacion is not null")
                .groupBy(normalized_key("casa").alias("casa"), "moneda", "fechaActualizacion")
                .agg(*[F.max(F.when(F.col("feed") == f, F.struct("seq", "venta")))["venta"].alias(p)
                       for f, p in zip(feeds, price)]))
    split = add_splits(instants, ["casa", "moneda"], "fechaActualizacion", target_rows)
    summary = split.groupBy(KEY, SPLIT).agg(*[
        F.max(F.when(F.col(p).isNotNull(), F.struct("fechaActualizacion", p)))[p].alias(p) for p in price])
    earlier = Window.partitionBy(KEY).orderBy(SPLIT).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(KEY, SPLIT, F.array(*[F.last(p, ignorenulls=True).over(earlier) for p in price]).alias("_carried"))
    order = Window.partitionBy(KEY, SPLIT).orderBy("fechaActualizacion")

    def held(until: int) -> Column:
        frame = order.rowsBetween(Window.unboundedPreceding, until)
        return F.array(*[F.coalesce(F.last(p, ignorenulls=True).over(frame), F.col("_carried")[i]) for i, p in enumerate(price)])

    states = split.join(carried, [KEY, SPLIT]).select(
        "casa", "moneda", "fechaActualizacion", F.array(*price).alias("_new"), held(-1).alias("_was"), held(0).alias("_now"))
    pairs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for b in range(len(feeds)) for a in range(b)])
    moved = F.filter(pairs.cast("array<struct<a:int,b:int>>"), lambda p: (
        (F.get("_new", p["a"]).isNotNull() | F.get("_new", p["b"]).isNotNull())
        & F.get("_now", p["a"]).isNotNull() & F.get("_now", p["b"]).isNotNull()))
    changes = states.select("*", F.explode(moved).alias("_pair")).crossJoin(F.broadcast(newest))
    now, was = ([F.get(state, F.col(f"_pair.{side}")) for side in "ab"] for state in ("_now", "_was"))
    # Added up as decimals: the parts of a busy pair outgrow a long before they cancel out.
    left = (F.col("_newest") - F.unix_micros("fechaActualizacion")).cast("decimal(20,0)")
    differ, differed = now[0] != now[1], F.coalesce(was[0] != was[1], F.lit(False))
    names = F.array(*[F.lit(f) for f in feeds]).cast("array<string>")
    return (changes.groupBy("casa", "moneda", "_pair").agg(
                (F.sum(F.when(was[0].isNull() | was[1].isNull(), left)).cast("double") / MICROS_PER_HOUR).alias("hours_both"),
                (F.coalesce(F.sum(F.when(differ & ~differed, left).when(~differ & differed, -left)), F.lit(0)).cast("double")
                 / MICROS_PER_HOUR).alias("hours_differ"),
                F.coalesce(F.max(F.when(differ & (left > 0), F.abs(now[0] - now[1]))), F.lit(0.0)).alias("max_gap"))
            .where("hours_both > 0")
            .select("casa", "moneda", F.get(names, F.col("_pair.a")).alias("feed_a"), F.get(names, F.col("_pair.b")).alias("feed_b"),
                    "hours_both", "hours_differ", "max_gap"))

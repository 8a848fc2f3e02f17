"""Sell-price history with two clocks: when a price was valid, and when that was known.

A quote is valid from its update time to that of the key's next quote, and known
from its landing.  A quote that lands late therefore shortens the validity of the
one before it, from then on.  Seen as a list of the key's quotes in order of update
time, each landing inserts one quote between two neighbours: it ends the span in
which the left one reached to the right one, and begins two others.  So there are at
most two spans a quote.

The neighbours at landing are found for all keys at once, in passes.  A quote newer
than all that landed before it goes to the end of the list, next to the newest one so
far.  The others each fall into a gap between two of these, and every gap is a list of
its own for the next pass, which looks at it from the other end.  Quotes mostly land
in order, so the first pass places nearly all of them, and series loaded backwards
take one pass more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.prices import is_missing_price
from quotelake.operators.ordered import DEFAULT_TARGET_ROWS, KEY, SPLIT, add_splits, beside_splits, dealt_by_split, per_split, with_running_max
from quotelake.session import materialize

# A quote as placed in its list: update time in microseconds, landing order, sell price.
QUOTE = "struct<at:bigint,seq:bigint,venta:double>"
# A gap is told by the quote below it; a key's first gap has none.
GAP = ["casa", "moneda", "_gap"]


def _reversed(quote: Column) -> Column:
    """The quote with its place counted from the other end."""
    return F.when(quote.isNotNull(), F.struct((-quote["at"]).alias("at"), (-quote["seq"]).alias("seq"), quote["venta"].alias("venta")))


def _land_at_end(rows: DataFrame, target_rows: int) -> DataFrame:
    """Add ``_newest``, the highest quote of the gap that landed before, and ``_last``: whether the row lands above it."""
    split = add_splits(rows.withColumn("_gap", F.col("_below.seq")), GAP, "_landed", target_rows)
    seen = with_running_max(split, ["_landed", "_quote"], "_quote", out="_newest").drop(KEY, SPLIT)
    return seen.withColumn("_last", F.coalesce(F.col("_newest") <= F.col("_quote"), F.lit(True)))


def _smaller_gaps(placed: DataFrame, target_rows: int) -> DataFrame:
    """The rows not placed yet, each between the nearest placed quotes of its gap."""
    split = add_splits(placed.withColumn("_at", F.col("_quote.at")), GAP, "_at", target_rows)
    mark = F.when(F.col("_last"), F.col("_quote"))
    by_split = Window.partitionBy(KEY)
    ends = per_split(split, _lowest=F.min(mark), _highest=F.max(mark)).select(
        KEY, SPLIT, F.max("_highest").over(by_split.orderBy(SPLIT).rowsBetween(Window.unboundedPreceding, -1)).alias("_lower_split"),
        F.min("_lowest").over(by_split.orderBy(F.desc(SPLIT)).rowsBetween(Window.unboundedPreceding, -1)).alias("_upper_split"))
    inside = Window.partitionBy(KEY, SPLIT)
    upwards, downwards = (inside.orderBy(o).rowsBetween(Window.unboundedPreceding, -1) for o in (F.asc("_quote"), F.desc("_quote")))
    # Of the placed quotes only those right beside a row that isn't placed can be the nearest to one.
    among = F.min("_last").over(inside.orderBy("_quote").rowsBetween(-1, 1))
    lower = dealt_by_split(split).withColumns({"_lower": F.max(mark).over(upwards), "_among_placed": among}).where(~F.col("_among_placed"))
    near = lower.withColumn("_upper", F.min(mark).over(downwards)).where(~F.col("_last"))
    return beside_splits(near, ends).select(
        "casa", "moneda", "_landed", "_quote", F.coalesce("_lower", "_lower_split", "_below").alias("_below"),
        F.coalesce("_upper", "_upper_split", "_above").alias("_above"))


def _spans(placed: DataFrame, backwards: bool) -> DataFrame:
    """What each placed quote begins and ends: a quote, the end of its validity, and when that was first or last known."""
    quote, left, right = F.col("_quote"), F.coalesce("_newest", "_below"), F.col("_above")
    if backwards:
        quote, left, right = _reversed(quote), _reversed(right), _reversed(left)
    landed, never = F.col("_landed"), F.lit(None).cast("long")

    def span(of: Column, until: Column, begun: Column, ended: Column) -> Column:
        return F.struct(of.alias("q"), until.alias("until"), begun.alias("begun"), ended.alias("ended"))

    # Quotes of the same update time as the right one leave the left one's end as it is.
    moved = F.when(F.coalesce(quote["at"] < right["at"], F.lit(True)), left)
    changes = F.array(span(left, quote["at"], landed, never), span(quote, right["at"], landed, never),
                      span(moved, right["at"], never, landed))
    # A quote right above itself is a further copy.
    once = F.col("_last") & ~F.col("_newest").eqNullSafe(F.col("_quote"))
    return (placed.where(once).select("casa", "moneda", F.inline(changes))
            .where("q is not null and (until is null or until > q.at)"))


def bitemporal_rates(bronze: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """One row per quote and span of time over which the end of its validity, as known then, stayed the same.

    Keys are compared exactly as stored, null included.  Rows with equal ``seq`` count
    once.  Quotes without a sell price, an update time or a landing time don't count.
    Ends are exclusive, and null while open.
    """
    quote = F.struct(F.unix_micros("fechaActualizacion").alias("at"), "seq", "venta")
    rows = bronze.where(~is_missing_price("venta") & F.col("fechaActualizacion").isNotNull() & F.col("landed_at").isNotNull()).select(
        "casa", "moneda", F.unix_micros("landed_at").alias("_landed"), quote.alias("_quote"),
        F.lit(None).cast(QUOTE).alias("_below"), F.lit(None).cast(QUOTE).alias("_above"))
    spans, backwards = None, False
    while True:
        placed = materialize(_land_at_end(rows, target_rows))
        found = _spans(placed, backwards)
        spans = spans.unionByName(found) if spans is not None else found
        if placed.where(~F.col("_last")).isEmpty():
            break
        rows = materialize(_smaller_gaps(placed, target_rows).select(
            "casa", "moneda", "_landed", _reversed(F.col("_quote")).alias("_quote"),
            _reversed(F.col("_above")).alias("_below"), _reversed(F.col("_below")).alias("_above")))
        backwards = not backwards
    known = spans.groupBy("casa", "moneda", "q", "until").agg(F.min("begun").alias("begun"), F.min("ended").alias("ended"))
    return known.where("ended is null or begun < ended").select(
        "casa", "moneda", "q.seq", "q.venta", F.timestamp_micros("q.at").alias("valid_from"), F.timestamp_micros("until").alias("valid_to"),
        F.timestamp_micros("begun").alias("known_from"), F.timestamp_micros("ended").alias("known_to"))

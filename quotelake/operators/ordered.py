"""Per-key ordered scans (previous row, next row, running maximum) that
survive a hot key.

A window partitioned by the business key puts every row of a key in one
task, so a key holding a large share of the data stalls the job.  Here a key
with more than ``target_rows`` rows is first cut into *splits*: contiguous
ranges of its ordering value that hold about equally many rows.  Only the
list of these keys meets the rows, as a broadcast, so no row is shuffled by
its key alone.  Windows run per (key, split); the few rows that need a
neighbour from another split get it from a summary of the cut keys (one row
per split).  It is small, so it is broadcast and meets the rows after the
window: rows are sorted once, and the sort holds nothing but their own
columns.  All other keys stay in one piece and behave exactly like a plain
window.

Rows are counted as soon as the splits are asked for.  The count says into how
many tasks they are dealt, so that more rows make more tasks, not larger ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.session import shuffle_partitions

# A task holds a split twice, to sort it and to scan it: about 150 MB with ten short columns.
DEFAULT_TARGET_ROWS = 500_000
# Mean rows of a task at most.  Less than a split, since some tasks get two or three of these.
TASK_ROWS = 250_000
# Most splits of one key (a power of two); a key with more rows than this many targets gets larger splits.
MOST_SPLITS = 2048

KEY = "_key"
SPLIT = "_split"
# Metadata of the split column: how many tasks the rows need.
TASKS = "tasks"


def _as_long(df: DataFrame, name: str) -> Column:
    kind = df.schema[name].dataType
    c = F.col(name)
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(kind, T.TimestampNTZType):
        return F.unix_micros(c.cast("timestamp"))
    if isinstance(kind, T.DateType):
        return F.unix_date(c).cast("long")
    return c.cast("long")


def key_struct(keys: list[str]) -> Column:
    """One non-null column standing for ``keys``; joins on it are null-safe."""
    if not keys:
        return F.struct(F.lit(0).alias("_all"))
    return F.struct(*[F.col(k) for k in keys])


def _split_borders(keyed: DataFrame, target_rows: int) -> DataFrame:
    """(key, borders) of every key with more than ``target_rows`` rows.

    Borders are approximate quantiles of the ordering value, so outliers
    don't leave splits empty.  All keys together have at most one border per
    ``target_rows`` rows, which keeps both broadcasts small.
    """
    large = (keyed.groupBy(KEY).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > target_rows)
             .select(KEY, F.least(F.ceil(F.col("_rows") / target_rows), F.lit(MOST_SPLITS)).cast("int").alias("_parts")))
    shares = F.split(F.lit(",".join(str(i / MOST_SPLITS) for i in range(1, MOST_SPLITS))), ",").cast("array<double>")
    quantiles = (keyed.select(KEY, "_x").join(F.broadcast(large), KEY).groupBy(KEY)
                 .agg(F.max("_parts").alias("_parts"), F.percentile_approx("_x", shares, 10 * MOST_SPLITS).alias("_q")))
    chosen = F.transform(F.sequence(F.lit(1), F.col("_parts") - 1),
                         lambda i: F.get("_q", F.floor(i * MOST_SPLITS / F.col("_parts")).cast("int") - 1))
    return quantiles.select(KEY, chosen.alias("_borders"))


def _borders_below(x: Column) -> Column:
    """How many of the row's ascending borders lie below ``x``, by binary search; 0 without borders or value."""
    steps = F.array(*[F.lit(MOST_SPLITS >> i) for i in range(1, MOST_SPLITS.bit_length())])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get("_borders", at + step - 1) < x, at + step).otherwise(at))


def add_splits(df: DataFrame, keys: list[str], split_on: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Add ``_key`` (struct of ``keys``, null-safe) and ``_split``: from 1 in keys that are cut, 0 in all others.

    ``split_on`` must name the leading ordering column (timestamp, date or
    integral), so splits follow the order: equal values share a split, and
    nulls lie in the first one.  The rows are counted at once, so ``df`` should be cheap to read again.
    """
    keyed = df.withColumns({KEY: key_struct(keys), "_x": _as_long(df, split_on)})
    joined = keyed.join(F.broadcast(_split_borders(keyed, target_rows)), KEY, "left")
    split = F.when(F.col("_borders").isNull(), F.lit(0)).otherwise(_borders_below(F.col("_x")) + 1)
    tasks = math.ceil(df.count() / TASK_ROWS)
    return joined.withColumn(SPLIT, split).withMetadata(SPLIT, {TASKS: tasks}).drop("_x", "_borders")


def per_split(split_df: DataFrame, **values: Column) -> DataFrame:
    """Aggregates of every split of the keys that are cut; keys in one piece need none."""
    return split_df.where(F.col(SPLIT) > 0).groupBy(KEY, SPLIT).agg(*[v.alias(name) for name, v in values.items()])


def dealt_by_split(split_df: DataFrame) -> DataFrame:
    """Shuffle rows for windows over key and split, into as many partitions as the session names, or more if the rows need them.

    Left to itself, adaptive execution merges partitions by their compressed size.  Sorted
    rows take many times that in memory, so a task would hold millions of them.
    """
    tasks = max(shuffle_partitions(split_df.sparkSession), split_df.schema[SPLIT].metadata[TASKS])
    return split_df.repartition(tasks, KEY, SPLIT)


def beside_splits(scanned: DataFrame, summary: DataFrame) -> DataFrame:
    """Join what a row's split needs to know of the key's other splits; null in keys that are in one piece.

    The key columns are read from ``_key`` from here on, so that a sort below doesn't hold them twice.
    """
    keys = {k: F.col(KEY)[k] for k in scanned.schema[KEY].dataType.names if k in scanned.columns}
    return scanned.withColumns(keys).join(F.broadcast(summary), [KEY, SPLIT], "left")


def with_neighbours(split_df: DataFrame, order: list[str], values: list[str],
                    prev: bool = True, nxt: bool = False) -> DataFrame:
    """Add ``_prev`` / ``_next``: struct(order..., values...) of the adjacent row of the same key.

    ``split_df`` comes from :func:`add_splits`.  Rows tied on the full order
    are adjacent in an unspecified order.
    """
    fields = order + values
    row = F.struct(*fields)
    by_split = Window.partitionBy(KEY).orderBy(SPLIT)
    summary = per_split(split_df, _first=F.min(row), _last=F.max(row)).select(
        KEY, SPLIT, F.lag("_last").over(by_split).alias("_prev_split"), F.lead("_first").over(by_split).alias("_next_split"))
    w = Window.partitionBy(KEY, SPLIT).orderBy(*order)

    def adjacent(step) -> Column:
        # Field by field: a struct would be sorted along with every row.
        return F.when(step(F.lit(1)).over(w).isNotNull(), F.struct(*[step(c).over(w).alias(c) for c in fields]))

    wanted = {"_prev": F.lag} if prev else {}
    if nxt:
        wanted["_next"] = F.lead
    joined = beside_splits(dealt_by_split(split_df).withColumns({name: adjacent(step) for name, step in wanted.items()}), summary)
    return (joined.withColumns({name: F.coalesce(name, f"{name}_split") for name in wanted})
            .drop("_prev_split", "_next_split"))


def with_running_max(split_df: DataFrame, order: list[str], value: str, out: str = "_prior_max",
                     copy: str | None = None) -> DataFrame:
    """Add ``out`` = max of ``value`` over the key's rows strictly before each row in ``order``.

    Ties on the full order count as before or after in an unspecified way;
    callers order on a unique column set, or on one that only copies share.
    ``copy`` names a column to add for those: whether a row before it is equal in ``order``.
    """
    earlier_splits = Window.partitionBy(KEY).orderBy(SPLIT).rowsBetween(Window.unboundedPreceding, -1)
    summary = per_split(split_df, _split_max=F.max(value)).select(
        KEY, SPLIT, F.max("_split_max").over(earlier_splits).alias("_before_split"))
    w = Window.partitionBy(KEY, SPLIT).orderBy(*order)
    added = {out: F.max(value).over(w.rowsBetween(Window.unboundedPreceding, -1))}
    if copy:
        added[copy] = F.row_number().over(w) > F.rank().over(w)
    joined = beside_splits(dealt_by_split(split_df).withColumns(added), summary)
    best = F.when(F.col(out).isNull(), F.col("_before_split")).when(
        F.col("_before_split").isNull(), F.col(out)).otherwise(F.greatest(out, "_before_split"))
    return joined.withColumn(out, best).drop("_before_split")

"""Dense 1..N numbering of rows in a given order, within groups.

``row_number()`` over a window partitioned only by a few groups (or none)
sends each whole group to one task.  Instead each group is cut into splits,
contiguous ranges of its leading ordering value (see
:mod:`quotelake.operators.ordered`); rows are numbered inside their split
and shifted by the row count of the group's earlier splits.  Every step is
deterministic, so a recomputed partition after an executor loss gets the
same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.ordered import DEFAULT_TARGET_ROWS, KEY, SPLIT, add_splits, beside_splits, dealt_by_split, per_split, with_neighbours
from quotelake.session import materialize


def _numbered(dealt: DataFrame, split_df: DataFrame, order: list[str | Column], out: str) -> DataFrame:
    """Add ``out`` = 1..N within each key to ``dealt``, the rows of ``split_df`` shuffled by key and split."""
    earlier = Window.partitionBy(KEY).orderBy(SPLIT).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split(split_df, _n=F.count(F.lit(1))).select(KEY, SPLIT, F.sum("_n").over(earlier).alias("_before"))
    w = Window.partitionBy(KEY, SPLIT).orderBy(*order)
    joined = beside_splits(dealt.withColumn(out, F.row_number().over(w)), offsets)
    return joined.withColumn(out, (F.coalesce("_before", F.lit(0)) + F.col(out)).cast("long")).drop("_before")


def dense_number(df: DataFrame, groups: list[str], order: list[str | Column], out: str = "id",
                 target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Add ``out`` = 1..N within each group of ``groups``, in ``order``.

    The first ``order`` entry must be a column name (timestamp, date or
    integral).  Rows tied on ``order`` receive consecutive numbers in an
    unspecified order.
    """
    split = add_splits(df, groups, order[0], target_rows)
    return _numbered(dealt_by_split(split), split, order, out).drop(KEY, SPLIT)


def as_versions(starts: DataFrame, keys: list[str], order: list[str], start: str = "fecha_inicio",
                target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Turn the rows that start a version into versions: numbered 1, 2, ... per key, each ending where the next one starts."""
    split = add_splits(materialize(starts), keys, order[0], target_rows)
    linked = with_neighbours(split, order, [c for c in [start] if c not in order], prev=False, nxt=True)
    return (_numbered(linked, split, order, "version").withColumn("version", F.col("version").cast("int"))
            .withColumn("fecha_fin", F.col("_next")[start]).withColumn("es_actual", F.col("fecha_fin").isNull())
            .drop(KEY, SPLIT, "_next"))

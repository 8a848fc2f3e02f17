"""Sequential per-key folds in one Python call per Arrow batch.

Some loads are genuinely sequential per key (each staged row's effect
depends on the state the previous rows left).  Rows are hash-partitioned on
the key and sorted inside each partition, so a partition streams through
its keys one after another; ``mapInPandas`` hands over Arrow batches in that
order, and a key whose rows straddle a batch border is carried into the
next batch.  Compared with one pandas call per group this removes the
per-key overhead, and it never holds more than one key's rows beyond a
batch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quotelake.session import shuffle_partitions

Fold = Callable[[list[dict]], list[dict]]


def _clean(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    return value


def _frame(rows: list[dict], schema: T.StructType) -> pd.DataFrame:
    names = [f.name for f in schema.fields]
    columns = {}
    for field in schema.fields:
        values = [_clean(r.get(field.name)) for r in rows]
        if isinstance(field.dataType, (T.LongType, T.IntegerType)):
            columns[field.name] = pd.array([None if v is None else int(v) for v in values], dtype="Int64")
        else:
            columns[field.name] = pd.Series(values, dtype="object")
    return pd.DataFrame(columns, columns=names)


def fold_by_key(df: DataFrame, key: str, order: list[str], fold: Fold, schema: T.StructType,
                num_partitions: int | None = None) -> DataFrame:
    """Apply ``fold`` to the rows of every ``key`` value, in ``order``; ``key`` must not be null.

    ``fold`` gets one key's rows as dicts and returns output rows as dicts
    matching ``schema``.
    """
    n = num_partitions or shuffle_partitions(df.sparkSession)
    ordered = df.repartition(n, key).sortWithinPartitions(key, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry: list[dict] = []
        for batch in batches:
            rows = carry + batch.to_dict("records")
            if not rows:
                continue
            last = rows[-1][key]
            cut = len(rows)
            while cut > 0 and rows[cut - 1][key] == last:
                cut -= 1
            done, carry = rows[:cut], rows[cut:]
            out: list[dict] = []
            start = 0
            for i in range(1, len(done) + 1):
                if i == len(done) or done[i][key] != done[start][key]:
                    out.extend(fold(done[start:i]))
                    start = i
            if out:
                yield _frame(out, schema)
        if carry:
            yield _frame(fold(carry), schema)

    return ordered.mapInPandas(run, schema)

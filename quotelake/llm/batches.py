"""Add columns computed from text, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Text bytes handed to a function at once; a longer text comes alone.
SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the ``sizes`` of the rows in each part sum up to ``limit`` at most, or it is one row."""
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start, used = 0, 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(ends, used + limit, side="right")))
        yield batch.slice(start, end - start)
        start, used = end, int(ends[end - 1])


def add_text_columns(df: DataFrame, inputs: Sequence[str], fields: Sequence[T.StructField],
                     compute: Callable[..., Sequence[pa.Array]]) -> DataFrame:
    """Append ``fields``, computed from the ``inputs`` columns of every row.

    ``compute`` gets each input as a list (strings as UTF-8 bytes, null as
    None) and returns one Arrow array per field.  The first input is the text
    by whose size batches are cut.  All other columns pass through; a column
    whose name equals that of a new one (in any case) is replaced by it.
    """
    new = {f.name.lower() for f in fields}
    kept = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in new]
    lowered = [c.lower() for c in df.columns]
    sources = [lowered.index(name.lower()) for name in inputs]
    schema = T.StructType([df.schema.fields[i] for i in kept] + list(fields))
    names = schema.names

    def run(batches):
        for batch in batches:
            for part in slices(batch, pc.binary_length(batch.column(sources[0]))):
                columns = [part.column(i) for i in sources]
                values = [(c.cast(pa.binary()) if pa.types.is_string(c.type) else c).to_pylist() for c in columns]
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), *compute(*values)], names=names)

    return df.mapInArrow(run, schema)

"""Tables in parts, whose snapshots share the files that did not change.

A part is one value of the partition column, such as a date or a bucket of
ids.  Every write puts the parts it carries into a folder of its own and
overwrites nothing.  A snapshot lists which write's folders hold each part; it
becomes current when its list lands in the log as a single file, so a stop
midway leaves the snapshot before it complete and readable.

Readers note the snapshot they open.  A sweep deletes only folders that no
listed snapshot and no open reader needs, and only folders that the same
``PartedTable`` object wrote.  Each table assumes a single writer.
"""

from __future__ import annotations

import os
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators.numbering import dense_number
from quotelake.sources.lake import read_if_written

ROWS_PER_FILE = 1_000_000
NULL_PART = "__HIVE_DEFAULT_PARTITION__"

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("listed", T.BooleanType()),
    T.StructField("part", T.StringType()),
    T.StructField("write", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("files", T.LongType()),
])
READERS_SCHEMA = T.StructType([
    T.StructField("reader", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("open", T.BooleanType()),
])


class Part(NamedTuple):
    """What one write holds of one part."""

    part: str
    write: str
    rows: int
    files: int


class PartedTable:
    """The table under ``root``, partitioned by the column ``by`` of ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, by: str):
        self.spark, self.root, self.schema, self.by = spark, root, schema, by
        self._data, self._log, self._readers = (os.path.join(root, d) for d in ("data", "log", "readers"))
        self._written: set[tuple[str, str]] = set()

    # --- snapshots ---

    def snapshots(self) -> dict[int, str | None]:
        """Version and label of every listed snapshot, oldest first."""
        log = read_if_written(self.spark, self._log, LOG_SCHEMA)
        if log is None:
            return {}
        state = log.where("part is null").groupBy("version").agg(F.min("listed").alias("listed"), F.max("label").alias("label"))
        return {r.version: r.label for r in state.where("listed").orderBy("version").collect()}

    def parts(self, version: int | None = None) -> list[Part]:
        """The parts of a snapshot, by default of the current one."""
        version = version or max(self.snapshots(), default=None)
        if version is None:
            return []
        log = self.spark.read.schema(LOG_SCHEMA).parquet(self._log)
        held = log.where((F.col("version") == version) & F.col("part").isNotNull())
        return [Part(*r) for r in held.select("part", "write", "rows", "files").collect()]

    def publish(self, parts: Iterable[Part], label: str | None = None) -> int:
        """Make ``parts`` the current snapshot; returns its version."""
        log = read_if_written(self.spark, self._log, LOG_SCHEMA)
        version = ((log.agg(F.max("version")).first()[0] if log is not None else None) or 0) + 1
        self._append(self._log, LOG_SCHEMA, [(version, label, True, None, None, None, None),
                                             *((version, label, True, *p) for p in parts)])
        return version

    def _append(self, path: str, schema: T.StructType, rows: list[tuple]) -> None:
        # One file, so that readers see all rows or none.
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)

    # --- data ---

    def write(self, df: DataFrame, rows_per_file: int = 0) -> list[Part]:
        """Write ``df`` beside all earlier data; its parts count once they are published."""
        name = f"w{uuid.uuid4().hex}"
        path = os.path.join(self._data, f"write={name}")
        (df.select(*self.schema.names).write.option("maxRecordsPerFile", rows_per_file).partitionBy(self.by)
         .mode("errorifexists").parquet(path))
        per_file = (self.spark.read.schema(self.schema).parquet(path)
                    .groupBy(F.coalesce(F.col(self.by).cast("string"), F.lit(NULL_PART)).alias("part"), "_metadata.file_path")
                    .agg(F.count(F.lit(1)).alias("rows")))
        found = per_file.groupBy("part").agg(F.sum("rows"), F.count(F.lit(1))).collect()
        self._written |= {(r[0], name) for r in found}
        return [Part(r[0], name, r[1], r[2]) for r in found]

    def _folder(self, part: str, write: str) -> str:
        return os.path.join(self._data, f"write={write}", f"{self.by}={part}")

    def _read(self, folders: Iterable[tuple[str, str]]) -> DataFrame:
        """Rows of the given folders, with the name of their ``write``."""
        paths = [self._folder(*f) for f in sorted(set(folders))]
        if not paths:
            return self.spark.createDataFrame([], self.schema).withColumn("write", F.lit(None).cast("string"))
        return self.spark.read.schema(self.schema).option("basePath", self._data).parquet(*paths)

    def read(self, parts: Iterable[Part] | None = None) -> DataFrame:
        """Rows of ``parts``, by default of the current snapshot.

        A reader that must outlast a sweep opens the table with :meth:`reading`.
        """
        parts = self.parts() if parts is None else parts
        return self._read((p.part, p.write) for p in parts).select(*self.schema.names)

    def read_labelled(self) -> DataFrame:
        """Rows of all labelled snapshots with their ``label``; a file that several share is read once."""
        labelled = [v for v, label in self.snapshots().items() if label is not None]
        log = self.spark.read.schema(LOG_SCHEMA).parquet(self._log)
        held = log.where(F.col("version").isin(labelled) & F.col("part").isNotNull()).select("label", "part", "write")
        folders = [tuple(r) for r in held.select("part", "write").distinct().collect()]
        rows = self._read(folders).withColumn("part", F.coalesce(F.col(self.by).cast("string"), F.lit(NULL_PART)))
        return rows.join(held, ["part", "write"]).select("label", *self.schema.names)

    @contextmanager
    def reading(self, version: int | None = None) -> Iterator[DataFrame]:
        """The rows of a snapshot, whose files stay until the block ends."""
        reader = uuid.uuid4().hex
        while True:
            opened = version or max(self.snapshots())
            self._append(self._readers, READERS_SCHEMA, [(reader, opened, True)])
            # Still listed after the note: no sweep can have missed the note.
            if opened in self.snapshots():
                break
            self._append(self._readers, READERS_SCHEMA, [(reader, opened, False)])
            if version:
                raise LookupError(f"snapshot {version} has expired")
        try:
            yield self.read(self.parts(opened))
        finally:
            self._append(self._readers, READERS_SCHEMA, [(reader, opened, False)])

    # --- upkeep ---

    def pack(self, order: str, rows_per_file: int = ROWS_PER_FILE) -> int:
        """Rewrite parts that have other than one file per started ``rows_per_file`` rows; returns their number.

        ``order`` (a time, date or whole number) leads the order of rows across a large part's files.
        """
        held = defaultdict(list)
        for p in self.parts():
            held[p.part].append(p)
        rows = {part: sum(p.rows for p in ps) for part, ps in held.items()}
        loose = {part for part, ps in held.items() if sum(p.files for p in ps) != -(-rows[part] // rows_per_file)}
        if not loose:
            return 0
        small = self.read(p for part in loose if rows[part] <= rows_per_file for p in held[part])
        dealt = small.withColumn("_file", F.lit(0).cast("long"))
        if any(rows[part] > rows_per_file for part in loose):
            large = self.read(p for part in loose if rows[part] > rows_per_file for p in held[part])
            numbered = dense_number(large, [self.by], [order], out="_file")
            dealt = dealt.union(numbered.withColumn("_file", F.floor((F.col("_file") - 1) / rows_per_file)))
        # All but a part's last file are full, so any grouping of them by task gives the same number of files.
        packed = self.write(dealt.repartition(self.by, "_file"), rows_per_file)
        self.publish([p for part, ps in held.items() if part not in loose for p in ps] + packed)
        return len(loose)

    def sweep(self, keep: Iterable[int] = ()) -> int:
        """Expire all snapshots but the current one and ``keep``; delete what nobody needs; returns the folders deleted."""
        listed = self.snapshots()
        kept = {*keep, max(listed, default=0)}
        expired = [v for v in listed if v not in kept]
        if expired:
            self._append(self._log, LOG_SCHEMA, [(v, listed[v], False, None, None, None, None) for v in expired])
        readers = read_if_written(self.spark, self._readers, READERS_SCHEMA)
        if readers is not None:
            still = readers.groupBy("reader", "version").agg(F.min("open").alias("open")).where("open")
            kept |= {r.version for r in still.select("version").distinct().collect()}
        needed = {(p.part, p.write) for v in kept if v for p in self.parts(v)}
        unneeded = self._written - needed
        for folder in unneeded:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._folder(*folder))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._written -= unneeded
        return len(unneeded)

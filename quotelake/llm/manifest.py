"""A Merkle manifest of a dataset: one root that stands for every row, and proofs that any row can be checked by.

Rows are leaves.  Those of one group, such as a source, form a tree in order of
their id, and the groups' roots form the tree above.  A node is the hash of up
to 16 children.  A parent keeps a copy of the hash state before each child, so
another value for a child is folded in by resuming that state: only the value
and the siblings to its right are hashed again.

Trees grow level by level with one shuffle of digests each; texts are never
shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.session import materialize

FANOUT = 16
# Parents whose leaves are folded at once.
PARENTS = 512
DIGESTS = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
STEPS = "array<struct<left:string,right:string>>"
# Spark's increasing ids hold the number of the partition above this many bits, and the row's place in it below.
PART_BITS = 33


def leaf_digest(values: list[Column]) -> Column:
    """The hash of a row: of each value its size in bytes and its text, so that no two rows read alike; ``-`` for null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, the place of a node in its tree from 0 on, and ``n``, the number of the tree's nodes.

    Nodes are dealt out in ranges of that order, so a large tree lies in many
    tasks; only the sizes of these parts are summed up.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = materialize(ranged.withColumn("_place", F.monotonically_increasing_id())).withColumn("_part", F.shiftright("_place", PART_BITS))
    parts = placed.groupBy("tree", "_part").agg(F.min("_place").alias("_first"), F.count("*").alias("_size"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("_size").over(tree.orderBy("_part")) - F.col("_size")
    parts = parts.select("tree", "_part", (earlier - F.col("_first")).alias("_shift"), F.sum("_size").over(tree).alias("n"))
    return placed.join(parts, ["tree", "_part"]).withColumn("at", F.col("_place") + F.col("_shift")).drop("_place", "_part", "_shift")


def _parents(nodes: DataFrame) -> DataFrame:
    """The parents of ``nodes`` (tree, at, n, node); a tree's only node stands for itself and has no parent of its own."""
    runs = nodes.groupBy("tree", F.expr(f"at div {FANOUT}").alias("at")).agg(
        F.array_sort(F.collect_list(F.struct("at", "node"))).alias("children"), F.max("n").alias("below"))
    digests = F.transform("children", lambda child: child["node"]["digest"])
    digest = F.when(F.col("below") == 1, digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256))
    return runs.select("tree", "at", F.ceil(F.col("below") / FANOUT).alias("n"), F.struct(digest.alias("digest")).alias("node"), "children", "below")


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all trees above their leaves, up to where each tree has one node."""
    most, levels = leaves.agg(F.max("n")).first()[0] or 0, []
    while most > 1 or (most and not levels):
        levels.append(materialize(_parents(levels[-1] if levels else leaves)))
        most = -(-most // FANOUT)
    return levels


def _with_steps(parents: DataFrame) -> DataFrame:
    """The children of ``parents`` with the steps from each up to the root: the digests left and right of the path, joined."""
    def siblings(condition) -> Column:
        return F.array_join(F.transform(F.filter("children", condition), lambda c: c["node"]["digest"]), "")

    step = F.struct(siblings(lambda c: c["at"] < F.col("child.at")).alias("left"), siblings(lambda c: c["at"] > F.col("child.at")).alias("right"))
    return parents.select("*", F.explode("children").alias("child")).select(
        "tree", "child.at", "child.node", "top", F.when(F.col("below") == 1, F.col("steps")).otherwise(F.concat(F.array(step), "steps")).alias("steps"))


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The parents of all leaves with what lies above each tree (``top`` and ``steps`` of ``tops``) and each parent."""
    above = tops
    for level in reversed(levels[1:]):
        above = _with_steps(level.join(above, ["tree", "at"])).drop("node")
    return levels[0].join(above, ["tree", "at"])


def _fold_leaves(children: list[dict], below: int, steps: list[dict]) -> list[tuple[str, str]]:
    """Per leaf the hash of its proof, and the root that follows from its value now."""
    new, folded = hashlib.sha256, []
    above = [(step["left"].encode(), new(step["left"].encode()), step["right"].encode()) for step in steps]
    digests = [child["node"]["digest"].encode() for child in children]
    before = new()
    for i, child in enumerate(children):
        value, proof = (child["node"]["now"] or child["node"]["digest"]).encode(), new()
        own = [(b"".join(digests[:i]), before, b"".join(digests[i + 1:]))] if below > 1 else []
        for left, state, right in own + above:
            proof.update(left + right)
            state = state.copy()
            state.update(value + right)
            value = state.hexdigest().encode()
        folded.append((proof.hexdigest(), value.decode()))
        before = before.copy()
        before.update(digests[i])
    return folded


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(at, PARENTS) for at in range(0, batch.num_rows, PARENTS)):
            children, below, steps, top = (part.column(name) for name in ("children", "below", "steps", "top"))
            folded = [x for row in zip(children.to_pylist(), below.to_pylist(), steps.to_pylist()) for x in _fold_leaves(*row)]
            leaf, own = pc.struct_field(children.flatten(), "node"), pc.list_parent_indices(children)
            yield pa.RecordBatch.from_arrays(
                [pc.struct_field(leaf, "id"), pc.struct_field(leaf, "digest"), *(pc.struct_field(top, n).take(own) for n in ("subroot", "root")),
                 *(pa.array([x[i] for x in folded], pa.string()) for i in (0, 1))], names=["id", *DIGESTS])


def build_manifest(rows: DataFrame, leaf: Column, now: Column | None = None, id_column: str = "doc_id", group: str = "source") -> DataFrame:
    """One row per row of ``rows``: its place in the manifest, and whether the row as it is now fits it.

    ``leaf`` is the row's digest, ``subroot`` the root of its group's tree and
    ``root`` that of all.  ``proof_sha256`` is the hash of all siblings on the
    way up.  ``folded_root`` is the root that follows from the siblings and
    ``now``, the digest of the row as it is now (null: unchanged); ``verified``
    tells whether that is the root.

    Rows are in order of their integral id (null first; equal ids in order of
    their digests), groups in byte order of their names, null first.  Repeated
    rows are leaves of their own.  An empty table gives no rows.
    """
    now = F.lit(None) if now is None else now
    leaves = rows.select(F.struct(F.col(group).cast("string").alias("name")).alias("tree"), F.struct(
        F.col(id_column).alias("id"), leaf.alias("digest"), now.cast("string").alias("now")).alias("node"))
    levels = _grow(_numbered(leaves, ["node"]))
    out = T.StructType([T.StructField("id", rows.schema[id_column].dataType), *(T.StructField(name, T.StringType()) for name in DIGESTS)])
    if not levels:
        return _verified(rows.sparkSession.createDataFrame([], out), id_column)
    # The tree over the groups' roots, in order of their names.
    subroots = levels[-1].select(F.struct(F.lit(0).alias("all")).alias("tree"), F.struct(F.col("tree.name").alias("name"), "node.digest").alias("node"))
    upper = _grow(_numbered(subroots, ["node"]))
    root = upper[-1].select("tree", "at", F.col("node.digest").alias("top"), F.array().cast(STEPS).alias("steps"))
    tops = _with_steps(_descend(upper, root)).select(
        F.struct("node.name").alias("tree"), F.lit(0).cast("long").alias("at"),
        F.struct(F.col("node.digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "steps")
    parents = _descend(levels, tops).select("children", "below", "steps", "top")
    return _verified(parents.mapInArrow(_fold, out), id_column)


def _verified(folded: DataFrame, id_column: str) -> DataFrame:
    return folded.select(F.col("id").alias(id_column), *DIGESTS, (F.col("folded_root") == F.col("root")).alias("verified"))

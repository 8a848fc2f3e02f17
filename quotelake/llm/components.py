"""Connected components of a graph given as pairs of node numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import materialize


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    """The smallest partner of every node; written out, so that a node with many partners can be split in the join."""
    return materialize(pairs.groupBy("a").agg(F.min("b").alias("least")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node except the roots; a root is its component's smallest node.

    ``links`` has the columns ``a`` and ``b``.  Rounds of two steps turn every
    component into a star: first each node hands its larger partners to its
    smallest one, then its smaller partners.  A round reads and writes only the
    links, which never grow in number, and the number of rounds grows with the
    logarithm of the longest path.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        larger = materialize(both.join(_least_neighbour(both), "a").where("b > a")
                             .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = _least_neighbour(larger)
        links = materialize(larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                            .union(least).distinct())

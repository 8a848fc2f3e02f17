"""Exact top-k search by inner product, over an impact-ordered index.

Every block of vectors is indexed by component: the postings of one component,
sign and quantised size form a segment.  For a query, segments are processed in
descending order of their possible impact, each adding its quantised product to
the scores of its members.  What is still open narrows with every segment; when
the ranges of scores prove that few vectors can be among the best, processing
stops and those few are scored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import materialize

# Vectors indexed together, and queries answered together, in one task.
INDEX_ROWS = 16384
QUERY_ROWS = 2048
# Steps into which the size of a component is quantised.
LEVELS = 16
# Shares of the postings after which the possible members are counted.
STOPS = (0.6, 0.8, 0.9)
# Stop when at most this share of a block can still be among the best.
FEW = 0.05
# Components and scores from this size on do not fit a long.
TOO_LARGE = 1 << 63

_RESULT = "query_id long, vec_id long, score long"


class ImpactIndex:
    """Postings of a block of integer vectors, by component, sign and quantised size."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.largest = int(np.abs(vectors).max(initial=0))
        self.step = max(1, -(-(self.largest + 1) // LEVELS))
        dims, codes, self.members = [], [], []
        for dim in range(vectors.shape[1]):
            code = np.abs(vectors[:, dim]) // self.step * 2 + (vectors[:, dim] < 0)
            order = np.argsort(code, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(code[order])) + 1):
                dims.append(dim)
                codes.append(int(code[part[0]]))
                self.members.append(part)
        self.dims, codes = np.array(dims, dtype=np.int64), np.array(codes, dtype=np.int64)
        self.levels, self.signs = codes // 2, 1 - 2 * (codes % 2)
        self.sizes = np.array([len(m) for m in self.members])

    def possible_members(self, query: np.ndarray, k: int, own: np.ndarray) -> np.ndarray:
        """Rows, without the ``own`` ones, that can be among the k best; ranges of scores prove that no other can."""
        count, width = self.vectors.shape
        others = count - len(own)
        if others <= k or not width:
            return np.setdiff1d(np.arange(count), own)
        weights = query[self.dims].astype(float)
        # A posting's product differs from that of the segment's middle by half a step's impact at most.
        middle = weights * self.signs * (self.levels * self.step + (self.step - 1) / 2)
        # Sums of large products are rounded, each time by a tiny share of the largest possible score.
        rounding = (width + 8) * np.finfo(float).eps * self.largest_score(query)
        spread = float(np.abs(query).sum(dtype=float)) * (self.step - 1) / 2 + rounding
        impact = np.abs(weights) * ((self.levels + 1) * self.step)
        order = np.argsort(-impact, kind="stable")
        done = np.cumsum(self.sizes[order])
        stops = {*np.searchsorted(done, [share * done[-1] for share in STOPS]).tolist(), len(order) - 1}
        score, met = np.zeros(count), np.zeros(count, dtype=np.int32)
        left = np.arange(count)
        for place, segment in enumerate(order.tolist()):
            rows = self.members[segment]
            score[rows] += middle[segment]
            met[rows] += 1
            if place in stops:
                # Components not met yet lie in later segments, whose impact is no greater than this one's.
                open_ = (width - met) * impact[segment] + spread
                low, high = score - open_, score + open_
                low[own] = high[own] = -np.inf
                left = np.flatnonzero(high >= np.partition(low, count - k)[count - k])
                if len(left) <= max(k, FEW * count):
                    break
        return np.setdiff1d(left, own)

    def largest_score(self, query: np.ndarray) -> float:
        """No score of the query is larger, positive or negative."""
        return float(np.abs(query).sum(dtype=float)) * self.largest

    def best(self, query: np.ndarray, k: int, ids: np.ndarray, query_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the k best rows other than the query's own, ties to the smaller id."""
        rows = self.possible_members(query, k, np.flatnonzero(ids == query_id))
        if self.largest_score(query) < TOO_LARGE / 2:
            scores = self.vectors[rows] @ query
            order = np.lexsort((ids[rows], -scores))[:k]
            return ids[rows][order], scores[order]
        # Python's integers have no limit, so only a score to be returned must fit.
        exact = self.vectors[rows].astype(object) @ query.astype(object)
        order = sorted(range(len(rows)), key=lambda i: (-exact[i], ids[rows[i]]))[:k]
        if any(abs(exact[i]) >= TOO_LARGE for i in order):
            raise OverflowError(f"a score of vector {query_id} does not fit a long; use a smaller scale")
        return ids[rows][order], exact[order].astype(np.int64)


def whole_vectors(df: DataFrame, vec_id: str, embedding: str, scale: int) -> DataFrame:
    """(vec_id, v): each component x as floor(scale * x); rows with nulls or non-finite components are left out.

    A finite component that no long can hold is an error.
    """
    x = F.col("e")
    usable = x.isNotNull() & F.col("vec_id").isNotNull() & F.forall(
        x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))

    def whole(c: Column) -> Column:
        return F.when(F.abs(c * scale) < float(TOO_LARGE), F.floor(c * scale)).otherwise(
            F.raise_error(F.lit("a vector's component does not fit a long; use a smaller scale")).cast("long"))

    return (df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("e"))
            .where(usable).select("vec_id", F.transform(x, whole).alias("v")))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(flat), -1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id",
                    embedding: str = "embedding", scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best vectors by integer inner product.

    All rows of ``vectors`` but those with the query's own id are candidates;
    ties go to the smaller id, and a query with fewer candidates gets them all.
    Vectors that are null, or hold null or non-finite components, take no part,
    nor do vectors whose length differs from the query's.  A component or a best
    score that a long cannot hold is an error.  Both sides are cut into blocks, and
    a task answers one block of queries from one index block.
    """
    base = materialize(whole_vectors(vectors, vec_id, embedding, scale))
    asked = materialize(whole_vectors(queries, vec_id, embedding, scale).distinct())
    blocks, groups = max(1, math.ceil(base.count() / INDEX_ROWS)), max(1, math.ceil(asked.count() / QUERY_ROWS))

    def block(count: int):
        return F.pmod(F.xxhash64("vec_id", "v"), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    keys = ["width", "block", "group"]
    left = base.select(F.size("v").alias("width"), block(blocks).alias("block"), every(groups).alias("group"), "vec_id", "v")
    right = asked.select(F.size("v").alias("width"), every(blocks).alias("block"), block(groups).alias("group"), "vec_id", "v")

    def answer(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and asked.num_rows:
            ids, index = rows["vec_id"].to_numpy(), ImpactIndex(_matrix(rows["v"]))
            for query_id, query in zip(asked["vec_id"].to_pylist(), _matrix(asked["v"])):
                best, scores = index.best(query, k, ids, query_id)
                found.append((np.full(len(best), query_id), best, scores))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(answer, _RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

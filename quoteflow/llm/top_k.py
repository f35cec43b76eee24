"""Exact search for the highest inner products with a table of pivots.

The distance from a query to a row is at least the largest difference of
their distances to any pivot.  That lower bound on the distance is an upper
bound on the inner product.  Candidates are evaluated in the order of their
bounds until no remaining bound reaches the score of the k-th best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.frames import kept
from quoteflow.llm.vectors import best, matrix, usable

PIVOTS = 32
#: Pivots are chosen among so many rows, those with the smallest hashes of their ids.
PIVOT_SAMPLE = 2000
BLOCK_ROWS = 8192
QUERY_ROWS = 2048
#: Candidates that are evaluated at once between two looks at the bound.
STEP = 512

FOUND = "query_id long, vec_id long, score long"


def choose_pivots(sample: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """Rows far from each other: each next one is the farthest from those before."""
    chosen = [0]
    apart = np.full(len(sample), np.inf)
    while len(chosen) < min(pivots, len(sample)):
        apart = np.minimum(apart, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(apart.argmax()))
    return sample[chosen]


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Whole-number squares are exact in doubles, so only the root is rounded."""
    square = (x * x).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1) - 2 * x @ pivots.T
    return np.sqrt(square)


def highest(queries: pa.Table, rows: pa.Table, pivots: np.ndarray, k: int) -> pa.Table:
    """For each query its ``k`` rows of highest inner product, itself excluded."""
    q, x = matrix(queries["vector"]), matrix(rows["vector"])
    q_ids, x_ids = queries["id"].to_numpy(), rows["id"].to_numpy()
    by_id = np.argsort(x_ids, kind="stable")
    x, x_ids = x[by_id], x_ids[by_id]
    q_table, x_table = distances(q, pivots), distances(x, pivots)
    x_square = (x * x).sum(axis=1)
    found: list[tuple] = []
    for own, v, to_pivots in zip(q_ids, q, q_table):
        apart = np.abs(x_table - to_pivots).max(axis=1)
        # The slack covers the rounding of the distances.
        bound = (v @ v + x_square - apart**2) / 2 * (1 + 1e-12) + 1
        bound[x_ids == own] = -np.inf
        order = np.argsort(-bound, kind="stable")
        order = order[: np.count_nonzero(bound > -np.inf)]
        top_ids, top = np.empty(0, "int64"), np.empty(0)
        for start in range(0, len(order), STEP):
            if len(top) == k and bound[order[start]] < top[-1]:
                break
            part = order[start : start + STEP]
            scores = np.concatenate([top, x[part] @ v])
            ids = np.concatenate([top_ids, x_ids[part]])
            first = np.lexsort((ids, -scores))[:k]
            top_ids, top = ids[first], scores[first]
        found.append((np.full(len(top), own), top_ids, top.astype("int64")))
    columns = [np.concatenate(c) for c in zip(*found)]
    return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))


def search(
    rows: DataFrame,
    is_query,
    k: int = 10,
    scale: int = 1024,
    key: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The ``k`` rows of highest score for each query: query_id, rank, vec_id, score.

    Components become ``floor(scale * x)``; the score is the inner product of
    these whole numbers, exact while it stays below 2**53.  ``is_query`` is a
    condition on the column ``id``.  Ties go to the smaller id.  Vectors that
    are null or hold null or non-finite components take no part (a zero vector
    does), rows that repeat an id count once, and a row is never its own
    result.  All vectors must have the same length.
    """
    whole = usable(rows, key, vector, non_zero=False).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    )
    vectors = kept(whole, "whole_vectors")
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).select("vector").toPandas()
    empty = pa.table({n: pa.array([], "int64") for n in ("query_id", "vec_id", "score")})
    pivots = choose_pivots(np.array(sample["vector"].tolist())) if len(sample) else np.empty((0, 0))
    blocks = vectors.count() // block_rows + 1
    groups = vectors.where(is_query).count() // QUERY_ROWS + 1
    # Every block of queries meets every block of rows; both are of fixed size.
    asked = vectors.where(is_query).select(
        "id",
        "vector",
        F.pmod(F.xxhash64("id"), F.lit(groups)).alias("ask"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
    )
    dealt = vectors.select(
        "id",
        "vector",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("ask"),
        F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"),
    )

    def look(asked: pa.Table, block: pa.Table) -> pa.Table:
        return highest(asked, block, pivots, k) if asked.num_rows and block.num_rows else empty

    found = (
        asked.groupBy("ask", "block").cogroup(dealt.groupBy("ask", "block")).applyInArrow(look, FOUND)
    )
    return best(found, [F.col("score").desc(), F.col("vec_id")], k).select(
        "query_id", "rank", "vec_id", "score"
    )

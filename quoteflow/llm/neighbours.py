"""Approximate nearest neighbours by cross-polytope hashing.

Unit vectors are turned by fast pseudo-rotations (random signs, then a
Hadamard transform, three times) and fall to the nearest signed axis.  Each
table has its own rotation.  A query looks into the cells of its nearest
axes in every table and ranks what it finds by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.frames import kept
from quoteflow.llm.vectors import best, matrix, usable

#: With these, more than 0.95 of the true ten nearest were found among 2,000 to
#: 51,000 unit vectors of 64 dimensions.
TABLES = 8
PROBES = 16
#: Vectors of one cell that are searched in one group.
BLOCK_ROWS = 20_000

ADDRESSED = "id long, vector array<double>, place long, block int"
FOUND = "query_id long, vec_id long, score double"


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of the rows; their length is a power of two."""
    n = x.shape[1]
    step = 1
    while step < n:
        pairs = x.reshape(len(x), n // (2 * step), 2, step)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        x = np.stack([a + b, a - b], axis=2).reshape(len(x), n)
        step *= 2
    return x / np.sqrt(n)


def axes(vectors: np.ndarray, table: int, probes: int | None) -> np.ndarray:
    """The ``probes`` nearest signed axes of each vector, nearest first."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), width))
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    x[:, : vectors.shape[1]] = vectors / largest
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    signs = np.random.default_rng([17, table])
    for _ in range(3):
        x = hadamard(x * signs.choice([-1.0, 1.0], width))
    return np.argsort(-np.concatenate([x, -x], axis=1), axis=1, kind="stable")[:, :probes]


def cells(vectors: pa.Array, table: int, probes: int | None) -> np.ndarray:
    """Numbers of the cells nearest to each vector in one table."""
    return axes(matrix(pa.chunked_array([vectors])), table, probes) + table * (1 << 32)


def crowds(vectors: DataFrame, block_rows: int) -> dict[int, int]:
    """Into how many blocks each cell's rows are dealt, where it is more than one.

    There are as many cells as signed axes in all tables, however many rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in range(TABLES if batch.num_rows else 0):
                places, n = np.unique(cells(batch.column("vector"), table, 1), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(n)], ["place", "n"])

    sizes = vectors.select("vector").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    return {r["place"]: r["n"] // block_rows + 1 for r in sizes.where(F.col("n") >= block_rows).collect()}


def addressed(
    vectors: DataFrame, probes: int | None, blocks: dict[int, int], every_block: bool, tables: int = TABLES
) -> DataFrame:
    """A row for each vector and cell (``place``) it lies in or looks into; None means all cells.

    In a crowded cell a row lies in one block, and a query looks into them all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for table in range(tables if batch.num_rows else 0):
                for place in cells(batch.column("vector"), table, probes).T:
                    split = np.array([blocks.get(p, 1) for p in place.tolist()])
                    row = np.repeat(np.arange(len(ids)), split if every_block else 1)
                    first = np.repeat(np.cumsum(split) - split, split)
                    block = np.arange(len(row)) - first if every_block else ids % split
                    part = batch.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(place[row]), pa.array(block.astype("int32"))],
                        ["id", "vector", "place", "block"],
                    )

    return vectors.select("id", "vector").mapInArrow(run, ADDRESSED)


def nearest(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """For each query its ``k`` nearest rows by exact distance, itself excluded."""
    q, x = matrix(queries["vector"]), matrix(rows["vector"])
    q_ids, x_ids = queries["id"].to_numpy(), rows["id"].to_numpy()
    norms = (x * x).sum(axis=1)
    found: list[tuple] = []
    for start in range(0, len(q), 64):
        part = q[start : start + 64]
        rough = norms - 2 * part @ x.T
        for own, v, d in zip(q_ids[start : start + 64], part, rough):
            d[x_ids == own] = np.inf
            limit = np.partition(d, k - 1)[k - 1] if len(d) > k else np.inf
            near = np.flatnonzero((d <= limit + 1e-9 * (1 + abs(limit) + v @ v)) & (d < np.inf))
            exact = np.sqrt(((x[near] - v) ** 2).sum(axis=1))
            first = np.lexsort((x_ids[near], exact))[:k]
            found.append((np.full(len(first), own), x_ids[near][first], exact[first]))
    columns = [np.concatenate(c) for c in zip(*found)]
    return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))


def search(
    rows: DataFrame,
    is_query,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    probes: int = PROBES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The ``k`` nearest rows found for each query: query_id, rank, vec_id, score.

    ``is_query`` is a condition on the column ``id``.  The score is the
    Euclidean distance in double precision; ties go to the smaller id.
    Vectors that are null, zero or hold null or non-finite components take no
    part, rows that repeat an id count once, and a row is never its own
    neighbour.  All vectors must have the same length.  A query for which the tables
    give fewer than ``k`` rows looks into every cell of one table, which is an
    exact search; it returns fewer only if there are no more.
    """
    vectors = kept(usable(rows, key, vector, non_zero=True), "vectors")
    blocks = crowds(vectors, block_rows)
    queries = vectors.where(is_query)
    empty = pa.table({"query_id": pa.array([], "int64"), "vec_id": pa.array([], "int64"), "score": pa.array([], "float64")})

    def look(asked: pa.Table, cell: pa.Table) -> pa.Table:
        return nearest(asked, cell, k) if asked.num_rows and cell.num_rows else empty

    def found(asked: DataFrame, looks: int | None, tables: int) -> DataFrame:
        rows = (
            addressed(asked, looks, blocks, every_block=True, tables=tables)
            .groupBy("place", "block")
            .cogroup(addressed(vectors, 1, blocks, every_block=False, tables=tables).groupBy("place", "block"))
            .applyInArrow(look, FOUND)
        )
        return rows.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))

    near = kept(found(queries, probes, TABLES), "neighbours")
    enough = near.groupBy("query_id").count().where(F.col("count") >= k)
    short = queries.join(enough, F.col("id") == F.col("query_id"), "left_anti")
    if not short.isEmpty():
        near = near.join(enough, "query_id", "left_semi").unionByName(found(short, None, 1))
    return best(near, [F.col("score"), F.col("vec_id")], k).select("query_id", "rank", "vec_id", "score")

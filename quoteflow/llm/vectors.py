"""Vectors as rows, matrices in tasks, and exact ranking of candidates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def usable(rows: DataFrame, key: str, vector: str, non_zero: bool) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be compared.

    Left out are null ids, null or empty vectors, vectors with null or
    non-finite components and, on request, zero vectors.  Rows that repeat an
    id count once, with the smallest of their vectors.
    """
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fine = F.col(key).isNotNull() & (F.size(v) > 0) & finite
    if non_zero:
        fine = fine & F.exists(v, lambda x: x != 0)
    return (
        rows.where(fine)
        .select(F.col(key).cast("long").alias("id"), v.alias("vector"))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def best(rows: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each query, with their ``rank`` from 1."""
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return rows.withColumn("rank", place).where(F.col("rank") <= k)

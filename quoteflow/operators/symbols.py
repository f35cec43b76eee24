"""Spellings of one symbol that the flow takes for different keys."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.session import ship_package


def folded(symbol: str) -> str:
    """The symbol in compatibility form, without outer white space, in upper case."""
    return unicodedata.normalize("NFKC", symbol).strip().upper()


def symbol_variants(totals: DataFrame, current: DataFrame) -> DataFrame:
    """Keys that share their folded form with another key, with quotes and leverage.

    ``totals``: (key, count); ``current``: (key, leverage).  Spark has no Unicode
    normalisation, so keys are folded in Python, each of them once.
    """
    ship_package(totals.sparkSession)
    known = totals.select("key", F.col("count").alias("quotes")).join(current.select("key", "leverage"), "key", "full")

    def fold(batches):
        for batch in batches:
            forms = pa.array([folded(k) for k in batch.column(0).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([forms, *batch.columns], ["folded", *batch.schema.names])

    spelt = known.select("key", F.coalesce("quotes", F.lit(0)).alias("quotes"), "leverage").mapInArrow(
        fold, "folded string, key string, quotes long, leverage double"
    )
    several = spelt.groupBy("folded").agg(F.count("*").alias("_n")).where("_n > 1")
    return spelt.join(several, "folded").drop("_n")

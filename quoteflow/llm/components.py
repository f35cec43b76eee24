"""Connected components of a link table, with work spread over its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.frames import kept


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` of every linked id, the root being the smallest id it reaches.

    ``links`` has columns ``a`` and ``b``.  Rounds alternate between hanging
    each node's larger neighbours and its smaller ones under the smallest;
    the number of rounds grows with the logarithm of a component's width.
    """
    edges = kept(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = (
            both.join(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct()
        )
        hung = kept(hung, "links")
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        edges = kept(
            hung.join(lowest, "a")
            .where("b != low")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.withColumnRenamed("low", "b"))
            .distinct(),
            "links",
        )

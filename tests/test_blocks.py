"""Blocks of the order axis keep their size when the axis has outliers and gaps."""

import pytest
from pyspark.sql import functions as F

from quoteflow.operators import enrich, prefix

TARGET = 500


def _axis(spark):
    """20,000 rows in five bursts with long gaps, one at zero and one far ahead."""
    rows = spark.range(20_000).select(
        (F.lit(10**12) + F.col("id") * 7 + F.floor(F.col("id") / 4000) * 10**8).alias("t")
    )
    ends = spark.createDataFrame([(0,), (9 * 10**15,)], "t long")
    return rows.unionByName(ends).withColumn("g", F.lit(3))


@pytest.mark.parametrize("per_group", [False, True])
def test_no_block_grows(spark, per_group):
    df = _axis(spark)
    if per_group:
        blocked = prefix.with_partition_blocks(df, "g", "t", TARGET)
    else:
        blocked = prefix.with_global_blocks(df, "t", TARGET)
    blocks = blocked.groupBy(prefix.BLOCK).agg(F.count("*").alias("n"), F.min("t").alias("t"))
    sizes = [r["n"] for r in blocks.orderBy(prefix.BLOCK).collect()]
    assert max(sizes) <= 2 * TARGET
    assert len(sizes) <= 20_000 // TARGET * 2
    assert [r["t"] for r in blocks.orderBy(prefix.BLOCK).collect()] == sorted(r["t"] for r in blocks.collect())


@pytest.mark.parametrize("per_group", [False, True])
@pytest.mark.parametrize(
    "time",
    [
        "CASE WHEN id < 30000 THEN 5000000000 + id ELSE id * 1000000 END",  # a burst
        "CASE WHEN id < 60000 THEN id ELSE id * 1000000 END",  # most rows close together
    ],
)
def test_blocks_follow_the_rows(spark, per_group, time):
    df = spark.range(100_000).select(F.expr(time).alias("t"), F.lit(3).alias("g"))
    if per_group:
        blocked = prefix.with_partition_blocks(df, "g", "t", 1000)
    else:
        blocked = prefix.with_global_blocks(df, "t", 1000)
    sizes = [r["count"] for r in blocked.groupBy(prefix.BLOCK).count().collect()]
    assert max(sizes) <= 2000 and len(sizes) <= 200


def test_more_blocks_than_quantiles(spark):
    df = spark.range(100_000).select(F.col("id").alias("t"))
    sizes = [r["count"] for r in prefix.with_global_blocks(df, "t", 50).groupBy(prefix.BLOCK).count().collect()]
    assert max(sizes) <= 100 and len(sizes) <= 4000


def test_quotes_of_one_millisecond_spread_and_keep_their_leverage(spark):
    quotes = spark.range(20_000).select(
        F.lit("A").alias("key"),
        (F.col("id") % 3).cast("int").alias("log_partition"),
        F.col("id").alias("log_offset"),
        F.when(F.col("id") < 12_000, 7_000).otherwise(F.col("id")).cast("long").alias("record_ms"),
        F.lit("A").alias("symbol"),
        F.lit(1.0).alias("tradeValue"),
        F.lit(1).cast("long").alias("tradeTime"),
    )
    updates = spark.createDataFrame(
        [("A", 0, 1, 10, 1.0), ("A", 0, 2, 7_000, 2.0), ("A", 0, 3, 7_001, 3.0), ("A", 0, 4, 15_000, None)],
        "key string, log_partition int, log_offset long, record_ms long, leverage double",
    )
    got = enrich.enrich_as_of(quotes, updates, target_rows=500, keep_record_time=True)
    counts = {r["leverage"]: r["count"] for r in got.groupBy("leverage").count().collect()}
    assert counts == {2.0: 12_000, 3.0: 3_000, None: 5_000}
    hashed = F.xxhash64("log_partition", "log_offset")
    blocks = prefix.with_global_blocks(quotes, "record_ms", 500, spread_ties=hashed).groupBy(prefix.BLOCK).count()
    assert blocks.agg(F.max("count")).first()[0] <= 1000


def test_empty_and_single_valued_axes(spark):
    df = _axis(spark)
    assert prefix.with_global_blocks(df.where("t < 0"), "t").count() == 0
    same = prefix.with_global_blocks(df.withColumn("t", F.lit(5).cast("long")), "t", TARGET)
    assert same.select(prefix.BLOCK).distinct().count() == 1

"""Attach leverage to quotes: current, as of record time, and the misses.

Enrichment is a left join on the exact key: every quote record gives exactly
one row, with null leverage on a miss, and leverage is attached as is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators import prefix
from quoteflow.operators.leverage import latest_leverage
from quoteflow.operators.records import QUOTE_LOG_COLUMNS, drop_unkeyed, quote_records

ENRICHED_COLUMNS = [
    "key",
    "log_partition",
    "log_offset",
    "symbol",
    "tradeValue",
    "tradeTime",
    "leverage",
]


def attach_current(quotes: DataFrame, table: DataFrame) -> DataFrame:
    """Left-join quote records to a latest-leverage table (key, leverage).

    The table has one row per key.  AQE broadcasts it when its measured size
    is under the threshold; otherwise a sort-merge join runs with skew-join
    splitting of hot keys on the quote side.
    """
    right = table.select(F.col("key").alias("_lkey"), F.col("leverage"))
    joined = quotes.join(right, quotes["key"] == right["_lkey"], "left")
    return joined.drop("_lkey")


def enrich_current(quote_log: DataFrame, leverage_log: DataFrame) -> DataFrame:
    """Every quote record with its key's current leverage (or null)."""
    quotes = quote_records(quote_log.select(*QUOTE_LOG_COLUMNS))
    return attach_current(quotes, latest_leverage(leverage_log)).select(*ENRICHED_COLUMNS)


def enrichment_misses(quote_log: DataFrame, leverage_log: DataFrame) -> DataFrame:
    """Keys with quote records and no current leverage, with their record counts.

    Counting first and joining the per-key counts keeps the join small.
    """
    quotes = quote_records(quote_log.select("key", "log_partition", "log_offset", "symbol"))
    per_key = quotes.groupBy("key").agg(F.count(F.lit(1)).alias("quotes"))
    live = latest_leverage(leverage_log).select("key")
    return per_key.join(live, "key", "left_anti").select("key", "quotes")


def enrich_as_of(
    quote_log: DataFrame,
    leverage_log: DataFrame,
    target_rows: int = prefix.DEFAULT_BLOCK_ROWS,
    keep_record_time: bool = False,
    collapse_copies_first: bool = False,
) -> DataFrame:
    """Each quote record with the leverage in force at its record time.

    The leverage record in force is the key's record with the greatest
    (record_ms, log_offset) at or before the quote's record_ms; an update at
    the same millisecond applies first, and a tombstone in force gives null.

    Quotes and updates are merged into one time-ordered stream per key.  The
    time axis is cut into blocks so a hot key spreads over many tasks: inside
    a block a running ``last`` finds the update in force, and the last update
    of all earlier blocks comes from a per-block carry table.
    ``collapse_copies_first`` removes redelivered copies by partial
    aggregation before the block shuffle, at the cost of one more shuffle.
    """
    quotes = drop_unkeyed(quote_log).select(
        *QUOTE_LOG_COLUMNS,
        F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<leverage:double>").alias("_upd"),
    )
    updates = leverage_log.where(F.col("key").isNotNull()).select(
        "key",
        "log_partition",
        "log_offset",
        "record_ms",
        F.lit(None).cast("string").alias("symbol"),
        F.lit(None).cast("double").alias("tradeValue"),
        F.lit(None).cast("long").alias("tradeTime"),
        F.lit(0).alias("_kind"),
        F.struct(F.col("leverage")).alias("_upd"),
    )
    if collapse_copies_first:
        quotes = quotes.dropDuplicates(["log_partition", "log_offset"])
        updates = updates.dropDuplicates(["log_partition", "log_offset"])
    merged = quotes.unionByName(updates)
    # Updates stay in the first block of their millisecond; its quotes may go on
    # to later ones, which find the update among the carries.
    ties = F.when(F.col("_kind") == 0, 0).otherwise(F.xxhash64("log_partition", "log_offset"))
    blocked = prefix.with_global_blocks(
        merged, "record_ms", target_rows, stats_source=quote_log.select("record_ms"), spread_ties=ties
    )
    clustered = blocked.repartition("key", prefix.BLOCK)

    order = ["record_ms", "_kind", "log_offset", "log_partition"]
    marked = prefix.mark_copies(clustered, ["key"], order, order[1:])
    inside = Window.partitionBy("key", prefix.BLOCK).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = marked.withColumn("_in", F.last("_upd", ignorenulls=True).over(inside)).where(
        (F.col("_kind") == 1) & ~F.col("_again")
    )

    # Per-block table from partial aggregates over the scans (no full
    # shuffle): the last update of each block that has updates, and every
    # block that has quotes, so each quote block can look up its carry.
    upd_order = F.struct(F.col("record_ms"), F.col("log_offset"), F.col("log_partition"))
    update_blocks = (
        blocked.where(F.col("_kind") == 0)
        .groupBy("key", prefix.BLOCK)
        .agg(F.max_by(F.col("_upd"), upd_order).alias("_blast"))
    )
    quote_blocks = (
        blocked.where(F.col("_kind") == 1)
        .groupBy("key", prefix.BLOCK)
        .agg(F.lit(None).cast("struct<leverage:double>").alias("_blast"))
    )
    blocks = (
        update_blocks.unionByName(quote_blocks)
        .groupBy("key", prefix.BLOCK)
        .agg(F.first("_blast", ignorenulls=True).alias("_blast"))
    )
    carry = prefix.last_before_blocks(blocks, ["key"], "_blast", "_carry").where(
        F.col("_carry").isNotNull()
    )
    joined = rows.join(carry, ["key", prefix.BLOCK], "left")
    in_force = F.coalesce(F.col("_in"), F.col("_carry"))
    extra = ["record_ms"] if keep_record_time else []
    return joined.select(
        *ENRICHED_COLUMNS[:-1], *extra, in_force.getField("leverage").alias("leverage")
    )

"""Stream time and late quotes with no grace period.

The stream time seen by a record is the largest ``record_ms`` among quote
records of the same log partition with a lower offset, across all keys.  A
record is late when its window's end is at most that stream time.  Late quotes
are still routed and counted in totals; only window counts leave them out.

The running maximum runs per log partition, which at scale is far too much
for one task, so the offset axis of each partition is cut into blocks (see
:mod:`quoteflow.operators.prefix`).  Redelivered copies are removed inside the
same shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.timecols import WINDOW_MS, window_end, window_start
from quoteflow.operators import prefix
from quoteflow.operators.records import drop_unkeyed, quote_records

STREAM_COLUMNS = ["key", "log_partition", "log_offset", "record_ms"]


def with_stream_time(
    log: DataFrame,
    target_rows: int = prefix.DEFAULT_BLOCK_ROWS,
    extra_cols: tuple[str, ...] = (),
    collapse_copies_first: bool = False,
) -> DataFrame:
    """Quote records of ``log``, each once, with ``stream_time`` (null for
    the first record of a partition).

    Plan: one tiny per-partition offset aggregate (broadcast), one shuffle of
    the projected records by ``(log_partition, block)``, a sort inside each
    block and a per-block carry table.  Copies of a record share a block and
    are neighbours in its order; all but one are dropped there.  When one record may be copied into a
    large share of the log, ``collapse_copies_first`` removes copies with a
    map-side partial aggregate before any data moves, at the price of a
    second shuffle.
    """
    cols = list(dict.fromkeys(STREAM_COLUMNS + list(extra_cols)))
    records = drop_unkeyed(log).select(*cols)
    if collapse_copies_first:
        records = records.dropDuplicates(["log_partition", "log_offset"])
    offsets = log.select("log_partition", "log_offset")
    blocked = prefix.with_partition_blocks(
        records, "log_partition", "log_offset", target_rows, stats_source=offsets
    )
    clustered = blocked.repartition("log_partition", prefix.BLOCK)
    marked = prefix.mark_copies(clustered, ["log_partition"], ["log_offset"], ["log_offset"])
    timed = prefix.prior_max(
        marked, ["log_partition"], ["log_offset"], "record_ms", "stream_time", block_source=blocked
    )
    return timed.where("NOT _again").drop(prefix.BLOCK, "_again")


def flag_late(records: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Add ``startTime``, ``window_end`` and ``late`` for windows of ``size_ms``."""
    return (
        records.withColumn("startTime", window_start("record_ms", size_ms))
        .withColumn("window_end", window_end("record_ms", size_ms))
        .withColumn(
            "late",
            F.coalesce(F.col("window_end") <= F.col("stream_time"), F.lit(False)),
        )
    )


def late_quotes(log: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Quote records that arrived after their window had closed."""
    flagged = flag_late(with_stream_time(log), size_ms)
    return flagged.where("late").select(
        "key", "log_partition", "log_offset", "record_ms", "window_end", "stream_time"
    )


def closing_offsets(firsts: DataFrame, within: list[str], after: Column | None = None) -> DataFrame:
    """Add ``closed``, the lowest ``first`` offset of later windows, to a row per window.

    A window closes with the first record of its log partition that has a time
    at or after the window's end, so no running maximum over the log is needed.
    ``within`` groups the windows whose order counts; ``after`` is what lies
    beyond the group.  Null means that nothing has closed the window.
    """
    later = Window.partitionBy(*within).orderBy(F.desc("startTime")).rowsBetween(Window.unboundedPreceding, -1)
    lowest = F.min("first").over(later)
    return firsts.withColumn("closed", lowest if after is None else F.least(lowest, after))


def timely_quotes(log: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Quote records whose window was still open when they arrived, with their copies.

    Lowest and highest offsets per log partition and window come from a partial aggregate over
    the scan.  Only windows that some record reached too late are joined back.
    """
    records = drop_unkeyed(log).select(
        *STREAM_COLUMNS, window_start("record_ms", size_ms).alias("startTime")
    )
    firsts = records.groupBy("log_partition", "startTime").agg(
        F.min("log_offset").alias("first"), F.max("log_offset").alias("last")
    )
    closings = closing_offsets(firsts, ["log_partition"]).where("last > closed")
    closings = closings.select("log_partition", "startTime", "closed")
    return records.join(closings, ["log_partition", "startTime"], "left").where(
        "closed IS NULL OR log_offset < closed"
    )


def drop_late_quotes(log: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Quote records whose window was still open when they arrived."""
    return timely_quotes(log, size_ms).dropDuplicates(["log_partition", "log_offset"]).select(
        "key", "log_partition", "log_offset", "record_ms", "startTime"
    )


def lateness_report(
    log: DataFrame, size_ms: int = WINDOW_MS, bucket_ms: int = 3_600_000
) -> DataFrame:
    """How many quotes each log partition left out of windows, per hour.

    One row per log partition and hour of record time with quote records:
    the records, the late ones, and the largest lag of a late record behind
    the stream time that closed its window.  It shows how much the no-grace
    rule drops and where a grace period would matter.
    """
    flagged = flag_late(with_stream_time(log), size_ms)
    hour = F.col("record_ms") - F.pmod(F.col("record_ms"), F.lit(bucket_ms))
    lag = F.when(F.col("late"), F.col("stream_time") - F.col("record_ms"))
    return flagged.groupBy("log_partition", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.sum(F.col("late").cast("long")).alias("late"),
        F.max(lag).alias("max_late_lag_ms"),
    )


def trade_delays(log: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per key and UTC day: how far record times lie behind trade times.

    ``timed`` quotes have a trade time, ``moved`` ones are counted in another window than
    their trade's.  Median and 99th percentile are exact: the smallest delay that so many
    do not exceed.  Equal delays are counted first, so what is put in order is
    one row for each distinct delay of a key's day, not one for each quote.
    """
    quotes = quote_records(log.select("key", "log_partition", "log_offset", "symbol", "record_ms", "tradeTime"))
    delay = F.col("record_ms") - F.col("tradeTime")
    moved = window_start("record_ms", size_ms) != window_start("tradeTime", size_ms)
    equal = quotes.groupBy("key", F.to_date(F.timestamp_millis("record_ms")).alias("day"), delay.alias("delay")).agg(
        F.count("*").alias("n"), F.sum(moved.cast("long")).alias("moved")
    )
    timed = F.when(F.col("delay").isNotNull(), F.col("n"))
    group = Window.partitionBy("key", "day")
    upto = equal.withColumn("_upto", F.sum(timed).over(group.orderBy("delay"))).withColumn("_all", F.sum(timed).over(group))

    def reached(percent: int) -> Column:
        return F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * percent, F.col("delay")))

    return upto.groupBy("key", "day").agg(
        F.sum("n").alias("quotes"),
        F.coalesce(F.sum(timed), F.lit(0)).alias("timed"),
        F.coalesce(F.sum("moved"), F.lit(0)).alias("moved"),
        reached(50).alias("median_delay_ms"),
        reached(99).alias("p99_delay_ms"),
        F.max("delay").alias("max_delay_ms"),
    )

"""Per-symbol totals and tumbling-window counts.

Totals count every quote record, late ones included.  Window counts are on
record time (the producer's clock, never ``tradeTime``), epoch-aligned and
half-open, and leave late records out.  Both are also offered as update
streams: the running value after each record, in log order, which is what
the dataflow publishes; a reader takes the last update and never sums them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.timecols import WINDOW_MS
from quoteflow.operators import prefix
from quoteflow.operators.lateness import flag_late, timely_quotes, with_stream_time
from quoteflow.operators.records import drop_unkeyed

WINDOW_COLUMNS = ["symbol", "startTime", "endTime", "count"]


def total_count(log: DataFrame) -> DataFrame:
    """Quote records per key.  Partial aggregation keeps a hot key cheap.

    Only ids and keys move, so copies fall away in a hash aggregate.
    """
    once = drop_unkeyed(log).select("key", "log_partition", "log_offset").distinct()
    return once.groupBy("key").agg(F.count(F.lit(1)).alias("count"))


def total_count_updates(
    log: DataFrame,
    target_rows: int = prefix.DEFAULT_BLOCK_ROWS,
    collapse_copies_first: bool = False,
) -> DataFrame:
    """The key's total after each quote record, in (log_offset, log_partition) order.

    ``collapse_copies_first`` removes redelivered copies by partial
    aggregation before the block shuffle (one more shuffle; see
    :func:`quoteflow.operators.lateness.with_stream_time`).
    """
    cols = ["key", "log_partition", "log_offset"]
    keyed = log.where(F.col("key").isNotNull() & F.col("symbol").isNotNull()).select(*cols)
    if collapse_copies_first:
        keyed = keyed.dropDuplicates(["log_partition", "log_offset"])
    blocked = prefix.with_global_blocks(
        keyed, "log_offset", target_rows, stats_source=log.select("log_offset")
    )
    clustered = blocked.repartition("key", prefix.BLOCK)
    once = clustered.dropDuplicates(["key", prefix.BLOCK, "log_partition", "log_offset"])
    counted = prefix.running_count(once, ["key"], ["log_offset", "log_partition"], "count")
    return counted.select(*cols, "count")


def flatten_windows(
    counts: DataFrame, size_ms: int = WINDOW_MS, extra: tuple[str, ...] = ()
) -> DataFrame:
    """(key, window start, count) as QuotesPerWindow rows; a null count is 0."""
    return counts.select(
        F.col("key").alias("symbol"),
        F.col("startTime").cast("long").alias("startTime"),
        (F.col("startTime") + F.lit(size_ms)).cast("long").alias("endTime"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        *extra,
    )


def window_counts_of(flagged: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Window counts from lateness-flagged records, keeping the key's partition."""
    grouped = (
        flagged.where(~F.col("late"))
        .groupBy("key", "startTime")
        .agg(F.count(F.lit(1)).alias("count"), F.max("log_partition").alias("log_partition"))
    )
    return flatten_windows(grouped, size_ms, extra=("log_partition",))


def window_count(log: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Quotes per key per tumbling window, late records left out.

    Copies fall away in a hash aggregate on the record id, which spreads a hot window.
    """
    once = timely_quotes(log, size_ms).select("key", "startTime", "log_partition", "log_offset").distinct()
    return flatten_windows(once.groupBy("key", "startTime").agg(F.count(F.lit(1)).alias("count")), size_ms)


def window_count_updates(
    log: DataFrame,
    size_ms: int = WINDOW_MS,
    target_rows: int = prefix.DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """The window's count after each record counted in it, in log order."""
    flagged = (
        flag_late(with_stream_time(log, target_rows), size_ms)
        .where(~F.col("late"))
        .select("key", "startTime", "log_partition", "log_offset")
    )
    blocked = prefix.with_global_blocks(
        flagged, "log_offset", target_rows, stats_source=log.select("log_offset")
    )
    clustered = blocked.repartition("key", "startTime", prefix.BLOCK)
    counted = prefix.running_count(
        clustered,
        ["key", "startTime"],
        ["log_offset", "log_partition"],
        "count",
        block_source=blocked,
    )
    return counted.select(
        F.col("key").alias("symbol"),
        "startTime",
        (F.col("startTime") + F.lit(size_ms)).cast("long").alias("endTime"),
        "log_partition",
        "log_offset",
        "count",
    )


def partition_stream_times(log: DataFrame) -> DataFrame:
    """Final stream time of each log partition: its largest quote record time.

    One row per log partition, so it is safe to broadcast.
    """
    keyed = log.where(F.col("key").isNotNull() & F.col("symbol").isNotNull())
    return keyed.groupBy("log_partition").agg(F.max("record_ms").alias("stream_time"))


def retain_windows(
    log: DataFrame,
    retention_ms: int = WINDOW_MS,
    size_ms: int = WINDOW_MS,
    target_rows: int = prefix.DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Window counts still held by a store that keeps ``retention_ms`` of
    history behind its partition's stream time."""
    flagged = flag_late(with_stream_time(log, target_rows), size_ms)
    windows = window_counts_of(flagged, size_ms)
    times = partition_stream_times(log)
    kept = windows.join(F.broadcast(times), "log_partition").where(
        F.col("startTime") > F.col("stream_time") - F.lit(retention_ms)
    )
    return kept.select(*WINDOW_COLUMNS)


def window_reconciliation(
    log: DataFrame,
    size_ms: int = WINDOW_MS,
    target_rows: int = prefix.DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Per key: total records, late records and the sum of its window counts.

    ``total = windowed + late`` holds for every key.  Records are counted once
    per window, and a key's windows are then summed.
    """
    flagged = flag_late(with_stream_time(log, target_rows), size_ms)
    late = F.col("late").cast("long")
    windows = flagged.groupBy("key", "startTime").agg(
        F.count(F.lit(1)).alias("total"), F.sum(late).alias("late"), F.sum(1 - late).alias("windowed")
    )
    return windows.groupBy("key").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("total", "windowed", "late")]
    )


def last_window_updates(window_log: DataFrame) -> DataFrame:
    """Current window table from cumulative window-count updates.

    The last update per (symbol, startTime) wins: highest offset, then highest
    partition.  ``max_by`` aggregates partially before the shuffle, and copies
    of one update are identical, so no separate de-duplication is needed.
    """
    order = F.struct(F.col("log_offset"), F.col("log_partition"))
    last = window_log.groupBy("symbol", "startTime").agg(
        F.max_by(F.struct("endTime", "count"), order).alias("_last")
    )
    return last.select(
        "symbol",
        "startTime",
        F.col("_last.endTime").alias("endTime"),
        F.col("_last.count").alias("count"),
    )


def price_bars(
    log: DataFrame,
    size_ms: int = WINDOW_MS,
    target_rows: int = prefix.DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Opening, highest, lowest and closing price of each counted window.

    The records are those the window counts, so late ones set no price.  Null
    and NaN prices are passed over but their records count.
    """
    flagged = flag_late(with_stream_time(log, target_rows, extra_cols=("tradeValue",)), size_ms)
    price = F.when(~F.isnan("tradeValue"), F.col("tradeValue"))
    # A record without a price has no place in the order.
    order = F.when(price.isNotNull(), F.struct("record_ms", "log_offset", "log_partition"))
    bars = (
        flagged.where(~F.col("late"))
        .groupBy("key", "startTime")
        .agg(
            F.min_by(price, order).alias("open"),
            F.max(price).alias("high"),
            F.min(price).alias("low"),
            F.max_by(price, order).alias("close"),
            F.count(F.lit(1)).alias("count"),
        )
    )
    return flatten_windows(bars, size_ms, extra=("open", "high", "low", "close")).select(
        "symbol", "startTime", "endTime", "open", "high", "low", "close", "count"
    )


def published_window_audit(log: DataFrame, window_log: DataFrame) -> DataFrame:
    """Windows whose published count is not what the quote log gives."""
    published = last_window_updates(window_log).select(
        "symbol", "startTime", F.col("count").alias("published")
    )
    recounted = window_count(log).select("symbol", "startTime", F.col("count").alias("recounted"))
    return published.join(recounted, ["symbol", "startTime"], "full").where(
        ~F.col("published").eqNullSafe(F.col("recounted"))
    )

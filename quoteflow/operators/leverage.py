"""The leverage table: a compacted log read as the latest value per symbol.

The last record of a key is the one with the highest offset (ties: higher
partition).  A record with null leverage is a tombstone that deletes the key.
The last record is chosen *before* nulls are looked at, inside a struct, so
an older value never comes back after a tombstone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVERAGE_LOG_COLUMNS = ["key", "log_partition", "log_offset", "record_ms", "symbol", "leverage"]


def compact_log(log: DataFrame, key: str = "key") -> DataFrame:
    """Last record per key, tombstones included, all columns kept.

    ``max_by`` runs as a partial aggregate before the shuffle, so a key with
    many updates costs one row per map task.  Compacting twice is a no-op.
    """
    order = F.struct(F.col("log_offset"), F.col("log_partition"))
    others = [c for c in log.columns if c != key]
    last = log.groupBy(key).agg(F.max_by(F.struct(*others), order).alias("_last"))
    return last.select(key, *[F.col(f"_last.{c}").alias(c) for c in others])


def latest_leverage(log: DataFrame) -> DataFrame:
    """Live leverage per key: compact, then drop keys ending in a tombstone."""
    last = compact_log(log.where(F.col("key").isNotNull()).select(*LEVERAGE_LOG_COLUMNS))
    return last.where(F.col("leverage").isNotNull()).select(
        "key",
        F.col("symbol"),
        "leverage",
        "log_offset",
        "record_ms",
    )


def latest_leverage_table(log: DataFrame) -> DataFrame:
    """The leverage table as published: symbol (the key), leverage, offset, time."""
    return latest_leverage(log).select(
        F.col("key").alias("symbol"), "leverage", "log_offset", "record_ms"
    )


def lookup_leverage(lookups: DataFrame, log: DataFrame) -> DataFrame:
    """Current leverage for each lookup whose symbol is a live key, exactly.

    The leverage table has one row per symbol; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    live = latest_leverage(log).select(
        F.col("key").alias("_key"), F.col("symbol").alias("_symbol"), "leverage"
    )
    found = lookups.join(live, lookups["symbol"] == live["_key"], "inner")
    return found.select("lookup_id", F.col("_symbol").alias("symbol"), "leverage")


def lookup_answers(lookups: DataFrame, log: DataFrame) -> DataFrame:
    """Lookups answered as HTTP-like documents: 200 with a JSON body or 204.

    The body holds the payload symbol and the stored double; Spark writes
    doubles in shortest round-trip form.
    """
    live = latest_leverage(log).select(
        F.col("key").alias("_key"), F.col("symbol").alias("_symbol"), "leverage"
    )
    joined = lookups.join(live, lookups["symbol"] == live["_key"], "left")
    found = F.col("_key").isNotNull()
    body = F.to_json(
        F.struct(F.col("_symbol").alias("symbol"), F.col("leverage")),
        {"ignoreNullFields": "false"},
    )
    return joined.select(
        "lookup_id",
        F.when(found, F.lit(200)).otherwise(F.lit(204)).cast("int").alias("status"),
        F.when(found, body).alias("body"),
    )


def leverage_history(log: DataFrame) -> DataFrame:
    """Periods in which a symbol had a leverage: valid from, and to before, in epoch ms.

    Of a key's records with one time the last in log order takes effect.  A
    tombstone ends a period and starts none; the current period has no end.
    """
    order = F.struct("log_offset", "log_partition")
    effective = (
        log.where(F.col("key").isNotNull())
        .groupBy("key", "record_ms")
        .agg(F.max_by(F.struct("leverage"), order).alias("_last"))
    )
    following = F.lead("record_ms").over(Window.partitionBy("key").orderBy("record_ms"))
    periods = effective.withColumn("valid_to", following)
    return periods.where(F.col("_last.leverage").isNotNull()).select(
        F.col("key").alias("symbol"),
        F.col("_last.leverage").alias("leverage"),
        F.col("record_ms").alias("valid_from"),
        "valid_to",
    )

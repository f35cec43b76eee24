"""Jobs that write the dataflow's outputs: routed quotes, tables, Avro.

Each job writes under a fresh folder of the session's checkpoint root and
returns its main output read back from storage.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.routing import load_rules, with_routes
from quoteflow.functions.timecols import WINDOW_MS
from quoteflow.operators import counts, enrich, lateness, leverage
from quoteflow.session import work_dir
from quoteflow.sources import avro, encoded
from quoteflow.sources.fs import exists
from quoteflow.sources.logs import append_new, publish, read_published, written
from quoteflow.sources.tables import read_table

log = logging.getLogger(__name__)

FLOW_COLUMNS = [
    "key",
    "log_partition",
    "log_offset",
    "record_ms",
    "symbol",
    "tradeValue",
    "tradeTime",
    "leverage",
    "route",
]


def _with_routes(df: DataFrame, rules_table: DataFrame) -> DataFrame:
    return with_routes(df, load_rules(rules_table), ("route", "topic"))


def append_routed(enriched: DataFrame, rules_table: DataFrame, out_dir: str) -> None:
    """Append enriched quotes to one output folder per topic, idempotently.

    Records already present (same partition and offset) are skipped, so a
    rerun or a retried batch adds no duplicate.  Of earlier output only what
    overlaps the new offsets is compared.
    """
    routed = _with_routes(enriched, rules_table)
    if exists(routed.sparkSession, out_dir):
        routed = written(routed, "routed")  # its range of offsets is looked at first
    append_new(routed, out_dir, ["log_partition", "log_offset"], partition_by=["topic"])


def read_routed(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir)


def sink_routed_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrich with current leverage, route, append per topic, read back."""
    out = os.path.join(work_dir(spark, "sink_routed_quotes"), "routed")
    enriched = enrich.enrich_current(
        read_table(spark, base_dir, "quote_log"), read_table(spark, base_dir, "leverage_log")
    )
    append_routed(enriched, read_table(spark, base_dir, "route_rules"), out)
    return read_routed(spark, out).select(
        "route",
        "key",
        "log_partition",
        "log_offset",
        "symbol",
        "tradeValue",
        "tradeTime",
        "leverage",
    )


def replay(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Replay the whole dataflow over landed history, deterministically.

    1. Quote records are de-duplicated and stamped with stream time once and
       written as a table, so the three outputs do not redo that shuffle.
    2. Each quote gets the leverage in force at its record time and a route;
       the routed outputs are overwritten per topic.
    3. The totals and window-count tables are published as new versions.
    A rerun overwrites every output with the same content.
    """
    quote_log = read_table(spark, base_dir, "quote_log")
    stamped = lateness.flag_late(
        lateness.with_stream_time(
            quote_log, extra_cols=("symbol", "tradeValue", "tradeTime")
        ),
        WINDOW_MS,
    )
    stage = os.path.join(out_dir, "stage", "quote_records")
    stamped.write.mode("overwrite").parquet(stage)
    records = spark.read.parquet(stage)

    as_of = enrich.enrich_as_of(
        records.drop("stream_time", "startTime", "window_end", "late"),
        read_table(spark, base_dir, "leverage_log"),
        keep_record_time=True,
    )
    routed = _with_routes(as_of, read_table(spark, base_dir, "route_rules"))
    routed.select(*FLOW_COLUMNS, "topic").write.mode("overwrite").partitionBy("topic").parquet(
        os.path.join(out_dir, "routed")
    )

    totals = records.groupBy("key").agg(F.count(F.lit(1)).alias("count"))
    publish(totals, os.path.join(out_dir, "totals"))
    windows = counts.window_counts_of(records, WINDOW_MS).select(*counts.WINDOW_COLUMNS)
    publish(windows, os.path.join(out_dir, "windows"))


def quote_flow_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The replayed routed outputs read back together."""
    out = work_dir(spark, "quote_flow_replay")
    replay(spark, base_dir, out)
    return spark.read.parquet(os.path.join(out, "routed")).select(*FLOW_COLUMNS)


def replay_tables(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The totals and window tables a replay published."""
    return (
        read_published(spark, os.path.join(out_dir, "totals")),
        read_published(spark, os.path.join(out_dir, "windows")),
    )


def write_avro_datasets(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write quotes, current leverage, enriched quotes and window counts.

    The enriched quotes feed two datasets, so they are computed once and
    staged as a table instead of re-running the de-duplication and join.
    """
    quote_log = read_table(spark, base_dir, "quote_log")
    leverage_log = read_table(spark, base_dir, "leverage_log")
    stage = os.path.join(out_dir, "_stage", "enriched")
    enrich.enrich_current(quote_log, leverage_log).select(
        "symbol", "tradeValue", "tradeTime", "leverage"
    ).write.mode("overwrite").parquet(stage)
    enriched = spark.read.parquet(stage)
    avro.write_dataset(enriched, "StockQuote", os.path.join(out_dir, "stock_quote"))
    avro.write_dataset(
        leverage.latest_leverage(leverage_log), "LeveragePrice", os.path.join(out_dir, "leverage_price")
    )
    avro.write_dataset(enriched, "ProcessedQuote", os.path.join(out_dir, "processed_quote"))
    avro.write_dataset(
        counts.window_count(quote_log), "QuotesPerWindow", os.path.join(out_dir, "quotes_per_window")
    )


def avro_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched-quote Avro dataset as read back."""
    out = work_dir(spark, "avro_datasets")
    write_avro_datasets(spark, base_dir, out)
    return avro.read_dataset(spark, "ProcessedQuote", os.path.join(out, "processed_quote"))


def run_encoded_flow(
    topic: DataFrame, leverage_table: DataFrame, rules_table: DataFrame, out_dir: str
) -> DataFrame:
    """Enrich and route encoded quotes and write them, encoded again, per topic.

    ``topic`` has a broker's columns (see :mod:`quoteflow.sources.encoded`).  Values that cannot
    be decoded are written to ``undecodable/``; returns their number per log partition.
    """
    once = topic.dropDuplicates(["partition", "offset"])
    decoded = written(encoded.decode(once, "StockQuote"), "decoded")
    failed = decoded.where("NOT decoded").select(*encoded.TOPIC_COLUMNS)
    failed.write.mode("overwrite").parquet(os.path.join(out_dir, "undecodable"))
    quotes = decoded.where("decoded").withColumn("key_bytes", F.col("key")).withColumn("key", F.col("key").cast("string"))
    enriched = enrich.attach_current(quotes.drop("value"), leverage_table.select("key", "leverage"))
    routed = encoded.encode(_with_routes(enriched, rules_table), "ProcessedQuote")
    routed.select("partition", "offset", "timestamp", F.col("key_bytes").alias("key"), "value", "topic").write.mode(
        "overwrite"
    ).partitionBy("topic").parquet(os.path.join(out_dir, "topics"))
    return failed.groupBy("partition").count()


def encoded_quote_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quote log through a broker's encoding: written as topic records, enriched, routed and written back.

    Quotes that the record schema cannot hold are set aside before.
    """
    out = work_dir(spark, "encoded_quote_flow")
    quotes = read_table(spark, base_dir, "quote_log").dropDuplicates(["log_partition", "log_offset"])
    fits = F.col("key").isNotNull() & F.col("symbol").isNotNull() & F.col("tradeValue").isNotNull()
    quotes.where(~fits).write.parquet(os.path.join(out, "unencodable"))
    encoded.to_topic(quotes.where(fits), "StockQuote").write.parquet(os.path.join(out, "quotes"))
    current = leverage.latest_leverage(read_table(spark, base_dir, "leverage_log"))
    failed = run_encoded_flow(
        spark.read.parquet(os.path.join(out, "quotes")), current, read_table(spark, base_dir, "route_rules"), out
    )
    for row in failed.collect():
        log.warning("skipped %d undecodable values of partition %d", row["count"], row["partition"])
    return spark.read.parquet(os.path.join(out, "topics")).select(
        F.col("partition").alias("log_partition"), F.col("offset").alias("log_offset"), "topic", "key", "value"
    )

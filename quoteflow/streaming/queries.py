"""The dataflow's streaming queries.

Every query reads a log as a stream, keeps its progress in a checkpoint folder,
and can be stopped and started again without loss or double counting.  Its
``source`` is a folder of Parquet files or any streaming DataFrame with the
log's columns.  ``trigger`` is passed to ``DataStreamWriter.trigger`` (for
example ``{"availableNow": True}`` or ``{"processingTime": "10 seconds"}``);
``max_files`` caps a micro-batch of a folder.

Queries over quotes keep a :class:`~quoteflow.streaming.state.QuoteState` beside
their output: it finds redelivered copies and counts windows exactly, whatever
the order of files and the size of batches.  ``state`` passes its options,
such as ``{"arrival": "file_id"}``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quoteflow import schemas
from quoteflow.functions.routing import Rule, with_routes
from quoteflow.functions.timecols import WINDOW_MS, window_start
from quoteflow.operators import intake
from quoteflow.operators.enrich import ENRICHED_COLUMNS, attach_current
from quoteflow.operators.leverage import latest_leverage
from quoteflow.operators.records import QUOTE_LOG_COLUMNS, drop_unkeyed, is_keyed
from quoteflow.session import prefer_rocksdb_state, prepare
from quoteflow.sources.fs import exists
from quoteflow.sources.logs import current_version, publish, publish_keyed_log, read_published, written

DEFAULT_TRIGGER = {"availableNow": True}

# What a query over quotes does with a micro-batch: (new records, batch id).
Deliver = Callable[[DataFrame, int], None]


def read_log_stream(
    spark: SparkSession, source: str | DataFrame, schema, max_files: int | None = None
) -> DataFrame:
    """A log folder (files or sub-folders of files) as a stream.

    A streaming DataFrame is taken as it is.
    """
    prepare(spark)
    prefer_rocksdb_state(spark)
    if isinstance(source, DataFrame):
        return source
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(source)


def _start(df_writer, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    """Start a query named after its kind and its checkpoint folder."""
    tag = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:10]
    return (
        df_writer.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .queryName(f"{name}-{tag}")
        .start()
    )


# --- intake ----------------------------------------------------------------


# --- queries over quotes ---------------------------------------------------


def read_scan(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "records")).drop("batch")


# --- windows by watermark --------------------------------------------------


# --- leverage table --------------------------------------------------------

def _merge_leverage(table_dir: str):
    """Merge a batch's changed keys into the newest published version.

    Of a key's old and new record the one later in the log stays, so merging a
    batch again changes nothing.  Every attempt writes a version of its own: a
    retry never touches what readers may have open, and a query that starts
    over publishes after all versions before it.
    """

    def merge(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        rows = changed
        if current_version(spark, table_dir) is not None:
            rows = read_published(spark, table_dir).unionByName(changed)
        record = F.struct("symbol", "leverage", "log_offset", "record_ms")
        last = rows.groupBy("key").agg(F.max_by(record, "log_offset").alias("_last"))
        publish(last.where("_last.leverage IS NOT NULL").select("key", "_last.*"), table_dir)

    return merge


def start_leverage_table(
    spark: SparkSession,
    source: str | DataFrame,
    table_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Latest leverage per key, published as a whole table per trigger.

    The streaming aggregate keeps the last record per key (tombstones too);
    each trigger merges the changed keys into the previous version and
    publishes the result atomically.  The table has one row per symbol.
    """
    stream = read_log_stream(spark, source, schemas.LEVERAGE_LOG, max_files)
    order = F.struct(F.col("log_offset"), F.col("log_partition"))
    last = stream.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.max_by(F.struct("symbol", "leverage", "log_offset", "record_ms"), order).alias("_last")
    )
    changed = last.select(
        "key",
        F.col("_last.symbol").alias("symbol"),
        F.col("_last.leverage").alias("leverage"),
        F.col("_last.log_offset").alias("log_offset"),
        F.col("_last.record_ms").alias("record_ms"),
    )
    writer = changed.writeStream.outputMode("update").foreachBatch(_merge_leverage(table_dir))
    return _start(writer, checkpoint, trigger, "leverage")


def read_leverage_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_published(spark, table_dir)


def leverage_from_table(table_dir: str) -> Callable[[SparkSession], DataFrame]:
    """Current leverage from a table kept by :func:`start_leverage_table`.

    Reading it costs one row per symbol, whatever the length of the log;
    before the first version is published no symbol has leverage.
    """

    def read(spark: SparkSession) -> DataFrame:
        if current_version(spark, table_dir) is None:
            return spark.createDataFrame([], "key string, leverage double")
        return read_published(spark, table_dir).select("key", "leverage")

    return read


def lookup_in_table(spark: SparkSession, lookups: DataFrame, table_dir: str) -> DataFrame:
    """Leverage of each looked-up symbol, all from one version of the table.

    May be called while the table is kept up to date; symbols without current
    leverage give no row.
    """
    if current_version(spark, table_dir) is None:
        table = spark.createDataFrame([], "key string, leverage double, log_offset long")
    else:
        table = read_published(spark, table_dir)
    found = table.select(F.col("key").alias("symbol"), "leverage", "log_offset")
    return lookups.join(found, "symbol").select("lookup_id", "symbol", "leverage", "log_offset")


def leverage_from_log(log_dir: str) -> Callable[[SparkSession], DataFrame]:
    """Current leverage compacted from the leverage log folder on each call.

    Simple, but each call reads the whole log; a long-running flow should
    keep the table with :func:`start_leverage_table` and use
    :func:`leverage_from_table`.
    """
    return lambda spark: latest_leverage(
        spark.read.schema(schemas.LEVERAGE_LOG).option("recursiveFileLookup", "true").parquet(log_dir)
    ).select("key", "leverage")


# --- enrichment and the whole flow ----------------------------------------


def read_enriched(spark: SparkSession, out_dir: str) -> DataFrame:
    """Enriched quotes, with the ``batch`` that wrote them."""
    return spark.read.parquet(os.path.join(out_dir, "quotes"))


# --- live state ------------------------------------------------------------


def read_live_leverage(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Current leverage held in the state of a running leverage query."""
    state = spark.read.format("statestore").load(checkpoint)
    value = state.select("key.key", F.col("value").alias("_v"))
    last = value.select("key", F.col("_v.*"))
    buf = [c for c in last.columns if c != "key"][0]
    row = last.select("key", F.col(buf).alias("_last"))
    return row.select(
        "key",
        F.col("_last.leverage").alias("leverage"),
        F.col("_last.log_offset").alias("log_offset"),
        F.col("_last.record_ms").alias("record_ms"),
    ).where(F.col("leverage").isNotNull())

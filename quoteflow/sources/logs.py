"""File-backed keyed logs and published tables.

* ``append_new``: idempotent append.  Rows whose id is already in the target
  are skipped, so rerunning an intake or a sink adds nothing.
* ``publish_keyed_log``: the same for a log, whose records also get offsets.
* ``publish``: replace a table so readers never see a half-written version.
  Each version is written to its own folder; only then is an empty commit
  marker named after it created.  Readers take the newest committed version,
  which works the same on file systems and on object stores.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import prefix
from quoteflow.session import work_dir
from quoteflow.sources.fs import list_names, write_text

COMMITS = "_commits"
POSITIONS = "_positions"
ENVELOPE = ["request_id", "key", "log_partition", "log_offset", "record_ms"]


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    For rows that several outputs need and that are costly to compute.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _unseen(records: DataFrame, target: str, id_cols: list[str], order: str) -> DataFrame:
    """The records whose ids ``target`` does not hold.

    Copies have equal values of ``order``, so only files and row groups of ``target`` that
    overlap the records' range of it are read, and of them the id columns alone.
    """
    spark = records.sparkSession
    if all(name.startswith("_") for name in list_names(spark, target)):
        return records
    lo, hi = records.agg(F.min(order), F.max(order)).first()
    seen = spark.read.parquet(target).where(F.col(order).between(lo, hi)).select(*id_cols)
    return records.join(seen, id_cols, "left_anti")


def append_new(
    records: DataFrame,
    target: str,
    id_cols: list[str],
    partition_by: list[str] | None = None,
    order: str | None = None,
) -> None:
    """Append ``records`` whose ``id_cols`` are not yet in ``target``.

    ``order``, by default the last id column, is one that rises as records arrive: rows
    are written in its order, so that a later append can skip what lies before it.
    """
    order = order or id_cols[-1]
    fresh = _unseen(records, target, id_cols, order)
    by = partition_by or []
    fresh.sortWithinPartitions(*by, order).write.mode("append").partitionBy(*by).parquet(target)


def _last_offsets(spark: SparkSession, log_dir: str) -> DataFrame:
    """The last offset given out in each log partition.

    They are stored beside the log; only a log without them is read for them.
    """
    positions = os.path.join(log_dir, POSITIONS)
    if current_version(spark, positions) is not None:
        return read_published(spark, positions)
    if all(name.startswith("_") for name in list_names(spark, log_dir)):
        return spark.createDataFrame([], "log_partition int, last long")
    return spark.read.parquet(log_dir).groupBy("log_partition").agg(F.max("log_offset").alias("last"))


def publish_keyed_log(records: DataFrame, log_dir: str) -> None:
    """Append request records to a keyed log and give them their offsets.

    ``records`` have ``request_id``, ``received_at`` and the log's columns but
    ``log_offset``.  Requests already in the log are skipped, so a rerun leaves
    it unchanged; to find them, only the part of the log with the batch's
    record times is read.  Offsets continue from each partition's last one, in
    the order of (received_at, request_id).  They are reserved before the rows
    are written: a stop in between leaves a gap, never an offset given twice.
    """
    spark = records.sparkSession
    fresh = written(_unseen(records, log_dir, ["request_id"], "record_ms"), "fresh")
    last = _last_offsets(spark, log_dir)
    taken = fresh.groupBy("log_partition").agg(F.count("*").alias("last"))
    reserved = last.unionByName(taken).groupBy("log_partition").agg(F.sum("last").alias("last"))
    publish(reserved.coalesce(1), os.path.join(log_dir, POSITIONS))
    blocked = prefix.with_global_blocks(
        fresh.withColumn("_us", F.unix_micros("received_at")), "_us"
    )
    numbered = prefix.running_count(
        blocked.repartition("log_partition", prefix.BLOCK),
        ["log_partition"],
        ["_us", "request_id"],
        "log_offset",
        block_source=blocked,
    )
    # One row per log partition.
    numbered = numbered.join(F.broadcast(last), "log_partition", "left").withColumn(
        "log_offset", F.col("log_offset") + F.coalesce(F.col("last"), F.lit(0))
    )
    payload = [c for c in records.columns if c not in (*ENVELOPE, "received_at")]
    numbered.select(*ENVELOPE, *payload).write.mode("append").parquet(log_dir)


def new_version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(
    df: DataFrame,
    table_dir: str,
    partition_by: list[str] | None = None,
    version: str | None = None,
) -> str:
    """Write a new version of a table, then commit it for readers."""
    spark = df.sparkSession
    version = version or new_version()
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(table_dir, version))
    write_text(spark, os.path.join(table_dir, COMMITS, version), "")
    return version


def current_version(
    spark: SparkSession, table_dir: str, before: str | None = None
) -> str | None:
    """The newest committed version, or the newest older than ``before``."""
    names = sorted(n for n in list_names(spark, os.path.join(table_dir, COMMITS)) if n.startswith("v"))
    if before is not None:
        names = [n for n in names if n < before]
    return names[-1] if names else None


def read_published(
    spark: SparkSession, table_dir: str, before: str | None = None
) -> DataFrame:
    """Read the newest committed version of a published table (or the
    newest older than ``before``)."""
    version = current_version(spark, table_dir, before)
    if version is None:
        raise FileNotFoundError(f"nothing published under {table_dir}")
    return spark.read.parquet(os.path.join(table_dir, version))

"""Intake jobs: verdicts, corrupt bodies, daily quality, and log appends.

Jobs that write (quarantine, logs, reports) write under a fresh folder in the
session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions import payloads
from quoteflow.operators import intake
from quoteflow.session import work_dir
from quoteflow.sources.logs import append_new, publish_keyed_log, written
from quoteflow.sources.tables import read_table

log = logging.getLogger(__name__)


def _feeds(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "quote_json"), read_table(spark, base_dir, "leverage_json")


def validate_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake.validate_payloads(*_feeds(spark, base_dir))


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake.reject_summary(*_feeds(spark, base_dir))


def split_corrupt(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, int]:
    """Decode both feeds in one pass, set corrupt bodies aside, carry on.

    Writes ``corrupt/`` (rows copied unchanged), ``decoded/`` (every other
    row with its verdict) and ``report/`` (corrupt rows per feed), and
    returns the report.  Each body is parsed once: what both outputs need is
    written before it is split.
    """
    judged = [
        intake.with_verdict(requests, feed).select(
            "feed", "request_id", "received_at", "valid", "reject_reason",
            payloads.is_corrupt(F.col("_v")).alias("_corrupt"),
            F.when(payloads.is_corrupt(F.col("_v")), F.col("body")).alias("body"),
        )
        for requests, feed in zip(_feeds(spark, base_dir), ("quote", "leverage"))
    ]
    flagged = written(judged[0].unionByName(judged[1]), "decoded")
    corrupt = flagged.where("_corrupt").select("feed", "request_id", "received_at", "body")
    corrupt.write.mode("overwrite").parquet(os.path.join(out_dir, "corrupt"))
    flagged.where(~F.col("_corrupt")).drop("_corrupt", "body").write.mode("overwrite").parquet(
        os.path.join(out_dir, "decoded")
    )
    report = corrupt.groupBy("feed").agg(F.count(F.lit(1)).alias("corrupt"))
    report.write.mode("overwrite").json(os.path.join(out_dir, "report"))
    counts = {r["feed"]: r["corrupt"] for r in spark.read.json(os.path.join(out_dir, "report")).collect()}
    for feed, n in sorted(counts.items()):
        log.warning("skipped %d corrupt %s request bodies", n, feed)
    return counts


def skip_corrupt_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corrupt request bodies of both feeds, after decoding all the others."""
    out = work_dir(spark, "skip_corrupt_records")
    split_corrupt(spark, base_dir, out)
    return spark.read.parquet(os.path.join(out, "corrupt"))


def run_intake(requests: DataFrame, feed: str, log_dir: str, quarantine_dir: str) -> None:
    """Append accepted requests of a feed to ``log_dir``, rejects to quarantine.

    Bodies are parsed once.  Both appends skip request ids already present, so a
    rerun adds nothing.
    """
    records, rejects = intake.records_and_rejects(written(intake.decoded(requests, feed), "decoded"))
    publish_keyed_log(records, log_dir)
    append_new(rejects, quarantine_dir, ["request_id"])


def quote_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quote log written by one intake run, read back."""
    out = work_dir(spark, "quote_intake")
    log_dir = os.path.join(out, "quote_log")
    run_intake(read_table(spark, base_dir, "quote_json"), "quote", log_dir, os.path.join(out, "quarantine"))
    return spark.read.parquet(log_dir)


def leverage_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leverage log written by one intake run, read back."""
    out = work_dir(spark, "leverage_intake")
    log_dir = os.path.join(out, "leverage_log")
    run_intake(read_table(spark, base_dir, "leverage_json"), "leverage", log_dir, os.path.join(out, "quarantine"))
    return spark.read.parquet(log_dir)


def retried_quote_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quote requests that clients sent again, with the request they repeat.

    Each of them raises totals and window counts; without them a quote counts once.
    """
    return intake.retried_requests(written(intake.decoded(read_table(spark, base_dir, "quote_json"), "quote"), "decoded"))

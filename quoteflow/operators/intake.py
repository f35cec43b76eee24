"""Intake of raw request bodies: verdicts, corrupt bodies, keyed records.

Raw feeds are ``(request_id, received_at, body)``.  Every request gets a
verdict before anything reaches a log; accepted bodies become log records
keyed by symbol, rejected ones go to quarantine with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import payloads

# Partitions of a log written by intake; all records of one key share one.
DEFAULT_LOG_PARTITIONS = 12


def with_verdict(feed_df: DataFrame, feed: str) -> DataFrame:
    """Add ``feed``, the parsed body ``_v``, ``valid`` and ``reject_reason``."""
    v = payloads.parsed("body")
    out = feed_df.withColumn("feed", F.lit(feed)).withColumn("_v", v)
    reason = payloads.reject_reason(F.col("_v"), feed)
    return out.withColumn("reject_reason", reason).withColumn(
        "valid", F.col("reject_reason").isNull()
    )


def validate_payloads(quote_json: DataFrame, leverage_json: DataFrame) -> DataFrame:
    """One verdict per raw request of both feeds."""
    cols = ["feed", "request_id", "valid", "reject_reason"]
    return (
        with_verdict(quote_json, "quote")
        .select(*cols)
        .unionByName(with_verdict(leverage_json, "leverage").select(*cols))
    )


def corrupt_bodies(quote_json: DataFrame, leverage_json: DataFrame) -> DataFrame:
    """Requests whose body is not a well-formed JSON object, copied as is."""
    parts = []
    for feed, df in (("quote", quote_json), ("leverage", leverage_json)):
        parts.append(
            df.where(payloads.is_corrupt(payloads.parsed("body"))).select(
                F.lit(feed).alias("feed"), "request_id", "received_at", "body"
            )
        )
    return parts[0].unionByName(parts[1])


def reject_summary(quote_json: DataFrame, leverage_json: DataFrame) -> DataFrame:
    """Requests, accepted and rejected per feed and UTC day of arrival."""
    verdicts = []
    for feed, df in (("quote", quote_json), ("leverage", leverage_json)):
        verdicts.append(with_verdict(df, feed).select("feed", "received_at", "valid"))
    both = verdicts[0].unionByName(verdicts[1])
    day = F.to_date(F.col("received_at"))
    return both.groupBy("feed", day.alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("valid").cast("long")).alias("accepted"),
        F.sum((~F.col("valid")).cast("long")).alias("rejected"),
    )


def keyed_envelope(accepted: DataFrame, partitions: int) -> DataFrame:
    """Key, partition and record time of accepted requests.

    The partition is a hash of the key, so a key's records share one.  The
    log gives each record its offset when it is appended.
    """
    keyed = accepted.withColumn("key", F.col("symbol")).withColumn(
        "log_partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
    )
    return keyed.withColumn("record_ms", F.unix_millis("received_at"))


# The typed members of an accepted body, besides its symbol.
MEMBERS = {
    "quote": lambda v: {
        "tradeValue": payloads.numeric_value(v, "tradeValue"),
        "tradeTime": payloads.instant_ms(v, "isoDateTime"),
    },
    "leverage": lambda v: {"leverage": payloads.numeric_value(v, "leverage")},
}


def decoded(requests: DataFrame, feed: str) -> DataFrame:
    """Each request with its members if it is accepted, else with its body and the reason."""
    judged = with_verdict(requests, feed)
    v, valid = F.col("_v"), F.col("valid")
    members = {"symbol": F.variant_get(v, "$.symbol", "string"), **MEMBERS[feed](v)}
    return judged.select(
        "request_id",
        "received_at",
        F.when(~valid, F.col("body")).alias("body"),
        "reject_reason",
        *[F.when(valid, value).alias(name) for name, value in members.items()],
    )


def records_and_rejects(
    decoded_requests: DataFrame, partitions: int = DEFAULT_LOG_PARTITIONS
) -> tuple[DataFrame, DataFrame]:
    """Accepted requests as log records, and the rejects with reasons."""
    rejected = F.col("reject_reason").isNotNull()
    accepted = decoded_requests.where(~rejected).drop("body", "reject_reason")
    records = keyed_envelope(accepted, partitions)
    members = [c for c in accepted.columns if c not in ("request_id", "received_at")]
    return (
        records.select("request_id", "received_at", "key", "log_partition", "record_ms", *members),
        decoded_requests.where(rejected).select("request_id", "received_at", "body", "reject_reason"),
    )


def quote_records_from_requests(
    quote_json: DataFrame, partitions: int = DEFAULT_LOG_PARTITIONS
) -> tuple[DataFrame, DataFrame]:
    """Accepted quote requests as log records, and the rejects with reasons."""
    return records_and_rejects(decoded(quote_json, "quote"), partitions)


def leverage_records_from_requests(
    leverage_json: DataFrame, partitions: int = DEFAULT_LOG_PARTITIONS
) -> tuple[DataFrame, DataFrame]:
    """Accepted leverage requests as log records, and the rejects with reasons."""
    return records_and_rejects(decoded(leverage_json, "leverage"), partitions)


def retried_requests(decoded_quotes: DataFrame) -> DataFrame:
    """Accepted quote requests that repeat an earlier one, with the first of their kind.

    Two requests hold the same quote when symbol, value and time are equal.
    Counting by quote first keeps all quotes sent once out of the join.
    """
    quote = ["symbol", "tradeValue", "tradeTime"]
    sent = decoded_quotes.where("reject_reason IS NULL").select(
        "request_id", F.unix_micros("received_at").alias("_us"), *quote
    )
    first = sent.groupBy(*quote).agg(
        F.min(F.struct("_us", "request_id")).alias("_first"), F.count("*").alias("_sent")
    ).where("_sent > 1")
    return sent.join(first, quote).where("request_id != _first.request_id").select(
        "request_id",
        F.col("_first.request_id").alias("original_id"),
        (F.col("_us") - F.col("_first._us")).alias("delay_us"),
    )

"""Log records: redelivered copies and unkeyed records.

A log record is identified by ``(log_partition, log_offset)``; rows sharing
both are redelivered copies of one record.  A *quote record* also has a
non-null key and a non-null payload: the dataflow's join drops the others, so
they reach no output and never move stream time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_ID = ["log_partition", "log_offset"]

QUOTE_LOG_COLUMNS = [
    "key",
    "log_partition",
    "log_offset",
    "record_ms",
    "symbol",
    "tradeValue",
    "tradeTime",
]


def is_keyed(key: str = "key", value: str = "symbol") -> Column:
    """True for records that carry both a key and a payload."""
    return F.col(key).isNotNull() & F.col(value).isNotNull()


def drop_unkeyed(log: DataFrame) -> DataFrame:
    """Keep records with a key and a payload (the filter reaches the scan)."""
    return log.where(is_keyed())


def dedupe_records(log: DataFrame) -> DataFrame:
    """One row per ``(log_partition, log_offset)``.

    Copies are identical, so any one survives.  Producer retries carry new
    offsets and are distinct records.  One hash shuffle on the record id,
    which spreads evenly whatever the key skew.
    """
    return log.dropDuplicates(RECORD_ID)


def quote_records(log: DataFrame) -> DataFrame:
    """Quote records: keyed, with payload, each log record once."""
    return dedupe_records(drop_unkeyed(log))

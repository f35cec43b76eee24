"""Batch jobs over a folder of landed tables.

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` with their declared schemas, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.routing import load_rules
from quoteflow.functions.timecols import HOUR_MS, WINDOW_MS, window_start
from quoteflow.operators import counts, enrich, lateness, leverage, records, routing, symbols, volume
from quoteflow.sources.logs import written
from quoteflow.sources.tables import read_table


def _quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "quote_log")


def _leverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "leverage_log")


# --- log records -----------------------------------------------------------


def dedupe_redelivered_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each log record once; producer retries (new offsets) all stay."""
    return records.dedupe_records(_quotes(spark, base_dir))


def drop_unkeyed_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quote records only: keyed and with payload, each once."""
    return records.quote_records(_quotes(spark, base_dir))


# --- lateness and windows --------------------------------------------------


def drop_late_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness.drop_late_quotes(_quotes(spark, base_dir))


def late_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness.late_quotes(_quotes(spark, base_dir))


def window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotes per symbol per 30-second window, late quotes left out."""
    return counts.window_count(_quotes(spark, base_dir), WINDOW_MS)


def window_count_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same count with one-hour windows and the same lateness rule."""
    return counts.window_count(_quotes(spark, base_dir), HOUR_MS)


def window_count_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.window_count_updates(_quotes(spark, base_dir))


def retain_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.retain_windows(_quotes(spark, base_dir))


def window_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.window_reconciliation(_quotes(spark, base_dir))


def window_table_from_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.last_window_updates(read_table(spark, base_dir, "window_count_log"))


def price_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open, high, low and close per symbol and window, next to its count."""
    return counts.price_bars(_quotes(spark, base_dir))


def published_window_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published window counts that differ from a recount of the quotes."""
    return counts.published_window_audit(
        _quotes(spark, base_dir), read_table(spark, base_dir, "window_count_log")
    )


# --- totals ----------------------------------------------------------------


def total_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.total_count(_quotes(spark, base_dir))


def total_count_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.total_count_updates(_quotes(spark, base_dir))


# --- volume questions ------------------------------------------------------


def _quote_times(quote_log: DataFrame) -> DataFrame:
    """Windows of all records of the quote log: the span every window start lies in."""
    return quote_log.select(window_start("record_ms").alias("t"))


def interval_count(spark: SparkSession, base_dir: str) -> DataFrame:
    quotes = _quotes(spark, base_dir)
    return volume.interval_count(
        written(counts.window_count(quotes), "windows"), read_table(spark, base_dir, "interval_requests")
    )


def interval_count_from_log(spark: SparkSession, base_dir: str) -> DataFrame:
    window_log = read_table(spark, base_dir, "window_count_log")
    return volume.interval_count(
        counts.last_window_updates(window_log), read_table(spark, base_dir, "interval_requests")
    )


def trailing_count(spark: SparkSession, base_dir: str) -> DataFrame:
    quotes = _quotes(spark, base_dir)
    return volume.trailing_count(
        written(counts.window_count(quotes), "windows"), read_table(spark, base_dir, "trailing_requests")
    )


def recent_volume_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    quotes = _quotes(spark, base_dir)
    return volume.recent_volume_answers(
        written(counts.window_count(quotes), "windows"), read_table(spark, base_dir, "trailing_requests")
    )


def fetch_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    quotes = _quotes(spark, base_dir)
    return volume.fetch_windows(
        written(counts.window_count(quotes), "windows"),
        read_table(spark, base_dir, "interval_requests"),
        _quote_times(quotes),
    )


# --- leverage --------------------------------------------------------------


def compact_leverage_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return leverage.compact_log(_leverage(spark, base_dir))


def latest_leverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return leverage.latest_leverage_table(_leverage(spark, base_dir))


def leverage_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which leverage each symbol had from when until when."""
    return leverage.leverage_history(_leverage(spark, base_dir))


def symbol_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols that differ only in case, outer white space or Unicode form.

    The flow counts them apart and gives them separate leverage.
    """
    return symbols.symbol_variants(
        counts.total_count(_quotes(spark, base_dir)), leverage.latest_leverage(_leverage(spark, base_dir))
    )


def lookup_leverage(spark: SparkSession, base_dir: str) -> DataFrame:
    lookups = read_table(spark, base_dir, "leverage_lookups")
    return leverage.lookup_leverage(lookups, _leverage(spark, base_dir))


def leverage_lookup_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    lookups = read_table(spark, base_dir, "leverage_lookups")
    return leverage.lookup_answers(lookups, _leverage(spark, base_dir))


# --- enrichment ------------------------------------------------------------


def enrich_current(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.enrich_current(_quotes(spark, base_dir), _leverage(spark, base_dir))


def enrich_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.enrich_as_of(_quotes(spark, base_dir), _leverage(spark, base_dir))


def enrichment_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.enrichment_misses(_quotes(spark, base_dir), _leverage(spark, base_dir))


# --- routing ---------------------------------------------------------------


def route_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = load_rules(read_table(spark, base_dir, "route_rules"))
    return routing.route_quotes(_quotes(spark, base_dir), rules)


def route_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return routing.route_counts(_quotes(spark, base_dir), read_table(spark, base_dir, "route_rules"))


def late_quote_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per log partition and hour: quotes, late quotes and the largest lag."""
    return lateness.lateness_report(_quotes(spark, base_dir))


def trade_delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and day: how far record times lie behind trade times."""
    return lateness.trade_delays(_quotes(spark, base_dir))

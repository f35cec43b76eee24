"""Declared schemas of every table and record the library reads or writes.

Nothing is inferred: logs and feeds are read with these ``StructType``s so a
schema change in the data shows up as an error instead of a silent drift.
"""

from pyspark.sql import types as T

# Envelope every log record carries next to its payload.
ENVELOPE_FIELDS = [
    T.StructField("key", T.StringType(), True),
    T.StructField("log_partition", T.IntegerType(), True),
    T.StructField("log_offset", T.LongType(), True),
    T.StructField("record_ms", T.LongType(), True),
]

QUOTE_LOG = T.StructType(
    ENVELOPE_FIELDS
    + [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("tradeValue", T.DoubleType(), True),
        T.StructField("tradeTime", T.LongType(), True),
    ]
)

LEVERAGE_LOG = T.StructType(
    ENVELOPE_FIELDS
    + [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("leverage", T.DoubleType(), True),
    ]
)

WINDOW_COUNT_LOG = T.StructType(
    ENVELOPE_FIELDS
    + [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("startTime", T.LongType(), True),
        T.StructField("endTime", T.LongType(), True),
        T.StructField("count", T.LongType(), True),
    ]
)

REQUEST_FEED = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

INTERVAL_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("start_ms", T.LongType(), True),
        T.StructField("end_ms", T.LongType(), True),
    ]
)

TRAILING_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("past_minutes", T.IntegerType(), True),
        T.StructField("as_of", T.TimestampType(), True),
    ]
)

LEVERAGE_LOOKUPS = T.StructType(
    [
        T.StructField("lookup_id", T.LongType(), True),
        T.StructField("symbol", T.StringType(), True),
    ]
)

ROUTE_RULES = T.StructType(
    [
        T.StructField("rule_order", T.IntegerType(), True),
        T.StructField("match_symbol", T.StringType(), True),
        T.StructField("route", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
    ]
)

TABLES = {
    "quote_log": QUOTE_LOG,
    "leverage_log": LEVERAGE_LOG,
    "window_count_log": WINDOW_COUNT_LOG,
    "quote_json": REQUEST_FEED,
    "leverage_json": REQUEST_FEED,
    "interval_requests": INTERVAL_REQUESTS,
    "trailing_requests": TRAILING_REQUESTS,
    "leverage_lookups": LEVERAGE_LOOKUPS,
    "route_rules": ROUTE_RULES,
}

# Record schemas of the four datasets the dataflow publishes.  Field names and
# nullability are those of the dataflow's Avro records: tradeTime and
# leverage are optional, everything else is required.
STOCK_QUOTE = T.StructType(
    [
        T.StructField("symbol", T.StringType(), False),
        T.StructField("tradeValue", T.DoubleType(), False),
        T.StructField("tradeTime", T.LongType(), True),
    ]
)

LEVERAGE_PRICE = T.StructType(
    [
        T.StructField("symbol", T.StringType(), False),
        T.StructField("leverage", T.DoubleType(), False),
    ]
)

PROCESSED_QUOTE = T.StructType(
    STOCK_QUOTE.fields + [T.StructField("leverage", T.DoubleType(), True)]
)

QUOTES_PER_WINDOW = T.StructType(
    [
        T.StructField("symbol", T.StringType(), False),
        T.StructField("startTime", T.LongType(), False),
        T.StructField("endTime", T.LongType(), False),
        T.StructField("count", T.LongType(), False),
    ]
)

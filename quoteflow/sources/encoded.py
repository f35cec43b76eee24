"""Records as a broker holds them: Avro binary behind a schema registry's header.

An encoded value is a zero byte, the schema id in four big-endian bytes and the
record in Avro binary.  A topic DataFrame has a Kafka source's columns ``key``, ``value``,
``partition``, ``offset`` and ``timestamp``, so one works as it is.

Spark's own ``from_avro`` needs a package that sessions often lack; the records here
are flat, and a few lines of Python on Arrow batches encode and decode them.
"""

from __future__ import annotations

import struct
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow import schemas
from quoteflow.session import ship_package
from quoteflow.sources.avro import RECORDS

TOPIC_COLUMNS = ["key", "value", "partition", "offset", "timestamp"]

#: Ids under which the registry knows the record schemas.
SCHEMA_IDS = {"StockQuote": 1, "ProcessedQuote": 2, "LeveragePrice": 3, "QuotesPerWindow": 4}


def _put_long(n: int) -> bytes:
    n = (n << 1) ^ (n >> 63)
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def _get_long(data: bytes, at: int) -> tuple[int, int]:
    n = shift = 0
    while True:
        byte = data[at]
        n |= (byte & 0x7F) << shift
        at, shift = at + 1, shift + 7
        if byte < 0x80:
            if n >= 1 << 64:
                raise ValueError("number too long")
            return (n >> 1) ^ -(n & 1), at


def _put_text(text: str) -> bytes:
    data = text.encode("utf-8")
    return _put_long(len(data)) + data


def _get_text(data: bytes, at: int) -> tuple[str, int]:
    size, at = _get_long(data, at)
    if not 0 <= size <= len(data) - at:
        raise ValueError("text too long")
    return data[at : at + size].decode("utf-8"), at + size


def _get_double(data: bytes, at: int) -> tuple[float, int]:
    return struct.unpack_from("<d", data, at)[0], at + 8


CODECS: dict[type, tuple[Callable, Callable]] = {
    T.StringType: (_put_text, _get_text),
    T.LongType: (_put_long, _get_long),
    T.DoubleType: (struct.Struct("<d").pack, _get_double),
}


def encode_record(values: tuple, fields: list[T.StructField], schema_id: int) -> bytes:
    parts = [struct.pack(">bI", 0, schema_id)]
    for value, field in zip(values, fields):
        if field.nullable:
            parts.append(_put_long(int(value is not None)))
        if value is not None:
            parts.append(CODECS[type(field.dataType)][0](value))
        elif not field.nullable:
            raise ValueError(f"{field.name} is null")
    return b"".join(parts)


def decode_record(data: bytes | None, fields: list[T.StructField], schema_id: int) -> tuple | None:
    """The record's values, or None if ``data`` does not hold exactly one such record."""
    if data is None or data[:5] != struct.pack(">bI", 0, schema_id):
        return None
    values, at = [], 5
    try:
        for field in fields:
            branch = 1
            if field.nullable:
                branch, at = _get_long(data, at)
            if branch not in (0, 1):
                return None
            value = None
            if branch:
                value, at = CODECS[type(field.dataType)][1](data, at)
            values.append(value)
    except (IndexError, ValueError, struct.error):
        return None
    return tuple(values) if at == len(data) else None


def encode(df: DataFrame, record: str) -> DataFrame:
    """Add ``value``: the encoded record of the columns that ``record`` names."""
    ship_package(df.sparkSession)
    fields, schema_id = RECORDS[record].fields, SCHEMA_IDS[record]

    def run(batches):
        for batch in batches:
            columns = [batch.column(f.name).to_pylist() for f in fields]
            values = pa.array([encode_record(v, fields, schema_id) for v in zip(*columns)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, "value"])

    rest = df.drop("value")
    return rest.mapInArrow(run, T.StructType([*rest.schema.fields, T.StructField("value", T.BinaryType())]))


def decode(topic: DataFrame, record: str) -> DataFrame:
    """Add the record's columns and ``decoded``, false where the value cannot be read."""
    ship_package(topic.sparkSession)
    fields, schema_id = RECORDS[record].fields, SCHEMA_IDS[record]
    made = [T.StructField(f.name, f.dataType) for f in fields] + [T.StructField("decoded", T.BooleanType())]

    def run(batches):
        nothing = (None,) * len(fields)
        for batch in batches:
            records = [decode_record(v, fields, schema_id) for v in batch.column("value").to_pylist()]
            rows = [(*(r or nothing), r is not None) for r in records]
            columns = list(zip(*rows)) if rows else [()] * len(made)
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], [*batch.schema.names, *[f.name for f in made]])

    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(f.dataType) for f in made]
    return topic.mapInArrow(run, T.StructType([*topic.schema.fields, *made]))


def to_topic(log: DataFrame, record: str) -> DataFrame:
    """Log records as topic records; the key is the text's bytes."""
    return encode(log, record).select(
        F.col("key").cast("binary").alias("key"),
        "value",
        F.col("log_partition").alias("partition"),
        F.col("log_offset").alias("offset"),
        F.timestamp_millis("record_ms").alias("timestamp"),
    )


def quotes_from_topic(topic: DataFrame) -> DataFrame:
    """Topic records, also of a stream, as rows of the quote log.

    A value that cannot be decoded leaves the payload null, so the record is passed over
    like one without a value.
    """
    envelope = {
        "key": F.col("key").cast("string"),
        "log_partition": F.col("partition"),
        "log_offset": F.col("offset"),
        "record_ms": F.unix_millis("timestamp"),
    }
    return decode(topic.select(*TOPIC_COLUMNS), "StockQuote").select(
        *[envelope.get(c, F.col(c)).alias(c) for c in schemas.QUOTE_LOG.names]
    )

"""Whole datasets of the four record types as Avro files.

The record schemas are the dataflow's own: required fields are plain types,
optional ones are ``["null", T]`` unions with a null default.  Spark's Avro
source writes and reads them; where the short format name is not registered
the source's class name is used instead.

A row with a null in a required field cannot be encoded under the record
schema.  Such rows are not dropped: they go to a companion dataset
``<name>_unencodable`` whose schema makes every field optional, so reading a
dataset back (``read_dataset``) still returns every row written.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow import schemas
from quoteflow.sources.fs import exists

NAMESPACE = "quoteflow.records"

RECORDS = {
    "StockQuote": schemas.STOCK_QUOTE,
    "LeveragePrice": schemas.LEVERAGE_PRICE,
    "ProcessedQuote": schemas.PROCESSED_QUOTE,
    "QuotesPerWindow": schemas.QUOTES_PER_WINDOW,
}

_AVRO_TYPES = {
    T.StringType(): "string",
    T.DoubleType(): "double",
    T.LongType(): "long",
    T.IntegerType(): "int",
    T.BooleanType(): "boolean",
}

_CLASS_NAME = "org.apache.spark.sql.avro.AvroFileFormat"


def avro_schema(name: str, struct: T.StructType, all_optional: bool = False) -> str:
    """Avro record schema (JSON text) for a flat ``StructType``."""
    fields = []
    for f in struct.fields:
        base = _AVRO_TYPES[f.dataType]
        if f.nullable or all_optional:
            fields.append({"name": f.name, "type": ["null", base], "default": None})
        else:
            fields.append({"name": f.name, "type": base})
    return json.dumps({"type": "record", "name": name, "namespace": NAMESPACE, "fields": fields})


def avro_format(spark: SparkSession) -> str:
    """The Avro source's name: the short one when it is registered."""
    try:
        spark.read.format("avro").schema("probe int").load()
        return "avro"
    except Exception:
        return _CLASS_NAME


def _encodable(struct: T.StructType):
    required = [F.col(f.name).isNotNull() for f in struct.fields if not f.nullable]
    cond = F.lit(True)
    for c in required:
        cond = cond & c
    return cond


def write_dataset(df: DataFrame, record: str, path: str) -> None:
    """Write ``df`` as Avro records of type ``record`` under ``path``."""
    spark = df.sparkSession
    struct = RECORDS[record]
    fmt = avro_format(spark)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in struct.fields]
    flagged = df.select(*cols, _encodable(struct).alias("_ok"))
    (
        flagged.where("_ok")
        .drop("_ok")
        .write.mode("overwrite")
        .format(fmt)
        .option("avroSchema", avro_schema(record, struct))
        .save(path)
    )
    (
        flagged.where(~F.col("_ok"))
        .drop("_ok")
        .write.mode("overwrite")
        .format(fmt)
        .option("avroSchema", avro_schema(record, struct, all_optional=True))
        .save(path + "_unencodable")
    )


def read_dataset(spark: SparkSession, record: str, path: str) -> DataFrame:
    """Every row written by :func:`write_dataset`, with the record's columns."""
    fmt = avro_format(spark)
    struct = RECORDS[record]
    names = [f.name for f in struct.fields]
    main = spark.read.format(fmt).load(path).select(*names)
    rest_path = path + "_unencodable"
    if exists(spark, rest_path):
        rest = spark.read.format(fmt).load(rest_path).select(*names)
        return main.unionByName(rest)
    return main

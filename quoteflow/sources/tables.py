"""Read the landed tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quoteflow import schemas
from quoteflow.session import prepare


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    prepare(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))

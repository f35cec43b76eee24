"""Reading tables, keeping intermediate results, and Arrow functions over a column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quoteflow.session import ship_package, work_dir
from quoteflow.sources.tables import table_path

#: Rows handed to one call of a Python function; bounds the memory of a call.
BATCH_ROWS = 500


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``."""
    ship_package(spark)
    return spark.read.parquet(table_path(folder, name))


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a read, not a recomputation.
    """
    spark = df.sparkSession
    ship_package(spark)
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns that an operator is about to add."""
    taken = {n.lower() for n in names}
    return df.select([quoted(c) for c in df.columns if c.lower() not in taken])


def quoted(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def map_column(
    df: DataFrame,
    column: str,
    fields: list[StructField],
    setup: Callable[[], Callable[[list], list]],
) -> DataFrame:
    """Replace ``column`` by ``fields``, computed from its values in Python.

    ``setup()`` runs once in each task and returns a function from a list of
    values to one list (or Arrow array) for each field.  Other columns pass
    through, except those whose names the new fields take.
    """
    ship_package(df.sparkSession)
    taken = {f.name.lower() for f in fields} | {column.lower()}
    others = [f for f in df.schema if f.name.lower() not in taken]
    names = [f.name for f in others] + [f.name for f in fields]
    value_at = len(others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = setup()
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                made = compute(part.column(value_at).to_pylist())
                arrays = [part.column(i) for i in range(value_at)] + [
                    x if isinstance(x, pa.Array) else pa.array(x, type=t)
                    for x, t in zip(made, types)
                ]
                yield pa.RecordBatch.from_arrays(arrays, names)

    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(f.dataType) for f in fields]
    columns = [quoted(f.name) for f in others] + [quoted(column)]
    return df.select(columns).mapInArrow(run, StructType(others + fields))


def training_rows(
    docs: DataFrame, labels: DataFrame, usable, label: str, most: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents, written once.

    Those with the smallest hashes of their keys are taken.  Of repeated labels
    the largest counts; null keys and labels are left out, equal texts count once.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & quoted(label).isNotNull() & usable)
        .groupBy(key)
        .agg(F.max(quoted(label)).cast("int").alias("__label"))
        .orderBy(F.xxhash64(key), key)
        .limit(most)
    )
    # At most `most` short rows, so they fit every executor.
    joined = docs.select(quoted(key), quoted(text)).join(F.broadcast(chosen), key)
    distinct = joined.groupBy(quoted(text).alias("text")).agg(F.max("__label").alias("label"))
    return kept(distinct, "training")

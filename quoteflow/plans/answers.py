"""Answer jobs that write their results as JSON documents.

Each answer is one JSON line holding the request id, the status or count,
and the response body, so a serving layer can hand out documents without
touching Spark.  The jobs write under a fresh folder of the checkpoint root
and return the documents read back with their declared schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quoteflow.plans import jobs
from quoteflow.session import work_dir

LOOKUP_ANSWER_SCHEMA = "lookup_id long, status int, body string"
VOLUME_ANSWER_SCHEMA = (
    "request_id long, symbol string, count long, start timestamp, end timestamp, body string"
)


def write_answers(answers: DataFrame, out_dir: str) -> None:
    """Write answers as JSON lines (one document per request)."""
    answers.write.mode("overwrite").option("ignoreNullFields", "false").json(out_dir)


def read_answers(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(out_dir)


def leverage_lookup_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leverage lookups answered 200 with a JSON body, or 204, written as JSON."""
    out = os.path.join(work_dir(spark, "leverage_lookup_answers"), "answers")
    write_answers(jobs.leverage_lookup_answers(spark, base_dir), out)
    return read_answers(spark, out, LOOKUP_ANSWER_SCHEMA)


def recent_volume_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Past-N-minutes volume answers with JSON bodies, written as JSON."""
    out = os.path.join(work_dir(spark, "recent_volume_answers"), "answers")
    answers = jobs.recent_volume_answers(spark, base_dir)
    answers.write.mode("overwrite").option("ignoreNullFields", "false").option(
        "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    ).json(out)
    return read_answers(spark, out, VOLUME_ANSWER_SCHEMA)

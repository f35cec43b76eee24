"""Written outputs: idempotent appends, published tables, Avro round trips."""

import math
import os

from quoteflow import schemas
from quoteflow.functions.routing import DEFAULT_RULES
from quoteflow.plans import flows, jobs
from quoteflow.sources import avro
from quoteflow.sources.logs import publish, read_published
from quoteflow.sources.tables import read_table
from tests.conftest import data_dir


def test_routed_append_is_idempotent(spark, tmp_path):
    base = data_dir("sf0.001")
    out = str(tmp_path / "routed")
    enriched = jobs.enrich_current(spark, base)
    rules = read_table(spark, base, "route_rules")
    flows.append_routed(enriched, rules, out)
    first = flows.read_routed(spark, out).count()
    flows.append_routed(enriched, rules, out)
    assert flows.read_routed(spark, out).count() == first == enriched.count()
    topics = sorted(n for n in os.listdir(out) if n.startswith("topic="))
    assert topics == sorted(f"topic={r.topic}" for r in DEFAULT_RULES)


def test_replay_tables_equal_batch_results(spark, tmp_path):
    base = data_dir("sf0.001")
    out = str(tmp_path / "replay")
    flows.replay(spark, base, out)
    flows.replay(spark, base, out)  # a rerun overwrites
    totals, windows = flows.replay_tables(spark, out)
    assert sorted(totals.collect()) == sorted(jobs.total_count(spark, base).collect())
    assert sorted(windows.collect()) == sorted(jobs.window_count(spark, base).collect())
    routed = spark.read.parquet(os.path.join(out, "routed"))
    assert routed.count() == jobs.drop_unkeyed_quotes(spark, base).count()


def test_publish_switches_versions(spark, tmp_path):
    table = str(tmp_path / "table")
    publish(spark.createDataFrame([(1,)], "x int"), table)
    publish(spark.createDataFrame([(2,), (3,)], "x int"), table)
    assert sorted(r.x for r in read_published(spark, table).collect()) == [2, 3]


def test_avro_round_trip_keeps_every_row(spark, tmp_path):
    # Rows made up for the test: a null required field, extreme doubles.
    rows = [
        ("A", 1.5, None, None),
        ("B", None, 7, 2.0),
        ("C", -0.0, 1, float("inf")),
        ("D", 5e-324, 2, 1.7976931348623157e308),
    ]
    df = spark.createDataFrame(rows, "symbol string, tradeValue double, tradeTime long, leverage double")
    path = str(tmp_path / "pq")
    avro.write_dataset(df, "ProcessedQuote", path)
    back = avro.read_dataset(spark, "ProcessedQuote", path).collect()

    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else repr(v) for v in r)

    assert sorted(map(key, back)) == sorted(map(key, rows))


def test_avro_files_carry_record_schema(spark, tmp_path):
    df = spark.createDataFrame([("A", 1.0, None)], schemas.STOCK_QUOTE.simpleString().replace("struct<", "").rstrip(">").replace(":", " "))
    path = str(tmp_path / "sq")
    avro.write_dataset(df, "StockQuote", path)
    data = b"".join(
        open(os.path.join(path, f), "rb").read(600) for f in os.listdir(path) if f.endswith(".avro")
    )
    assert b'"name":"StockQuote"' in data.replace(b" ", b"")
    assert b'"default":null' in data.replace(b" ", b"")


def test_avro_dataset_job(spark):
    base = data_dir("sf0.001")
    back = flows.avro_datasets(spark, base)
    assert back.count() == jobs.drop_unkeyed_quotes(spark, base).count()

"""Update sinks: a retried micro-batch replaces itself; readers take the last value."""


def test_leverage_merge_survives_a_retried_batch(spark, tmp_path):
    from quoteflow.sources.logs import read_published
    from quoteflow.streaming.queries import _merge_leverage

    table = str(tmp_path / "leverage")
    schema = "key string, symbol string, leverage double, log_offset long, record_ms long"
    merge = _merge_leverage(table)
    first = spark.createDataFrame(
        [("A", "A", 1.0, 1, 10), ("B", "B", 2.0, 2, 20)], schema
    )
    merge(first, 0)
    second = spark.createDataFrame([("A", None, None, 3, 30)], schema)
    merge(second, 1)
    open_version = read_published(spark, table)
    merge(second, 1)  # the same batch delivered again after its commit
    assert open_version.count() == 1  # readers keep a whole version meanwhile
    merge(first, 0)  # a query that starts over from the log's first records
    merge(second, 1)
    rows = sorted((r["key"], r["leverage"]) for r in read_published(spark, table).collect())
    assert rows == [("B", 2.0)]

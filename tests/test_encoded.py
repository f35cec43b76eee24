"""Encoded topic records: the record encoding, and a stream fed with them."""

import os

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quoteflow.functions.routing import DEFAULT_RULES
from quoteflow.plans import flows
from quoteflow.sources import encoded
from quoteflow.sources.avro import RECORDS
from tests.conftest import data_dir

FIELDS = RECORDS["ProcessedQuote"].fields
LONGS = st.integers(-(2**63), 2**63 - 1)


def test_known_bytes():
    # "hi", 1.0, null, 0.5 under schema id 2
    want = bytes([0, 0, 0, 0, 2, 4]) + b"hi" + bytes.fromhex("000000000000f03f") + b"\0" + b"\2" + bytes.fromhex("000000000000e03f")
    assert encoded.encode_record(("hi", 1.0, None, 0.5), FIELDS, 2) == want


@given(st.tuples(st.text(), st.floats(allow_nan=False), st.none() | LONGS, st.none() | st.floats(allow_nan=False)))
def test_records_come_back(values):
    data = encoded.encode_record(values, FIELDS, 2)
    assert encoded.decode_record(data, FIELDS, 2) == values
    assert encoded.decode_record(data, FIELDS, 1) is None
    assert encoded.decode_record(data[:-1], FIELDS, 2) is None
    assert encoded.decode_record(data + b"\0", FIELDS, 2) is None


@given(st.binary(max_size=40))
def test_any_bytes_can_be_read(data):
    encoded.decode_record(b"\0\0\0\0\2" + data, FIELDS, 2)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_encoded_flow_equals_the_plain_one(spark, folder):
    base = data_dir(folder)
    got = {(r["log_partition"], r["log_offset"]): r for r in flows.encoded_quote_flow(spark, base).collect()}
    rows = [r for r in flows.sink_routed_quotes(spark, base).collect() if r["tradeValue"] is not None]
    assert len(got) == len(rows) > 0
    for r in rows:
        record = got[r["log_partition"], r["log_offset"]]
        assert record["topic"] == f"{r['route']}-quotes" and record["key"] == r["key"].encode()
        assert record["value"] == encoded.encode_record((r["symbol"], r["tradeValue"], r["tradeTime"], r["leverage"]), FIELDS, 2)


def test_undecodable_values_are_set_aside(spark, tmp_path):
    good = encoded.encode_record(("A", 1.0, 5), RECORDS["StockQuote"].fields, 1)
    rows = [(b"A", good, 0, 1), (b"A", good, 0, 1), (b"A", good[:9], 0, 2), (b"A", None, 0, 3)]
    topic = spark.createDataFrame([(*r, None) for r in rows], "key binary, value binary, partition int, offset long, timestamp timestamp")
    leverage = spark.createDataFrame([], "key string, leverage double")
    rules = spark.createDataFrame([(r.rule_order, r.match_symbol, r.route, r.topic) for r in DEFAULT_RULES], "rule_order int, match_symbol string, route string, topic string")
    assert [tuple(r) for r in flows.run_encoded_flow(topic, leverage, rules, str(tmp_path)).collect()] == [(0, 2)]
    assert sorted(r["offset"] for r in spark.read.parquet(str(tmp_path / "undecodable")).collect()) == [2, 3]
    assert [r["offset"] for r in spark.read.parquet(str(tmp_path / "topics")).collect()] == [1]

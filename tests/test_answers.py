"""JSON answers against independent readings of the same tables."""

import json

import pandas as pd

from quoteflow.plans import answers, jobs
from tests.conftest import data_dir


def test_lookup_answers(spark):
    base = data_dir("odd")
    got = answers.leverage_lookup_answers(spark, base).toPandas().set_index("lookup_id")
    lookups = pd.read_parquet(f"{base}/leverage_lookups.parquet")
    assert sorted(got.index) == sorted(lookups["lookup_id"])
    found = {r["lookup_id"]: r for r in jobs.lookup_leverage(spark, base).collect()}
    for lookup_id, row in got.iterrows():
        if lookup_id in found:
            assert row["status"] == 200
            body = json.loads(row["body"])
            assert set(body) == {"symbol", "leverage"}
            assert body["symbol"] == found[lookup_id]["symbol"]
            assert body["leverage"] == found[lookup_id]["leverage"]
        else:
            assert row["status"] == 204 and row["body"] is None


def test_lookup_body_is_shortest_form(spark):
    base = data_dir("sf0.001")
    for r in answers.leverage_lookup_answers(spark, base).collect():
        if r["status"] == 200:
            text = r["body"].split('"leverage":')[1].rstrip("}")
            assert float(text) == json.loads(r["body"])["leverage"]
            assert not text.endswith("00") or "E" in text


def test_volume_answers(spark):
    base = data_dir("sf0.01")
    got = answers.recent_volume_answers(spark, base).toPandas()
    want = jobs.trailing_count(spark, base).toPandas()
    merged = got.merge(want, on="request_id", suffixes=("", "_w"))
    assert len(merged) == len(got) == len(want)
    assert (merged["count"] == merged["count_w"]).all()
    for _, row in merged.iterrows():
        body = json.loads(row["body"])
        assert body["count"] == row["count"]
        assert body["symbol"] == row["symbol"]
        assert pd.Timestamp(body["start"]).tz_convert(None) == pd.Timestamp(row["start_w"]).tz_localize(None)
        assert body["end"].endswith("Z")
    requests = pd.read_parquet(f"{base}/trailing_requests.parquet")
    ok = requests["past_minutes"].notna() & (requests["past_minutes"] >= 0)
    assert sorted(got["request_id"]) == sorted(requests.loc[ok, "request_id"])

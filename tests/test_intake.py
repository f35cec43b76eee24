"""Intake against an independent Python reading of the same bodies."""

import datetime as dt
import json
import re

import pandas as pd
import pytest

from quoteflow import schemas
from quoteflow.operators import intake
from quoteflow.plans import intake_jobs, jobs
from quoteflow.sources.logs import POSITIONS, publish_keyed_log, read_published
from quoteflow.sources.tables import read_table
from tests.conftest import data_dir

DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
INSTANT = re.compile(r"(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.(\d{1,9}))?[Zz]")


def _number(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str) and DECIMAL.fullmatch(value.strip()):
        return float(value.strip())
    return None


def _instant_ms(value):
    if not isinstance(value, str):
        return None
    m = INSTANT.fullmatch(value)
    if not m:
        return None
    try:
        base = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    base = base.replace(tzinfo=dt.timezone.utc)
    frac = (m.group(4) or "")[:3].ljust(3, "0")
    return int(base.timestamp()) * 1000 + int(frac)


def python_verdict(body, feed):
    """(valid, symbol, value, time_ms) by a plain Python reading."""
    try:
        obj = json.loads(body)
    except ValueError:
        return False, None, None, None
    if not isinstance(obj, dict):
        return False, None, None, None
    sym = obj.get("symbol")
    if not isinstance(sym, str):
        return False, None, None, None
    value = _number(obj.get("tradeValue" if feed == "quote" else "leverage"))
    if value is None:
        return False, None, None, None
    if feed == "leverage":
        return True, sym, value, None
    ms = _instant_ms(obj.get("isoDateTime"))
    if ms is None:
        return False, None, None, None
    return True, sym, value, ms


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def _expected(folder, feed):
    table = "quote_json" if feed == "quote" else "leverage_json"
    raw = pd.read_parquet(f"{folder}/{table}.parquet")
    rows = [python_verdict(b, feed) for b in raw["body"]]
    raw["valid"] = [r[0] for r in rows]
    raw["symbol"] = [r[1] for r in rows]
    raw["value"] = [r[2] for r in rows]
    raw["time_ms"] = [r[3] for r in rows]
    return raw


def test_verdicts_match_python(spark, folder):
    got = intake_jobs.validate_payloads(spark, folder).toPandas()
    for feed in ("quote", "leverage"):
        exp = _expected(folder, feed).set_index("request_id")["valid"]
        mine = got[got.feed == feed].set_index("request_id")
        assert len(mine) == len(exp)
        assert (mine["valid"] == exp.reindex(mine.index)).all()
        assert mine["reject_reason"].isna().eq(mine["valid"]).all()


def test_quote_intake_records(spark, folder):
    got = intake_jobs.quote_intake(spark, folder).toPandas().set_index("request_id")
    exp = _expected(folder, "quote")
    exp = exp[exp.valid].set_index("request_id")
    assert sorted(got.index) == sorted(exp.index)
    exp = exp.reindex(got.index)
    assert (got["symbol"] == exp["symbol"]).all() and (got["key"] == got["symbol"]).all()
    assert (got["tradeValue"] == exp["value"]).all()
    assert (got["tradeTime"] == exp["time_ms"]).all()
    received = exp["received_at"].astype("datetime64[us, UTC]").astype("int64") // 1000
    assert (got["record_ms"] == received).all()
    # A key lives in one partition; offsets rise with arrival inside one.
    assert (got.groupby("key")["log_partition"].nunique() == 1).all()
    got["received_us"] = exp["received_at"].astype("datetime64[us, UTC]").astype("int64")
    for _, part in got.reset_index().groupby("log_partition"):
        ordered = part.sort_values(["received_us", "request_id"])
        assert ordered["log_offset"].is_monotonic_increasing
        assert ordered["log_offset"].is_unique


def test_intake_rerun_appends_nothing(spark, folder, tmp_path):
    log_dir, quarantine = str(tmp_path / "log"), str(tmp_path / "quarantine")
    requests = read_table(spark, folder, "leverage_json")
    intake_jobs.run_intake(requests, "leverage", log_dir, quarantine)
    first = spark.read.parquet(log_dir).count(), spark.read.parquet(quarantine).count()
    intake_jobs.run_intake(requests, "leverage", log_dir, quarantine)
    second = spark.read.parquet(log_dir).count(), spark.read.parquet(quarantine).count()
    assert first == second
    exp = _expected(folder, "leverage")
    assert first == (int(exp.valid.sum()), int((~exp.valid).sum()))


def test_leverage_values(spark, folder):
    got = intake_jobs.leverage_intake(spark, folder).toPandas().set_index("request_id")
    exp = _expected(folder, "leverage")
    exp = exp[exp.valid].set_index("request_id").reindex(got.index)
    assert (got["leverage"] == exp["value"]).all()


def test_corrupt_bodies(spark, folder):
    got = intake_jobs.skip_corrupt_records(spark, folder).toPandas()
    for feed, table in (("quote", "quote_json"), ("leverage", "leverage_json")):
        raw = pd.read_parquet(f"{folder}/{table}.parquet")

        def corrupt(body):
            try:
                return not isinstance(json.loads(body), dict)
            except ValueError:
                return True

        exp = set(raw.loc[raw["body"].map(corrupt), "request_id"])
        assert set(got.loc[got.feed == feed, "request_id"]) == exp


def test_reject_summary_adds_up(spark, folder):
    rows = intake_jobs.reject_summary(spark, folder).collect()
    assert all(r["requests"] == r["accepted"] + r["rejected"] for r in rows)
    for feed in ("quote", "leverage"):
        exp = _expected(folder, feed)
        assert sum(r["requests"] for r in rows if r["feed"] == feed) == len(exp)
        assert sum(r["accepted"] for r in rows if r["feed"] == feed) == int(exp.valid.sum())


def test_odd_bodies(spark):
    # Bodies made up for the test: forms the feeds allow and forms they reject.
    bodies = [
        ('{"symbol": " appl ", "tradeValue": "-1.5e3", "isoDateTime": "2025-06-02T10:00:00.1234567Z", "x": 1}', True),
        ('{"symbol": "A", "tradeValue": 1, "isoDateTime": "2025-06-02T10:00:00+02:00"}', False),
        ('{"symbol": "A", "tradeValue": 1, "isoDateTime": "2025-06-02"}', False),
        ('{"symbol": "A", "tradeValue": 1, "isoDateTime": 1748858400000}', False),
        ('{"symbol": 12, "tradeValue": 1, "isoDateTime": "2025-06-02T10:00:00Z"}', False),
        ('{"symbol": "A", "tradeValue": "12,5", "isoDateTime": "2025-06-02T10:00:00Z"}', False),
        ('{"symbol": "A", "tradeValue": null, "isoDateTime": "2025-06-02T10:00:00Z"}', False),
        ('{"symbol": "A", "tradeValue": 1, "isoDateTime": "2025-02-30T10:00:00Z"}', False),
        ("[]", False),
        ("", False),
        ('{"symbol": "A"', False),
        ('{"symbol": "A", "tradeValue": 1, "isoDateTime": "2025-06-02T10:00:00Z"} trailing', False),
        ('{"symbol": "A", "tradeValue": 1, "isoDateTime": "2025-06-02T10:00:00Z"}]', False),
        ('{"symbol": "A", "tradeValue": 1, "isoDateTime": "2025-06-02T10:00:00Z"}}', False),
        ('{"symbol": "A", "tradeValue": 1, "isoDateTime": "2025-06-02T10:00:00Z"}, {}', False),
        ('{"symbol": 1, "symbol": "B", "tradeValue": 2, "isoDateTime": "2025-06-02T10:00:00Z"}', True),
    ]
    ts = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
    feed = spark.createDataFrame(
        [(i, ts, b) for i, (b, _) in enumerate(bodies)], schemas.REQUEST_FEED
    )
    empty = spark.createDataFrame([], schemas.REQUEST_FEED)
    got = {r["request_id"]: r["valid"] for r in intake.validate_payloads(feed, empty).collect()}
    assert got == {i: ok for i, (_, ok) in enumerate(bodies)}
    records, _ = intake.quote_records_from_requests(feed)
    row, repeated = sorted(records.collect(), key=lambda r: r["request_id"])
    assert repeated["symbol"] == "B"
    assert row["symbol"] == " appl " and row["tradeValue"] == -1500.0
    assert row["tradeTime"] == 1748858400123


def test_offsets_of_one_instant_and_of_later_intakes(spark, tmp_path):
    ts = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
    body = '{"symbol": "A", "tradeValue": 1, "isoDateTime": "2025-06-02T10:00:00Z"}'
    target = str(tmp_path / "log")
    for first, last in ((0, 5000), (0, 5000), (4000, 6000)):  # a rerun, then an overlap
        rows = [(i, ts, body) for i in range(first, last)]
        records, _ = intake.quote_records_from_requests(spark.createDataFrame(rows, schemas.REQUEST_FEED))
        publish_keyed_log(records, target)
    got = spark.read.parquet(target).orderBy("request_id").toPandas()
    assert list(got["request_id"]) == list(range(6000))
    assert got["log_offset"].is_monotonic_increasing and got["log_offset"].is_unique


def test_windows_of_the_first_records(spark, tmp_path):
    # A request that ends before the first record but inside its window.
    start = 1_748_858_400_000
    spark.createDataFrame(
        [("A", 0, 1, start + 5_000, "A", 1.0, start)],
        "key string, log_partition int, log_offset long, record_ms long, symbol string, tradeValue double, tradeTime long",
    ).write.parquet(str(tmp_path / "quote_log.parquet"))
    spark.createDataFrame(
        [(1, "A", start, start)], "request_id long, symbol string, start_ms long, end_ms long"
    ).write.parquet(str(tmp_path / "interval_requests.parquet"))
    rows = jobs.fetch_windows(spark, str(tmp_path)).collect()
    assert [(r["request_id"], r["startTime"], r["count"]) for r in rows] == [(1, start, 1)]


def test_a_stop_after_reserving_offsets_leaves_a_gap(spark, tmp_path, monkeypatch):
    from quoteflow.sources import logs

    ts = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
    target = str(tmp_path / "log")

    def take_in(ids):
        rows = [(i, ts, "A", 0, 5, "A", 1.0) for i in ids]
        schema = "request_id long, received_at timestamp, key string, log_partition int, record_ms long, symbol string, leverage double"
        publish_keyed_log(spark.createDataFrame(rows, schema), target)

    take_in(range(3))

    def stopped(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(logs.prefix, "running_count", stopped)
        with pytest.raises(InterruptedError):
            take_in(range(3, 5))
    take_in(range(3, 5))
    got = {r["request_id"]: r["log_offset"] for r in spark.read.parquet(target).collect()}
    assert got == {0: 1, 1: 2, 2: 3, 3: 6, 4: 7}
    assert read_published(spark, f"{target}/{POSITIONS}").first()["last"] == 7


def test_retried_requests_name_the_first(spark):
    # Requests made up for the test: 1 is sent again as 3 and 4, 5 only looks alike.
    def body(symbol, value, more=""):
        return f'{{"isoDateTime": "2025-06-02T10:00:00Z", {more} "tradeValue": {value}, "symbol": "{symbol}"}}'

    bodies = [body("A", 0), body("A", 2), body("A", '"-0.0"'), body("\\u0041", "0e1", '"x": 1,'), body("a", 0), "{}", "{}"]
    ts = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
    rows = [(i, ts + dt.timedelta(microseconds=7 * i), b) for i, b in enumerate(bodies, 1)]
    feed = spark.createDataFrame(rows, schemas.REQUEST_FEED)
    got = sorted(tuple(r) for r in intake.retried_requests(intake.decoded(feed, "quote")).collect())
    assert got == [(3, 1, 14), (4, 1, 21)]

"""A hand-worked scenario on one log partition (rows made up for the test).

Times are milliseconds after 2024-01-01T00:00:00Z.  It covers a leverage
overwrite, a time tie, case-sensitive keys, a window closed by another
symbol, a misspelt route, a tombstone and a null key.
"""

import pytest

from quoteflow import schemas
from quoteflow.functions.routing import DEFAULT_RULES
from quoteflow.operators import counts, enrich, lateness, leverage, routing

T0 = 1704067200000

LEVERAGE_ROWS = [
    # offset, time, key, leverage
    (0, 5000, "APPL", 144.54),
    (1, 20000, "APPL", 201.22),
    (2, 28000, "GOOGL", 333.33),
    (3, 50000, "APPL", None),
]

QUOTE_ROWS = [
    # offset, time, key, expected as-of leverage, route, late
    (0, 1000, "APPL", None, "apple", False),
    (1, 10000, "APPL", 144.54, "apple", False),
    (2, 20000, "APPL", 201.22, "apple", False),
    (3, 29999, "appl", None, "apple", False),
    (4, 30000, "GOOGL", 333.33, "google", False),
    (5, 25000, "APPL", 201.22, "apple", True),
    (6, 45000, "NTFLX", None, "other", False),
    (7, 31000, "AAPL", None, "other", False),
    (8, 55000, "APPL", None, "apple", False),
    (9, 90000, None, None, None, None),
    (10, 59000, "NTFLX", None, "other", False),
    (11, 60000, "GOOGL", 333.33, "google", False),
]


@pytest.fixture(scope="module")
def logs(spark):
    lev = spark.createDataFrame(
        [(k, 0, o, T0 + t, None if v is None else k, v) for o, t, k, v in LEVERAGE_ROWS],
        schemas.LEVERAGE_LOG,
    )
    quotes = [
        (k, 0, o, T0 + t, k, 100.0 + o, T0 + t - 45000) for o, t, k, *_ in QUOTE_ROWS
    ]
    # A redelivered copy of offset 2 must not count twice.
    quotes.append(quotes[2])
    q = spark.createDataFrame(quotes, schemas.QUOTE_LOG)
    return q, lev


def test_late_flags(logs):
    q, _ = logs
    late = {r["log_offset"] for r in lateness.late_quotes(q).collect()}
    assert late == {o for o, *_, is_late in QUOTE_ROWS if is_late}
    row = lateness.late_quotes(q).collect()[0]
    assert row["window_end"] == T0 + 30000 and row["stream_time"] == T0 + 30000


def test_as_of_leverage(logs):
    q, lev = logs
    got = {r["log_offset"]: r["leverage"] for r in enrich.enrich_as_of(q, lev).collect()}
    assert got == {o: v for o, t, k, v, *_ in QUOTE_ROWS if k is not None}


def test_as_of_leverage_in_small_blocks(logs):
    q, lev = logs
    got = {
        r["log_offset"]: r["leverage"]
        for r in enrich.enrich_as_of(q, lev, target_rows=2).collect()
    }
    assert got == {o: v for o, t, k, v, *_ in QUOTE_ROWS if k is not None}


def test_latest_leverage_drops_tombstone(logs):
    _, lev = logs
    rows = leverage.latest_leverage_table(lev).collect()
    assert [(r["symbol"], r["leverage"]) for r in rows] == [("GOOGL", 333.33)]


def test_totals(logs):
    q, _ = logs
    got = {r["key"]: r["count"] for r in counts.total_count(q).collect()}
    assert got == {"APPL": 5, "GOOGL": 2, "NTFLX": 2, "appl": 1, "AAPL": 1}


def test_windows(logs):
    q, _ = logs
    got = {
        (r["symbol"], r["startTime"] - T0): r["count"]
        for r in counts.window_count(q).collect()
    }
    assert got == {
        ("APPL", 0): 3,
        ("appl", 0): 1,
        ("NTFLX", 30000): 2,
        ("APPL", 30000): 1,
        ("GOOGL", 30000): 1,
        ("AAPL", 30000): 1,
        ("GOOGL", 60000): 1,
    }


def test_routes(logs):
    q, _ = logs
    got = {r["log_offset"]: r["route"] for r in routing.route_quotes(q, DEFAULT_RULES).collect()}
    assert got == {o: route for o, t, k, v, route, _ in QUOTE_ROWS if k is not None}


def test_reconciliation_holds(logs):
    q, _ = logs
    for r in counts.window_reconciliation(q).collect():
        assert r["total"] == r["windowed"] + r["late"]


def test_collapsing_copies_first_gives_the_same_result(spark, logs):
    q, _ = logs
    # A record copied many times, made up for the test.
    copies = q.where("log_offset = 4").unionByName(q.where("log_offset = 4"))
    heavy = q.unionByName(copies).unionByName(copies)
    plain = lateness.with_stream_time(heavy).drop("key").collect()
    early = lateness.with_stream_time(heavy, collapse_copies_first=True).drop("key").collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, early))
    assert len(early) == 12 - 1


def test_collapse_switch_in_totals_and_as_of(spark, logs):
    q, lev = logs
    a = sorted(map(tuple, counts.total_count_updates(q, collapse_copies_first=True).collect()))
    b = sorted(map(tuple, counts.total_count_updates(q).collect()))
    assert a == b
    c = sorted(map(tuple, enrich.enrich_as_of(q, lev, collapse_copies_first=True).collect()))
    d = sorted(map(tuple, enrich.enrich_as_of(q, lev).collect()))
    assert c == d

"""Random logs (made up for the test) against plain-Python brute force.

Small block sizes force the blocked running aggregates through many blocks,
so carries between blocks are exercised on every example.
"""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quoteflow import schemas
from quoteflow.operators import counts, enrich, lateness, leverage

KEYS = ["APPL", "appl", "GOOGL", "X", None]

quote_rows = st.lists(
    st.tuples(
        st.sampled_from(KEYS),
        st.integers(0, 2),  # log partition
        st.integers(0, 40),  # offset
        st.integers(0, 200_000),  # record time
        st.booleans(),  # payload present
    ),
    min_size=1,
    max_size=60,
)

lev_rows = st.lists(
    st.tuples(
        st.sampled_from(KEYS[:-1]),
        st.integers(0, 1),
        st.integers(0, 30),
        st.integers(0, 200_000),
        st.one_of(st.none(), st.floats(-5, 5, allow_nan=False)),
    ),
    max_size=25,
)


def _quote_log(spark, rows):
    # Copies of one (partition, offset) must be identical, as in a real log.
    first = {}
    for k, p, o, t, has in rows:
        first.setdefault((p, o), (k, p, o, t, has))
    data = [
        (k, p, o, t, (k if has else None), (1.0 if has else None), None)
        for k, p, o, t, has in (first[(r[1], r[2])] for r in rows)
    ]
    return spark.createDataFrame(data, schemas.QUOTE_LOG), list(first.values())


def _records(unique):
    return [r for r in unique if r[0] is not None and r[4]]


def _brute_late(records, size):
    by_part = defaultdict(list)
    for r in records:
        by_part[r[1]].append(r)
    out = {}
    for part, rows in by_part.items():
        best = None
        for k, p, o, t, _ in sorted(rows, key=lambda r: r[2]):
            start = t - t % size
            out[(p, o)] = (k, start, best is not None and start + size <= best)
            best = t if best is None else max(best, t)
    return out


SETTINGS = settings(
    max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


@SETTINGS
@given(rows=quote_rows)
def test_windows_and_lateness(spark, rows):
    log, unique = _quote_log(spark, rows)
    expected = _brute_late(_records(unique), 30_000)
    late = {(r["log_partition"], r["log_offset"]) for r in lateness.late_quotes(log).collect()}
    assert late == {k for k, v in expected.items() if v[2]}
    windows = defaultdict(int)
    for k, start, is_late in expected.values():
        if not is_late:
            windows[(k, start)] += 1
    got = {(r["symbol"], r["startTime"]): r["count"] for r in counts.window_count(log).collect()}
    assert got == dict(windows)
    for r in counts.window_reconciliation(log, target_rows=3).collect():
        assert r["total"] == r["windowed"] + r["late"]


@SETTINGS
@given(rows=quote_rows)
def test_running_totals(spark, rows):
    log, unique = _quote_log(spark, rows)
    ordered = sorted(_records(unique), key=lambda r: (r[2], r[1]))
    seen = defaultdict(int)
    expected = {}
    for k, p, o, t, _ in ordered:
        seen[k] += 1
        expected[(p, o)] = seen[k]
    got = {
        (r["log_partition"], r["log_offset"]): r["count"]
        for r in counts.total_count_updates(log, target_rows=2).collect()
    }
    assert got == expected


@SETTINGS
@given(rows=quote_rows, levs=lev_rows)
def test_as_of_leverage(spark, rows, levs):
    log, unique = _quote_log(spark, rows)
    firsts = {}
    for k, p, o, t, v in levs:
        firsts.setdefault((p, o), (k, p, o, t, v))
    lev = spark.createDataFrame(
        [(k, p, o, t, k if v is not None else None, v) for k, p, o, t, v in firsts.values()],
        schemas.LEVERAGE_LOG,
    )
    expected = {}
    for k, p, o, t, _ in _records(unique):
        cands = [x for x in firsts.values() if x[0] == k and x[3] <= t]
        best = max(cands, key=lambda x: (x[3], x[2], x[1])) if cands else None
        expected[(p, o)] = best[4] if best else None
    got = {
        (r["log_partition"], r["log_offset"]): r["leverage"]
        for r in enrich.enrich_as_of(log, lev, target_rows=2).collect()
    }
    assert got == expected
    compacted = leverage.compact_log(lev)
    again = leverage.compact_log(compacted)
    assert sorted(map(tuple, compacted.collect())) == sorted(map(tuple, again.collect()))


window_rows = st.lists(
    st.tuples(st.sampled_from(["A", "a", "B"]), st.integers(0, 20), st.integers(1, 5)),
    max_size=30,
)
request_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["A", "a", "B", "Z"])),
        st.one_of(st.none(), st.integers(-2, 22)),
        st.one_of(st.none(), st.integers(-2, 22)),
    ),
    min_size=1,
    max_size=15,
)

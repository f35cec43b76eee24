"""Routing against a character-by-character case-insensitive comparison."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quoteflow.functions.routing import DEFAULT_RULES, Rule, with_routes


def _char_upper(c):
    u = c.upper()
    return u if len(u) == 1 else c


def _same_ignoring_case(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        ux, uy = _char_upper(x), _char_upper(y)
        if x != y and ux != uy and ux.lower() != uy.lower():
            return False
    return True


def python_route(key, rules):
    for r in sorted(rules, key=lambda r: r.rule_order):
        if r.match_symbol is not None and _same_ignoring_case(key, r.match_symbol):
            return r.route
    return next(r.route for r in rules if r.match_symbol is None)


# Keys made up for the test: case, padding, full-width and non-ASCII forms.
ODD_KEYS = [
    "APPL", "appl", "aPpL", "APPL ", " APPL", "ＡＰＰＬ", "AAPL", "APP", "APPLE",
    "GOOGL", "googl", "Googl", "GOOGLE", "ＧＯＯＧＬ", "", "ß", "ǅ", "NTFLX",
]


def _routes(spark, keys, rules):
    df = spark.createDataFrame(list(enumerate(keys)), "i int, key string")
    return [r["route"] for r in with_routes(df, rules).orderBy("i").collect()]


def test_odd_keys(spark):
    assert _routes(spark, ODD_KEYS, DEFAULT_RULES) == [python_route(k, DEFAULT_RULES) for k in ODD_KEYS]


def test_first_matching_rule_wins(spark):
    rules = [
        Rule(2, "X", "second", "t2"),
        Rule(1, "x", "first", "t1"),
        Rule(3, None, "rest", "t3"),
    ]
    assert _routes(spark, ["X", "x", "y"], rules) == ["first", "first", "rest"]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.text(alphabet="aApPlLgGoO ＡＰß", max_size=6), min_size=1, max_size=20))
def test_random_keys(spark, keys):
    assert _routes(spark, keys, DEFAULT_RULES) == [python_route(k, DEFAULT_RULES) for k in keys]


def test_many_rules(spark):
    rules = [Rule(i, f"S{i}", f"r{i}", "t") for i in range(20_000)] + [Rule(20_000, None, "rest", "t")]
    assert _routes(spark, ["s7", "S19999", "S20000"], rules) == ["r7", "r19999", "rest"]

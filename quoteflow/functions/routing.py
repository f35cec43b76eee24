"""Routing rules and the join that applies them.

A rule matches when its symbol equals the record key character by character
ignoring case; there is no trimming and no Unicode normalisation, so a
full-width letter never equals an ASCII one.  The first matching rule in
``rule_order`` wins, and the rule with a null symbol is the default branch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    rule_order: int
    match_symbol: str | None
    route: str
    topic: str


# The dataflow's own rules: APPL to apple, GOOGL to google, the rest to other.
DEFAULT_RULES = (
    Rule(1, "APPL", "apple", "apple-quotes"),
    Rule(2, "GOOGL", "google", "google-quotes"),
    Rule(3, None, "other", "other-quotes"),
)


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read a rule table, ordered by ``rule_order``."""
    rows = rules.orderBy("rule_order").collect()
    return [Rule(r["rule_order"], r["match_symbol"], r["route"], r["topic"]) for r in rows]


def with_routes(
    records: DataFrame, rules: Sequence[Rule], fields: Sequence[str] = ("route",), key: str = "key"
) -> DataFrame:
    """Add the route (and topic) of the first matching rule, else the default's.

    Rules are joined on the length and the upper-case form of the symbol, so
    the cost of a record does not grow with their number.
    """
    schema = "rule_order int, match_symbol string, route string, topic string"
    rows = [(r.rule_order, r.match_symbol, r.route, r.topic) for r in rules if r.match_symbol is not None]
    first = (
        records.sparkSession.createDataFrame(rows, schema)
        .groupBy(F.length("match_symbol").alias("_length"), F.upper("match_symbol").alias("_upper"))
        .agg(F.min_by(F.struct("route", "topic"), "rule_order").alias("_rule"))
    )
    default = next((r for r in sorted(rules, key=lambda r: r.rule_order) if r.match_symbol is None), None)
    joined = records.join(
        first, (F.length(key) == F.col("_length")) & (F.upper(key) == F.col("_upper")), "left"
    )
    for f in fields:
        rest = F.lit(getattr(default, f) if default else None).cast("string")
        joined = joined.withColumn(f, F.when(F.col("_rule").isNull(), rest).otherwise(F.col(f"_rule.{f}")))
    return joined.drop("_length", "_upper", "_rule")

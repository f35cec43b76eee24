"""Route each quote to exactly one branch and count the branches.

Rules are joined to records on the case-folded symbol; Spark broadcasts a
small rule table and shuffles a large one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.routing import Rule, load_rules, with_routes
from quoteflow.operators.records import quote_records


def route_quotes(quote_log: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    quotes = quote_records(quote_log.select("key", "log_partition", "log_offset", "symbol"))
    return with_routes(quotes, rules).select("log_partition", "log_offset", "key", "route")


def route_counts(quote_log: DataFrame, rules_table: DataFrame) -> DataFrame:
    """Quote records per route; every route named by a rule appears, 0 if unused."""
    routed = route_quotes(quote_log, load_rules(rules_table))
    counts = routed.groupBy("route").agg(F.count(F.lit(1)).alias("quotes"))
    names = rules_table.select("route").distinct()
    return names.join(counts, "route", "left").select(
        "route", F.coalesce(F.col("quotes"), F.lit(0)).cast("long").alias("quotes")
    )

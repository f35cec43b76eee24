"""quoteflow: stock-quote feed analytics on Spark.

The library turns raw quote and leverage feeds into keyed logs, enriches quotes
with leverage, routes them by symbol, and keeps per-symbol totals and 30-second
window counts, both as batch jobs over landed logs and as restartable
Structured Streaming queries.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own operators so that Catalyst plans it and the
work is spread over the cluster.
"""

__all__ = ["schemas", "session"]

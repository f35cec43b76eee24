"""Shards in Hilbert-curve order over several metadata dimensions.

Each dimension is quantised into levels of about equally many rows.  Rows are
ordered by the index of their cell on a Hilbert curve and the order is cut into
runs of equal length, so the minima and maxima of every dimension in a shard's
files stay narrow and filters on any of them skip most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from pyspark.sql.window import Window

from quoteflow.llm.frames import kept, quoted, without

#: Levels of a dimension are 2 ** BITS.
BITS = 5
#: Rows of one cell that are ranked in one group.
BLOCK_ROWS = 500_000
ADDED = ["hilbert", "shard", "slot"]


def number_bounds(docs: DataFrame, name: str, levels: int) -> list[float]:
    """Approximate percentiles over all rows, equal ones once."""
    parts = [i / levels for i in range(1, levels)]
    found = docs.agg(F.percentile_approx(quoted(name).cast("double"), parts, 1000)).first()[0]
    return sorted(set(found or []))


def text_bounds(docs: DataFrame, name: str, levels: int) -> list[str]:
    """The last value of every level but the highest, by the ranks of whole values.

    Distinct values are counted, range-partitioned and written, so that running
    counts are taken inside each range and over the ranges, never in one task.
    """
    values = docs.select(quoted(name).cast("string").alias("value")).where("value IS NOT NULL")
    counted = values.groupBy("value").count().repartitionByRange("value")
    ranges = kept(counted.withColumn("range", F.spark_partition_id()), "values")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    bases = ranges.groupBy("range").agg(F.sum("count").alias("all")).select(
        "range",
        F.coalesce(F.sum("all").over(earlier.orderBy("range")), F.lit(0)).alias("base"),
        F.sum("all").over(Window.partitionBy()).alias("total"),
    )
    inside = F.coalesce(F.sum("count").over(earlier.partitionBy("range").orderBy("value")), F.lit(0))
    ranked = ranges.withColumn("inside", inside).join(F.broadcast(bases), "range")
    at = F.expr(f"(base + inside) * {levels}L DIV total")
    lasts = ranked.groupBy(at.alias("level")).agg(F.max("value").alias("last")).orderBy("level").collect()
    return [r["last"] for r in lasts[:-1]]


def level(value: Column, bounds: list) -> Column:
    """How many of the ascending bounds lie below the value; null counts as level 0."""
    if not bounds:
        return F.lit(0)
    above = F.filter(F.array(*map(F.lit, bounds)), lambda b: b < value)
    return F.coalesce(F.when(value.isNotNull(), F.size(above)), F.lit(0))


def curve_index(levels: Column, dimensions: int, bits: int = BITS) -> Column:
    """Index on the Hilbert curve of a cell, given as an array of levels.

    The cell is turned plane by plane into the curve's own axes, from the
    highest bit down, then Gray-coded, and its bits are interleaved.
    """
    turns = F.array(
        *[
            F.struct(F.lit(1 << b).alias("bit"), F.lit(d).alias("axis"))
            for b in range(bits - 1, 0, -1)
            for d in range(dimensions)
        ]
    )

    def turn(cell: Column, at: Column) -> Column:
        low = at["bit"] - 1
        chosen = F.get(cell, at["axis"])
        swap = F.get(cell, F.lit(0)).bitwiseXOR(chosen).bitwiseAND(low)
        return F.when(
            chosen.bitwiseAND(at["bit"]) != 0,
            F.transform(cell, lambda x, i: F.when(i == 0, x.bitwiseXOR(low)).otherwise(x)),
        ).otherwise(
            F.transform(
                cell,
                lambda x, i: F.when((i == 0) | (i == at["axis"]), x.bitwiseXOR(swap)).otherwise(x),
            )
        )

    turned = F.aggregate(turns, levels, turn)
    gray = F.aggregate(  # each axis XOR the ones before it
        turned,
        F.array().cast("array<int>"),
        lambda done, x: F.concat(
            done, F.array(x.bitwiseXOR(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0))))
        ),
    )

    def finish(cell: Column) -> Column:
        flips = F.aggregate(
            F.array(*[F.lit(1 << b) for b in range(bits - 1, 0, -1)]),
            F.lit(0),
            lambda t, bit: F.when(
                F.element_at(cell, -1).bitwiseAND(bit) != 0, t.bitwiseXOR(bit - 1)
            ).otherwise(t),
        )
        return F.transform(cell, lambda x: x.bitwiseXOR(flips))

    places = F.array(
        *[
            F.struct(F.lit(1 << b).alias("bit"), F.lit(d).alias("axis"))
            for b in range(bits - 1, -1, -1)
            for d in range(dimensions)
        ]
    )
    return F.aggregate(
        F.transform(F.array(gray), finish),
        F.lit(0).cast("long"),
        lambda _, cell: F.aggregate(
            places,
            F.lit(0).cast("long"),
            lambda index, at: index * 2
            + F.when(F.get(cell, at["axis"]).bitwiseAND(at["bit"]) != 0, 1).otherwise(0),
        ),
    )


def in_curve_order(docs: DataFrame, dimensions: list[str], bits: int = BITS) -> DataFrame:
    """Add ``hilbert``, the curve index of each row's cell.

    Levels hold about equally many rows; a value that more rows share stays in
    one level.  Values that are not numbers are ranked as strings.
    """
    levels = []
    for name in dimensions:
        if isinstance(docs.schema[name].dataType, NumericType):
            levels.append(level(quoted(name).cast("double"), number_bounds(docs, name, 1 << bits)))
        else:
            levels.append(level(quoted(name).cast("string"), text_bounds(docs, name, 1 << bits)))
    return docs.withColumn("hilbert", curve_index(F.array(*levels), len(dimensions), bits))


def shard(
    docs: DataFrame,
    dimensions: list[str],
    shards: int,
    ties: list[str],
    bits: int = BITS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cut the rows, in curve order, into ``shards`` runs of equal length.

    Adds ``hilbert``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each
    shard); row counts of shards differ by one at most.  ``ties`` order the
    rows of one cell; rows equal in them all are interchangeable.  Null
    dimensions count as the lowest level.  Columns named as the added ones are
    replaced.  An empty table gives an empty result.
    """
    placed = in_curve_order(without(docs, ADDED), dimensions, bits)
    order = [quoted(t) for t in ties]
    names = {n: f"__{n}" for n in ("block", "before", "rank")}
    # A crowded cell is dealt into as many blocks as its rows need.
    cells = placed.groupBy("hilbert").count()
    crowd = cells.agg(F.max("count"), F.sum("count")).first()
    blocks = (crowd[0] or 0) // block_rows + 1
    total = crowd[1] or 0
    dealt = placed.withColumn(names["block"], F.pmod(F.xxhash64(*order), F.lit(blocks)))
    # Running counts in two steps: over stretches of the curve, then inside each.
    stretch = F.shiftright("hilbert", len(dimensions) * bits // 2)
    counts = dealt.groupBy("hilbert", names["block"]).count().withColumn("stretch", stretch)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    stretches = counts.groupBy("stretch").agg(F.sum("count").alias("all")).select(
        "stretch", F.coalesce(F.sum("all").over(earlier.orderBy("stretch")), F.lit(0)).alias("base")
    )
    inside = earlier.partitionBy("stretch").orderBy("hilbert", names["block"])
    starts = (
        counts.withColumn("inner", F.coalesce(F.sum("count").over(inside), F.lit(0)))
        .join(stretches, "stretch")
        .select("hilbert", names["block"], (F.col("base") + F.col("inner")).alias(names["before"]))
    )
    within = Window.partitionBy("hilbert", names["block"]).orderBy(*order)
    rank = F.col(names["before"]) + F.col(names["rank"])
    first = F.expr(f"(CAST(shard AS LONG) * {total}L + {shards - 1}) DIV {shards}")
    return (
        dealt.withColumn(names["rank"], (F.row_number().over(within) - 1).cast("long"))
        .join(starts, ["hilbert", names["block"]])
        .withColumn(names["rank"], rank)
        .withColumn("shard", F.expr(f"CAST({names['rank']} * {shards}L DIV {max(total, 1)}L AS INT)"))
        .withColumn("slot", F.col(names["rank"]) - first)
        .drop(names["block"], names["before"], names["rank"])
    )

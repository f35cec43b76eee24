"""Running aggregates in log or time order that stay parallel under skew.

A running value over a whole group (one log partition, one hot symbol) would
put the group in a single task.  These helpers cut the order axis into blocks
of bounded size, compute the running value inside each block, and add the
carry of all earlier blocks of the group from a small per-block table.  The
only full shuffle is the one that clusters rows by ``(group, block)``; the
per-block table has one row per block and is cheap to shuffle or broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per block.  A block is sorted inside one task, so this bounds the
# memory of the in-block window; blocks are usually much smaller.
DEFAULT_BLOCK_ROWS = 4_000_000

BLOCK = "_blk"


# Quantiles that blocks are cut at.  Where the data need more blocks than that,
# the stretch between two quantiles is cut evenly.
_CUTS = 250


def _quantiles(order_col: str) -> list[Column]:
    """Aggregates of the order axis: its quantiles and the number of rows."""
    points = F.percentile_approx(order_col, [i / _CUTS for i in range(_CUTS + 1)], 10 * _CUTS)
    return [points.alias("_q"), F.count(order_col).alias("_n")]


def _bounds(target_rows: int) -> Column:
    """Ascending bounds between blocks of about ``target_rows`` rows each.

    They follow the rows, not the axis: a burst is cut as finely as its rows
    need, and a gap or a far outlier costs no block.
    """
    q = F.col("_q")
    rows = F.col("_n") / F.lit(float(_CUTS))
    pieces = F.greatest(F.lit(1), F.ceil(rows / target_rows)).cast("int")
    joined = F.greatest(F.lit(1), F.floor(target_rows / rows)).cast("int")

    def cut(i: Column) -> Column:
        low, high = F.get(q, i - 1), F.get(q, i)
        return F.transform(
            F.sequence(F.lit(1), pieces), lambda j: low + F.floor((high - low) * j.cast("double") / pieces)
        )

    fine = F.sort_array(F.flatten(F.transform(F.sequence(F.lit(1), F.lit(_CUTS)), cut)))
    return F.when(F.col("_n") > 0, F.filter(fine, lambda _, i: (i + 1) % joined == 0))


def _bounds_before(bounds: Column, steps: Column, value: Column, inclusive: bool = False) -> Column:
    """How many bounds lie below ``value`` (or at it), by binary search."""

    def move(at: Column, step: Column) -> Column:
        bound = F.get(bounds, at + step - 1)
        return F.when(bound <= value if inclusive else bound < value, at + step).otherwise(at)

    return F.aggregate(steps, F.lit(0), move)


def _steps(bounds: Column) -> Column:
    """Step widths of a binary search over ``bounds``, widest first."""
    powers = F.array(*[F.lit(1 << b) for b in range(24, -1, -1)])
    return F.filter(powers, lambda p: p <= F.size(bounds))


def with_global_blocks(
    df: DataFrame,
    order_col: str,
    target_rows: int = DEFAULT_BLOCK_ROWS,
    stats_source: DataFrame | None = None,
    spread_ties: Column | None = None,
) -> DataFrame:
    """Add ``_blk``: ranges of ``order_col`` holding about ``target_rows`` rows each.

    The bounds are a scalar subquery over one column (partial aggregates), so
    the plan stays lazy and no cross join is needed.

    Rows with one value share a block unless ``spread_ties`` is given.  Where
    such rows fill several blocks, that number then deals them out: 0 keeps a
    row in the first block, any other value may put it in a later one.
    """
    src = stats_source if stats_source is not None else df
    found = src.agg(*_quantiles(order_col)).select(_bounds(target_rows).alias("b"))
    packed = found.select(F.struct("b", _steps(F.col("b")).alias("s"))).scalar()
    df = df.withColumn("_cuts", packed)  # functions over arrays take no subquery directly
    bounds, steps, value = F.col("_cuts.b"), F.col("_cuts.s"), F.col(order_col)
    block = F.coalesce(_bounds_before(bounds, steps, value), F.lit(0))
    if spread_ties is not None:
        last = F.coalesce(_bounds_before(bounds, steps, value, inclusive=True), F.lit(0))
        df = df.withColumns({"_first": block, "_last": last})
        block = F.col("_first") + F.pmod(spread_ties, F.col("_last") - F.col("_first") + 1)
    return df.withColumn(BLOCK, block.cast("long")).drop("_cuts", "_first", "_last")


def with_partition_blocks(
    df: DataFrame,
    group_col: str,
    order_col: str,
    target_rows: int = DEFAULT_BLOCK_ROWS,
    stats_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``_blk`` with bounds chosen per value of ``group_col``.

    Meant for groups whose number is small and bounded by configuration, such
    as the partitions of a log: the per-group bounds table has one row per
    group and is broadcast.
    """
    src = stats_source if stats_source is not None else df
    stats = (
        src.groupBy(group_col)
        .agg(*_quantiles(order_col))
        .select(group_col, _bounds(target_rows).alias("_b"))
        .withColumn("_s", _steps(F.col("_b")))
    )
    joined = df.join(F.broadcast(stats), group_col, "left")
    block = _bounds_before(F.col("_b"), F.col("_s"), F.col(order_col))
    return joined.withColumn(BLOCK, F.coalesce(block, F.lit(0)).cast("long")).drop("_b", "_s")


def _keys(group_cols: Sequence[str]) -> list[str]:
    return list(group_cols) + [BLOCK]


def _same_columns(df: DataFrame) -> Column:
    """A value that depends on every column of ``df``.

    Aggregating it in the per-block branch stops column pruning from giving
    that branch a narrower shuffle than the row branch, so Spark reuses the
    row branch's shuffle instead of shuffling the data a second time.
    """
    return F.max(F.xxhash64(*[F.col(c) for c in df.columns]))


def running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    value: Column,
    out: str,
    block_source: DataFrame | None = None,
) -> DataFrame:
    """Inclusive running sum of ``value`` per group in ``order_cols`` order.

    ``df`` carries ``_blk`` whose order agrees with ``order_cols`` inside a
    group, and should already be clustered by ``group_cols + [_blk]``.
    Group keys must be non-null; the filter is stated so that the row branch
    and the per-block branch read the very same shuffle.  ``block_source``,
    the same rows before clustering (already free of copies), lets the block
    sums come from a partial aggregate that shuffles only one row per block
    and map task.
    """
    keys = _keys(group_cols)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    df = df.where(not_null)
    inner = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = df.withColumn("_in", F.sum(value).over(inner))
    if block_source is not None:
        blocks = block_source.where(not_null).groupBy(*keys).agg(
            F.sum(value).alias("_bsum"), F.max(F.lit(0)).alias("_h")
        )
    else:
        blocks = df.groupBy(*keys).agg(F.sum(value).alias("_bsum"), _same_columns(df).alias("_h"))
    before = Window.partitionBy(*group_cols).orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Filtering on ``_h`` keeps it alive through column pruning (a maximum is
    # nullable, so the test is not folded away), which keeps the shuffle
    # under both branches identical.
    carry = (
        blocks.select(*keys, F.sum("_bsum").over(before).alias("_carry"), "_h")
        .where(F.col("_carry").isNotNull() & F.col("_h").isNotNull())
        .drop("_h")
    )
    joined = rows.join(carry, keys, "left")
    return joined.withColumn(out, F.coalesce(F.col("_carry"), F.lit(0)) + F.col("_in")).drop(
        "_in", "_carry"
    )


def running_count(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    out: str,
    block_source: DataFrame | None = None,
) -> DataFrame:
    """Number of rows of the group at or before each row (1-based)."""
    return running_sum(
        df, group_cols, order_cols, F.lit(1).cast("long"), out, block_source
    ).withColumn(out, F.col(out).cast("long"))


def prior_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    value: str,
    out: str,
    block_source: DataFrame | None = None,
) -> DataFrame:
    """Largest ``value`` among the rows of the group strictly before each row.

    Block maxima ignore repeated rows, so ``block_source`` may be the data
    before de-duplication and clustering: the per-block maximum is then a
    partial aggregate over the scan, and only the small block table shuffles.
    """
    keys = _keys(group_cols)
    inner = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = df.withColumn("_in", F.max(value).over(inner))
    src = block_source if block_source is not None else df
    blocks = src.groupBy(*keys).agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(*group_cols).orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = blocks.select(*keys, F.max("_bmax").over(before).alias("_carry")).where(
        F.col("_carry").isNotNull()
    )
    joined = rows.join(carry, keys, "left")
    return joined.withColumn(out, F.greatest(F.col("_in"), F.col("_carry"))).drop(
        "_in", "_carry"
    )


def mark_copies(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], same: Sequence[str]) -> DataFrame:
    """Add ``_again``, true for rows that agree in ``same`` with the row before them.

    Copies must be neighbours in ``order_cols``.  A running aggregate in that order
    shares the sort, so finding them needs no table of all rows in memory.
    """
    inside = Window.partitionBy(*_keys(group_cols)).orderBy(*order_cols)
    row = F.struct(*same)
    return df.withColumn("_again", F.coalesce(F.lag(row).over(inside) == row, F.lit(False)))


def last_before_blocks(
    blocks: DataFrame, group_cols: Sequence[str], value_col: str, out: str
) -> DataFrame:
    """For a per-block table, the last non-null ``value_col`` of earlier blocks."""
    before = Window.partitionBy(*group_cols).orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return blocks.select(
        *_keys(group_cols), F.last(value_col, ignorenulls=True).over(before).alias(out)
    )

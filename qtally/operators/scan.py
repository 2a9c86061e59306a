"""Order-dependent scans expressed without moving a whole table into one task.

A window with an ORDER BY and no PARTITION BY sends every row to a single task. The
helpers here split the ordered key into blocks, run the window inside each block,
and settle the carry between blocks on a summary that has one row per block.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "_scan_block"


def carry_forward(df: DataFrame, order_col: str, value_col: str, out_col: str,
                  block_size: int = 1 << 16) -> DataFrame:
    """Add out_col: the last non-null value_col at or before each row in order_col order.

    order_col must be an integral column with distinct values (such as a line number).
    Rows per block are bounded by block_size; the cross-block step sees one row per block.
    """
    d = df.withColumn(_BLOCK, F.floor(F.col(order_col) / F.lit(block_size)))
    last_in_block = (
        d.where(F.col(value_col).isNotNull())
        .groupBy(_BLOCK)
        .agg(F.max_by(value_col, order_col).alias("_block_last"))
    )
    blocks = d.select(_BLOCK).distinct().join(last_in_block, _BLOCK, "left")
    earlier = Window.orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    incoming = blocks.select(_BLOCK, F.last("_block_last", ignorenulls=True).over(earlier).alias("_incoming"))
    within = (Window.partitionBy(_BLOCK).orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        d.join(incoming, _BLOCK, "left")
        .withColumn(out_col, F.coalesce(F.last(value_col, ignorenulls=True).over(within), F.col("_incoming")))
        .drop(_BLOCK, "_incoming")
    )


def ordinal(df: DataFrame, order_col: str, block: Column, out_col: str = "seq") -> DataFrame:
    """Add out_col = 1, 2, ... in order_col order over the whole frame.

    block must be non-decreasing in order_col (for times, the month); order_col values
    must be distinct. Offsets between blocks come from per-block counts.
    """
    d = df.withColumn(_BLOCK, block)
    earlier = Window.orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        d.groupBy(_BLOCK).count()
        .select(_BLOCK, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy(_BLOCK).orderBy(order_col)
    return (
        d.join(offsets, _BLOCK)
        .withColumn(out_col, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop(_BLOCK, "_offset")
    )


def decayed_sum(df: DataFrame, keys: list, at: str, value: str, out: str, block: int = 256) -> DataFrame:
    """Add out: the sum of `value` over the rows of the same keys up to this one, each halved for
    every unit that it lies back in `at`. Rows of one key must differ in `at`.

    Within a block of `block` units, values are scaled up to the block's start and added up by
    a window, which stays inside the range of a double. What earlier blocks leave behind is
    one number each."""
    half = lambda units: F.pow(F.lit(0.5), units)
    inside = F.col(at) - F.col(_BLOCK) * block
    in_order = Window.partitionBy(*keys).orderBy(at)
    within = Window.partitionBy(*keys, _BLOCK).orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    left = F.struct(F.col(_BLOCK).alias("block"), F.col("_own").alias("sum"))
    earlier = F.aggregate("_left", F.lit(0.0), lambda total, b: total + b["sum"] * half((F.col(_BLOCK) - b["block"]) * block))
    return (
        # one exchange on the keys serves all three windows
        df.repartition(*keys).withColumn(_BLOCK, F.floor(F.col(at) / block))
        .withColumn("_own", F.sum(F.col(value) / half(inside)).over(within))
        .withColumn("_last", F.lead(_BLOCK).over(in_order) != F.col(_BLOCK))
        .withColumn("_left", F.collect_list(F.when(F.col("_last"), left)).over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn(out, (F.col("_own") + earlier) * half(inside))
        .drop(_BLOCK, "_own", "_last", "_left")
    )

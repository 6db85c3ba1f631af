"""Consecutive surrogate keys assigned in parallel.

A global row_number() would pull every row into one task. Instead the rows are
cut into ordered slices, each slice is numbered on its own, and the slice sizes
are turned into offsets: a table with one row per slice, whose size is bounded
by construction and is therefore safe to broadcast. The numbering depends only
on the order of the key, never on how the input happens to be partitioned, so a
re-run after a lost executor assigns the same ids.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from tillroll.session import reliable_checkpoint

# Slices for integral keys: at most this many, and at least this many key values
# wide, so the offset table stays small and each slice fits one task.
MAX_SLICES = 1 << 16
MIN_SLICE_WIDTH = 1 << 16


def _attach_offsets(sliced: DataFrame, order_cols: list[str], id_col: str, start: int) -> DataFrame:
    position = F.row_number().over(Window.partitionBy("_slice").orderBy(*order_cols))
    numbered = sliced.withColumn("_pos", position)
    sizes = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    out = numbered.join(F.broadcast(offsets), "_slice")
    ident = (F.lit(start).cast("bigint") + F.col("_offset") + F.col("_pos")).cast("bigint")
    return out.withColumn(id_col, ident).drop("_slice", "_pos", "_offset")


def key_bounds(df: DataFrame, key: str) -> tuple[int | None, int | None]:
    """Smallest and largest value of an integral key (one scalar pair)."""
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    return lo, hi


def number_by_key(df: DataFrame, key: str, id_col: str, start: int = 0, bounds: tuple | None = None) -> DataFrame:
    """Add id_col = start + 1, 2, ... in ascending order of a unique integral key.

    Slices are fixed-width ranges of the key. As the key is unique, a slice
    holds at most its width in rows, so no slice can be skewed. bounds may be
    any range that contains every key (for example the bounds of the table the
    rows were filtered from), which spares a pass over df.
    """
    lo, hi = bounds if bounds is not None else key_bounds(df, key)
    if lo is None:
        return df.withColumn(id_col, F.lit(None).cast("bigint"))
    width = max(MIN_SLICE_WIDTH, math.ceil((hi - lo + 1) / MAX_SLICES))
    sliced = df.withColumn("_slice", F.floor((F.col(key) - F.lit(lo)) / F.lit(width)).cast("bigint"))
    return _attach_offsets(sliced, [key], id_col, start)


def number_by_order(df: DataFrame, order_cols: list[str], id_col: str, start: int = 0, slices: int | None = None) -> DataFrame:
    """Add id_col = start + 1, 2, ... in ascending order of unique sort columns.

    For keys that are not integers (stock codes): rows are range-partitioned on
    the sort columns, which samples the key to balance slices, and each range
    partition becomes one slice. The slices are stored before they are counted
    and numbered: a second sampling could cut them elsewhere.
    """
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_slice", F.spark_partition_id())
    return _attach_offsets(reliable_checkpoint(ranged), list(order_cols), id_col, start)

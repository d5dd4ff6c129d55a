"""Ordered per-key steps that stay distributed when one key is hot.

Per-vehicle logic (previous report, next report, runs of equal state, the latest state before a
time) needs each key's rows in order. A plain `Window.partitionBy(key)` sends all rows of a key to
one task, so a vehicle holding a third of the data would hold a third of the job. Here every key is
split further by a *block*: an integer column that never decreases along the order (a time bucket
of the leading order column, or an offset range). Windows run per (key, block); the first row of a
block looks up its predecessor in a small per-block summary (one row per key and block), and only
that summary is ordered per key. No task ever sees more than one block of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)])


def _pack(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c).alias(c) for c in cols])


def with_neighbour(df: DataFrame, key: str | Sequence[str], order: Sequence[str], cols: Sequence[str],
                   block: str, direction: str = "prev", name: str = "prev") -> DataFrame:
    """Add struct column `name` holding `cols` of the previous (`direction="prev"`) or next
    (`"next"`) row of the same key in `order`; null for a key's first (last) row.

    `order` must be a total order within a key (end it with a unique column such as a sequence
    number) and `block` must not decrease along it.
    """
    keys = _keys(key)
    w = Window.partitionBy(*keys, block).orderBy(*order)
    packed = _pack(cols)
    shift = F.lag if direction == "prev" else F.lead
    df = (df.withColumn("_nb_in", shift(packed).over(w))
            .withColumn("_nb_edge", shift(F.lit(1)).over(w).isNull()))
    pick = F.max_by if direction == "prev" else F.min_by
    edges = df.groupBy(*keys, block).agg(pick(packed, _order_struct(order)).alias("_nb_edge_row"))
    wb = Window.partitionBy(*keys).orderBy(block)
    carry = edges.select(*keys, block, shift("_nb_edge_row").over(wb).alias("_nb_carry"))
    return (df.join(carry, [*keys, block], "left")
              .withColumn(name, F.when(F.col("_nb_edge"), F.col("_nb_carry")).otherwise(F.col("_nb_in")))
              .drop("_nb_in", "_nb_edge", "_nb_carry"))


def with_carried(df: DataFrame, key: str | Sequence[str], order: Sequence[str], value: str,
                 block: str, name: str) -> DataFrame:
    """Add column `name`: the latest non-null `value` at or before each row within its key.

    Used to label every row with the start of the run or session it belongs to, and for as-of
    lookups (the latest data row before a probe row).
    """
    keys = _keys(key)
    w = (Window.partitionBy(*keys, block).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df = df.withColumn("_cf_in", F.last(value, ignorenulls=True).over(w))
    tails = (df.where(F.col(value).isNotNull())
               .groupBy(*keys, block)
               .agg(F.max_by(value, _order_struct(order)).alias("_cf_tail")))
    # Every block takes the last value of the nearest earlier block that has one; blocks without
    # any value are listed too, so a run may span empty blocks.
    blocks = df.select(*keys, block).distinct().join(tails, [*keys, block], "left")
    wb = (Window.partitionBy(*keys).orderBy(block)
          .rowsBetween(Window.unboundedPreceding, -1))
    fill = blocks.select(*keys, block, F.last("_cf_tail", ignorenulls=True).over(wb).alias("_cf_fill"))
    return (df.join(fill, [*keys, block], "left")
              .withColumn(name, F.coalesce(F.col("_cf_in"), F.col("_cf_fill")))
              .drop("_cf_in", "_cf_fill"))


def with_running_max_before(df: DataFrame, key: str | Sequence[str], order: Sequence[str], value: str,
                            block: str, name: str) -> DataFrame:
    """Add column `name`: the greatest `value` among the key's rows strictly before each row."""
    keys = _keys(key)
    w = (Window.partitionBy(*keys, block).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn("_rm_in", F.max(value).over(w))
    maxima = df.groupBy(*keys, block).agg(F.max(value).alias("_rm_blk"))
    wb = (Window.partitionBy(*keys).orderBy(block)
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = maxima.select(*keys, block, F.max("_rm_blk").over(wb).alias("_rm_carry"))
    return (df.join(carry, [*keys, block], "left")
              .withColumn(name, F.greatest("_rm_in", "_rm_carry"))
              .drop("_rm_in", "_rm_carry"))


def with_running_sum(df: DataFrame, key: str | Sequence[str], order: Sequence[str], value: str,
                     block: str, name: str) -> DataFrame:
    """Add column `name`: the sum of `value` over the key's rows up to and including each row."""
    keys = _keys(key)
    w = (Window.partitionBy(*keys, block).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df = df.withColumn("_rs_in", F.sum(value).over(w))
    totals = df.groupBy(*keys, block).agg(F.sum(value).alias("_rs_blk"))
    wb = (Window.partitionBy(*keys).orderBy(block)
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(*keys, block, F.coalesce(F.sum("_rs_blk").over(wb), F.lit(0)).alias("_rs_carry"))
    return (df.join(carry, [*keys, block], "left")
              .withColumn(name, F.col("_rs_in") + F.col("_rs_carry"))
              .drop("_rs_in", "_rs_carry"))

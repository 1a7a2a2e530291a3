"""Running totals, previous values and running maxima over ordered series.

A plain ``Window.partitionBy(run).orderBy(ts)`` sends every row of a run to
one task. One run can hold a large share of all rows, so these helpers split
each series into time blocks: the window runs per ``(key, block)``, and a
small per-block summary (one row per block) carries totals or last values
across block boundaries. The summary is joined back on ``(key, block)``;
adaptive execution broadcasts it when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"


def time_block(ts: Column, seconds: int) -> Column:
    """Epoch-aligned block number of a timestamp."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def _join_blocks(inner: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a per-(key, block) summary back onto the rows. Keys match
    null-safely, so a series whose key is null still carries across blocks;
    ``<=>`` stays an equi-join key for the planner."""
    right = summary.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
        F.col(BLOCK).alias("_key_block"),
        *[c for c in summary.columns if c not in (*keys, BLOCK)],
    )
    cond = [inner[k].eqNullSafe(right[f"_key{i}"]) for i, k in enumerate(keys)] + [inner[BLOCK] == right["_key_block"]]
    return inner.join(right, cond, "left").drop(*[f"_key{i}" for i in range(len(keys))], "_key_block")


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    block: Column,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same key up to and
    including this row in ``order`` (rows must be unique in ``order``)."""
    keyed = df.withColumn(BLOCK, block)
    w_block = Window.partitionBy(*keys, BLOCK)
    w_in = w_block.orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    # Both window columns share one partitioning, so the input is shuffled
    # once; the per-block sums below are read from the same shuffle.
    inner = keyed.withColumn(out, F.sum(value).over(w_in)).withColumn("_block_sum", F.sum(value).over(w_block))
    totals = inner.groupBy(*keys, BLOCK).agg(F.first("_block_sum").alias("_block_sum"))
    w_blocks = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, BLOCK, F.coalesce(F.sum("_block_sum").over(w_blocks), F.lit(0)).alias("_offset"))
    return (
        _join_blocks(inner, offsets, keys)
        .withColumn(out, F.col(out) + F.col("_offset"))
        .drop("_offset", "_block_sum", BLOCK)
    )


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    block: Column,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in ``order``
    (null for the first row of the key). Rows must be unique in ``order``."""
    keyed = df.withColumn(BLOCK, block)
    order_cols = _cols(order)
    w_block = Window.partitionBy(*keys, BLOCK)
    w_in = w_block.orderBy(*order_cols)
    inner = (
        keyed.withColumn(out, F.lag(value).over(w_in))
        .withColumn("_first", F.row_number().over(w_in) == 1)
        .withColumn("_last", F.max_by(F.col(value), F.struct(*order_cols)).over(w_block))
    )
    last = inner.groupBy(*keys, BLOCK).agg(F.first("_last").alias("_last"))
    w_blocks = Window.partitionBy(*keys).orderBy(BLOCK)
    carried = last.select(*keys, BLOCK, F.lag("_last").over(w_blocks).alias("_carry"))
    return (
        _join_blocks(inner, carried, keys)
        .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out)))
        .drop("_carry", "_first", "_last", BLOCK)
    )


def max_before(
    df: DataFrame,
    order_micros: Column,
    value: str,
    out: str,
    block_seconds: int,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among all rows whose order
    position (microseconds) is strictly smaller than this row's.

    Used for a global watermark: rows are split by blocks of the order
    column, so no task sees more than one block of rows.
    """
    keyed = df.withColumn("_pos", order_micros).withColumn(BLOCK, F.floor(F.col("_pos") / F.lit(block_seconds * 1_000_000)).cast("bigint"))
    w_block = Window.partitionBy(BLOCK)
    w_in = w_block.orderBy("_pos").rangeBetween(Window.unboundedPreceding, -1)
    inner = keyed.withColumn("_in_block", F.max(value).over(w_in)).withColumn("_block_max", F.max(value).over(w_block))
    block_max = inner.groupBy(BLOCK).agg(F.first("_block_max").alias("_block_max"))
    # One row per block: the order of blocks is global, and small.
    w_blocks = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select(BLOCK, F.max("_block_max").over(w_blocks).alias("_carry"))
    return (
        inner.join(carried, BLOCK, "left")
        .withColumn(out, F.greatest(F.col("_in_block"), F.col("_carry")))
        .drop("_in_block", "_block_max", "_carry", "_pos", BLOCK)
    )

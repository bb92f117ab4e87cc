"""Distributed row positions.

A zero-based position in a total order is what ``iloc`` gives on one machine. A global
window (``row_number().over(Window.orderBy(...))``) would pull every row into one task,
so positions are computed in three distributed steps instead:

1. range-partition the rows by the order key and sort inside each partition;
2. number the rows inside their partition (the low bits of
   ``monotonically_increasing_id`` are exactly that index once the partition is sorted);
3. count the rows per partition, turn the counts into running offsets (one row per
   partition, so the table is bounded by the partition count and safe to broadcast) and
   add the offset to each local index.

The numbered table is checkpointed to the shared checkpoint folder before the counts are
taken, so both steps see the same partitioning even if an executor is lost and a task
is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def with_position(df: DataFrame, order_by: Sequence[str], name: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """Add a zero-based BIGINT position in the order of ``order_by`` (which must be unique)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    keys = [F.col(c) for c in order_by]
    numbered = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )


def row_at(df: DataFrame, position: int, order_by: Sequence[str]) -> DataFrame:
    """The row at a zero-based position; no row if the table is shorter.

    A small position is served by a bounded top-(position + 1) sort, which Spark runs
    as a per-partition top-k; large positions use the distributed numbering.
    """
    if position < 100_000:
        return df.orderBy(*order_by).offset(position).limit(1)
    return with_position(df, order_by).where(F.col("position") == position).drop("position")


def slice_rows(df: DataFrame, start: int, stop: int, step: int, order_by: Sequence[str],
               keep_position: bool = True) -> DataFrame:
    """Rows at positions start, start + step, ... below ``stop`` (stop excluded)."""
    if step <= 0:
        raise ValueError("step must be positive")
    positioned = with_position(df, order_by)
    picked = positioned.where(
        (F.col("position") >= start) & (F.col("position") < stop)
        & (((F.col("position") - start) % step) == 0)
    )
    return picked if keep_position else picked.drop("position")


def slice_by_key(df: DataFrame, key: str, lo, hi, step: int) -> DataFrame:
    """Rows with ``lo <= key <= hi`` (both ends included), keeping every step-th of them.

    The range filter is pushed to the scan first, so only the range is numbered.
    """
    if step <= 0:
        raise ValueError("step must be positive")
    in_range = df.where(F.col(key).between(lo, hi))
    positioned = with_position(in_range, [key], name="_pos")
    return positioned.where((F.col("_pos") % step) == 0).drop("_pos")


def fold_of_position(position, n, k):
    """Chunk number of a zero-based position when n rows are cut into k contiguous chunks,
    the first ``n mod k`` chunks holding one more row. Works on Columns."""
    q = F.floor(n / k)
    r = n % k
    big = r * (q + 1)
    return F.when(position < big, F.floor(position / (q + 1))).otherwise(
        r + F.floor(F.try_divide(position - big, q))
    ).cast("int")

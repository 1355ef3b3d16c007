"""Global ordering with 1-based positions, without gathering rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def with_positions(df: DataFrame, order: Sequence[Column], position_col: str = "position",
                   num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position following ``order`` over the whole frame.

    Rows are range-partitioned and sorted within partitions; each row's rank
    inside its partition comes from ``monotonically_increasing_id`` and each
    partition's offset from the per-partition row counts (one row per
    partition, so that side is small by construction). The sorted frame is
    checkpointed once so both uses see the same partitioning.
    """
    n = num_partitions or df.sparkSession.sparkContext.defaultParallelism
    sorted_df = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                 .withColumn("_rid", F.monotonically_increasing_id()))
    sorted_df = sorted_df.checkpoint()
    pid = F.shiftright("_rid", _LOCAL_BITS)
    counts = sorted_df.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    out = sorted_df.join(F.broadcast(offsets), pid == F.col("_pid"))
    return out.withColumn(position_col, (F.coalesce("_off", F.lit(0)) + local + 1).cast("int")) \
        .drop("_rid", "_pid", "_off")


def top_k(df: DataFrame, order: Sequence[Column], k: int, position_col: str = "position") -> DataFrame:
    """The first ``k`` rows of ``order`` with positions 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k and a merge of at
    most k rows per partition; only those k rows are numbered together.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position_col, F.row_number().over(Window.orderBy(*order)))

"""Orders that are part of a result: positions under a total order and top-n previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.workspace import work_root

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def top_n(df: DataFrame, order: list[Column], n: int, position: str = "position",
          position_type: str = "int") -> DataFrame:
    """The first ``n`` rows under ``order`` with their 1-based position.

    ``orderBy(...).limit(n)`` plans as a top-k (each task keeps ``n`` rows), so only ``n`` rows
    per task travel; the position is then numbered over at most ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).cast(position_type).alias(position), "*")


def with_position(df: DataFrame, order: list[Column], position: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Every row with its 1-based position under a total ``order``, computed without a single task.

    The rows are range-partitioned and sorted by ``order``. Each row's index inside its partition
    comes from ``monotonically_increasing_id`` (taken right after the sort); the number of rows in
    each earlier partition is a small table (one row per partition) that is summed and broadcast.
    The sorted rows are checkpointed to the shared work folder first, so both uses see the very
    same partitions even if a task or executor is lost and recomputed.
    """
    work_root(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order).withColumn("__mid", F.monotonically_increasing_id())
    ranged = ranged.withColumn("__part", F.shiftright(F.col("__mid"), _INDEX_BITS)).checkpoint(eager=True)
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__base"),
    )
    local = F.col("__mid") - F.shiftleft(F.col("__part"), _INDEX_BITS)
    out = ranged.join(F.broadcast(offsets), "__part", "left").select(
        (F.coalesce(F.col("__base"), F.lit(0)) + local + F.lit(1)).cast("bigint").alias(position),
        *[F.col(c) for c in df.columns],
    )
    return out

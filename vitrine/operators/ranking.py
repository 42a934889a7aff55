"""A global 1-based row number without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here the rows are range-partitioned on the sort key (Spark samples the key to
pick balanced boundaries, so even a heavily repeated value spreads over
tasks), numbered within each range, and shifted by the row counts of the
ranges before it. The offsets table has one row per range partition, a size
bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import materialize


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_index", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's 1-based position in ``order`` (which must be a total order).

    Without ``partitions`` the range count is left to adaptive execution,
    which may merge adjacent ranges of a small input; merged ranges stay in
    order, so the numbering is unchanged.
    """
    ranged = (
        df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ).withColumn("_part", F.spark_partition_id())
    # Stored once: range boundaries are sampled anew each time a plan runs, so rows
    # and offsets must come from the same run.
    local = materialize(ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))))
    counts = local.groupBy("_part").agg(F.max("_local").alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )

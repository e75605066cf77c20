"""Presentation order as a position column, computed without one big task.

A global ``row_number()`` window would move every row into one partition.
Instead the rows are range-partitioned and sorted by Spark, each partition
counts its rows, the (small, one row per partition) counts are turned into
starting offsets, and each row's position is its offset plus its index within
the partition.  The only data brought together is one count per partition.

The tagged rows are checkpointed to the shared checkpoint folder, so that the
counts and the positions are taken from one and the same partitioning even if
an executor is lost and work is redone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breakline.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Add a 1-based position in the total order ``order``.

    Rows equal under ``order`` get consecutive positions in some order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # A random last key spreads rows that tie on the whole order (for example
    # many identical copies) over the range partitions instead of one task;
    # tied rows may take their positions in any order anyway.
    tagged = (
        df.orderBy(*order, F.rand(17))
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local_index = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local_index + 1).cast("bigint"))
        .drop("_part", "_row", "_offset")
    )


def sort_summary_order() -> list[Column]:
    """Oldest day first, most damage first, then keys ascending (nulls first)."""
    return [
        F.col("biz_date").asc_nulls_first(),
        F.col("damaged").desc_nulls_last(),
        F.col("province").asc_nulls_first(),
        F.col("center").asc_nulls_first(),
        F.col("route").asc_nulls_first(),
    ]


def sort_rates_order() -> list[Column]:
    """Newest day first, highest rate first with null rates on top.

    Keys, then volume, break ties; the change breaks the last ties between
    repeated rows so that positions are reproducible.
    """
    return [
        F.col("biz_date").desc_nulls_first(),
        F.col("rate").desc_nulls_first(),
        F.col("province").asc_nulls_first(),
        F.col("center").asc_nulls_first(),
        F.col("route").asc_nulls_first(),
        F.col("volume").desc_nulls_first(),
        F.col("change_pct").asc_nulls_first(),
    ]

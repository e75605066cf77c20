"""Values that fill a suspicious share of a column.

A mergeable frequent-items sketch of value hashes finds the candidates of all
columns in one scan.  They are at most about ``1 / share`` per column, and a
second scan counts exactly those.  Values that are nearly all different, such
as waybills, are never shuffled.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breakline.session import materialize


def frequent_values(table: DataFrame, share: float = 0.001) -> DataFrame:
    """``(column_name, value, rows, table_rows)`` for text columns.

    A value is listed if at least ``share`` of the table's rows hold it; counts
    are exact.  Text is compared as it stands.  Nulls are no value; an empty
    table gives no rows.
    """
    texts = [name for name, kind in table.dtypes if kind == "string"]
    # The sketch is off by at most 3.5 / tracked of the rows: under a tenth of the share.
    tracked, most = min(ceil(35 / share), 1_000_000), ceil(1.2 / share)
    hashed = table.select(*(F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c) for c in texts))
    sketches = [F.expr(f"approx_top_k(`{c}`, {most}, {tracked})").alias(c) for c in texts]
    found = materialize(hashed.agg(F.count(F.lit(1)).alias("table_rows"), *sketches))
    per_column = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("items")) for c in texts))
    candidates = (
        found.select("table_rows", F.explode(per_column).alias("c"))
        .select("table_rows", "c.column_name", F.explode("c.items").alias("i"))
        .where(F.col("i.count") / F.col("table_rows") >= share)
        .select("table_rows", "column_name", F.col("i.item").alias("hash"))
    )
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in texts))
    each = table.select(F.explode(values).alias("v")).select("v.*").where("value is not null")
    # At most 1.2 / share candidates per column, so they can be sent to every task.
    return (
        each.withColumn("hash", F.xxhash64("value"))
        .join(F.broadcast(candidates), ["column_name", "hash"])
        .groupBy("column_name", "value", "table_rows")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") / F.col("table_rows") >= share)
        .select("column_name", "value", "rows", "table_rows")
    )

"""Top routes by damage rate per business day.

``row_number() <= k`` over a per-day window lets Spark keep only the top k
rows of each day within every task before the shuffle (window group limit),
so the shuffle carries at most k rows per day and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_K = 10


def top_routes(route_rates: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` route rows with the highest rate on each day.

    Rows without a rate are left out.  Ties on rate go to more damage, then
    to the keys in ascending order.
    """
    w = Window.partitionBy("biz_date").orderBy(
        F.col("rate").desc(),
        F.col("damaged").desc(),
        F.col("province").asc_nulls_first(),
        F.col("center").asc_nulls_first(),
        F.col("route").asc_nulls_first(),
        F.col("volume").asc_nulls_first(),
    )
    return (
        route_rates.where(F.col("rate").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("biz_date", "rank", "province", "center", "route", "volume", "damaged", "rate")
    )

"""Runs of days on which a route's damage rate is above its center's threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def center_thresholds(rated: DataFrame, percent: int = 90) -> DataFrame:
    """Per center, the rate at position ``ceil(percent / 100 * n)`` of its ``n`` rates.

    Exact: equal rates are counted first, so the running count passes over a
    center's distinct rates only, in whole numbers.
    """
    counted = rated.groupBy("center", "rate").agg(F.count(F.lit(1)).alias("n"))
    center = Window.partitionBy("center")
    so_far = F.sum("n").over(center.orderBy("rate").rowsBetween(Window.unboundedPreceding, 0))
    placed = counted.select("center", "rate", so_far.alias("so_far"), F.sum("n").over(center).alias("total"))
    reached = placed.where(F.col("so_far") * 100 >= F.col("total") * percent)
    return reached.groupBy("center").agg(F.min("rate").alias("threshold"))


def alert_runs(route_rates: DataFrame, percent: int = 90) -> DataFrame:
    """Longest unbroken runs of alert days per center and route.

    An alert day has at least one rate strictly above the center's threshold;
    a calendar day without one ends the run.  Rows without a center or rate
    are ignored.  ``route_rates`` is read twice.
    """
    rated = route_rates.where(F.col("center").isNotNull() & F.col("rate").isNotNull())
    days = (
        rated.join(center_thresholds(rated, percent), "center")
        .where(F.col("rate") > F.col("threshold"))
        .groupBy("center", "route", "threshold", "biz_date")
        .agg(F.max("rate").alias("rate"))
    )
    # Consecutive days keep the same distance to their position.
    position = F.row_number().over(Window.partitionBy("center", "route").orderBy("biz_date"))
    return (
        days.withColumn("run", F.date_sub("biz_date", position))
        .groupBy("center", "route", "run", "threshold")
        .agg(
            F.min("biz_date").alias("first_day"),
            F.max("biz_date").alias("last_day"),
            F.count(F.lit(1)).alias("days"),
            F.max("rate").alias("peak_rate"),
        )
        .select("center", "route", "first_day", "last_day", "days", "peak_rate", "threshold")
    )

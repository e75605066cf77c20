"""Approximate aggregates: mergeable sketches computed partially per task.

Both sketches aggregate map-side and merge after the shuffle, so a center
holding a large share of the rows costs one sketch per task, not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breakline.functions import exact_day, month_text, normalize_waybill

# Quantile sketch accuracy: the rank error is at most n / ACCURACY.
QUANTILE_ACCURACY = 10000
# Base-2 logarithm of the distinct-count sketch's size: an error of about 0.8%
# for large groups, and next to none for small ones.
DISTINCT_SKETCH_BITS = 14


def rate_quantiles(route_rates: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per center: exact count and approximate median and 90th percentile of rates."""
    rated = route_rates.where(F.col("center").isNotNull() & F.col("rate").isNotNull())
    q = F.percentile_approx(F.col("rate").cast("double"), [0.5, 0.9], accuracy)
    return (
        rated.groupBy("center")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("center", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def distinct_waybills(damage: DataFrame, bits: int = DISTINCT_SKETCH_BITS) -> DataFrame:
    """Approximate distinct damaged waybills per center and month of exact days."""
    rows = damage.withColumn("biz_date", exact_day("biz_date")).where(
        F.col("biz_date").isNotNull() & F.col("center").isNotNull()
    )
    return rows.groupBy("center", month_text("biz_date").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(normalize_waybill("waybill_no"), bits)).alias("waybills")
    )


def daily_waybills(damage: DataFrame, bits: int = DISTINCT_SKETCH_BITS) -> DataFrame:
    """A mergeable summary of the damaged waybills of each center and exact day."""
    rows = damage.withColumn("biz_date", exact_day("biz_date")).where(
        F.col("biz_date").isNotNull() & F.col("center").isNotNull()
    )
    sketch = F.hll_sketch_agg(normalize_waybill("waybill_no"), bits)
    return rows.groupBy("center", "biz_date").agg(sketch.alias("waybills"))


def waybills_in_period(days: int) -> Column:
    """Distinct waybills in the ``days`` calendar days up to each row's day.

    An expression over the rows of :func:`daily_waybills`.
    """
    period = Window.partitionBy("center").orderBy(F.unix_date("biz_date")).rangeBetween(1 - days, 0)
    return F.hll_sketch_estimate(F.hll_union_agg("waybills").over(period))


def rate_alerts(route_rates: DataFrame, quantiles: DataFrame) -> DataFrame:
    """Route rows whose rate exceeds their center's 90th-percentile rate.

    ``quantiles`` has one row per center (from :func:`rate_quantiles`), so
    the join is many-to-one and adds no rows.
    """
    thresholds = quantiles.select("center", "p90")
    return (
        route_rates.where(F.col("rate").isNotNull())
        .join(thresholds, "center")
        .where(F.col("rate").cast("double") > F.col("p90"))
        .select("biz_date", "province", "center", "route", "volume", "damaged", "rate", "p90")
    )

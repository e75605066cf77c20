"""Monthly scorecard of the centers that damage is reported against."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breakline.functions import decimal_ratio
from breakline.operators.clean import exact_day_rows, exclude_other_province

COUNTS = ["damaged", "reporting_centers", "volume", "complaints"]


def _by_month(raw: DataFrame, center: str) -> DataFrame:
    named = raw.transform(exact_day_rows).where(F.col(center).isNotNull())
    return named.withColumns({"month": F.substring("biz_date", 1, 7), "upstream_center": F.col(center)})


def upstream_scorecard(damage: DataFrame, volume: DataFrame, complaints: DataFrame) -> DataFrame:
    """Damage, volume, rate, rank and complaints per month and upstream center.

    Each table is reduced to one row per month and center before the three
    meet.  Distinct centers and complaints are found by grouping on them
    first, so a center with many rows is spread over its partners and
    complaints.  Ranks compare one month's centers.
    """
    keys = ["month", "upstream_center"]
    against = (
        _by_month(exclude_other_province(damage), "report_center")
        .groupBy(*keys, "center")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*keys)
        .agg(F.sum("n").alias("damaged"), F.count("center").alias("reporting_centers"))
    )
    bound = _by_month(exclude_other_province(volume), "dest_center").groupBy(*keys).agg(F.sum("volume").alias("volume"))
    charged = (
        _by_month(complaints, "center").select(*keys, "ccr_id").distinct().groupBy(*keys).agg(F.count("ccr_id").alias("complaints"))
    )
    met = against.unionByName(bound, allowMissingColumns=True).unionByName(charged, allowMissingColumns=True)
    totals = met.groupBy(*keys).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS))
    rank = F.rank().over(Window.partitionBy("month").orderBy(F.col("rate").desc_nulls_last())).cast("bigint")
    return (
        totals.withColumn("rate", decimal_ratio("damaged", "volume", 100000))
        .withColumn("rate_rank", F.when(F.col("rate").isNotNull(), rank))
        .select(*keys, "damaged", "reporting_centers", "volume", "rate", "rate_rank", "complaints")
    )

"""How much of the unloaded volume the damage rates cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breakline.functions import decimal_ratio, text_to_day


def volume_coverage(route_summary: DataFrame, clean_volume: DataFrame) -> DataFrame:
    """Per day and center: unloaded volume, and the part with a damage summary.

    A volume row is covered when its day, province and route have a summary
    row with a center.  Volumes are summed before the join, and the summary
    side is reduced to distinct keys, so no volume counts twice.
    """
    keys = ["biz_date", "province", "route"]
    summed = clean_volume.groupBy(*keys, "center").agg(F.sum("volume").alias("volume"))
    summed = summed.withColumn("biz_date", text_to_day("biz_date"))
    covered = route_summary.where(F.col("center").isNotNull()).select(*keys).distinct().withColumn("covered", F.lit(True))
    return (
        summed.join(covered, keys, "left")
        .groupBy("biz_date", "center")
        .agg(
            F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"),
            F.coalesce(F.sum(F.when(F.col("covered"), F.col("volume"))), F.lit(0)).alias("covered_volume"),
        )
        .withColumn("covered_pct", decimal_ratio("covered_volume", "volume", 100))
    )

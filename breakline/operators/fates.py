"""What becomes of every raw damage row on its way to a damage rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breakline import vocab
from breakline.functions import is_exact_form, route_key, text_to_day
from breakline.operators import rates


def damage_fates(raw_damage: DataFrame, clean_volume: DataFrame) -> DataFrame:
    """Rows per export file and fate: ``(source_file, fate, rows)``.

    The first that applies: ``bad_date``, no exact calendar day;
    ``no_province``; ``other_province``, the catch-all; ``no_volume``, no volume
    row for the route-day; ``no_rate``, volume rows without a usable volume;
    ``counted_again``, several volume rows, so that the damage enters the center
    rates more than once; ``rated``.  Rows are counted per file and route-day
    before they meet the volume.
    """
    keys = ["biz_date", "province", "route"]
    counted = (
        raw_damage.withColumn("placed", F.col("center").isNotNull())
        .groupBy("source_file", "biz_date", "province", "placed", route_key("center", "report_center").alias("route"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("biz_date", F.when(is_exact_form("biz_date"), text_to_day("biz_date")))
    )
    found = (
        rates.volume_by_route_day(clean_volume)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("found"), F.count_if(F.col("volume") != 0).alias("usable"))
        .withColumn("placed", F.lit(True))
    )
    fate = (
        F.when(F.col("biz_date").isNull(), "bad_date")
        .when(F.col("province").isNull(), "no_province")
        .when(F.col("province") == vocab.OTHER_PROVINCE, "other_province")
        .when(F.col("found").isNull(), "no_volume")
        .when(F.col("usable") == 0, "no_rate")
        .when(F.col("found") > 1, "counted_again")
        .otherwise("rated")
    )
    return (
        counted.join(found, [*keys, "placed"], "left")
        .groupBy("source_file", fate.alias("fate"))
        .agg(F.sum("rows").alias("rows"))
    )

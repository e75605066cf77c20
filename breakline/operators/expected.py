"""Damage that a route's two centers would lead one to expect.

``expected = volume * center_factor * partner_factor``, with factors that give
every center and every partner as much expected as reported damage.  They are
found by turns: first the centers' factors are set right, then the partners',
until both sums hold (iterative proportional fitting).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breakline.functions import exact_day
from breakline.operators.clean import exclude_other_province
from breakline.session import materialize

#: Turns that are planned as one job, between two looks at the error.
TURNS = 4


def _pairs(rows: DataFrame, partner: str, value: Column, name: str) -> DataFrame:
    known = rows.transform(exclude_other_province).where(exact_day("biz_date").isNotNull())
    known = known.where(F.col("center").isNotNull() & F.col(partner).isNotNull())
    return known.groupBy("center", F.col(partner).alias("partner")).agg(value.alias(name))


def expected_damage(damage: DataFrame, volume: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """Reported and expected damage of each center and partner with volume.

    ``tolerance`` is the largest error of a center's or partner's sum, as a
    share of its reported damage.  The raw tables are summed to one row per
    pair first; the turns only work on those.  A center or partner without
    damage has factor 0.
    """
    unloaded = _pairs(volume, "dest_center", F.sum("volume"), "volume").where("volume > 0")
    reported = _pairs(damage, "report_center", F.count(F.lit(1)), "damaged")
    by_center, by_partner = Window.partitionBy("center"), Window.partitionBy("partner")
    rows = (
        unloaded.join(reported, ["center", "partner"], "left")
        .withColumn("damaged", F.coalesce("damaged", F.lit(0)).cast("bigint"))
        .withColumn("of_center", F.sum("damaged").over(by_center))
        .withColumn("of_partner", F.sum("damaged").over(by_partner))
        .withColumn("center_factor", F.lit(1.0))
        .withColumn("partner_factor", F.when(F.col("of_partner") > 0, 1.0).otherwise(0.0))
    )
    error = 1.0
    while error > tolerance:
        for _ in range(TURNS):
            rows = rows.withColumn("center_factor", _factor("of_center", "partner_factor", by_center))
            rows = rows.withColumn("partner_factor", _factor("of_partner", "center_factor", by_partner))
        rows = materialize(rows)
        # The partners' sums hold after their turn; only the centers' can be off.
        sums = rows.groupBy("center", "of_center").agg(F.sum(_expected()).alias("expected")).where("of_center > 0")
        error = sums.agg(F.max(F.abs(F.col("expected") / F.col("of_center") - 1))).first()[0] or 0.0
    return rows.select(
        "center", "partner", "volume", "damaged", "center_factor", "partner_factor", _expected().alias("expected")
    )


def _expected() -> Column:
    return F.col("volume") * F.col("center_factor") * F.col("partner_factor")


def _factor(total: str, other: str, group) -> Column:
    return F.when(F.col(total) > 0, F.col(total) / F.sum(F.col("volume") * F.col(other)).over(group)).otherwise(0.0)

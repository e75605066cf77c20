"""Damage rates per 100,000 unloaded parcels, with day-over-day change.

The route summary is aggregated before it meets the volume rows, so the join
sees one row per route-day on the damage side.  The join is a left equi-join
on (day, province, route); Catalyst chooses broadcast or sort-merge from the
sizes, and AQE splits a skewed key.  The change column uses one window per
entity (center and route, or center), whose groups hold one row per observed
day and so stay small however large the tables grow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breakline.functions import decimal_change, decimal_ratio, is_exact_form, text_to_day
from breakline.operators.summary import CENTER_KEYS, share_columns

ROUTE_RATE_COLUMNS = [
    "biz_date",
    "province",
    "center",
    "route",
    "volume",
    "damaged",
    "loose",
    "loose_pct",
    "rate",
    "change_pct",
]
CENTER_RATE_COLUMNS = [c for c in ROUTE_RATE_COLUMNS if c != "route"]
#: Keys of the series within which a rate is compared with the one before.
ROUTE_ENTITY, CENTER_ENTITY = ["center", "route"], ["center"]


def volume_by_route_day(clean_volume: DataFrame, sum_volume: bool = False, keep_center: bool = False) -> DataFrame:
    """Clean volume rows with ``biz_date`` as a date, exact days only.

    With ``sum_volume`` duplicate rows of one day, province and route (and
    center, with ``keep_center``) are summed first; an all-null sum is null.
    """
    keys = ["biz_date", "province", "route"] + (["center"] if keep_center else [])
    v = clean_volume.where(is_exact_form("biz_date"))
    if sum_volume:
        v = v.groupBy(*keys).agg(F.sum("volume").alias("volume"))
    return (
        v.withColumn("biz_date", text_to_day("biz_date"))
        .where(F.col("biz_date").isNotNull())
        .select(*keys, "volume")
    )


def join_volume(
    route_summary: DataFrame,
    clean_volume: DataFrame,
    match_center: bool = False,
    sum_volume: bool = False,
) -> DataFrame:
    """Attach unloaded volume to each route summary row (left join).

    A summary row matches volume rows of equal day, province and route; a
    null center matches nothing.  By default the center is not compared (so
    'A-B' + 'C' meets 'A' + 'B-C') and duplicate volume rows repeat the
    summary row; ``match_center`` and ``sum_volume`` change either rule.
    """
    v = volume_by_route_day(clean_volume, sum_volume=sum_volume, keep_center=match_center)
    s = route_summary.alias("s")
    v = v.withColumnRenamed("center", "v_center").alias("v")
    cond = (
        (F.col("s.biz_date") == F.col("v.biz_date"))
        & (F.col("s.province") == F.col("v.province"))
        & (F.col("s.route") == F.col("v.route"))
        & F.col("s.center").isNotNull()
    )
    if match_center:
        cond = cond & (F.col("s.center") == F.col("v.v_center"))
    return s.join(v, cond, "left").select(
        *[F.col(f"s.{c}") for c in ("biz_date", "province", "center", "route")],
        F.col("v.volume"),
        *[F.col(f"s.{c}") for c in ("damaged", "loose", "loose_pct")],
    )


def with_change(df: DataFrame, entity: Sequence[str]) -> DataFrame:
    """``change_pct`` against the previous observed row of the same entity.

    Rows are ordered by day, then province, then volume (nulls first).  The
    previous row is the previous observation, not the previous calendar day.
    """
    w = Window.partitionBy(*entity).orderBy(
        F.col("biz_date").asc_nulls_first(),
        F.col("province").asc_nulls_first(),
        F.col("volume").asc_nulls_first(),
    )
    return df.withColumn("change_pct", decimal_change("rate", F.lag("rate").over(w)))


def route_levels(joined: DataFrame) -> DataFrame:
    """Rate per joined route row, without its change."""
    return joined.withColumn("rate", decimal_ratio("damaged", "volume", 100000))


def route_rates(joined: DataFrame) -> DataFrame:
    """Rate per joined route row and its change within (center, route)."""
    return route_levels(joined).transform(with_change, ROUTE_ENTITY).select(*ROUTE_RATE_COLUMNS)


def center_levels(joined: DataFrame) -> DataFrame:
    """Center rates from the joined route rows, without their change.

    Volume is the sum of non-null volumes (null if none); damage and loose
    counts are sums, so damage without volume still counts.
    """
    return (
        joined.groupBy(*CENTER_KEYS)
        .agg(
            F.sum("volume").alias("volume"),
            F.sum("damaged").alias("damaged"),
            F.sum("loose").alias("loose"),
        )
        .withColumns(share_columns())
        .withColumn("rate", decimal_ratio("damaged", "volume", 100000))
    )


def center_rates(joined: DataFrame) -> DataFrame:
    """Center rates from the joined route rows, with change within the center."""
    return center_levels(joined).transform(with_change, CENTER_ENTITY).select(*CENTER_RATE_COLUMNS)


def weekly_route_rates(route_rates: DataFrame) -> DataFrame:
    """Route rates per week (weeks start on Monday), from the daily route rows.

    Damage and non-null volume are summed over the week's rows, so damage
    without volume still counts, as in the center rates; the rate is
    recomputed from the sums.
    """
    return (
        route_rates.withColumn("week_start", F.date_trunc("week", F.col("biz_date")).cast("date"))
        .groupBy("province", "center", "route", "week_start")
        .agg(
            F.countDistinct("biz_date").alias("days"),
            F.sum("volume").alias("volume"),
            F.sum("damaged").alias("damaged"),
        )
        .withColumn("rate", decimal_ratio("damaged", "volume", 100000))
    )

"""Summary and rate jobs over the raw tables of a warehouse folder.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the raw
tables, cleans every exact business day and returns the layer it computes.
The chain is declared once and Catalyst plans it end to end:

    raw damage -> clean -> route summary --+
    raw volume -> clean -------------------+-> left join -> route rates
                                                          -> center rates
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakline.operators import clean, ordering, rates, summary
from breakline.session import materialize
from breakline.sources import tables


def clean_damage_all(spark: SparkSession, base: str, fill_null: bool = False) -> DataFrame:
    """Clean damage rows of every exact business day."""
    raw = tables.damage_reports(spark, base)
    return raw.transform(clean.exact_day_rows).transform(clean.clean_damage, fill_null=fill_null)


def clean_volume_all(spark: SparkSession, base: str) -> DataFrame:
    """Clean volume rows of every exact business day."""
    raw = tables.unload_volumes(spark, base)
    return raw.transform(clean.exact_day_rows).transform(clean.clean_volume)


def route_damage_summary(spark: SparkSession, base: str) -> DataFrame:
    """Daily damaged and loose counts and loose share per province, center and route."""
    return summary.route_summary(clean_damage_all(spark, base))


def center_damage_summary(spark: SparkSession, base: str) -> DataFrame:
    """Daily damaged and loose counts and loose share per province and center."""
    return summary.center_summary(clean_damage_all(spark, base))


def join_route_volume(
    spark: SparkSession, base: str, match_center: bool = False, sum_volume: bool = False
) -> DataFrame:
    """Route summary rows with their unloaded volume (null when none)."""
    return rates.join_volume(
        route_damage_summary(spark, base),
        clean_volume_all(spark, base),
        match_center=match_center,
        sum_volume=sum_volume,
    )


def route_damage_rate(spark: SparkSession, base: str) -> DataFrame:
    """Damage per 100,000 unloaded per route-day, with day-over-day change."""
    return rates.route_rates(join_route_volume(spark, base))


def center_damage_rate(spark: SparkSession, base: str) -> DataFrame:
    """Damage per 100,000 unloaded per center-day, from the joined route rows."""
    return rates.center_rates(join_route_volume(spark, base))


def route_rate_change(spark: SparkSession, base: str) -> DataFrame:
    """Each route's rate and its percent change from the previous observed day."""
    return route_damage_rate(spark, base).select(
        "biz_date", "province", "center", "route", "volume", "rate", "change_pct"
    )


def center_rate_change(spark: SparkSession, base: str) -> DataFrame:
    """Each center's rate and its percent change from the previous observed day."""
    return center_damage_rate(spark, base).select("biz_date", "province", "center", "rate", "change_pct")


def route_rates_match_center(spark: SparkSession, base: str) -> DataFrame:
    """Route rates where volume must also belong to the same center."""
    return rates.route_rates(join_route_volume(spark, base, match_center=True))


def route_rates_summed_volume(spark: SparkSession, base: str) -> DataFrame:
    """Route rates after summing duplicate volume rows per day, province and route."""
    return rates.route_rates(join_route_volume(spark, base, sum_volume=True))


def sorted_damage_summary(spark: SparkSession, base: str) -> DataFrame:
    """Route summary with its position: oldest day first, most damage first."""
    return ordering.with_position(route_damage_summary(spark, base), ordering.sort_summary_order())


def sorted_rates(spark: SparkSession, base: str) -> DataFrame:
    """Route rates with their position: newest day first, highest rate first."""
    return ordering.with_position(route_damage_rate(spark, base), ordering.sort_rates_order())


def row_count_audit(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the raw tables and of every derived layer, for the run log.

    The route summary and the joined route rows are computed once
    (materialized) and the center layers are counted from them: a center
    summary row is a distinct (day, province, center) of the route summary,
    a center rate row one of the joined rows.  All counts come back in one
    job as a union of one-row counts.
    """
    route_summary = materialize(route_damage_summary(spark, base))
    joined = materialize(rates.join_volume(route_summary, clean_volume_all(spark, base)))
    center_keys = ["biz_date", "province", "center"]
    counted = {
        "damage_reports": tables.damage_reports(spark, base),
        "unload_volumes": tables.unload_volumes(spark, base),
        "ccr_records": tables.ccr_records(spark, base),
        "route_summary": route_summary,
        "center_summary": route_summary.select(*center_keys).distinct(),
        "route_rates": joined,
        "center_rates": joined.select(*center_keys).distinct(),
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in counted.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def severity_mix_by_center(spark: SparkSession, base: str) -> DataFrame:
    """Daily damage reports per severity and their share, per province and center."""
    return summary.severity_mix(clean_damage_all(spark, base, fill_null=True))

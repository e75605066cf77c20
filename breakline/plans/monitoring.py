"""Jobs that watch the rates and the rows behind them.

Coverage, corrections, revisions, alerts, upstream centers, expected damage,
lost rows and suspicious values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakline.operators import (
    alerts,
    clean,
    corrections,
    coverage,
    expected,
    fates,
    frequent,
    rates,
    revisions,
    scorecard,
    summary,
)
from breakline.plans import metrics
from breakline.session import materialize
from breakline.sources import tables


def center_volume_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of each center's daily unloaded volume that has a damage summary."""
    return coverage.volume_coverage(metrics.route_damage_summary(spark, base), metrics.clean_volume_all(spark, base))


def corrected_center_rates(spark: SparkSession, base: str) -> DataFrame:
    """Center rates with corrections applied and double loads removed, beside the published ones."""
    damage = corrections.latest_reports(tables.damage_reports(spark, base)).transform(clean.with_route, "report_center")
    volume = tables.unload_volumes(spark, base).transform(clean.exact_day_rows).transform(clean.with_route, "dest_center")
    joined = rates.join_volume(summary.route_summary(damage), corrections.latest_volumes(volume))
    return corrections.restated(metrics.center_damage_rate(spark, base), rates.center_rates(joined))


def route_rate_alert_history(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive days on which a route's rate was above its center's threshold."""
    route_rates = metrics.route_damage_rate(spark, base).select("biz_date", "center", "route", "rate")
    return alerts.alert_runs(materialize(route_rates))


def upstream_center_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Monthly damage, volume, rate, rank and complaints of upstream centers."""
    return scorecard.upstream_scorecard(
        tables.damage_reports(spark, base), tables.unload_volumes(spark, base), tables.ccr_records(spark, base)
    )


def center_rate_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Every value that a center's daily rate had as exports arrived."""
    return revisions.center_rate_revisions(
        tables.damage_reports(spark, base).transform(clean.with_route, "report_center"),
        tables.unload_volumes(spark, base).transform(clean.with_route, "dest_center"),
    )


def route_expected_damage(spark: SparkSession, base: str) -> DataFrame:
    """Damage per center and partner beside what both centers' records suggest."""
    return expected.expected_damage(tables.damage_reports(spark, base), tables.unload_volumes(spark, base))


def trace_damage_rows(spark: SparkSession, base: str) -> DataFrame:
    """How many damage rows of each export file reach a rate, and where the others drop out."""
    return fates.damage_fates(tables.damage_reports(spark, base), metrics.clean_volume_all(spark, base))


def frequent_raw_values(spark: SparkSession, base: str, share: float = 0.001) -> DataFrame:
    """Values that at least ``share`` of a raw table's rows hold in a text column."""
    parts = [
        frequent.frequent_values(tables.read_table(spark, base, name), share).select(F.lit(name).alias("table_name"), "*")
        for name in (tables.DAMAGE, tables.VOLUME, tables.COMPLAINTS)
    ]
    return reduce(DataFrame.unionByName, parts).select("table_name", "column_name", "value", "rows", "table_rows")

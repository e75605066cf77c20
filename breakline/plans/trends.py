"""Jobs over periods longer than a day: rolling rates, monthly totals, distinct parcels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from breakline.operators import sketches, trends
from breakline.plans import layers, metrics
from breakline.sinks.warehouse import Warehouse
from breakline.sources import tables

WAYBILLS = "daily_waybills"


def rolling_center_rates(spark: SparkSession, base: str) -> DataFrame:
    """Each center's damage rate over the last seven days, for every day."""
    return trends.rolling_rates(metrics.center_damage_rate(spark, base))


def rate_totals_by_level(spark: SparkSession, base: str) -> DataFrame:
    """Monthly damage rates of the network, each province, each center and each route."""
    return trends.rate_totals(metrics.route_damage_rate(spark, base))


def store_daily_waybills(wh: Warehouse, damage: DataFrame) -> None:
    """Store one small summary of waybills per center and day."""
    wh.full_refresh(WAYBILLS, sketches.daily_waybills(damage))


def waybills_any_period(spark: SparkSession, base: str) -> DataFrame:
    """Distinct damaged parcels per center over 7 and 30 days, from stored summaries alone."""
    wh = layers.fresh_warehouse(spark, "waybills")
    store_daily_waybills(wh, tables.damage_reports(spark, base))
    counts = {f"waybills_{n}d": sketches.waybills_in_period(n) for n in (7, 30)}
    return wh.read(WAYBILLS).select("center", "biz_date", *(c.alias(name) for name, c in counts.items()))

"""Report jobs: period totals, long and wide date reports, report order.

Totals are taken over the whole rate table (the caller restricts the period
by filtering the rates first, as ``month_route_report`` does).  One route or
center name seen under two provinces shares one total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakline.functions import day_text, exact_day, month_text
from breakline.operators import clean, ordering, rates, reports, summary
from breakline.plans import metrics
from breakline.sources import tables

ROUTE_KEYS = ["province", "center", "route"]
CENTER_KEYS = ["province", "center"]


def route_period_totals(spark: SparkSession, base: str) -> DataFrame:
    """Volume, damage and rate per route name over the whole route rate table."""
    return reports.period_totals(metrics.route_damage_rate(spark, base), "route")


def center_period_totals(spark: SparkSession, base: str) -> DataFrame:
    """Volume, damage and rate per center name over the whole center rate table."""
    return reports.period_totals(metrics.center_damage_rate(spark, base), "center")


def route_rate_report_long(spark: SparkSession, base: str) -> DataFrame:
    """The route report's cells, one row per route and day, with route totals."""
    return reports.report_long(metrics.route_damage_rate(spark, base), ROUTE_KEYS, "route")


def center_rate_report_long(spark: SparkSession, base: str) -> DataFrame:
    """The center report's cells, one row per center and day, with center totals."""
    return reports.report_long(metrics.center_damage_rate(spark, base), CENTER_KEYS, "center")


def distinct_report_dates(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct days of the route rates: the report's date columns."""
    days = reports.report_dates(metrics.route_damage_rate(spark, base))
    return ordering.with_position(days, [F.col("biz_date").asc()]).select(
        "biz_date", "pos", day_text("biz_date").alias("label")
    )


def latest_month(rates: DataFrame) -> DataFrame:
    """One row: the latest ``yyyy-MM`` month present in ``rates``."""
    return rates.agg(F.max(month_text("biz_date")).alias("month"))


def month_rates(rates: DataFrame, month: str | None = None) -> DataFrame:
    """Rate rows of one calendar month (``yyyy-MM``); the latest by default."""
    tagged = rates.withColumn("month", month_text("biz_date"))
    if month is not None:
        return tagged.where(F.col("month") == F.lit(month)).drop("month")
    # The latest month is a one-row table, so broadcasting it is always safe.
    return tagged.join(F.broadcast(latest_month(rates)), "month").drop("month")


def latest_summary_month(raw_damage: DataFrame) -> str | None:
    """The latest ``yyyy-MM`` month holding a summarised damage row.

    One scalar from a two-column scan; the rows it considers are those the
    summaries keep (exact day, a real province).
    """
    rows = clean.exclude_other_province(raw_damage).where(exact_day("biz_date").isNotNull())
    return rows.select(F.max(F.substring("biz_date", 1, 7))).first()[0]


def month_route_report(spark: SparkSession, base: str, month: str | None = None) -> DataFrame:
    """Route report for one calendar month: totals and day rates of that month only.

    ``month`` is ``yyyy-MM``; by default the latest month with damage.  A
    month's rates, day rates and totals depend on that month's rows alone
    (the day-over-day change is not part of this report), so the month is
    applied to both raw scans as a prefix filter that the Parquet reader
    uses to skip data.
    """
    raw_damage, raw_volume = tables.damage_reports(spark, base), tables.unload_volumes(spark, base)
    month = month or latest_summary_month(raw_damage) or ""
    prefix = F.col("biz_date").startswith(month + "-")
    dmg = clean.clean_damage(clean.exact_day_rows(raw_damage.where(prefix)))
    vol = clean.clean_volume(clean.exact_day_rows(raw_volume.where(prefix)))
    route_rates = rates.route_rates(rates.join_volume(summary.route_summary(dmg), vol))
    return reports.report_long(route_rates, ROUTE_KEYS, "route")


def sorted_reports(spark: SparkSession, base: str) -> DataFrame:
    """Report keys in ascending province, center, route order with positions."""
    keys = route_rate_report_long(spark, base).select(*ROUTE_KEYS).distinct()
    return ordering.with_position(keys, [F.col(k).asc() for k in ROUTE_KEYS])


def route_report_wide(spark: SparkSession, base: str) -> DataFrame:
    """Wide route report: keys, route totals, one mean-rate column per day."""
    return reports.pivot_report(metrics.route_damage_rate(spark, base), ROUTE_KEYS, "route")


def center_report_wide(spark: SparkSession, base: str) -> DataFrame:
    """Wide center report: keys, center totals, one mean-rate column per day."""
    return reports.pivot_report(metrics.center_damage_rate(spark, base), CENTER_KEYS, "center")


def route_rate_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Route damage rates per week, from the daily route rates."""
    return rates.weekly_route_rates(metrics.route_damage_rate(spark, base))

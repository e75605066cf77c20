"""Data-quality, complaint and sketch jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from breakline.functions import date_form
from breakline.operators import audits, complaints, ranking, sketches
from breakline.operators.clean import exact_day_rows
from breakline.plans import layers, metrics
from breakline.session import materialize
from breakline.sources import tables


def late_day_rows(spark: SparkSession, base: str) -> DataFrame:
    """Days of either table that received rows after their first export."""
    dmg = audits.late_rows(tables.damage_reports(spark, base), "damage")
    vol = audits.late_rows(tables.unload_volumes(spark, base), "volume")
    return dmg.unionByName(vol)


def late_rows_backfill_days(spark: SparkSession, base: str) -> DataFrame:
    """Days that received late rows, recleaned by a backfill of exactly those days.

    The late days (at most one per calendar day) are collected, handed to
    the backfill, and the audit rows are returned.
    """
    # Small (one row per table and day) and read twice: kept rather than recomputed.
    late = materialize(late_day_rows(spark, base))
    days = sorted({r["biz_date"].isoformat() for r in late.select("biz_date").distinct().collect()})
    wh = layers.fresh_warehouse(spark, "late-backfill")
    layers.backfill_days(wh, tables.damage_reports(spark, base), tables.unload_volumes(spark, base), days)
    return late


def damage_duplicate_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per damage export file: rows, exact repeats, reports also in another file."""
    return audits.duplicate_audit(tables.damage_reports(spark, base))


def volume_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Clean volume route-days stored more than once."""
    return audits.duplicate_volume_keys(metrics.clean_volume_all(spark, base))


def damage_without_volume(spark: SparkSession, base: str) -> DataFrame:
    """Route summary rows that find no volume row."""
    return audits.damage_without_volume(metrics.route_damage_summary(spark, base), metrics.clean_volume_all(spark, base))


def volume_without_damage(spark: SparkSession, base: str) -> DataFrame:
    """Clean volume route-days without a damage summary row."""
    return audits.volume_without_damage(metrics.route_damage_summary(spark, base), metrics.clean_volume_all(spark, base))


def missing_value_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per exact day and descriptive column: counts of each missing-value form."""
    return audits.missing_value_profile(tables.damage_reports(spark, base))


def quarantine_dates(wh, raws: dict[str, DataFrame]) -> DataFrame:
    """Write each raw table's rows that are not exact to ``quarantine_<name>``.

    Returns rows per form of business-day text for every table, counted by
    an observation on that same write, so each raw table is read once.
    """
    spark = wh.spark
    counts = []
    for name, raw in raws.items():
        formed = raw.withColumn("date_form", date_form("biz_date"))
        # The table is created first, so that the write below is the one
        # action the observation sees.
        wh.create(f"quarantine_{name}", formed)
        seen = Observation(f"forms_{name}")
        observed = formed.observe(seen, *[F.count_if(F.col("date_form") == f).alias(f) for f in audits.DATE_FORMS])
        wh.append(f"quarantine_{name}", observed.where(F.col("date_form") != "exact"))
        counts += [(name, f, n) for f, n in seen.get.items() if n > 0]
    return spark.createDataFrame(counts, "table_name string, form string, rows bigint")


def date_form_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rows per form of business-day text in each raw table, quarantining the rest.

    Rows that are not exact never reach the clean layer; they are written to
    one quarantine table per raw table, with their form, to be inspected.
    """
    raws = {
        tables.DAMAGE: tables.damage_reports(spark, base),
        tables.VOLUME: tables.unload_volumes(spark, base),
        tables.COMPLAINTS: tables.ccr_records(spark, base),
    }
    return quarantine_dates(layers.fresh_warehouse(spark, "quarantine"), raws)


def province_reassigned_centers(spark: SparkSession, base: str) -> DataFrame:
    """Centers seen under more than one province."""
    return audits.reassigned_centers(exact_day_rows(tables.damage_reports(spark, base)))


def route_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Route strings built from more than one distinct pair of names."""
    dmg = tables.damage_reports(spark, base).select("center", F.col("report_center").alias("partner"))
    vol = tables.unload_volumes(spark, base).select("center", F.col("dest_center").alias("partner"))
    return audits.route_key_collisions(dmg.unionByName(vol))


def ccr_damage_match(spark: SparkSession, base: str) -> DataFrame:
    """Per complaint: damage reports sharing its waybill and the earliest report time."""
    return complaints.match_damage(tables.ccr_records(spark, base), tables.damage_reports(spark, base))


def ccr_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct complaints per exact day, center and complaint type."""
    return complaints.daily_counts(tables.ccr_records(spark, base))


def approx_center_rate_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of each center's route rates."""
    return sketches.rate_quantiles(metrics.route_damage_rate(spark, base))


def approx_distinct_damaged_waybills(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct damaged waybills per center and month."""
    return sketches.distinct_waybills(tables.damage_reports(spark, base))


def top_routes_by_rate(spark: SparkSession, base: str) -> DataFrame:
    """The ten route rows with the highest damage rate on each business day."""
    return ranking.top_routes(metrics.route_damage_rate(spark, base))


def route_rate_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Route-days whose damage rate is above their center's 90th-percentile rate."""
    route_rates = materialize(metrics.route_damage_rate(spark, base))
    return sketches.rate_alerts(route_rates, sketches.rate_quantiles(route_rates))


def complaint_response_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per center and month: how long after a damage report its complaint came."""
    return complaints.response_lag(tables.ccr_records(spark, base), tables.damage_reports(spark, base))

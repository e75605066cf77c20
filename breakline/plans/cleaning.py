"""Cleaning jobs: one business day of raw rows into the clean columns.

A day is chosen by exact text equality, which Spark pushes into the Parquet
scan.  When no day is given the most recent exact business day in the table
is cleaned; that single value is the only thing brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakline import vocab
from breakline.functions import exact_day, fill_label, loose_day, route_key, route_key_strict
from breakline.operators import clean
from breakline.plans import layers
from breakline.sources import tables


def latest_day(raw: DataFrame) -> str | None:
    """The most recent exact ``yyyy-MM-dd`` business day of a raw table."""
    row = raw.select(F.max(F.when(exact_day("biz_date").isNotNull(), F.col("biz_date"))).alias("d")).first()
    return row["d"] if row else None


def _day(raw: DataFrame, day: str | None) -> str:
    return day if day is not None else (latest_day(raw) or "")


def clean_damage_day(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    """One business day of damage rows in the nine clean columns."""
    raw = tables.damage_reports(spark, base)
    return clean.clean_damage_day(raw, _day(raw, day))


def clean_volume_day(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    """One business day of volume rows with route in place of dest_center."""
    raw = tables.unload_volumes(spark, base)
    return clean.clean_volume_day(raw, _day(raw, day))


def filter_business_day(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    """Raw damage rows whose biz_date text equals the day exactly."""
    raw = tables.damage_reports(spark, base)
    return clean.filter_day(raw, _day(raw, day)).select("report_id", "biz_date", "center", "source_file")


def fill_missing_label(spark: SparkSession, base: str) -> DataFrame:
    """Every damage row with 'NaN' labelled missing in the four descriptive columns."""
    raw = tables.damage_reports(spark, base)
    return raw.select("report_id", *[fill_label(c).alias(c) for c in vocab.LABEL_COLUMNS])


def clean_damage_fill_null(spark: SparkSession, base: str) -> DataFrame:
    """As ``fill_missing_label``, but nulls are labelled missing as well."""
    raw = tables.damage_reports(spark, base)
    return raw.select("report_id", *[fill_label(c, fill_null=True).alias(c) for c in vocab.LABEL_COLUMNS])


def build_route_key(spark: SparkSession, base: str) -> DataFrame:
    """Route key of every damage row; a missing name counts as empty."""
    raw = tables.damage_reports(spark, base)
    return raw.select("report_id", route_key("center", "report_center").alias("route"))


def build_route_key_strict(spark: SparkSession, base: str) -> DataFrame:
    """Older route key of every volume row; null when either name is null."""
    raw = tables.unload_volumes(spark, base)
    return raw.select("volume_id", route_key_strict("center", "dest_center").alias("route"))


def exclude_other_province(spark: SparkSession, base: str) -> DataFrame:
    """Damage rows without the catch-all province (and without null provinces)."""
    raw = tables.damage_reports(spark, base)
    return raw.transform(clean.exclude_other_province).select("report_id", "province")


def parse_business_date(spark: SparkSession, base: str) -> DataFrame:
    """Every damage row's business day read as a date, and whether it parsed.

    Whole rows whose day does not parse are written to a quarantine table.
    """
    raw = tables.damage_reports(spark, base)
    unread = raw.where(loose_day("biz_date").isNull())
    layers.fresh_warehouse(spark, "dates").append("quarantine_damage_reports", unread)
    return raw.select(
        "report_id", "biz_date", loose_day("biz_date").alias("biz_day")
    ).withColumn("valid", F.col("biz_day").isNotNull())

"""Cleaning raw export rows into the clean (day-partitioned) layer.

The clean layer keeps ``biz_date`` as text, replaces the partner center with
the route key and labels missing descriptive values.  Nothing is
deduplicated: a file loaded twice counts twice, as in the raw tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breakline import vocab
from breakline.functions import exact_day, fill_label, route_key, route_key_strict

DAMAGE_CLEAN_COLUMNS = [
    "biz_date",
    "province",
    "center_code",
    "center",
    "route",
    "severity",
    "bagged",
    "product_type",
    "repacked",
]
VOLUME_CLEAN_COLUMNS = ["biz_date", "province", "center_code", "center", "route", "volume"]


def filter_day(df: DataFrame, day: str, column: str = "biz_date") -> DataFrame:
    """Rows whose business-day text equals ``day`` exactly (pushed to the scan)."""
    return df.where(F.col(column) == F.lit(day))


def filter_days(df: DataFrame, days: Sequence[str], column: str = "biz_date") -> DataFrame:
    """Rows whose business-day text is one of ``days`` exactly."""
    return df.where(F.col(column).isin(list(days)))


def exact_day_rows(df: DataFrame, column: str = "biz_date") -> DataFrame:
    """Rows whose business day is a zero-padded ``yyyy-MM-dd`` calendar date."""
    return df.where(exact_day(column).isNotNull())


def fill_missing_labels(
    df: DataFrame, columns: Sequence[str] = tuple(vocab.LABEL_COLUMNS), fill_null: bool = False
) -> DataFrame:
    """Label the exact text 'NaN' (and null, with ``fill_null``) as missing."""
    return df.withColumns({c: fill_label(c, fill_null=fill_null) for c in columns})


def with_route(df: DataFrame, partner: str, strict: bool = False, origin: str = "center") -> DataFrame:
    """Add ``route`` from the center and its partner center."""
    key = route_key_strict(origin, partner) if strict else route_key(origin, partner)
    return df.withColumn("route", key)


def exclude_other_province(df: DataFrame, column: str = "province") -> DataFrame:
    """Drop the catch-all province; a null province is dropped with it."""
    return df.where(F.col(column) != F.lit(vocab.OTHER_PROVINCE))


def clean_damage(raw: DataFrame, fill_null: bool = False) -> DataFrame:
    """Damage rows in the nine clean columns, route in place of report_center."""
    return (
        raw.transform(with_route, "report_center")
        .transform(fill_missing_labels, fill_null=fill_null)
        .select(*DAMAGE_CLEAN_COLUMNS)
    )


def clean_volume(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Volume rows in six clean columns, route in place of dest_center."""
    return raw.transform(with_route, "dest_center", strict=strict).select(*VOLUME_CLEAN_COLUMNS)


def clean_damage_day(raw: DataFrame, day: str, fill_null: bool = False) -> DataFrame:
    """One business day of clean damage rows; repeats kept."""
    return raw.transform(filter_day, day).transform(clean_damage, fill_null=fill_null)


def clean_volume_day(raw: DataFrame, day: str, strict: bool = False) -> DataFrame:
    """One business day of clean volume rows; repeats kept."""
    return raw.transform(filter_day, day).transform(clean_volume, strict=strict)

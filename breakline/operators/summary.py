"""Daily damage summaries per route and per center.

One pass over the clean damage rows: the aggregation is partial on each
input split (map-side combine), so a hot center holding a large share of the
rows costs one partial row per task and key, not a skewed shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breakline import vocab
from breakline.functions import decimal_ratio, is_exact_form, text_to_day
from breakline.operators.clean import exclude_other_province

ROUTE_KEYS = ["biz_date", "province", "center", "route"]
CENTER_KEYS = ["biz_date", "province", "center"]


def share_columns(damaged: str = "damaged", loose: str = "loose") -> dict:
    """``loose_pct`` = loose * 100 / damaged, 2 places, halves away from zero."""
    return {"loose_pct": decimal_ratio(loose, damaged, 100, result="decimal(5,2)")}


def damage_summary(clean: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Damaged and loose counts and loose share per day and ``keys``.

    ``clean`` holds clean damage rows with a text ``biz_date``; rows whose
    day is not an exact ``yyyy-MM-dd`` date and the catch-all province are
    left out.  ``biz_date`` becomes a date.  A null center is its own group.
    """
    other = [k for k in keys if k != "biz_date"]
    # Grouped by the day text; each exact text is one date, parsed per group.
    return (
        clean.transform(exclude_other_province)
        .where(is_exact_form("biz_date"))
        .groupBy("biz_date", *other)
        .agg(
            F.count(F.lit(1)).alias("damaged"),
            F.count_if(F.col("bagged") == F.lit(vocab.LOOSE)).alias("loose"),
        )
        .withColumn("biz_date", text_to_day("biz_date"))
        .where(F.col("biz_date").isNotNull())
        .withColumns(share_columns())
    )


def route_summary(clean: DataFrame) -> DataFrame:
    """Summary per day, province, center and route."""
    return damage_summary(clean, ROUTE_KEYS)


def center_summary(clean: DataFrame) -> DataFrame:
    """Summary per day, province and center."""
    return damage_summary(clean, CENTER_KEYS)


def rollup_routes(route_summary_df: DataFrame) -> DataFrame:
    """Center summary from a route summary, by summing counts over route."""
    return (
        route_summary_df.groupBy(*CENTER_KEYS)
        .agg(F.sum("damaged").alias("damaged"), F.sum("loose").alias("loose"))
        .withColumns(share_columns())
    )


def severity_mix(clean: DataFrame, keys: Sequence[str] = ("biz_date", "province", "center")) -> DataFrame:
    """Damage reports per severity label, and its share of the group's reports.

    Same rows as the summaries (exact days, no catch-all or null province);
    a missing severity counts under its label.  ``share_pct`` is reports *
    100 / the group's reports, 2 places, halves away from zero.  The group
    totals come from a window over the already-aggregated rows (a handful of
    severities per group), not from the raw rows.
    """
    other = [k for k in keys if k != "biz_date"]
    counts = (
        clean.transform(exclude_other_province)
        .where(is_exact_form("biz_date"))
        .groupBy("biz_date", *other, "severity")
        .agg(F.count(F.lit(1)).alias("reports"))
        .withColumn("biz_date", text_to_day("biz_date"))
        .where(F.col("biz_date").isNotNull())
    )
    group = Window.partitionBy("biz_date", *other)
    return counts.withColumn(
        "share_pct", decimal_ratio("reports", F.sum("reports").over(group), 100, result="decimal(5,2)")
    )

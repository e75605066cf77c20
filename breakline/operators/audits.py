"""Data-quality audits of the raw and derived tables.

Each audit reduces early: rows are counted per small key (day and export
time, file and row, center and province) before anything is joined or
windowed, so a hot key costs a partial aggregate per task and never a whole
group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breakline import vocab
from breakline.functions import date_form, exact_day, is_exact_form, missing_form, route_key, text_to_day
from breakline.operators import rates


def late_rows(raw: DataFrame, table: str) -> DataFrame:
    """Days that received rows in a later export than their first.

    Per exact day: rows, the first and last export time, and the rows
    exported after the first export.  Only days with late rows are kept.
    """
    per_export = (
        raw.where(is_exact_form("biz_date"))
        .groupBy("biz_date", "exported_at")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("biz_date", text_to_day("biz_date"))
        .where(F.col("biz_date").isNotNull())
    )
    day = Window.partitionBy("biz_date")
    return (
        per_export.withColumn("first_export", F.min("exported_at").over(day))
        .groupBy("biz_date")
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("exported_at") > F.col("first_export"), F.col("n")).otherwise(0)).alias("late_rows"),
            F.min("exported_at").alias("first_export"),
            F.max("exported_at").alias("last_export"),
        )
        .where(F.col("late_rows") > 0)
        .select(
            F.lit(table).alias("table"),
            "biz_date",
            F.col("rows").cast("bigint"),
            F.col("late_rows").cast("bigint"),
            "first_export",
            "last_export",
        )
    )


def duplicate_audit(raw: DataFrame, key: str = "report_id", file_col: str = "source_file") -> DataFrame:
    """Per export file: rows, exact repeats, and keys also seen in another file.

    Whole rows compare with nulls equal.  The table is read once: copies are
    counted per distinct row, then per (key, file) pair.  Files are counted
    over those pairs, so no key's rows meet in one task: a key appears in as
    many pairs as files that carry it.
    """
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    pairs = copies.groupBy(key, file_col).agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    files = F.count(F.lit(1)).over(Window.partitionBy(key))
    return (
        pairs.withColumn("shared", F.col(key).isNotNull() & (files > 1))
        .where(F.col(file_col).isNotNull())
        .groupBy(file_col)
        .agg(
            F.sum("rows").alias("rows"),
            (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
            F.count_if("shared").alias("cross_file_reports"),
        )
    )


def duplicate_volume_keys(clean_volume: DataFrame) -> DataFrame:
    """Clean volume route-days stored more than once, with their volume spread."""
    return (
        rates.volume_by_route_day(clean_volume)
        .groupBy("biz_date", "province", "route")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("volume").alias("distinct_volumes"),
            F.min("volume").alias("min_volume"),
            F.max("volume").alias("max_volume"),
        )
        .where(F.col("rows") > 1)
    )


def damage_without_volume(route_summary: DataFrame, clean_volume: DataFrame) -> DataFrame:
    """Route summary rows that no volume row matches (null centers included)."""
    v = rates.volume_by_route_day(clean_volume).alias("v")
    s = route_summary.alias("s")
    cond = (
        (F.col("s.biz_date") == F.col("v.biz_date"))
        & (F.col("s.province") == F.col("v.province"))
        & (F.col("s.route") == F.col("v.route"))
        & F.col("s.center").isNotNull()
    )
    # Compressed files hide how many route-days there are: too many to send to every task.
    return s.join(v.hint("merge"), cond, "left_anti").select("biz_date", "province", "center", "route", "damaged", "loose")


def volume_without_damage(route_summary: DataFrame, clean_volume: DataFrame) -> DataFrame:
    """Clean volume route-days with no damage summary row of equal day, province, route."""
    v = (
        rates.volume_by_route_day(clean_volume)
        .groupBy("biz_date", "province", "route")
        .agg(F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("rows"))
    )
    keys = route_summary.select("biz_date", "province", "route").distinct()
    return v.join(keys.hint("merge"), ["biz_date", "province", "route"], "left_anti").select(
        "biz_date", "province", "route", "volume", "rows"
    )


MISSING_FORMS = ["null", "nan_text", "other_nan", "labelled", "present"]


def missing_value_profile(raw: DataFrame, columns: Sequence[str] = tuple(vocab.LABEL_COLUMNS)) -> DataFrame:
    """Per exact day and column: counts of each form of missing value.

    Counted in one aggregation over the wide rows; the small per-day result
    is then unpivoted to one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("total")]
    for c in columns:
        form = missing_form(c)
        aggs += [F.count_if(form == f).alias(f"{c}__{f}") for f in MISSING_FORMS]
    wide = (
        raw.where(is_exact_form("biz_date"))
        .groupBy("biz_date")
        .agg(*aggs)
        .withColumn("biz_date", text_to_day("biz_date"))
        .where(F.col("biz_date").isNotNull())
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{f}").alias(f) for f in MISSING_FORMS])
        for c in columns
    ]
    return wide.select("biz_date", "total", F.explode(F.array(*entries)).alias("e")).select(
        "biz_date", "e.column_name", *[F.col(f"e.{f}").alias("nulls" if f == "null" else f) for f in MISSING_FORMS],
        "total",
    )


# The forms business-day text can take, from the exact clean form to unreadable.
DATE_FORMS = ["exact", "loose", "null", "bad"]


def date_forms(raw: DataFrame, table: str) -> DataFrame:
    """Rows per form of business-day text ('exact', 'loose', 'null', 'bad')."""
    return (
        raw.groupBy(date_form("biz_date").alias("form"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), "form", "rows")
    )


def non_exact_rows(raw: DataFrame) -> DataFrame:
    """Rows whose business day never reaches the clean layer, with their form."""
    return raw.withColumn("date_form", date_form("biz_date")).where(F.col("date_form") != "exact")


def reassigned_centers(clean_damage_rows: DataFrame) -> DataFrame:
    """Centers seen under two or more provinces, with the provinces and days.

    ``clean_damage_rows`` are raw rows of exact days.  One pass: rows are
    first reduced to (center, province) pairs with their first and last day,
    so each center's province list is bounded by the number of provinces,
    not by its rows; a null province counts toward the days only.
    """
    pairs = (
        clean_damage_rows.where(F.col("center").isNotNull())
        .withColumn("biz_date", exact_day("biz_date"))
        .groupBy("center", "province")
        .agg(F.min("biz_date").alias("first_day"), F.max("biz_date").alias("last_day"))
    )
    return (
        pairs.groupBy("center")
        .agg(
            F.sort_array(F.collect_list("province")).alias("provinces"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
        .where(F.size("provinces") >= 2)
        .select("center", "provinces", "first_day", "last_day")
    )


def route_key_collisions(pairs: DataFrame) -> DataFrame:
    """Route strings built from two or more distinct (center, partner) pairs.

    ``pairs`` has columns ``center`` and ``partner``; nulls count as empty.
    """
    p = pairs.select(
        F.coalesce("center", F.lit("")).alias("a"), F.coalesce("partner", F.lit("")).alias("b")
    ).distinct()
    return (
        p.groupBy(route_key("a", "b").alias("route"))
        .agg(F.count(F.lit(1)).alias("pairs"))
        .where(F.col("pairs") >= 2)
    )

"""Layer refresh jobs: raw -> clean -> summary -> rates -> reports.

The layer functions take a :class:`Warehouse` and the raw tables and write
one layer each; ``refresh_all`` runs them in order.  Only the clean layer is
incremental (whole days are replaced); summaries and rates are rebuilt in
full from the clean tables, and the reports are dropped and recreated
because their date columns change from run to run.

The ``(spark, base)`` functions at the end run a job against a fresh
warehouse below the session's work folder and return what the job wrote.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakline.functions import exact_day
from breakline.operators import clean, rates, reports, summary
from breakline.plans import reporting
from breakline.session import new_work_dir
from breakline.sinks.warehouse import Warehouse
from breakline.sources import tables

log = logging.getLogger(__name__)

CLEAN_DAMAGE = "clean_damage"
CLEAN_VOLUME = "clean_volume"
ROUTE_SUMMARY = "route_summary"
CENTER_SUMMARY = "center_summary"
ROUTE_RATES = "route_rates"
CENTER_RATES = "center_rates"
ROUTE_REPORT = "route_report"
CENTER_REPORT = "center_report"
LAYER_TABLES = [
    CLEAN_DAMAGE,
    CLEAN_VOLUME,
    ROUTE_SUMMARY,
    CENTER_SUMMARY,
    ROUTE_RATES,
    CENTER_RATES,
    ROUTE_REPORT,
    CENTER_REPORT,
]


# ---------------------------------------------------------------- layer steps


def together(*steps) -> list:
    """Run independent Spark jobs from separate driver threads and wait for all.

    Spark schedules jobs submitted from several threads side by side, so two
    writes that do not depend on each other share the cluster instead of
    queueing.  The first failure is raised once every step has finished.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def clean_days(
    wh: Warehouse, raw_damage: DataFrame, raw_volume: DataFrame, days: Sequence[str] | None = None
) -> None:
    """Clean business days into both clean tables, replacing those days.

    ``days`` lists ``yyyy-MM-dd`` texts; each ends holding exactly its raw
    rows, and a listed day without raw rows is cleared.  ``None`` cleans
    every exact business day present in the raw tables.
    """
    if days is None:
        dmg, vol = clean.exact_day_rows(raw_damage), clean.exact_day_rows(raw_volume)
    else:
        days = list(days)
        dmg, vol = clean.filter_days(raw_damage, days), clean.filter_days(raw_volume, days)
    together(
        lambda: wh.replace_days(CLEAN_DAMAGE, clean.clean_damage(dmg), days),
        lambda: wh.replace_days(CLEAN_VOLUME, clean.clean_volume(vol), days),
    )


def clean_all_damage(wh: Warehouse, raw_damage: DataFrame) -> None:
    """Clean every exact business day of the damage rows alone."""
    wh.replace_days(CLEAN_DAMAGE, clean.clean_damage(clean.exact_day_rows(raw_damage)))


def refresh_summaries(wh: Warehouse) -> dict[str, int]:
    """Rebuild both summary tables from all clean damage rows; rows written.

    The clean rows are read once: centers are summed up from the routes.
    """
    routes = wh.full_refresh(ROUTE_SUMMARY, summary.route_summary(wh.read(CLEAN_DAMAGE)))
    centers = wh.full_refresh(CENTER_SUMMARY, summary.rollup_routes(wh.read(ROUTE_SUMMARY)))
    written = {ROUTE_SUMMARY: routes, CENTER_SUMMARY: centers}
    log.info("summary rows written: %s", written)
    return written


def refresh_rates(wh: Warehouse) -> None:
    """Rebuild both rate tables from the route summary and clean volume.

    The joined rows feed both tables, so they are computed once and kept
    (memory, spilling to disk) for the two writes.
    """
    joined = rates.join_volume(wh.read(ROUTE_SUMMARY), wh.read(CLEAN_VOLUME)).persist()
    try:
        wh.full_refresh(ROUTE_RATES, rates.route_rates(joined))
        wh.full_refresh(CENTER_RATES, rates.center_rates(joined))
    finally:
        joined.unpersist()


def publish_reports(wh: Warehouse) -> None:
    """Recreate both wide reports, one column per report day."""
    together(
        lambda: wh.replace(
            ROUTE_REPORT, reports.pivot_report(wh.read(ROUTE_RATES), reporting.ROUTE_KEYS, "route", reuse=False)
        ),
        lambda: wh.replace(
            CENTER_REPORT, reports.pivot_report(wh.read(CENTER_RATES), reporting.CENTER_KEYS, "center", reuse=False)
        ),
    )


def refresh_all(wh: Warehouse, raw_damage: DataFrame, raw_volume: DataFrame) -> None:
    """Every layer for every exact business day, in order."""
    clean_days(wh, raw_damage, raw_volume)
    refresh_summaries(wh)
    refresh_rates(wh)
    publish_reports(wh)


def layer_counts(wh: Warehouse, names: Sequence[str] = tuple(LAYER_TABLES)) -> DataFrame:
    """One row per table: its name and row count."""
    parts = [
        wh.read(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def day_range(start: str | None, end: str | None, as_of: str | None = None) -> list[str]:
    """The days a backfill covers.

    No start means yesterday of ``as_of`` (today when None), ignoring end;
    no end means the start day alone; a reversed range is empty.
    """
    if start is None:
        base = dt.date.fromisoformat(as_of) if as_of else dt.date.today()
        return [(base - dt.timedelta(days=1)).isoformat()]
    first = dt.date.fromisoformat(start)
    last = dt.date.fromisoformat(end) if end else first
    n = (last - first).days
    return [(first + dt.timedelta(days=i)).isoformat() for i in range(n + 1)] if n >= 0 else []


def stored_day_counts(wh: Warehouse, days: Sequence[str]) -> DataFrame:
    """Rows stored per requested day in each clean table (0 for a cleared day)."""
    spark = wh.spark
    wanted = spark.createDataFrame([(d,) for d in days], "biz_date string")
    parts = []
    for label, table in (("damage", CLEAN_DAMAGE), ("volume", CLEAN_VOLUME)):
        counts = (
            wh.read(table).where(F.col("biz_date").isin(list(days))).groupBy("biz_date").agg(F.count(F.lit(1)).alias("n"))
        )
        parts.append(
            wanted.join(counts, "biz_date", "left").select(
                F.to_date("biz_date").alias("day"),
                F.lit(label).alias("table"),
                F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_written"),
            )
        )
    return parts[0].unionByName(parts[1])


# ------------------------------------------------------- jobs over a folder


def fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """An empty warehouse in a new folder below the session's work folder."""
    return Warehouse(spark, new_work_dir(spark, name))


def _exact_span(raw_damage: DataFrame, raw_volume: DataFrame) -> tuple[str | None, str | None]:
    """First and last exact business day over both raw tables."""
    days = raw_damage.select("biz_date").unionByName(raw_volume.select("biz_date"))
    row = days.select(exact_day("biz_date").alias("d")).agg(F.min("d"), F.max("d")).first()
    lo, hi = row[0], row[1]
    return (lo.isoformat() if lo else None, hi.isoformat() if hi else None)


def _latest_day(raw: DataFrame) -> str | None:
    """Last exact business day of one raw table."""
    hi = raw.select(F.max(exact_day("biz_date"))).first()[0]
    return hi.isoformat() if hi else None


def clean_volume_legacy(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    """Older volume cleaning: one day with the strict route key, appended.

    The day's rows are appended to the clean volume table without removing
    earlier rows (so a rerun stores them twice); the returned rows are the
    rows of this run.
    """
    raw = tables.unload_volumes(spark, base)
    day = day or _latest_day(raw) or ""
    rows = clean.clean_volume_day(raw, day, strict=True)
    wh = fresh_warehouse(spark, "clean-volume-legacy")
    wh.append(CLEAN_VOLUME, rows, partition_by=["biz_date"])
    return wh.read(CLEAN_VOLUME).where(F.col("biz_date") == day).select(*clean.VOLUME_CLEAN_COLUMNS)


def append_raw_rows(spark: SparkSession, base: str, times: int = 2) -> DataFrame:
    """Append the raw volume rows to an empty table ``times`` times; its row count."""
    raw = tables.unload_volumes(spark, base)
    wh = fresh_warehouse(spark, "append-raw")
    for _ in range(times):
        wh.append(tables.VOLUME, raw)
    return wh.read(tables.VOLUME).agg(F.count(F.lit(1)).alias("rows"))


def replace_day_partition(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    """Replace one day of the clean volume table, twice; rows per stored day.

    The table first holds every exact day; the day (latest by default) is
    then replaced with its clean rows, which leaves every other day as it was
    and equals a single replacement.
    """
    raw = tables.unload_volumes(spark, base)
    wh = fresh_warehouse(spark, "replace-day")
    wh.replace_days(CLEAN_VOLUME, clean.clean_volume(clean.exact_day_rows(raw)))
    day = day or _latest_day(raw) or ""
    new_rows = clean.clean_volume_day(raw, day)
    for _ in range(2):
        wh.replace_days(CLEAN_VOLUME, new_rows, [day])
    return wh.read(CLEAN_VOLUME).groupBy("biz_date").agg(F.count(F.lit(1)).alias("rows"))


def full_refresh_table(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the route summary table twice; the table keeps its definition."""
    wh = fresh_warehouse(spark, "full-refresh")
    clean_all_damage(wh, tables.damage_reports(spark, base))
    for _ in range(2):
        wh.full_refresh(ROUTE_SUMMARY, summary.route_summary(wh.read(CLEAN_DAMAGE)))
    return wh.read(ROUTE_SUMMARY)


def replace_report_table(spark: SparkSession, base: str) -> DataFrame:
    """Publish the latest month's route report, then replace it with the full one.

    The second write drops and recreates the table, so it ends with one
    column per day of the whole period.  Returns the table as stored.
    """
    wh, rr = _rates_warehouse(spark, base, "replace-report")
    month = reporting.month_rates(rr)
    wh.replace(ROUTE_REPORT, reports.pivot_report(month, reporting.ROUTE_KEYS, "route", reuse=False))
    wh.replace(ROUTE_REPORT, reports.pivot_report(rr, reporting.ROUTE_KEYS, "route", reuse=False))
    return wh.read(ROUTE_REPORT)


def _rates_warehouse(spark: SparkSession, base: str, name: str) -> tuple[Warehouse, DataFrame]:
    wh = fresh_warehouse(spark, name)
    clean_days(wh, tables.damage_reports(spark, base), tables.unload_volumes(spark, base))
    refresh_summaries(wh)
    refresh_rates(wh)
    return wh, wh.read(ROUTE_RATES)


def clean_day_to_dwd(
    spark: SparkSession, base: str, day: str | None = None, as_of: str | None = None
) -> DataFrame:
    """Clean one business day into both clean tables, replacing that day.

    The day defaults to yesterday of ``as_of``; with neither given, to the
    latest exact business day of the raw tables.  Run twice, as a rerun must
    change nothing.  Returns rows stored for the day per clean table.
    """
    raw_damage, raw_volume = tables.damage_reports(spark, base), tables.unload_volumes(spark, base)
    if day is None:
        day = day_range(None, None, as_of)[0] if as_of else (_exact_span(raw_damage, raw_volume)[1] or "")
    wh = fresh_warehouse(spark, "clean-day")
    for _ in range(2):
        clean_days(wh, raw_damage, raw_volume, [day])
    return stored_day_counts(wh, [day]).select("table", "rows_written")


def backfill_days(wh: Warehouse, raw_damage: DataFrame, raw_volume: DataFrame, days: Sequence[str]) -> DataFrame:
    """Reclean the listed days in one write per clean table; rows per day."""
    if not days:
        return wh.spark.createDataFrame([], "day date, table string, rows_written bigint")
    clean_days(wh, raw_damage, raw_volume, days)
    return stored_day_counts(wh, days)


def backfill_clean_range(
    spark: SparkSession,
    base: str,
    start: str | None = None,
    end: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Reclean an inclusive range of days, as one day at a time would.

    With no arguments the whole span of exact business days present in the
    raw tables is recleaned; otherwise the range rules of :func:`day_range`
    apply.  Returns rows stored per requested day and clean table.
    """
    raw_damage, raw_volume = tables.damage_reports(spark, base), tables.unload_volumes(spark, base)
    if start is None and end is None and as_of is None:
        start, end = _exact_span(raw_damage, raw_volume)
        if start is None:
            return spark.createDataFrame([], "day date, table string, rows_written bigint")
    days = day_range(start, end, as_of)
    wh = fresh_warehouse(spark, "backfill")
    return backfill_days(wh, raw_damage, raw_volume, days)


def refresh_damage_summaries(spark: SparkSession, base: str) -> DataFrame:
    """Clean all days, rebuild both summary tables; the route summary as stored."""
    wh = fresh_warehouse(spark, "summaries")
    clean_all_damage(wh, tables.damage_reports(spark, base))
    refresh_summaries(wh)
    return wh.read(ROUTE_SUMMARY)


def refresh_damage_rates(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild summaries and both rate tables; the route rate table as stored."""
    return _rates_warehouse(spark, base, "rates")[1]


def _published(spark: SparkSession, base: str, name: str) -> Warehouse:
    wh, _ = _rates_warehouse(spark, base, name)
    publish_reports(wh)
    return wh


def publish_rate_reports(spark: SparkSession, base: str) -> DataFrame:
    """Publish both wide reports; one row per report with rows and day columns."""
    wh = _published(spark, base, "publish")
    parts = []
    for name, keys in ((ROUTE_REPORT, reporting.ROUTE_KEYS), (CENTER_REPORT, reporting.CENTER_KEYS)):
        day_columns = len(wh.columns(name)) - len(keys) - len(reports.PERIOD_COLUMNS)
        parts.append(
            wh.read(name)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "rows", F.lit(day_columns).alias("day_columns"))
        )
    return parts[0].unionByName(parts[1])


def route_rate_report(spark: SparkSession, base: str) -> DataFrame:
    """The published wide route report, as stored."""
    return _published(spark, base, "route-report").read(ROUTE_REPORT)


def center_rate_report(spark: SparkSession, base: str) -> DataFrame:
    """The published wide center report, as stored."""
    return _published(spark, base, "center-report").read(CENTER_REPORT)


def refresh_all_layers(spark: SparkSession, base: str) -> DataFrame:
    """Every layer for every exact day in one job; rows per written table."""
    wh = fresh_warehouse(spark, "all-layers")
    refresh_all(wh, tables.damage_reports(spark, base), tables.unload_volumes(spark, base))
    return layer_counts(wh)


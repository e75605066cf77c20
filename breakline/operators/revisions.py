"""How published center rates changed as late and corrected exports arrived.

Counts are kept per route-day and export day, and running sums turn them into
the state after each export.  A route-day adds to its center only what an
export changed, so the tables are read once, however many exports there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breakline.functions import decimal_ratio, is_exact_form, text_to_day
from breakline.operators.clean import exclude_other_province

_DAY = ["biz_date", "province", "center"]
_ROUTE = [*_DAY, "route"]


def _per_export(rows: DataFrame, keys: list[str], **counts: Column) -> DataFrame:
    """Counts per route-day and the calendar day of the export."""
    return (
        rows.where(is_exact_form("biz_date") & F.col("exported_at").isNotNull())
        .groupBy(*keys, F.col("exported_at").cast("date").alias("as_of"))
        .agg(*(c.alias(name) for name, c in counts.items()))
        .withColumn("biz_date", text_to_day("biz_date"))
        .where(F.col("biz_date").isNotNull())
    )


def center_rate_revisions(damage: DataFrame, volume: DataFrame) -> DataFrame:
    """Every state that a center-day's volume, damage and rate went through.

    ``damage`` and ``volume`` are raw rows with their ``route``.  The state of a
    day comes from the rows exported up to that day; a row appears only for
    days on which it changed.  Rows without an export time are left out.
    """
    reports = _per_export(damage.transform(exclude_other_province), _ROUTE, reports=F.count(F.lit(1)))
    unloaded = _per_export(
        volume, ["biz_date", "province", "route"], found=F.count(F.lit(1)), known=F.count("volume"), volume=F.sum("volume")
    )
    # Volume belongs to a route, whatever its center is called.
    routes = reports.select(*_ROUTE).where("center is not null").distinct()
    events = reports.unionByName(unloaded.join(routes, ["biz_date", "province", "route"]), allowMissingColumns=True)
    names = ["reports", "found", "known", "volume"]
    events = events.groupBy(*_ROUTE, "as_of").agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names))

    so_far = Window.partitionBy(*_ROUTE).orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*_ROUTE).orderBy("as_of")
    state = events.select(*_ROUTE, "as_of", *(F.sum(n).over(so_far).alias(n) for n in names))
    reported = F.col("reports") > 0
    adds = {
        "damaged": F.col("reports") * F.greatest("found", F.lit(1)),
        "known": F.when(reported, F.col("known")).otherwise(0),
        "volume": F.when(reported, F.col("volume")).otherwise(0),
    }
    state = state.select(*_ROUTE, "as_of", *(c.alias(n) for n, c in adds.items()))
    steps = state.select(*_DAY, "as_of", *((F.col(n) - F.lag(n, 1, 0).over(before)).alias(n) for n in adds))

    so_far = Window.partitionBy(*_DAY).orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    in_order = Window.partitionBy(*_DAY).orderBy("as_of")
    totals = steps.groupBy(*_DAY, "as_of").agg(*(F.sum(n).alias(n) for n in adds))
    totals = totals.select(*_DAY, "as_of", *(F.sum(n).over(so_far).alias(n) for n in adds)).where("damaged > 0")
    shown = totals.select(
        *_DAY,
        "as_of",
        F.when(F.col("known") > 0, F.col("volume")).alias("volume"),
        "damaged",
    )
    # The rate follows from the two, so it changes only with them.
    now = F.struct("volume", "damaged")
    changed = shown.withColumn("same", now.eqNullSafe(F.lag(now).over(in_order))).where("not same")
    return changed.select(
        *_DAY,
        "as_of",
        F.row_number().over(in_order).cast("bigint").alias("revision"),
        "volume",
        "damaged",
        decimal_ratio("damaged", "volume", 100000).alias("rate"),
    )

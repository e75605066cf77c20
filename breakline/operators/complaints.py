"""Complaint work orders: daily counts and matching to damage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breakline.functions import is_exact_form, normalize_waybill, text_to_day
from breakline.session import materialize


def daily_counts(ccr: DataFrame) -> DataFrame:
    """Distinct work orders per exact day, center and complaint type."""
    return (
        ccr.where(is_exact_form("biz_date"))
        .groupBy("biz_date", "center", "ccr_type")
        .agg(F.countDistinct("ccr_id").alias("complaints"))
        .withColumn("biz_date", text_to_day("biz_date"))
        .where(F.col("biz_date").isNotNull())
    )


def match_damage(ccr: DataFrame, damage: DataFrame) -> DataFrame:
    """Per work order: damage reports sharing one of its waybills.

    Waybills compare trimmed and upper-cased; a null waybill matches nothing.
    ``matched_reports`` counts distinct report ids, ``first_reported_at`` is
    the earliest report time among them.

    No (order, report) pairs are formed for a waybill.  Damage is first
    reduced to one row per waybill (its distinct reports and earliest time),
    and each order takes the sum over its waybills.  A report filed under two
    of one order's waybills would be counted twice by that sum, so the rare
    reports seen under several waybills are counted once more in a small
    correction pass restricted to orders that carry several waybills.  Orders
    with equal waybills, and reports with equal waybills, go through that pass
    as one, so a placeholder waybill in wide use does not pair them all.
    """
    # Both intermediate aggregates feed two branches each; they are kept once
    # so that each raw table is scanned and shuffled once.
    orders = materialize(ccr.select("ccr_id", normalize_waybill("waybill_no").alias("wb")).distinct())
    order_wb = orders.where(F.col("wb").isNotNull())

    reports = materialize(
        damage.select("report_id", normalize_waybill("waybill_no").alias("wb"), "reported_at")
        .where(F.col("wb").isNotNull())
        .groupBy("wb", "report_id")
        .agg(F.min("reported_at").alias("reported_at"))
    )
    per_wb = reports.groupBy("wb").agg(
        F.count(F.lit(1)).alias("n_reports"), F.min("reported_at").alias("first_reported_at")
    )
    summed = (
        order_wb.join(per_wb, "wb")
        .groupBy("ccr_id")
        .agg(F.sum("n_reports").alias("n_sum"), F.min("first_reported_at").alias("first_reported_at"))
    )

    all_orders = orders.select("ccr_id").distinct()
    # Orders with more than one waybill; without any, nothing is counted twice.
    like_orders = materialize(_equal_waybills(order_wb, "ccr_id"))
    if like_orders.isEmpty():
        return all_orders.join(summed, "ccr_id", "left").select(
            "ccr_id", F.coalesce("n_sum", F.lit(0)).cast("bigint").alias("matched_reports"), "first_reported_at"
        )
    like_reports = _equal_waybills(reports, "report_id").groupBy("first").agg(F.count(F.lit(1)).alias("alike"))
    shared = reports.join(like_reports, reports["report_id"] == like_reports["first"]).select("wb", "report_id", "alike")
    overcount = (
        order_wb.join(like_orders.where("ccr_id = first").select("ccr_id"), "ccr_id", "left_semi")
        .join(shared, "wb")
        .groupBy("ccr_id", "report_id", "alike")
        .agg(((F.count(F.lit(1)) - 1) * F.col("alike")).alias("extra"))
        .groupBy(F.col("ccr_id").alias("first"))
        .agg(F.sum("extra").alias("extra"))
        .join(like_orders, "first")
        .select("ccr_id", "extra")
    )

    return (
        all_orders.join(summed, "ccr_id", "left")
        .join(overcount, "ccr_id", "left")
        .select(
            "ccr_id",
            (F.coalesce("n_sum", F.lit(0)) - F.coalesce("extra", F.lit(0))).cast("bigint").alias("matched_reports"),
            "first_reported_at",
        )
    )


def _equal_waybills(rows: DataFrame, owner: str) -> DataFrame:
    """Owners of several waybills, each with the first owner of the same ones.

    ``rows`` holds distinct (owner, ``wb``) pairs.  Sets are told apart by their
    size and 128 bits of hash, so no list of waybills is built.
    """
    sets = (
        rows.where(F.col(owner).isNotNull())
        .groupBy(owner)
        .agg(
            F.count(F.lit(1)).alias("size"),
            F.bit_xor(F.xxhash64("wb")).alias("low"),
            F.bit_xor(F.xxhash64(F.lit(1), "wb")).alias("high"),
        )
        .where(F.col("size") > 1)
    )
    firsts = sets.groupBy("size", "low", "high").agg(F.min(owner).alias("first"))
    return sets.join(firsts, ["size", "low", "high"]).select(owner, "first")


def response_lag(ccr: DataFrame, damage: DataFrame) -> DataFrame:
    """Time from a parcel's first damage report to its first complaint.

    Both sides are first reduced to one row per normalized waybill (earliest
    report with its center, earliest complaint), so the join is one-to-one
    and no waybill forms pairs.  Per center of the first report and month of
    that report: matched waybills, total and longest lag in seconds, the mean
    lag in days, and how many complaints came before the report.
    """
    reports = (
        damage.select(normalize_waybill("waybill_no").alias("wb"), "reported_at", "center")
        .where(F.col("wb").isNotNull() & F.col("reported_at").isNotNull())
        .groupBy("wb")
        .agg(F.min(F.struct("reported_at", "center")).alias("first"))
        .select("wb", F.col("first.reported_at").alias("reported_at"), F.col("first.center").alias("center"))
        .where(F.col("center").isNotNull())
    )
    complaints = (
        ccr.select(normalize_waybill("waybill_no").alias("wb"), "created_at")
        .where(F.col("wb").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("wb")
        .agg(F.min("created_at").alias("created_at"))
    )
    # Difference of two zone-less times, so no session time zone (or its
    # daylight-saving shifts) enters the lag.
    lag = F.expr("timestampdiff(MICROSECOND, reported_at, created_at)")
    return (
        reports.join(complaints, "wb")
        .withColumn("lag_seconds", F.floor(lag / F.lit(1_000_000)).cast("bigint"))
        .groupBy("center", F.date_format("reported_at", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("matched_waybills"),
            F.sum("lag_seconds").alias("total_lag_seconds"),
            F.max("lag_seconds").alias("max_lag_seconds"),
            F.count_if(F.col("lag_seconds") < 0).alias("complaints_before_report"),
        )
        .withColumn(
            "mean_lag_days",
            F.col("total_lag_seconds").cast("double") / F.col("matched_waybills").cast("double") / F.lit(86400.0),
        )
    )

"""Edge cases of the damage-rate rules, each on a few rows built here."""

from __future__ import annotations

import datetime as dt
import io
from decimal import Decimal

from pyspark.sql import functions as F

from breakline.functions import date_form, exact_day, loose_day
from breakline.operators import clean, rates, summary

DAMAGE = "biz_date string, province string, center_code string, center string, report_center string, " \
    "severity string, bagged string, product_type string, repacked string"
VOLUME = "biz_date string, province string, center_code string, center string, dest_center string, volume bigint"


def _rates(spark, damage_rows, volume_rows):
    dmg = spark.createDataFrame([(d, p, "c", c, r, "s", "否", "t", "否") for d, p, c, r in damage_rows], DAMAGE)
    vol = spark.createDataFrame([(d, p, "c", c, dc, v) for d, p, c, dc, v in volume_rows], VOLUME)
    joined = rates.join_volume(summary.route_summary(clean.clean_damage(dmg)), clean.clean_volume(vol))
    return rates.route_rates(joined)


def test_null_center_on_both_sides_never_matches(spark):
    got = _rates(spark, [("2026-01-01", "P", None, "B")], [("2026-01-01", "P", None, "B", 100)]).collect()
    assert [(r["route"], r["volume"]) for r in got] == [("-B", None)]


def test_tiny_rate_rounds_to_zero_and_blocks_change(spark):
    got = _rates(
        spark,
        [("2026-01-01", "P", "A", "B"), ("2026-01-02", "P", "A", "B")],
        [("2026-01-01", "P", "A", "B", 30_000_000), ("2026-01-02", "P", "A", "B", 1000)],
    ).orderBy("biz_date").collect()
    assert got[0]["rate"] == Decimal("0.00") and got[1]["rate"] == Decimal("100.00")
    assert got[1]["change_pct"] is None


def test_date_forms(spark):
    texts = ["2026-03-05", "2026-3-5", " 2026-03-05", "2026/03/05", "2026-02-30", None, "2026-13-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(exact_day("t"), loose_day("t"), date_form("t")).collect()
    march5 = dt.date(2026, 3, 5)
    assert [tuple(r) for r in got] == [
        (march5, march5, "exact"),
        (None, march5, "loose"),
        (None, None, "bad"),
        (None, None, "bad"),
        (None, None, "bad"),
        (None, None, "null"),
        (None, None, "bad"),
    ]


def test_labels_fill_only_exact_nan(spark):
    df = spark.createDataFrame([("NaN",), ("nan",), (" NaN",), (None,), ("缺失信息",)], "severity string")
    plain = [r[0] for r in clean.fill_missing_labels(df, ["severity"]).collect()]
    with_null = [r[0] for r in clean.fill_missing_labels(df, ["severity"], fill_null=True).collect()]
    assert plain == ["缺失信息", "nan", " NaN", None, "缺失信息"]
    assert with_null == ["缺失信息", "nan", " NaN", "缺失信息", "缺失信息"]


def test_unpadded_day_never_reaches_a_summary(spark):
    dmg = spark.createDataFrame(
        [("2026-03-05", "P", "c", "A", "B", "s", "否", "t", "否"), ("2026-3-5", "P", "c", "A", "B", "s", "否", "t", "否")],
        DAMAGE,
    )
    (row,) = summary.route_summary(clean.clean_damage(dmg)).select("biz_date", "damaged").collect()
    assert row["biz_date"] == dt.date(2026, 3, 5) and row["damaged"] == 1
    assert clean.filter_day(dmg, "2026-03-05").count() == 1
    assert dmg.where(F.col("biz_date") == "2026-03-05").count() == 1

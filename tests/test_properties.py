"""Laws that hold for any input: rounding, keys, names, partitioning, reruns."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from breakline.functions import (
    date_sequence,
    decimal_ratio,
    relative_day,
    round_half_even,
    route_key,
)
from breakline.operators import clean, rates, summary
from breakline.plans import layers, metrics
from breakline.sinks.warehouse import Warehouse
from breakline.sources import tables


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 10**6), st.integers(0, 10**9)), min_size=1, max_size=200
    )
)
def test_decimal_ratio_rounds_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r[0] for r in df.select(decimal_ratio("n", "d", 100000)).collect()]
    for (n, d), g in zip(pairs, got):
        want = None if d == 0 else (Decimal(n * 100000) / Decimal(d)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert g == want, (n, d, g, want)


def test_decimal_ratio_exact_ties(spark):
    # 1 in 32,000 is 3.125 per 100,000: half away from zero gives 3.13
    df = spark.createDataFrame([(1, 32000), (1, 7), (0, 5), (3, 0), (None, 4)], "n bigint, d bigint")
    got = [r[0] for r in df.select(decimal_ratio("n", "d", 100000)).collect()]
    assert got == [Decimal("3.13"), Decimal("14285.71"), Decimal("0.00"), None, None]


def test_round_half_even_on_doubles(spark):
    df = spark.createDataFrame([(3.125,), (1.015,), (2.5,), (0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x")).collect()]
    assert got == [round(3.125, 2), round(1.015, 2), 2.5, round(0.125, 2)]


names = st.text(alphabet=st.sampled_from(list(" -._aZ09٣é中\t")), max_size=70)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.none() | st.text(max_size=5), st.none() | st.text(max_size=5)), min_size=1, max_size=50))
def test_route_key_never_null(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(route_key("a", "b")).collect()]
    assert got == [f"{a or ''}-{b or ''}" for a, b in pairs]


def test_relative_day_and_sequence(spark):
    row = spark.range(1).select(
        relative_day("2026-03-01").alias("y"),
        relative_day("2026-03-01", 7).alias("w"),
        date_sequence(F.lit(dt.date(2026, 1, 30)), F.lit(dt.date(2026, 2, 2))).alias("s"),
        date_sequence(F.lit(dt.date(2026, 2, 2)), F.lit(dt.date(2026, 1, 30))).alias("r"),
    ).first()
    assert row["y"] == "2026-02-28" and row["w"] == "2026-02-22"
    assert len(row["s"]) == 4 and row["r"] == []


def test_route_counts_sum_to_center_counts(spark, odd):
    route = metrics.route_damage_summary(spark, odd)
    rolled = summary.rollup_routes(route)
    center = metrics.center_damage_summary(spark, odd)
    assert rolled.exceptAll(center).count() == 0 and center.exceptAll(rolled).count() == 0


@pytest.mark.parametrize("parts", [1, 13])
def test_partitioning_changes_nothing(spark, odd, parts):
    dmg = tables.damage_reports(spark, odd).repartition(parts)
    vol = tables.unload_volumes(spark, odd).repartition(parts)
    joined = rates.join_volume(summary.route_summary(clean.clean_damage(dmg)), clean.clean_volume(vol))
    got = rates.route_rates(joined)
    want = metrics.route_damage_rate(spark, odd)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_backfill_equals_single_days(spark, odd):
    dmg, vol = tables.damage_reports(spark, odd), tables.unload_volumes(spark, odd)
    days = layers.day_range("2025-12-01", "2025-12-05")
    one = Warehouse(spark, tempfile.mkdtemp(prefix="bl-wh-"))
    layers.backfill_days(one, dmg, vol, days)
    each = Warehouse(spark, tempfile.mkdtemp(prefix="bl-wh-"))
    for d in days:
        layers.clean_days(each, dmg, vol, [d])
    for t in (layers.CLEAN_DAMAGE, layers.CLEAN_VOLUME):
        a, b = one.read(t), each.read(t)
        assert a.count() > 0
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

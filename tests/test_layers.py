"""Layer jobs: stored results, reruns, day replacement and clearing."""

from __future__ import annotations

import tempfile

import pytest

from breakline.plans import cleaning, cleaning_sql, layers, layers_sql
from breakline.sinks.warehouse import Warehouse
from breakline.sources import tables
from tests.conftest import assert_same, duck

CASES = [
    (layers.clean_volume_legacy, cleaning_sql.CLEAN_VOLUME_LEGACY_SQL),
    (layers.append_raw_rows, layers_sql.APPEND_RAW_ROWS_SQL),
    (layers.replace_day_partition, layers_sql.REPLACE_DAY_PARTITION_SQL),
    (layers.full_refresh_table, layers_sql.FULL_REFRESH_TABLE_SQL),
    (layers.clean_day_to_dwd, layers_sql.CLEAN_DAY_TO_DWD_SQL),
    (layers.backfill_clean_range, layers_sql.BACKFILL_CLEAN_RANGE_SQL),
    (layers.refresh_damage_summaries, layers_sql.REFRESH_DAMAGE_SUMMARIES_SQL),
    (layers.refresh_damage_rates, layers_sql.REFRESH_DAMAGE_RATES_SQL),
    (layers.refresh_all_layers, layers_sql.REFRESH_ALL_LAYERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd, sql))


CLEANING = [
    (cleaning.clean_damage_day, cleaning_sql.CLEAN_DAMAGE_DAY_SQL),
    (cleaning.clean_volume_day, cleaning_sql.CLEAN_VOLUME_DAY_SQL),
    (cleaning.filter_business_day, cleaning_sql.FILTER_BUSINESS_DAY_SQL),
    (cleaning.fill_missing_label, cleaning_sql.FILL_MISSING_LABEL_SQL),
    (cleaning.clean_damage_fill_null, cleaning_sql.CLEAN_DAMAGE_FILL_NULL_SQL),
    (cleaning.build_route_key, cleaning_sql.BUILD_ROUTE_KEY_SQL),
    (cleaning.build_route_key_strict, cleaning_sql.BUILD_ROUTE_KEY_STRICT_SQL),
    (cleaning.exclude_other_province, cleaning_sql.EXCLUDE_OTHER_PROVINCE_SQL),
    (cleaning.parse_business_date, cleaning_sql.PARSE_BUSINESS_DATE_SQL),
]


@pytest.mark.parametrize("job,sql", CLEANING, ids=[c[0].__name__ for c in CLEANING])
def test_cleaning_matches_reference_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd, sql))


def _snapshot(wh):
    out = {}
    for t in layers.LAYER_TABLES:
        out[t] = sorted(map(tuple, wh.read(t).collect()), key=repr)
    return out


def test_refresh_all_twice_changes_nothing(spark, small):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="bl-wh-"))
    dmg, vol = tables.damage_reports(spark, small), tables.unload_volumes(spark, small)
    layers.refresh_all(wh, dmg, vol)
    first = _snapshot(wh)
    layers.refresh_all(wh, dmg, vol)
    assert _snapshot(wh) == first
    assert len(wh.columns(layers.ROUTE_REPORT)) > 6


def test_backfill_clears_empty_day_and_keeps_others(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="bl-wh-"))
    cols = "biz_date string, province string, center_code string, center string, report_center string, " \
        "severity string, bagged string, product_type string, repacked string"
    vcols = "biz_date string, province string, center_code string, center string, dest_center string, volume bigint"
    days = ["2026-01-01", "2026-01-02", "2026-01-03", "2026-01-04"]
    dmg = spark.createDataFrame([(d, "P", "c", "A", "B", "s", "否", "t", "否") for d in days], cols)
    vol = spark.createDataFrame([(d, "P", "c", "A", "B", 10) for d in days], vcols)
    layers.clean_days(wh, dmg, vol)
    # the raw rows of day 2 disappear; days 1-3 are recleaned, day 4 is outside the range
    dmg2, vol2 = dmg.where("biz_date <> '2026-01-02'"), vol.where("biz_date <> '2026-01-02'")
    counts = layers.backfill_days(wh, dmg2, vol2, layers.day_range("2026-01-01", "2026-01-03"))
    got = {(r["day"].isoformat(), r["table"]): r["rows_written"] for r in counts.collect()}
    assert got[("2026-01-02", "damage")] == 0 and got[("2026-01-02", "volume")] == 0
    assert got[("2026-01-01", "damage")] == 1
    stored = sorted(r[0] for r in wh.read(layers.CLEAN_DAMAGE).select("biz_date").collect())
    assert stored == ["2026-01-01", "2026-01-03", "2026-01-04"]


def test_day_range_rules():
    assert layers.day_range("2026-01-03", "2026-01-01") == []
    assert layers.day_range("2026-01-03", None) == ["2026-01-03"]
    assert layers.day_range(None, "2026-02-01", as_of="2026-01-10") == ["2026-01-09"]
    assert len(layers.day_range("2026-01-30", "2026-02-02")) == 4


def test_replace_twice_equals_once(spark, small):
    a = sorted(map(tuple, layers.replace_day_partition(spark, small).collect()))
    b = sorted(map(tuple, layers.replace_day_partition(spark, small).collect()))
    assert a == b


def test_full_refresh_keeps_definition(spark, small):
    t = layers.full_refresh_table(spark, small)
    assert t.schema.simpleString() == (
        "struct<biz_date:date,province:string,center:string,route:string,"
        "damaged:bigint,loose:bigint,loose_pct:decimal(5,2)>"
    )


def test_clean_day_from_as_of_is_yesterday(spark, small):
    got = {r["table"]: r["rows_written"] for r in layers.clean_day_to_dwd(spark, small, as_of="2025-12-02").collect()}
    want = duck(
        small,
        "SELECT 'damage' AS t, count(*) AS n FROM damage_reports WHERE biz_date = '2025-12-01' "
        "UNION ALL SELECT 'volume', count(*) FROM unload_volumes WHERE biz_date = '2025-12-01'",
    )
    assert got == dict(zip(want["t"], want["n"]))


def test_backfill_reversed_range_writes_nothing(spark, small):
    assert layers.backfill_clean_range(spark, small, start="2025-12-05", end="2025-12-01").count() == 0

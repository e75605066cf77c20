"""Fates of damage rows, revisions of rates, expected damage and frequent values."""

from __future__ import annotations

from collections import defaultdict

import pytest

from breakline.functions import exact_day
from breakline.operators import expected, frequent, revisions
from breakline.plans import metrics, monitoring, monitoring_sql
from breakline.sources import tables
from tests.conftest import assert_same, duck

CASES = [
    (monitoring.trace_damage_rows, monitoring_sql.TRACE_DAMAGE_ROWS_SQL),
    (monitoring.center_rate_revisions, monitoring_sql.CENTER_RATE_REVISIONS_SQL),
    (monitoring.frequent_raw_values, monitoring_sql.FREQUENT_RAW_VALUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    assert_same(job(spark, base), duck(base, sql))


def test_every_damage_row_has_one_fate(spark, odd):
    fates = monitoring.trace_damage_rows(spark, odd).groupBy("source_file").sum("rows")
    assert_same(fates.toDF("source_file", "rows"), duck(odd, "SELECT source_file, count(*) AS rows FROM damage_reports GROUP BY 1"))


def test_last_revision_is_the_published_rate(spark, small):
    last = defaultdict(list)
    for r in monitoring.center_rate_revisions(spark, small).orderBy("revision").collect():
        last[r["biz_date"], r["province"], r["center"]].append(r)
    now = {(r["biz_date"], r["province"], r["center"]): r for r in metrics.center_damage_rate(spark, small).collect()}
    assert last.keys() == now.keys()
    for key, steps in last.items():
        assert all(a["damaged"] <= b["damaged"] for a, b in zip(steps, steps[1:]))
        assert all(steps[-1][c] == now[key][c] for c in ("volume", "damaged", "rate"))


def test_volume_that_arrives_late_or_twice_revises_the_rate(spark):
    damage = [("2026-01-05", "P", "A", "A-B", "2026-01-06"), ("2026-01-05", "P", None, "-B", "2026-01-06")]
    volume = [("2026-01-05", "P", "A-B", 100, "2026-01-04"), ("2026-01-05", "P", "A-B", None, "2026-01-08"), ("2026-01-05", "P", "-B", 7, "2026-01-09")]
    damage = spark.createDataFrame(damage, "biz_date string, province string, center string, route string, t string")
    volume = spark.createDataFrame(volume, "biz_date string, province string, route string, volume long, t string")
    found = revisions.center_rate_revisions(*(x.selectExpr("*", "cast(t as timestamp_ntz) exported_at") for x in (damage, volume)))
    got = {(r["center"], r["as_of"].day, r["revision"], r["volume"], r["damaged"], r["rate"] and int(r["rate"])) for r in found.collect()}
    assert got == {("A", 6, 1, 100, 1, 1000), ("A", 8, 2, 100, 2, 2000), (None, 6, 1, None, 1, None)}


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_expected_damage_adds_up(spark, request, scale):
    base = request.getfixturevalue(scale)
    rows = monitoring.route_expected_damage(spark, base).collect()
    volume = tables.unload_volumes(spark, base).where("province <> '其他' and center is not null and dest_center is not null")
    sums = volume.where(exact_day("biz_date").isNotNull()).groupBy("center", "dest_center").sum("volume").where("`sum(volume)` > 0")
    assert {(r["center"], r["partner"], r["volume"]) for r in rows} == {tuple(r) for r in sums.collect()}
    for side in ("center", "partner"):
        totals, factors = defaultdict(lambda: [0.0, 0]), defaultdict(set)
        for r in rows:
            assert r["expected"] == pytest.approx(r["volume"] * r["center_factor"] * r["partner_factor"])
            totals[r[side]][0] += r["expected"]
            totals[r[side]][1] += r["damaged"]
            factors[r[side]].add(r[f"{side}_factor"])
        assert all(abs(e - d) <= 0.001 * d for e, d in totals.values())
        assert all(len(f) == 1 for f in factors.values())


def test_expected_damage_without_rows(spark, small):
    damage, volume = tables.damage_reports(spark, small), tables.unload_volumes(spark, small)
    assert expected.expected_damage(damage, volume.limit(0)).count() == 0
    assert {r["expected"] for r in expected.expected_damage(damage.limit(0), volume).collect()} == {0.0}


def test_frequent_values_keep_spaces_case_and_empty_text(spark):
    # made-up column: 3,000 different values beside four placeholders
    values = [f"w{i}" for i in range(3000)] + ["none"] * 40 + ["None"] * 39 + ["none "] * 35 + [""] * 34 + [None] * 500 + ["rare"] * 20
    table = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "w string, n int").repartition(7)
    found = {(r["value"], r["rows"], r["table_rows"]) for r in frequent.frequent_values(table, share=0.009).collect()}
    n = len(values)
    assert found == {("none", 40, n), ("None", 39, n), ("none ", 35, n), ("", 34, n)}
    assert frequent.frequent_values(table.limit(0)).count() == 0

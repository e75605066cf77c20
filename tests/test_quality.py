"""Quality, complaint, ranking and sketch jobs."""

from __future__ import annotations

import math

import pytest

from breakline.operators import complaints
from breakline.plans import quality, quality_sql
from tests.conftest import assert_same, duck

CASES = [
    (quality.late_rows_backfill_days, quality_sql.LATE_ROWS_BACKFILL_DAYS_SQL),
    (quality.damage_duplicate_audit, quality_sql.DAMAGE_DUPLICATE_AUDIT_SQL),
    (quality.volume_duplicate_keys, quality_sql.VOLUME_DUPLICATE_KEYS_SQL),
    (quality.damage_without_volume, quality_sql.DAMAGE_WITHOUT_VOLUME_SQL),
    (quality.volume_without_damage, quality_sql.VOLUME_WITHOUT_DAMAGE_SQL),
    (quality.missing_value_profile, quality_sql.MISSING_VALUE_PROFILE_SQL),
    (quality.date_form_audit, quality_sql.DATE_FORM_AUDIT_SQL),
    (quality.province_reassigned_centers, quality_sql.PROVINCE_REASSIGNED_CENTERS_SQL),
    (quality.route_key_collisions, quality_sql.ROUTE_KEY_COLLISIONS_SQL),
    (quality.ccr_damage_match, quality_sql.CCR_DAMAGE_MATCH_SQL),
    (quality.ccr_daily_counts, quality_sql.CCR_DAILY_COUNTS_SQL),
    (quality.top_routes_by_rate, quality_sql.TOP_ROUTES_BY_RATE_SQL),
    (quality.complaint_response_lag, quality_sql.COMPLAINT_RESPONSE_LAG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    assert_same(job(spark, base), duck(base, sql))


def test_rate_quantiles_within_rank_error(spark, odd):
    exact = duck(
        odd,
        quality_sql.RATE_CHAIN
        + "SELECT center, list_sort(list(CAST(rate AS DOUBLE))) AS r FROM route_rates "
        "WHERE center IS NOT NULL AND rate IS NOT NULL GROUP BY center",
    )
    want = {row.center: list(row.r) for row in exact.itertuples()}
    got = quality.approx_center_rate_quantiles(spark, odd).collect()
    assert {r["center"] for r in got} == set(want)
    for r in got:
        values = want[r["center"]]
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r["center"], v)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_waybills_within_five_percent(spark, odd):
    exact = duck(
        odd,
        "SELECT center, strftime(TRY_CAST(biz_date AS DATE), '%Y-%m') AS month, "
        "count(DISTINCT upper(regexp_replace(waybill_no, '^\\s+|\\s+$', '', 'g'))) AS n FROM damage_reports "
        "WHERE regexp_full_match(biz_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(biz_date AS DATE) IS NOT NULL "
        "AND center IS NOT NULL GROUP BY 1, 2",
    )
    want = {(row.center, row.month): row.n for row in exact.itertuples()}
    got = {(r["center"], r["month"]): r["waybills"] for r in quality.approx_distinct_damaged_waybills(spark, odd).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n + 1e-9, (k, got[k], n)


def test_match_counts_a_report_under_two_waybills_once(spark):
    # made-up waybills for the test: one report filed under two waybills of one complaint
    ccr = spark.createDataFrame(
        [(1, "wb1 "), (1, "WB2"), (2, "wb1"), (3, None)], "ccr_id bigint, waybill_no string"
    )
    damage = spark.createDataFrame(
        [
            (10, " WB1", "2026-01-02 00:00:00"),
            (10, "wb2", "2026-01-01 00:00:00"),
            (11, "WB2", "2026-01-03 00:00:00"),
            (12, None, "2026-01-01 00:00:00"),
        ],
        "report_id bigint, waybill_no string, reported_at string",
    ).selectExpr("report_id", "waybill_no", "CAST(reported_at AS timestamp_ntz) AS reported_at")
    got = {r["ccr_id"]: (r["matched_reports"], str(r["first_reported_at"])) for r in complaints.match_damage(ccr, damage).collect()}
    assert got == {1: (2, "2026-01-01 00:00:00"), 2: (1, "2026-01-02 00:00:00"), 3: (0, "None")}


def test_rate_alerts_are_above_their_center_threshold(spark, odd):
    alerts = quality.route_rate_alerts(spark, odd).collect()
    thresholds = {r["center"]: r["p90"] for r in quality.approx_center_rate_quantiles(spark, odd).collect()}
    assert alerts
    for r in alerts:
        assert r["p90"] == thresholds[r["center"]] and float(r["rate"]) > r["p90"]
    above = duck(
        odd,
        quality_sql.RATE_CHAIN
        + "SELECT center, count(*) AS n FROM route_rates WHERE rate IS NOT NULL AND center IS NOT NULL GROUP BY center",
    )
    sizes = dict(zip(above["center"], above["n"]))
    per_center = {}
    for r in alerts:
        per_center[r["center"]] = per_center.get(r["center"], 0) + 1
    for c, k in per_center.items():
        assert k <= 0.1 * sizes[c] + 0.01 * sizes[c] + 1


def test_quarantine_holds_every_row_that_is_not_exact(spark, odd):
    import tempfile

    from breakline.sinks.warehouse import Warehouse
    from breakline.sources import tables

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="bl-wh-"))
    counts = quality.quarantine_dates(wh, {"damage_reports": tables.damage_reports(spark, odd)}).collect()
    by_form = {r["form"]: r["rows"] for r in counts}
    stored = wh.read("quarantine_damage_reports")
    assert stored.count() == sum(n for f, n in by_form.items() if f != "exact") > 0
    assert {r[0] for r in stored.select("date_form").distinct().collect()} <= {"loose", "null", "bad"}

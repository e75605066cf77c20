"""Report jobs against reference SQL, and a hand-worked example end to end."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from breakline.operators import clean, rates, summary
from breakline.plans import reporting, reporting_sql
from tests.conftest import assert_same, duck

CASES = [
    (reporting.route_period_totals, reporting_sql.ROUTE_PERIOD_TOTALS_SQL),
    (reporting.center_period_totals, reporting_sql.CENTER_PERIOD_TOTALS_SQL),
    (reporting.route_rate_report_long, reporting_sql.ROUTE_RATE_REPORT_LONG_SQL),
    (reporting.center_rate_report_long, reporting_sql.CENTER_RATE_REPORT_LONG_SQL),
    (reporting.distinct_report_dates, reporting_sql.DISTINCT_REPORT_DATES_SQL),
    (reporting.month_route_report, reporting_sql.MONTH_ROUTE_REPORT_SQL),
    (reporting.sorted_reports, reporting_sql.SORTED_REPORTS_SQL),
    (reporting.route_rate_weekly, reporting_sql.ROUTE_RATE_WEEKLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    assert_same(job(spark, base), duck(base, sql))


DAMAGE_COLS = "biz_date string, province string, center_code string, center string, report_center string, " \
    "severity string, bagged string, product_type string, repacked string"
VOLUME_COLS = "biz_date string, province string, center_code string, center string, dest_center string, volume bigint"


def _damage(spark, rows):
    return spark.createDataFrame([(d, p, "c", c, r, "s", b, "t", "否") for d, p, c, r, b in rows], DAMAGE_COLS)


def _volume(spark, rows):
    return spark.createDataFrame([(d, p, "c", c, dc, v) for d, p, c, dc, v in rows], VOLUME_COLS)


@pytest.fixture()
def worked(spark):
    """A small hand-worked case: repeats, a null partner, loose and missing labels,
    the catch-all and a null province, a damage-free volume day, 1 in 32,000."""
    damage = _damage(
        spark,
        [
            ("2026-01-01", "P1", "A", "B", "否"),
            ("2026-01-01", "P1", "A", "B", "是"),
            ("2026-01-01", "P1", "A", "B", "NaN"),
            ("2026-01-01", "P1", "A", "C", "否"),
            ("2026-01-02", "P1", "A", None, "是"),
            ("2026-01-03", "P1", "A", "B", "否"),
            ("2026-01-01", "P2", "E", "B", None),
            ("2026-01-01", "其他", "Z", "B", "否"),
            ("2026-01-01", None, "Z", "B", "否"),
        ],
    )
    volume = _volume(
        spark,
        [
            ("2026-01-01", "P1", "A", "B", 7000),
            ("2026-01-02", "P1", "A", "B", 5000),
            ("2026-01-02", "P1", "A", None, 2000),
            ("2026-01-03", "P1", "A", "B", 4000),
            ("2026-01-01", "P2", "E", "B", 32000),
        ],
    )
    joined = rates.join_volume(summary.route_summary(clean.clean_damage(damage)), clean.clean_volume(volume))
    return rates.route_rates(joined), rates.center_rates(joined)


def _d(s):
    return dt.date.fromisoformat(s)


def _dec(x):
    return None if x is None else Decimal(x)


def test_worked_route_rates(worked):
    got = sorted(tuple(r) for r in worked[0].collect())
    want = sorted(
        [
            (_d("2026-01-03"), "P1", "A", "A-B", 4000, 1, 1, _dec("100.00"), _dec("25.00"), _dec("-41.67")),
            (_d("2026-01-02"), "P1", "A", "A-", 2000, 1, 0, _dec("0.00"), _dec("50.00"), None),
            (_d("2026-01-01"), "P1", "A", "A-C", None, 1, 1, _dec("100.00"), None, None),
            (_d("2026-01-01"), "P1", "A", "A-B", 7000, 3, 1, _dec("33.33"), _dec("42.86"), None),
            (_d("2026-01-01"), "P2", "E", "E-B", 32000, 1, 0, _dec("0.00"), _dec("3.13"), None),
        ]
    )
    assert got == want


def test_worked_center_rates(worked):
    got = sorted(tuple(r) for r in worked[1].collect())
    want = sorted(
        [
            (_d("2026-01-03"), "P1", "A", 4000, 1, 1, _dec("100.00"), _dec("25.00"), _dec("-50.00")),
            (_d("2026-01-02"), "P1", "A", 2000, 1, 0, _dec("0.00"), _dec("50.00"), _dec("-12.50")),
            (_d("2026-01-01"), "P1", "A", 7000, 4, 2, _dec("50.00"), _dec("57.14"), None),
            (_d("2026-01-01"), "P2", "E", 32000, 1, 0, _dec("0.00"), _dec("3.13"), None),
        ]
    )
    assert got == want


def test_split_names_collide_unless_center_matched(spark):
    damage = _damage(spark, [("2026-01-01", "P1", "A-B", "C", "否")])
    volume = _volume(spark, [("2026-01-01", "P1", "A", "B-C", 1000)])
    summ = summary.route_summary(clean.clean_damage(damage))
    loose_join = rates.join_volume(summ, clean.clean_volume(volume)).collect()
    strict_join = rates.join_volume(summ, clean.clean_volume(volume), match_center=True).collect()
    assert loose_join[0]["volume"] == 1000
    assert strict_join[0]["volume"] is None


def test_month_report_for_a_given_month(spark, odd):
    sql = reporting_sql.MONTH_ROUTE_REPORT_SQL.replace(
        "(SELECT max(strftime(biz_date, '%Y-%m')) FROM route_rates)", "'2025-12'"
    )
    assert_same(reporting.month_route_report(spark, odd, month="2025-12"), duck(odd, sql))

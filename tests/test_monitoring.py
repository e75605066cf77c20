"""Coverage, corrections, alert runs and the upstream scorecard."""

from __future__ import annotations

import pytest

from breakline.operators import alerts, corrections
from breakline.plans import monitoring, monitoring_sql
from tests.conftest import assert_same, duck

CASES = [
    (monitoring.center_volume_coverage, monitoring_sql.CENTER_VOLUME_COVERAGE_SQL),
    (monitoring.corrected_center_rates, monitoring_sql.CORRECTED_CENTER_RATES_SQL),
    (monitoring.route_rate_alert_history, monitoring_sql.ROUTE_RATE_ALERT_HISTORY_SQL),
    (monitoring.upstream_center_scorecard, monitoring_sql.UPSTREAM_CENTER_SCORECARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    assert_same(job(spark, base), duck(base, sql))


def test_alert_runs_end_where_a_day_is_missing(spark):
    # made-up rates: nine calm days, then alerts on the 10th, 11th and 13th
    rates = [("A", "A-B", f"2026-01-{d:02}", 1.0) for d in range(1, 10)] * 4
    rates += [("A", "A-B", f"2026-01-{d}", r) for d, r in ((10, 5.0), (10, 7.0), (11, 6.0), (13, 9.0))]
    rows = spark.createDataFrame(rates, "center string, route string, d string, r double").selectExpr(
        "center", "route", "cast(d as date) biz_date", "cast(r as decimal(18,2)) rate"
    )
    got = sorted((str(r["first_day"]), str(r["last_day"]), r["days"], float(r["peak_rate"])) for r in alerts.alert_runs(rows).collect())
    assert got == [("2026-01-10", "2026-01-11", 2, 7.0), ("2026-01-13", "2026-01-13", 1, 9.0)]


def test_loading_a_file_twice_leaves_the_latest_version_unchanged(spark):
    # made-up versions of one row; the null file name is lowest
    rows = spark.createDataFrame([(1, 5, None), (1, 5, "b"), (1, 4, "z"), (2, None, None)], "id int, at int, file string")
    want = {(1, 5, "b"), (2, None, None)}
    for table in (rows, rows.unionAll(rows)):
        assert {tuple(r) for r in corrections.latest_version(table, ["id"], ["at", "file"]).collect()} == want

"""Summary and rate jobs against their reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from breakline.plans import metrics, metrics_sql
from tests.conftest import assert_same, duck

CASES = [
    (metrics.route_damage_summary, metrics_sql.ROUTE_DAMAGE_SUMMARY_SQL),
    (metrics.center_damage_summary, metrics_sql.CENTER_DAMAGE_SUMMARY_SQL),
    (metrics.join_route_volume, metrics_sql.JOIN_ROUTE_VOLUME_SQL),
    (metrics.route_damage_rate, metrics_sql.ROUTE_DAMAGE_RATE_SQL),
    (metrics.center_damage_rate, metrics_sql.CENTER_DAMAGE_RATE_SQL),
    (metrics.route_rate_change, metrics_sql.ROUTE_RATE_CHANGE_SQL),
    (metrics.center_rate_change, metrics_sql.CENTER_RATE_CHANGE_SQL),
    (metrics.route_rates_match_center, metrics_sql.ROUTE_RATES_MATCH_CENTER_SQL),
    (metrics.route_rates_summed_volume, metrics_sql.ROUTE_RATES_SUMMED_VOLUME_SQL),
    (metrics.sorted_damage_summary, metrics_sql.SORTED_DAMAGE_SUMMARY_SQL),
    (metrics.sorted_rates, metrics_sql.SORTED_RATES_SQL),
    (metrics.row_count_audit, metrics_sql.ROW_COUNT_AUDIT_SQL),
    (metrics.severity_mix_by_center, metrics_sql.SEVERITY_MIX_BY_CENTER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    assert_same(job(spark, base), duck(base, sql))

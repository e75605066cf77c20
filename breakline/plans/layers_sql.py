"""Reference SQL (DuckDB dialect) for the layer jobs.

A job over a fresh warehouse stores exactly what the cleaning, summary and
rate SQL computes, so most of these are counts over that SQL.
"""

from breakline.plans.metrics_sql import (
    CENTER_RATES_CTE,
    CENTER_SUMMARY_CTE,
    CLEAN_DAMAGE_CTE,
    CLEAN_VOLUME_CTE,
    EXACT_DAY,
    ROUTE_DAMAGE_RATE_SQL,
    ROUTE_DAMAGE_SUMMARY_SQL,
    ROUTE_RATES_CTE,
    ROUTE_SUMMARY_CTE,
    _joined_cte,
    with_ctes,
)

_EXACT = EXACT_DAY.format(c="biz_date")

_SPAN = f"""
span AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT TRY_CAST(biz_date AS DATE) AS d FROM damage_reports WHERE {_EXACT}
    UNION ALL
    SELECT TRY_CAST(biz_date AS DATE) AS d FROM unload_volumes WHERE {_EXACT}
  )
)"""

APPEND_RAW_ROWS_SQL = "SELECT CAST(2 * count(*) AS BIGINT) AS rows FROM unload_volumes"

REPLACE_DAY_PARTITION_SQL = f"""
SELECT biz_date, count(*) AS rows FROM unload_volumes WHERE {_EXACT} GROUP BY biz_date"""

FULL_REFRESH_TABLE_SQL = ROUTE_DAMAGE_SUMMARY_SQL

REFRESH_DAMAGE_SUMMARIES_SQL = ROUTE_DAMAGE_SUMMARY_SQL

REFRESH_DAMAGE_RATES_SQL = ROUTE_DAMAGE_RATE_SQL

CLEAN_DAY_TO_DWD_SQL = (
    with_ctes(_SPAN)
    + """SELECT 'damage' AS "table", count(*) AS rows_written FROM damage_reports
WHERE biz_date = (SELECT strftime(hi, '%Y-%m-%d') FROM span)
UNION ALL
SELECT 'volume', count(*) FROM unload_volumes WHERE biz_date = (SELECT strftime(hi, '%Y-%m-%d') FROM span)"""
)

BACKFILL_CLEAN_RANGE_SQL = (
    with_ctes(_SPAN)
    + """, days AS (
  SELECT CAST(g AS DATE) AS day FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) t(g)
)
SELECT d.day, t.tbl AS "table", count(r.biz_date) AS rows_written
FROM days d CROSS JOIN (VALUES ('damage'), ('volume')) t(tbl)
LEFT JOIN (
  SELECT 'damage' AS tbl, biz_date FROM damage_reports
  UNION ALL SELECT 'volume', biz_date FROM unload_volumes
) r ON r.tbl = t.tbl AND r.biz_date = strftime(d.day, '%Y-%m-%d')
GROUP BY d.day, t.tbl"""
)

REFRESH_ALL_LAYERS_SQL = (
    with_ctes(
        CLEAN_DAMAGE_CTE,
        CLEAN_VOLUME_CTE,
        ROUTE_SUMMARY_CTE,
        CENTER_SUMMARY_CTE,
        _joined_cte(),
        ROUTE_RATES_CTE,
        CENTER_RATES_CTE,
    )
    + """SELECT 'clean_damage' AS table_name, count(*) AS rows FROM damage_clean
UNION ALL SELECT 'clean_volume', count(*) FROM volume_clean
UNION ALL SELECT 'route_summary', count(*) FROM route_summary
UNION ALL SELECT 'center_summary', count(*) FROM center_summary
UNION ALL SELECT 'route_rates', count(*) FROM route_rates
UNION ALL SELECT 'center_rates', count(*) FROM center_rates
UNION ALL SELECT 'route_report', count(*) FROM (
  SELECT DISTINCT province, center, route FROM route_rates
  WHERE rate IS NOT NULL AND province IS NOT NULL AND center IS NOT NULL AND route IS NOT NULL)
UNION ALL SELECT 'center_report', count(*) FROM (
  SELECT DISTINCT province, center FROM center_rates
  WHERE rate IS NOT NULL AND province IS NOT NULL AND center IS NOT NULL)"""
)

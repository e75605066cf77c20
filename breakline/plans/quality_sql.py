"""Reference SQL (DuckDB dialect) for the quality, complaint and ranking jobs."""

from breakline.plans.metrics_sql import (
    CLEAN_DAMAGE_CTE,
    CLEAN_VOLUME_CTE,
    EXACT_DAY,
    RATE_CHAIN,
    ROUTE_SUMMARY_CTE,
    with_ctes,
)

_EXACT = EXACT_DAY.format(c="biz_date")


def _late(table: str, label: str) -> str:
    return f"""
SELECT '{label}' AS "table", biz_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE exported_at > first_export) AS BIGINT) AS late_rows,
       min(exported_at) AS first_export, max(exported_at) AS last_export
FROM (
  SELECT TRY_CAST(biz_date AS DATE) AS biz_date, exported_at,
         min(exported_at) OVER (PARTITION BY TRY_CAST(biz_date AS DATE)) AS first_export
  FROM {table} WHERE {_EXACT}
)
GROUP BY biz_date HAVING count(*) FILTER (WHERE exported_at > first_export) > 0"""


LATE_ROWS_BACKFILL_DAYS_SQL = _late("damage_reports", "damage") + "\nUNION ALL" + _late("unload_volumes", "volume")

DAMAGE_DUPLICATE_AUDIT_SQL = """
WITH totals AS (SELECT source_file, count(*) AS rows FROM damage_reports GROUP BY source_file),
distinct_rows AS (
  SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM damage_reports) GROUP BY source_file
),
pairs AS (SELECT DISTINCT report_id, source_file FROM damage_reports),
multi AS (SELECT report_id FROM pairs GROUP BY report_id HAVING count(*) > 1),
cross_counts AS (
  SELECT p.source_file, count(*) AS n FROM pairs p JOIN multi m USING (report_id) GROUP BY p.source_file
)
SELECT t.source_file, t.rows, t.rows - d.n AS repeated_rows, CAST(coalesce(c.n, 0) AS BIGINT) AS cross_file_reports
FROM totals t JOIN distinct_rows d USING (source_file) LEFT JOIN cross_counts c USING (source_file)"""

VOLUME_DUPLICATE_KEYS_SQL = (
    with_ctes(CLEAN_VOLUME_CTE)
    + """SELECT biz_date, province, route, count(*) AS rows, count(DISTINCT volume) AS distinct_volumes,
       min(volume) AS min_volume, max(volume) AS max_volume
FROM volume_clean GROUP BY biz_date, province, route HAVING count(*) > 1"""
)

DAMAGE_WITHOUT_VOLUME_SQL = (
    with_ctes(CLEAN_DAMAGE_CTE, CLEAN_VOLUME_CTE, ROUTE_SUMMARY_CTE)
    + """SELECT s.biz_date, s.province, s.center, s.route, s.damaged, s.loose FROM route_summary s
WHERE s.center IS NULL OR NOT EXISTS (
  SELECT 1 FROM volume_clean v
  WHERE v.biz_date = s.biz_date AND v.province = s.province AND v.route = s.route)"""
)

VOLUME_WITHOUT_DAMAGE_SQL = (
    with_ctes(CLEAN_DAMAGE_CTE, CLEAN_VOLUME_CTE, ROUTE_SUMMARY_CTE)
    + """SELECT biz_date, province, route, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS rows
FROM volume_clean v
WHERE NOT EXISTS (
  SELECT 1 FROM route_summary s
  WHERE v.biz_date = s.biz_date AND v.province = s.province AND v.route = s.route)
GROUP BY biz_date, province, route"""
)


def _profile(c: str) -> str:
    return f"""
SELECT TRY_CAST(biz_date AS DATE) AS biz_date, '{c}' AS column_name,
       count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE {c} = 'NaN') AS nan_text,
       count(*) FILTER (WHERE lower({c}) = 'nan' AND {c} <> 'NaN') AS other_nan,
       count(*) FILTER (WHERE {c} = '缺失信息') AS labelled,
       count(*) FILTER (WHERE {c} IS NOT NULL AND lower({c}) <> 'nan' AND {c} <> '缺失信息') AS present,
       count(*) AS total
FROM damage_reports WHERE {_EXACT} GROUP BY 1"""


MISSING_VALUE_PROFILE_SQL = "\nUNION ALL".join(
    _profile(c) for c in ["severity", "bagged", "product_type", "repacked"]
)


def _forms(table: str) -> str:
    loose = "regexp_full_match(biz_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(biz_date, '%Y-%m-%d') IS NOT NULL"
    return f"""
SELECT '{table}' AS table_name,
       CASE WHEN biz_date IS NULL THEN 'null' WHEN {_EXACT} THEN 'exact' WHEN {loose} THEN 'loose' ELSE 'bad' END AS form,
       count(*) AS rows
FROM {table} GROUP BY 2"""


DATE_FORM_AUDIT_SQL = "\nUNION ALL".join(_forms(t) for t in ["damage_reports", "unload_volumes", "ccr_records"])

PROVINCE_REASSIGNED_CENTERS_SQL = f"""
WITH rows AS (
  SELECT TRY_CAST(biz_date AS DATE) AS biz_date, province, center FROM damage_reports
  WHERE {_EXACT} AND center IS NOT NULL
),
provs AS (
  SELECT center, list_sort(list(DISTINCT province) FILTER (WHERE province IS NOT NULL)) AS provinces
  FROM rows GROUP BY center
)
SELECT p.center, p.provinces, min(r.biz_date) AS first_day, max(r.biz_date) AS last_day
FROM provs p JOIN rows r USING (center)
WHERE len(p.provinces) >= 2
GROUP BY p.center, p.provinces"""

ROUTE_KEY_COLLISIONS_SQL = """
WITH pairs AS (
  SELECT DISTINCT coalesce(center, '') AS a, coalesce(report_center, '') AS b FROM damage_reports
  UNION
  SELECT DISTINCT coalesce(center, '') AS a, coalesce(dest_center, '') AS b FROM unload_volumes
)
SELECT a || '-' || b AS route, count(*) AS pairs FROM pairs GROUP BY 1 HAVING count(*) >= 2"""

_WB = "upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

CCR_DAMAGE_MATCH_SQL = f"""
WITH c AS (SELECT DISTINCT ccr_id, {_WB.format(c="waybill_no")} AS wb FROM ccr_records),
d AS (
  SELECT report_id, {_WB.format(c="waybill_no")} AS wb, reported_at FROM damage_reports
  WHERE waybill_no IS NOT NULL
),
m AS (
  SELECT c.ccr_id, count(DISTINCT d.report_id) AS matched_reports, min(d.reported_at) AS first_reported_at
  FROM c JOIN d ON c.wb = d.wb GROUP BY c.ccr_id
)
SELECT i.ccr_id, coalesce(m.matched_reports, 0) AS matched_reports, m.first_reported_at
FROM (SELECT DISTINCT ccr_id FROM ccr_records) i LEFT JOIN m USING (ccr_id)"""

CCR_DAILY_COUNTS_SQL = f"""
SELECT TRY_CAST(biz_date AS DATE) AS biz_date, center, ccr_type, count(DISTINCT ccr_id) AS complaints
FROM ccr_records WHERE {_EXACT} GROUP BY 1, 2, 3"""

TOP_ROUTES_BY_RATE_SQL = (
    RATE_CHAIN
    + """SELECT biz_date, rank, province, center, route, volume, damaged, rate FROM (
  SELECT *, row_number() OVER (PARTITION BY biz_date ORDER BY rate DESC, damaged DESC,
         province ASC NULLS FIRST, center ASC NULLS FIRST, route ASC NULLS FIRST, volume ASC NULLS FIRST) AS rank
  FROM route_rates WHERE rate IS NOT NULL
) WHERE rank <= 10"""
)

COMPLAINT_RESPONSE_LAG_SQL = """
WITH r AS (
  SELECT wb, min({'t': reported_at, 'c': center}) AS first FROM (
    SELECT upper(regexp_replace(waybill_no, '^\\s+|\\s+$', '', 'g')) AS wb, reported_at, center FROM damage_reports
  ) WHERE wb IS NOT NULL AND reported_at IS NOT NULL GROUP BY wb
),
rr AS (SELECT wb, first.t AS reported_at, first.c AS center FROM r WHERE first.c IS NOT NULL),
c AS (
  SELECT upper(regexp_replace(waybill_no, '^\\s+|\\s+$', '', 'g')) AS wb, min(created_at) AS created_at
  FROM ccr_records WHERE waybill_no IS NOT NULL AND created_at IS NOT NULL GROUP BY 1
),
j AS (
  SELECT rr.center, strftime(rr.reported_at, '%Y-%m') AS month,
         CAST(floor((epoch_us(c.created_at) - epoch_us(rr.reported_at)) / 1000000) AS BIGINT) AS lag
  FROM rr JOIN c USING (wb)
)
SELECT center, month, count(*) AS matched_waybills, CAST(sum(lag) AS BIGINT) AS total_lag_seconds,
       max(lag) AS max_lag_seconds, count(*) FILTER (WHERE lag < 0) AS complaints_before_report,
       CAST(sum(lag) AS DOUBLE) / CAST(count(*) AS DOUBLE) / 86400.0 AS mean_lag_days
FROM j GROUP BY center, month"""

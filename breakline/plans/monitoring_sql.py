"""Reference SQL (DuckDB dialect) for the monitoring jobs."""

from breakline.plans.metrics_sql import (
    CENTER_CHAIN,
    CENTER_RATES_CTE,
    CLEAN_DAMAGE_CTE,
    CLEAN_VOLUME_CTE,
    EXACT_DAY,
    RATE_CHAIN,
    ROUTE_RATES_CTE,
    ROUTE_SUMMARY_CTE,
    _dec2,
    _hundredths,
    _joined_cte,
    with_ctes,
)

_EXACT = EXACT_DAY.format(c="biz_date")

CENTER_VOLUME_COVERAGE_SQL = (
    with_ctes(CLEAN_DAMAGE_CTE, CLEAN_VOLUME_CTE, ROUTE_SUMMARY_CTE)
    + f"""SELECT biz_date, center, volume, covered_volume, {_dec2(_hundredths("covered_volume", "volume", 100))} AS covered_pct
FROM (
  SELECT v.biz_date, v.center, CAST(coalesce(sum(v.volume), 0) AS BIGINT) AS volume,
         CAST(coalesce(sum(v.volume) FILTER (WHERE EXISTS (
           SELECT 1 FROM route_summary s WHERE s.biz_date = v.biz_date AND s.province = v.province
             AND s.route = v.route AND s.center IS NOT NULL)), 0) AS BIGINT) AS covered_volume
  FROM volume_clean v GROUP BY v.biz_date, v.center
)"""
)

_CORRECTED_DAMAGE_CTE = CLEAN_DAMAGE_CTE.replace(
    "FROM damage_reports",
    """FROM (
    SELECT * FROM damage_reports QUALIFY row_number() OVER (
      PARTITION BY report_id ORDER BY exported_at DESC NULLS LAST, source_file DESC NULLS LAST, biz_date DESC NULLS LAST,
      province DESC NULLS LAST, center DESC NULLS LAST, report_center DESC NULLS LAST, bagged DESC NULLS LAST) = 1)""",
)

_CORRECTED_VOLUME_CTE = f"""
volume_clean AS (
  SELECT TRY_CAST(biz_date AS DATE) AS biz_date, province, center,
         coalesce(center, '') || '-' || coalesce(dest_center, '') AS route, volume
  FROM unload_volumes
  WHERE {_EXACT}
  QUALIFY row_number() OVER (PARTITION BY biz_date, province, coalesce(center, '') || '-' || coalesce(dest_center, '')
    ORDER BY exported_at DESC NULLS LAST, volume_id DESC NULLS LAST, volume DESC NULLS LAST) = 1
)"""

_CORRECTED_CHAIN = with_ctes(
    _CORRECTED_DAMAGE_CTE, _CORRECTED_VOLUME_CTE, ROUTE_SUMMARY_CTE, _joined_cte(), ROUTE_RATES_CTE, CENTER_RATES_CTE
)

CORRECTED_CENTER_RATES_SQL = f"""
WITH published AS ({CENTER_CHAIN} SELECT * FROM center_rates),
corrected AS ({_CORRECTED_CHAIN} SELECT * FROM center_rates)
SELECT coalesce(p.biz_date, c.biz_date) AS biz_date, coalesce(p.province, c.province) AS province,
       coalesce(p.center, c.center) AS center, p.damaged, p.volume, p.rate,
       c.damaged AS corrected_damaged, c.volume AS corrected_volume, c.rate AS corrected_rate
FROM published p FULL JOIN corrected c
  ON p.biz_date = c.biz_date AND p.province = c.province AND coalesce(p.center, chr(1)) = coalesce(c.center, chr(1))"""

ROUTE_RATE_ALERT_HISTORY_SQL = (
    RATE_CHAIN.rstrip()
    + """, rated AS (SELECT * FROM route_rates WHERE center IS NOT NULL AND rate IS NOT NULL),
ranked AS (
  SELECT center, rate, row_number() OVER (PARTITION BY center ORDER BY rate) AS k, count(*) OVER (PARTITION BY center) AS n
  FROM rated
),
thresholds AS (SELECT center, rate AS threshold FROM ranked WHERE k = (9 * n + 9) // 10),
days AS (
  SELECT r.center, r.route, r.biz_date, t.threshold, max(r.rate) AS rate
  FROM rated r JOIN thresholds t ON t.center = r.center WHERE r.rate > t.threshold GROUP BY ALL
),
marked AS (
  SELECT *, CASE WHEN lag(biz_date) OVER w = biz_date - 1 THEN 0 ELSE 1 END AS starts FROM days
  WINDOW w AS (PARTITION BY center, route ORDER BY biz_date)
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY center, route ORDER BY biz_date) AS run FROM marked)
SELECT center, route, min(biz_date) AS first_day, max(biz_date) AS last_day, count(*) AS days,
       max(rate) AS peak_rate, max(threshold) AS threshold
FROM runs GROUP BY center, route, run"""
)

UPSTREAM_CENTER_SCORECARD_SQL = f"""
WITH d AS (
  SELECT biz_date[1:7] AS month, report_center AS c, count(*) AS damaged, count(DISTINCT center) AS reporting_centers
  FROM damage_reports WHERE {_EXACT} AND province <> '其他' AND report_center IS NOT NULL GROUP BY 1, 2
),
v AS (
  SELECT biz_date[1:7] AS month, dest_center AS c, CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume
  FROM unload_volumes WHERE {_EXACT} AND province <> '其他' AND dest_center IS NOT NULL GROUP BY 1, 2
),
k AS (
  SELECT biz_date[1:7] AS month, center AS c, count(DISTINCT ccr_id) AS complaints
  FROM ccr_records WHERE {_EXACT} AND center IS NOT NULL GROUP BY 1, 2
),
met AS (
  SELECT month, c AS upstream_center, coalesce(damaged, 0) AS damaged, coalesce(reporting_centers, 0) AS reporting_centers,
         coalesce(volume, 0) AS volume, coalesce(complaints, 0) AS complaints
  FROM d FULL JOIN v USING (month, c) FULL JOIN k USING (month, c)
),
rated AS (SELECT *, {_dec2(_hundredths("damaged", "volume", 100000))} AS rate FROM met)
SELECT month, upstream_center, damaged, reporting_centers, volume, rate,
       CASE WHEN rate IS NULL THEN NULL ELSE 1 + (
         SELECT count(*) FROM rated o WHERE o.month = r.month AND o.rate > r.rate) END AS rate_rank,
       complaints
FROM rated r"""

CENTER_RATE_REVISIONS_SQL = f"""
WITH days AS (
  SELECT CAST(exported_at AS DATE) AS as_of FROM damage_reports WHERE exported_at IS NOT NULL
  UNION SELECT CAST(exported_at AS DATE) FROM unload_volumes WHERE exported_at IS NOT NULL
),
summaries AS (
  SELECT as_of, CAST(biz_date AS DATE) AS biz_date, province, center,
         coalesce(center, '') || '-' || coalesce(report_center, '') AS route, count(*) AS damaged
  FROM damage_reports JOIN days ON CAST(exported_at AS DATE) <= as_of
  WHERE {_EXACT} AND province <> '其他' GROUP BY ALL
),
volumes AS (
  SELECT as_of, CAST(biz_date AS DATE) AS biz_date, province,
         coalesce(center, '') || '-' || coalesce(dest_center, '') AS route, volume
  FROM unload_volumes JOIN days ON CAST(exported_at AS DATE) <= as_of WHERE {_EXACT}
),
states AS (
  SELECT s.as_of, s.biz_date, s.province, s.center, CAST(sum(v.volume) AS BIGINT) AS volume, CAST(sum(s.damaged) AS BIGINT) AS damaged
  FROM summaries s LEFT JOIN volumes v ON s.as_of = v.as_of AND s.biz_date = v.biz_date AND s.province = v.province
    AND s.route = v.route AND s.center IS NOT NULL
  GROUP BY ALL
),
changed AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY biz_date, province, center ORDER BY as_of)
  QUALIFY row_number() OVER w = 1 OR volume IS DISTINCT FROM lag(volume) OVER w OR damaged <> lag(damaged) OVER w
)
SELECT biz_date, province, center, as_of, row_number() OVER (PARTITION BY biz_date, province, center ORDER BY as_of) AS revision,
       volume, damaged, {_dec2(_hundredths("damaged", "volume", 100000))} AS rate
FROM changed"""

TRACE_DAMAGE_ROWS_SQL = f"""
WITH volumes AS (
  SELECT biz_date, province, coalesce(center, '') || '-' || coalesce(dest_center, '') AS route,
         count(*) AS found, count(nullif(volume, 0)) AS usable
  FROM unload_volumes WHERE {_EXACT} GROUP BY ALL
)
SELECT source_file,
       CASE WHEN NOT coalesce({_EXACT.replace("biz_date", "d.biz_date")}, false) THEN 'bad_date'
            WHEN d.province IS NULL THEN 'no_province'
            WHEN d.province = '其他' THEN 'other_province'
            WHEN v.found IS NULL THEN 'no_volume'
            WHEN v.usable = 0 THEN 'no_rate'
            WHEN v.found > 1 THEN 'counted_again'
            ELSE 'rated' END AS fate,
       count(*) AS rows
FROM damage_reports d LEFT JOIN volumes v ON d.biz_date = v.biz_date AND d.province = v.province AND d.center IS NOT NULL
  AND d.center || '-' || coalesce(d.report_center, '') = v.route
GROUP BY ALL"""


def _frequent(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows,
       (SELECT count(*) FROM {table}) AS table_rows
FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) * 1000 >= (SELECT count(*) FROM {table})"""
        for c in columns
    )


_SHARED = ["biz_date", "province", "center", "source_file"]
FREQUENT_RAW_VALUES_SQL = " UNION ALL ".join(
    _frequent(table, _SHARED + columns)
    for table, columns in {
        "damage_reports": [
            "waybill_no", "center_code", "report_center", "severity", "bagged", "product_type", "repacked", "remark"
        ],
        "unload_volumes": ["center_code", "dest_center"],
        "ccr_records": ["waybill_no", "ccr_type", "channel", "content"],
    }.items()
)

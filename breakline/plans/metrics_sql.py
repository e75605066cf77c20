"""Reference SQL (DuckDB dialect) for the summary and rate jobs.

Each constant states, over the raw tables registered as views, what the job
of the same name returns.  Tests run them with DuckDB and compare.  Rounding
is done in integer hundredths so that no floating point enters:
``round_half_up(n / d, 2) = sign * (2 * |n| * 100 + |d|) // (2 * |d|) / 100``.
"""

EXACT_DAY = "regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({c} AS DATE) IS NOT NULL"

CLEAN_DAMAGE_CTE = f"""
damage_clean AS (
  SELECT TRY_CAST(biz_date AS DATE) AS biz_date, province, center_code, center,
         coalesce(center, '') || '-' || coalesce(report_center, '') AS route,
         severity, bagged, product_type, repacked
  FROM damage_reports
  WHERE {EXACT_DAY.format(c="biz_date")}
)"""

CLEAN_VOLUME_CTE = f"""
volume_clean AS (
  SELECT TRY_CAST(biz_date AS DATE) AS biz_date, province, center,
         coalesce(center, '') || '-' || coalesce(dest_center, '') AS route, volume
  FROM unload_volumes
  WHERE {EXACT_DAY.format(c="biz_date")}
)"""


def _hundredths(num: str, den: str, scale: int) -> str:
    """Integer hundredths of num * scale / den, half away from zero; null for 0."""
    return (
        f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE "
        f"sign({num}) * sign({den}) * ((2 * abs(CAST({num} AS HUGEINT)) * {scale * 100} + abs(CAST({den} AS HUGEINT)))"
        f" // (2 * abs(CAST({den} AS HUGEINT)))) END"
    )


def _dec2(hundredths: str, target: str = "DECIMAL(18,2)") -> str:
    return f"CAST(CAST({hundredths} AS DECIMAL(38,0)) * 0.01 AS {target})"


def _summary_cte(name: str, keys: str) -> str:
    loose = "count(*) FILTER (WHERE bagged = '否')"
    return f"""
{name} AS (
  SELECT {keys}, count(*) AS damaged, {loose} AS loose,
         {_dec2(_hundredths(loose, "count(*)", 100), "DECIMAL(5,2)")} AS loose_pct
  FROM damage_clean
  WHERE province <> '其他'
  GROUP BY {keys}
)"""


ROUTE_SUMMARY_CTE = _summary_cte("route_summary", "biz_date, province, center, route")
CENTER_SUMMARY_CTE = _summary_cte("center_summary", "biz_date, province, center")


def _joined_cte(match_center: bool = False, sum_volume: bool = False) -> str:
    if sum_volume:
        vol = (
            "(SELECT biz_date, province, route, CAST(sum(volume) AS BIGINT) AS volume "
            "FROM volume_clean GROUP BY biz_date, province, route)"
        )
    else:
        vol = "volume_clean"
    extra = " AND s.center = v.center" if match_center else ""
    return f"""
joined AS (
  SELECT s.biz_date, s.province, s.center, s.route, v.volume, s.damaged, s.loose, s.loose_pct
  FROM route_summary s LEFT JOIN {vol} v
    ON s.biz_date = v.biz_date AND s.province = v.province AND s.route = v.route
   AND s.center IS NOT NULL{extra}
)"""


def _change(rc: str, pc: str) -> str:
    return (
        f"CASE WHEN {pc} IS NULL OR {pc} = 0 OR {rc} IS NULL THEN NULL ELSE "
        f"sign({rc} - {pc}) * sign({pc}) * ((2 * abs({rc} - {pc}) * 10000 + abs({pc})) // (2 * abs({pc}))) END"
    )


ORDER_FOR_CHANGE = "ORDER BY biz_date ASC NULLS FIRST, province ASC NULLS FIRST, volume ASC NULLS FIRST"

ROUTE_RATES_CTE = f"""
route_rates_c AS (
  SELECT *, {_hundredths("damaged", "volume", 100000)} AS rc FROM joined
),
route_rates_p AS (
  SELECT *, lag(rc) OVER (PARTITION BY center, route {ORDER_FOR_CHANGE}) AS pc FROM route_rates_c
),
route_rates AS (
  SELECT biz_date, province, center, route, volume, damaged, loose, loose_pct,
         {_dec2("rc")} AS rate, {_dec2(_change("rc", "pc"))} AS change_pct
  FROM route_rates_p
)"""

CENTER_RATES_CTE = f"""
center_agg AS (
  SELECT biz_date, province, center, CAST(sum(volume) AS BIGINT) AS volume,
         CAST(sum(damaged) AS BIGINT) AS damaged, CAST(sum(loose) AS BIGINT) AS loose
  FROM joined GROUP BY biz_date, province, center
),
center_c AS (
  SELECT *, {_dec2(_hundredths("loose", "damaged", 100), "DECIMAL(5,2)")} AS loose_pct,
         {_hundredths("damaged", "volume", 100000)} AS rc
  FROM center_agg
),
center_p AS (
  SELECT *, lag(rc) OVER (PARTITION BY center {ORDER_FOR_CHANGE}) AS pc FROM center_c
),
center_rates AS (
  SELECT biz_date, province, center, volume, damaged, loose, loose_pct,
         {_dec2("rc")} AS rate, {_dec2(_change("rc", "pc"))} AS change_pct
  FROM center_p
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


RATE_CHAIN = with_ctes(CLEAN_DAMAGE_CTE, CLEAN_VOLUME_CTE, ROUTE_SUMMARY_CTE, _joined_cte(), ROUTE_RATES_CTE)
CENTER_CHAIN = with_ctes(
    CLEAN_DAMAGE_CTE, CLEAN_VOLUME_CTE, ROUTE_SUMMARY_CTE, _joined_cte(), ROUTE_RATES_CTE, CENTER_RATES_CTE
)

ROUTE_DAMAGE_SUMMARY_SQL = with_ctes(CLEAN_DAMAGE_CTE, ROUTE_SUMMARY_CTE) + "SELECT * FROM route_summary"

CENTER_DAMAGE_SUMMARY_SQL = with_ctes(CLEAN_DAMAGE_CTE, CENTER_SUMMARY_CTE) + "SELECT * FROM center_summary"

JOIN_ROUTE_VOLUME_SQL = (
    with_ctes(CLEAN_DAMAGE_CTE, CLEAN_VOLUME_CTE, ROUTE_SUMMARY_CTE, _joined_cte()) + "SELECT * FROM joined"
)

ROUTE_DAMAGE_RATE_SQL = RATE_CHAIN + "SELECT * FROM route_rates"

CENTER_DAMAGE_RATE_SQL = CENTER_CHAIN + "SELECT * FROM center_rates"

ROUTE_RATE_CHANGE_SQL = (
    RATE_CHAIN + "SELECT biz_date, province, center, route, volume, rate, change_pct FROM route_rates"
)

CENTER_RATE_CHANGE_SQL = CENTER_CHAIN + "SELECT biz_date, province, center, rate, change_pct FROM center_rates"

ROUTE_RATES_MATCH_CENTER_SQL = (
    with_ctes(
        CLEAN_DAMAGE_CTE, CLEAN_VOLUME_CTE, ROUTE_SUMMARY_CTE, _joined_cte(match_center=True), ROUTE_RATES_CTE
    )
    + "SELECT * FROM route_rates"
)

ROUTE_RATES_SUMMED_VOLUME_SQL = (
    with_ctes(CLEAN_DAMAGE_CTE, CLEAN_VOLUME_CTE, ROUTE_SUMMARY_CTE, _joined_cte(sum_volume=True), ROUTE_RATES_CTE)
    + "SELECT * FROM route_rates"
)

SORTED_DAMAGE_SUMMARY_SQL = (
    with_ctes(CLEAN_DAMAGE_CTE, ROUTE_SUMMARY_CTE)
    + """SELECT *, row_number() OVER (ORDER BY biz_date ASC NULLS FIRST, damaged DESC NULLS LAST,
       province ASC NULLS FIRST, center ASC NULLS FIRST, route ASC NULLS FIRST) AS pos
FROM route_summary"""
)

SORTED_RATES_SQL = (
    RATE_CHAIN
    + """SELECT *, row_number() OVER (ORDER BY biz_date DESC NULLS FIRST, rate DESC NULLS FIRST,
       province ASC NULLS FIRST, center ASC NULLS FIRST, route ASC NULLS FIRST, volume DESC NULLS FIRST,
       change_pct ASC NULLS FIRST) AS pos
FROM route_rates"""
)

ROW_COUNT_AUDIT_SQL = (
    with_ctes(
        CLEAN_DAMAGE_CTE,
        CLEAN_VOLUME_CTE,
        ROUTE_SUMMARY_CTE,
        CENTER_SUMMARY_CTE,
        _joined_cte(),
        ROUTE_RATES_CTE,
        CENTER_RATES_CTE,
    )
    + """SELECT 'damage_reports' AS table_name, count(*) AS rows FROM damage_reports
UNION ALL SELECT 'unload_volumes', count(*) FROM unload_volumes
UNION ALL SELECT 'ccr_records', count(*) FROM ccr_records
UNION ALL SELECT 'route_summary', count(*) FROM route_summary
UNION ALL SELECT 'center_summary', count(*) FROM center_summary
UNION ALL SELECT 'route_rates', count(*) FROM route_rates
UNION ALL SELECT 'center_rates', count(*) FROM center_rates"""
)

SEVERITY_MIX_BY_CENTER_SQL = (
    with_ctes(CLEAN_DAMAGE_CTE)
    + """SELECT biz_date, province, center, severity, reports,
       """
    + _dec2(_hundredths("reports", "sum(reports) OVER (PARTITION BY biz_date, province, center)", 100), "DECIMAL(5,2)")
    + """ AS share_pct
FROM (
  SELECT biz_date, province, center,
         CASE WHEN severity = 'NaN' OR severity IS NULL THEN '缺失信息' ELSE severity END AS severity, count(*) AS reports
  FROM damage_clean WHERE province <> '其他' GROUP BY 1, 2, 3, 4
)"""
)

"""Reference SQL (DuckDB dialect) for the report jobs."""

from breakline.plans.metrics_sql import CENTER_CHAIN, RATE_CHAIN, _dec2, _hundredths


def _totals_cte(name: str, rates: str, key: str) -> str:
    return f"""
{name} AS (
  SELECT {key}, CAST(coalesce(sum(volume), 0) AS BIGINT) AS period_volume,
         CAST(coalesce(sum(damaged), 0) AS BIGINT) AS period_damaged,
         round_even(CAST(coalesce(sum(damaged), 0) AS DOUBLE)
                    / CAST(nullif(coalesce(sum(volume), 0), 0) AS DOUBLE) * 100000, 2) AS period_rate
  FROM {rates} WHERE {key} IS NOT NULL GROUP BY {key}
)"""


def _long(rates: str, keys: list[str], key: str) -> str:
    k = ", ".join(keys)
    nn = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    return (
        f", {_totals_cte('totals', rates, key).strip()}\n"
        f"SELECT {', '.join('c.' + c for c in keys)}, t.period_volume, t.period_damaged, t.period_rate,"
        f" c.biz_date, c.day_rate\n"
        f"FROM (SELECT {k}, biz_date, avg(CAST(rate AS DOUBLE)) AS day_rate FROM {rates}"
        f" WHERE rate IS NOT NULL AND {nn} GROUP BY {k}, biz_date) c\n"
        f"LEFT JOIN totals t ON c.{key} = t.{key}"
    )


ROUTE_PERIOD_TOTALS_SQL = RATE_CHAIN.rstrip() + "," + _totals_cte("totals", "route_rates", "route") + (
    "\nSELECT * FROM totals"
)

CENTER_PERIOD_TOTALS_SQL = CENTER_CHAIN.rstrip() + "," + _totals_cte("totals", "center_rates", "center") + (
    "\nSELECT * FROM totals"
)

ROUTE_RATE_REPORT_LONG_SQL = RATE_CHAIN.rstrip() + _long("route_rates", ["province", "center", "route"], "route")

CENTER_RATE_REPORT_LONG_SQL = CENTER_CHAIN.rstrip() + _long("center_rates", ["province", "center"], "center")

DISTINCT_REPORT_DATES_SQL = (
    RATE_CHAIN
    + """SELECT biz_date, row_number() OVER (ORDER BY biz_date) AS pos, strftime(biz_date, '%Y-%m-%d') AS label
FROM (SELECT DISTINCT biz_date FROM route_rates WHERE biz_date IS NOT NULL)"""
)

MONTH_ROUTE_REPORT_SQL = (
    RATE_CHAIN.rstrip()
    + """, month_rates AS (
  SELECT * FROM route_rates
  WHERE strftime(biz_date, '%Y-%m') = (SELECT max(strftime(biz_date, '%Y-%m')) FROM route_rates)
)"""
    + _long("month_rates", ["province", "center", "route"], "route")
)

SORTED_REPORTS_SQL = (
    RATE_CHAIN
    + """SELECT province, center, route,
       row_number() OVER (ORDER BY province, center, route) AS pos
FROM (SELECT DISTINCT province, center, route FROM route_rates
      WHERE rate IS NOT NULL AND province IS NOT NULL AND center IS NOT NULL AND route IS NOT NULL)"""
)

ROUTE_RATE_WEEKLY_SQL = (
    RATE_CHAIN
    + """SELECT province, center, route, week_start, days, volume, damaged, """
    + _dec2(_hundredths("damaged", "volume", 100000))
    + """ AS rate
FROM (
  SELECT province, center, route, CAST(date_trunc('week', biz_date) AS DATE) AS week_start, count(DISTINCT biz_date) AS days,
         CAST(sum(volume) AS BIGINT) AS volume, CAST(sum(damaged) AS BIGINT) AS damaged
  FROM route_rates GROUP BY 1, 2, 3, 4
)"""
)

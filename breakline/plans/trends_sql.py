"""Reference SQL (DuckDB dialect) for the jobs over periods longer than a day."""

from breakline.plans.metrics_sql import CENTER_DAMAGE_RATE_SQL, ROUTE_DAMAGE_RATE_SQL

_RATE = """CASE WHEN volume > 0 THEN
  CAST(((2 * CAST(damaged AS HUGEINT) * 10000000 + volume) // (2 * volume)) * 0.01 AS DECIMAL(18,2)) END AS rate"""

ROLLING_CENTER_RATES_SQL = f"""
WITH rows AS (SELECT center, biz_date, volume, damaged FROM ({CENTER_DAMAGE_RATE_SQL}) WHERE center IS NOT NULL),
sums AS (
  SELECT d.center, d.biz_date, count(DISTINCT r.biz_date) AS days,
         CAST(sum(r.volume) AS BIGINT) AS volume, CAST(sum(r.damaged) AS BIGINT) AS damaged
  FROM (SELECT DISTINCT center, biz_date FROM rows) d
  JOIN rows r ON r.center = d.center AND r.biz_date BETWEEN d.biz_date - 6 AND d.biz_date
  GROUP BY d.center, d.biz_date
)
SELECT *, {_RATE} FROM sums"""

RATE_TOTALS_BY_LEVEL_SQL = f"""
WITH rows AS (SELECT strftime(biz_date, '%Y-%m') AS month, * FROM ({ROUTE_DAMAGE_RATE_SQL})),
levels AS ({" UNION ALL ".join(
    f"SELECT month, '{level}' AS level, {names}, sum(volume) AS volume, sum(damaged) AS damaged, sum(loose) AS loose FROM rows GROUP BY ALL"
    for level, names in {
        "network": "NULL AS province, NULL AS center, NULL AS route",
        "province": "province, NULL AS center, NULL AS route",
        "center": "province, center, NULL AS route",
        "route": "province, center, route",
    }.items()
)})
SELECT month, level, province, center, route, CAST(volume AS BIGINT) AS volume, CAST(damaged AS BIGINT) AS damaged,
       CAST(loose AS BIGINT) AS loose, {_RATE}
FROM levels"""

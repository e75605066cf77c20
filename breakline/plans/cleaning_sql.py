"""Reference SQL (DuckDB dialect) for the cleaning jobs.

The default day of the one-day jobs is the latest exact business day.
"""

from breakline.plans.metrics_sql import EXACT_DAY



def _latest(table: str) -> str:
    return f"(SELECT max(biz_date) FROM {table} WHERE {EXACT_DAY.format(c='biz_date')})"



def _label(c: str, fill_null: bool = False) -> str:
    cond = f"{c} = 'NaN'" + (f" OR {c} IS NULL" if fill_null else "")
    return f"CASE WHEN {cond} THEN '缺失信息' ELSE {c} END AS {c}"


_LABELS = ", ".join(_label(c) for c in ["severity", "bagged", "product_type", "repacked"])
_LABELS_NULL = ", ".join(_label(c, True) for c in ["severity", "bagged", "product_type", "repacked"])

CLEAN_DAMAGE_DAY_SQL = f"""
SELECT biz_date, province, center_code, center,
       coalesce(center, '') || '-' || coalesce(report_center, '') AS route, {_LABELS}
FROM damage_reports WHERE biz_date = {_latest("damage_reports")}"""

CLEAN_VOLUME_DAY_SQL = f"""
SELECT biz_date, province, center_code, center,
       coalesce(center, '') || '-' || coalesce(dest_center, '') AS route, volume
FROM unload_volumes WHERE biz_date = {_latest("unload_volumes")}"""

CLEAN_VOLUME_LEGACY_SQL = f"""
SELECT biz_date, province, center_code, center, center || '-' || dest_center AS route, volume
FROM unload_volumes WHERE biz_date = {_latest("unload_volumes")}"""

FILTER_BUSINESS_DAY_SQL = f"""
SELECT report_id, biz_date, center, source_file
FROM damage_reports WHERE biz_date = {_latest("damage_reports")}"""

FILL_MISSING_LABEL_SQL = f"SELECT report_id, {_LABELS} FROM damage_reports"

CLEAN_DAMAGE_FILL_NULL_SQL = f"SELECT report_id, {_LABELS_NULL} FROM damage_reports"

BUILD_ROUTE_KEY_SQL = """
SELECT report_id, coalesce(center, '') || '-' || coalesce(report_center, '') AS route FROM damage_reports"""

BUILD_ROUTE_KEY_STRICT_SQL = "SELECT volume_id, center || '-' || dest_center AS route FROM unload_volumes"

EXCLUDE_OTHER_PROVINCE_SQL = "SELECT report_id, province FROM damage_reports WHERE province <> '其他'"

PARSE_BUSINESS_DATE_SQL = """
SELECT report_id, biz_date, biz_day, biz_day IS NOT NULL AS valid
FROM (
  SELECT report_id, biz_date,
         CASE WHEN regexp_full_match(biz_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(biz_date, '%Y-%m-%d') AS DATE) END AS biz_day
  FROM damage_reports
)"""

"""Reference SQL (DuckDB dialect) for the export-file catalog jobs."""

_TARGET = (
    "CASE WHEN contains(file_name, '下车') THEN 'volume' WHEN contains(file_name, '破损') THEN 'damage' "
    "WHEN contains(file_name, 'ccr') THEN 'ccr' END"
)


def _sanitize(x: str) -> str:
    stripped = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    replaced = f"translate({stripped}, ' -.', '___')"
    return (
        f"CASE WHEN {stripped} = '' THEN NULL "
        f"WHEN regexp_matches({replaced}, '^[0-9]') THEN substr('col_' || {replaced}, 1, 60) "
        f"ELSE substr({replaced}, 1, 60) END"
    )


ROUTE_FILES_BY_NAME_SQL = f"SELECT file_name, {_TARGET} AS target FROM export_files"

SCAN_EXPORT_FOLDER_SQL = """
SELECT file_id, file_name FROM export_files
WHERE folder = (SELECT max(folder) FROM export_files) AND ends_with(file_name, '.xlsx')"""

SANITIZE_COLUMN_NAMES_SQL = f"""
SELECT file_id, CAST(pos AS INTEGER) AS position, raw, {_sanitize("raw")} AS sanitized
FROM (SELECT file_id, unnest(header) AS raw, generate_subscripts(header, 1) AS pos FROM export_files)"""

_LOADABLE = f"""
loadable AS (
  SELECT file_name, modified_at, {_TARGET} AS target, header,
         list_transform(header, lambda x: {_sanitize("x")}) AS sanitized
  FROM export_files
  WHERE {_TARGET} IS NOT NULL AND file_format IN ('xlsx', 'csv', 'parquet')
),
sets AS (
  SELECT *, list_sort(list_distinct(list_filter(sanitized, lambda x: x IS NOT NULL))) AS cols FROM loadable
),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY target ORDER BY modified_at, file_name) AS rk FROM sets
  ) WHERE rk = 1
)"""

CHECK_SCHEMA_DRIFT_SQL = f"""
WITH {_LOADABLE.strip()}
SELECT s.file_name, s.target,
       len(list_filter(f.cols, lambda x: NOT list_contains(s.cols, x))) = 0
         AND len(list_filter(s.cols, lambda x: NOT list_contains(f.cols, x))) = 0 AS ok,
       list_sort(list_filter(f.cols, lambda x: NOT list_contains(s.cols, x))) AS missing,
       list_sort(list_filter(s.cols, lambda x: NOT list_contains(f.cols, x))) AS extra
FROM sets s JOIN firsts f ON s.target = f.target"""

CREATE_TABLE_FROM_FILE_SQL = f"""
WITH {_LOADABLE.strip()}
SELECT target, CAST(pos AS INTEGER) AS position, column_name
FROM (SELECT target, unnest(sanitized) AS column_name, generate_subscripts(sanitized, 1) AS pos FROM firsts)"""

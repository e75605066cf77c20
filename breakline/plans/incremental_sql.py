"""Reference SQL (DuckDB dialect) for the incremental jobs.

However the exports arrive, the stored rates equal those of a full rebuild.
"""

from breakline.plans.metrics_sql import CENTER_DAMAGE_RATE_SQL

INCREMENTAL_LAYER_REFRESH_SQL = CENTER_DAMAGE_RATE_SQL

WITHDRAW_EXPORT_FILES_SQL = f"""
WITH damage_reports AS (SELECT * FROM damage_reports WHERE source_file NOT LIKE '%更正%'),
unload_volumes AS (SELECT * FROM unload_volumes WHERE source_file NOT LIKE '%更正%')
SELECT * FROM ({CENTER_DAMAGE_RATE_SQL})"""

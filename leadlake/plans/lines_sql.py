"""Reference SQL of the line-level jobs, in DuckDB's dialect, over the five base tables."""

from __future__ import annotations

from leadlake.config import NO_SOURCE
from leadlake.plans.lead_sql import (
    _LABEL_CASE,
    WS,
    clean_source_sql,
    consolidated_sql,
    dmy_sql,
    key_sql,
    report_lines_sql,
)

_FILES = """
WITH files AS (
  SELECT file_path, exported_at FROM lead_rows UNION ALL SELECT file_path, exported_at FROM trial_rows
  UNION ALL SELECT file_path, exported_at FROM member_rows UNION ALL SELECT file_path, exported_at FROM membership_rows
), per_file AS (
  SELECT file_path, count(*) AS lines, min(exported_at) AS exported_at FROM files GROUP BY file_path
), named AS (
  SELECT *, regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\\.csv$', '') AS stem FROM per_file
), based AS (
  SELECT *, regexp_replace(stem, '__WS__+\\([0-9]+\\)$', '') AS report FROM named
)
""".replace("__WS__", WS)

LABEL_REPORT_FILES_SQL = _FILES + f"""
SELECT file_path, stem, report AS base, {_LABEL_CASE} AS label, contains(report, 'trial') AS is_trial,
       contains(report, 'expired') AS is_expired, lines, exported_at
FROM based
"""

NORMALIZE_CORRECTIONS_SQL = f"""
WITH f AS (SELECT CASE WHEN starts_with(phone, '5') THEN '0' || phone ELSE phone END AS phone, name, source
           FROM phone_fixes)
SELECT phone, {key_sql('phone')} AS phone_key, name, source FROM f
"""

FILTER_REPORT_WINDOW_SQL = f"""
WITH l AS ({report_lines_sql()})
SELECT source_table, line_id, file_path FROM l
WHERE CASE WHEN report = 'all-leads-report' THEN coalesce(created_at BETWEEN DATE '2024-09-01' AND DATE '2025-12-31', FALSE)
           WHEN is_trial THEN coalesce(trial_date BETWEEN DATE '2024-09-01' AND DATE '2025-12-31', FALSE)
           WHEN is_expired THEN coalesce({dmy_sql('end_date')} BETWEEN DATE '2024-09-01' AND DATE '2025-12-31', FALSE)
           ELSE TRUE END
"""

LATEST_TRIAL_PER_PERSON_SQL = f"""
WITH t AS (SELECT file_path, line_id, phone, {key_sql('phone')} AS phone_key, name, {dmy_sql('trial_date')} AS trial_date,
                  coaches FROM trial_rows)
SELECT file_path, phone_key, line_id, phone, name, trial_date, coaches FROM t
QUALIFY row_number() OVER (PARTITION BY file_path, phone_key ORDER BY trial_date DESC NULLS LAST, line_id) = 1
"""

_EXPIRED = f"""
WITH l AS ({report_lines_sql()}),
e AS (SELECT * FROM l WHERE source_table = 'membership_rows' AND is_expired)
"""

LATEST_EXPIRED_MEMBERSHIP_SQL = _EXPIRED + """
SELECT file_path, phone_key, line_id, phone, name, end_date FROM e
QUALIFY row_number() OVER (PARTITION BY file_path, phone_key ORDER BY end_date DESC NULLS LAST, line_id) = 1
"""

LATEST_EXPIRED_BY_DATE_SQL = _EXPIRED + f"""
SELECT file_path, phone_key, line_id, end_date, {dmy_sql('end_date')} AS end_day FROM e
QUALIFY row_number() OVER (PARTITION BY file_path, phone_key
                           ORDER BY {dmy_sql('end_date')} DESC NULLS LAST, line_id) = 1
"""

TRIAL_TAKER_KEYS_SQL = f"""
SELECT {key_sql('phone')} AS phone_key, count(*) AS trial_lines, count(DISTINCT file_path) AS files
FROM trial_rows GROUP BY 1
"""

CLEAN_SOURCE_VALUES_SQL = f"""
WITH raw AS (SELECT source FROM lead_rows UNION ALL SELECT source FROM phone_fixes),
g AS (SELECT source AS raw_source, count(*) AS lines FROM raw GROUP BY source),
c AS (SELECT raw_source, lines, {clean_source_sql('raw_source')} AS cleaned FROM g)
SELECT raw_source, CASE WHEN cleaned IS NULL OR cleaned = '' THEN '{NO_SOURCE}' ELSE cleaned END AS clean_source, lines
FROM c
"""

IMPUTE_LOW_AGE_SQL = f"""
WITH c AS ({consolidated_sql()}), m AS (SELECT avg(age) AS mean FROM c)
SELECT phone_key, age AS age_before, CASE WHEN age < 13 THEN (SELECT mean FROM m) ELSE age END AS age,
       coalesce(age < 13, FALSE) AS imputed
FROM c
"""

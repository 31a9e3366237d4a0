"""Reference SQL of the audits, in DuckDB's dialect, over the five base tables."""

from __future__ import annotations

from leadlake.config import LOST
from leadlake.plans.lead_sql import WS, digits_key_sql, dmy_sql, key_sql, round_pct_sql, strip_sql

_BLANK = f"(phone IS NULL OR {strip_sql('phone')} = '')"


def _inventory_part(table: str, date_col: str | None) -> str:
    txt = date_col or "NULL::VARCHAR"
    return f"""SELECT '{table}' AS source_table, file_path, exported_at, {_BLANK} AS missing, {key_sql('phone')} AS k,
       ({txt} IS NOT NULL AND {dmy_sql(txt)} IS NULL) AS unreadable, {dmy_sql(txt)} AS d FROM {table}"""


REPORT_FILE_INVENTORY_SQL = f"""
WITH l AS ({_inventory_part('lead_rows', 'created_at')} UNION ALL {_inventory_part('trial_rows', 'trial_date')}
           UNION ALL {_inventory_part('member_rows', None)} UNION ALL {_inventory_part('membership_rows', 'end_date')})
SELECT source_table, file_path, count(*) AS lines, count(*) FILTER (WHERE missing) AS missing_phones,
       count(DISTINCT k) AS phone_keys, count(*) FILTER (WHERE unreadable) AS unreadable_dates,
       min(d) AS first_date, max(d) AS last_date, min(exported_at) AS exported_at
FROM l GROUP BY source_table, file_path
"""

_ALL_PHONES = """
SELECT 'lead_rows' AS source_table, phone, name FROM lead_rows UNION ALL
SELECT 'trial_rows', phone, name FROM trial_rows UNION ALL
SELECT 'member_rows', phone, name FROM member_rows UNION ALL
SELECT 'membership_rows', phone, name FROM membership_rows
"""

_D = "regexp_replace(phone, '[^0-9]', '', 'g')"

PHONE_QUALITY_AUDIT_SQL = f"""
WITH p AS ({_ALL_PHONES} UNION ALL SELECT 'phone_fixes', phone, name FROM phone_fixes),
c AS (SELECT source_table, phone,
        CASE WHEN phone IS NULL OR length({_D}) = 0 THEN 'missing'
             WHEN starts_with({strip_sql('phone')}, '+') THEN 'international'
             WHEN length({_D}) = 10 AND starts_with({_D}, '05') THEN 'mobile'
             WHEN length({_D}) = 9 AND starts_with({_D}, '5') THEN 'no_leading_zero'
             WHEN length({_D}) < 9 THEN 'short'
             ELSE 'other' END AS layout FROM p)
SELECT source_table, layout, count(*) AS lines, count(*) FILTER (WHERE phone <> {strip_sql('phone')}) AS padded
FROM c GROUP BY source_table, layout
"""


def _date_audit(table: str, col: str) -> str:
    shape = f"regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')"
    return f"""SELECT '{table}.{col}' AS source_column, count(*) AS lines,
  count(*) FILTER (WHERE {col} IS NULL) AS nulls,
  count(*) FILTER (WHERE {shape} AND {dmy_sql(col)} IS NOT NULL) AS readable,
  count(*) FILTER (WHERE {shape} AND {dmy_sql(col)} IS NULL) AS impossible_day,
  count(*) FILTER (WHERE regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}')) AS short_year,
  count(*) FILTER (WHERE regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}{WS}+.+')) AS with_time,
  count(*) FILTER (WHERE {col} IS NOT NULL AND NOT {shape}
                   AND NOT regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}')
                   AND NOT regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}{WS}+.+')) AS other
FROM {table}"""


DATE_PARSE_AUDIT_SQL = (f"{_date_audit('lead_rows', 'created_at')} UNION ALL {_date_audit('trial_rows', 'trial_date')}"
                        f" UNION ALL {_date_audit('membership_rows', 'end_date')}")


def _dups(table: str, content: str) -> str:
    return f"""SELECT '{table}' AS source_table, min(line_id) AS first_line_id, count(*) AS copies,
       count(DISTINCT file_path) AS files FROM {table} GROUP BY {content} HAVING count(*) >= 2"""


DUPLICATE_REPORT_LINES_SQL = " UNION ALL ".join([
    _dups("lead_rows", "created_at, name, phone, source, status, objections, trial_session, age"),
    _dups("trial_rows", "phone, name, trial_date, coaches"),
    _dups("member_rows", "phone, name, plan, age"),
    _dups("membership_rows", "phone, name, membership, end_date"),
])

PHONE_KEY_COLLISIONS_SQL = f"""
WITH p AS ({_ALL_PHONES} UNION ALL
           SELECT 'phone_fixes', CASE WHEN starts_with(phone, '5') THEN '0' || phone ELSE phone END, name FROM phone_fixes),
k AS (SELECT {key_sql('phone')} AS phone_key, {digits_key_sql('phone')} AS number, name FROM p)
SELECT phone_key, count(DISTINCT number) AS numbers, count(*) AS lines, count(DISTINCT name) AS names
FROM k GROUP BY phone_key HAVING count(DISTINCT number) >= 2
"""

HOT_PHONE_KEYS_SQL = f"""
WITH p AS ({_ALL_PHONES}),
g AS (SELECT {key_sql('phone')} AS phone_key, count(*) AS lines, CAST(count(DISTINCT source_table) AS INTEGER) AS tables
      FROM p GROUP BY 1),
t AS (SELECT count(*) AS n FROM p)
SELECT phone_key, lines, {round_pct_sql('lines', '(SELECT n FROM t)')} AS share_pct, tables FROM g
WHERE lines * 100 >= (SELECT n FROM t)
"""

MEMBERS_WITHOUT_LEAD_SQL = f"""
WITH m AS (
  SELECT phone, name, regexp_replace(regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\\.csv$', ''),
         '{WS}+\\([0-9]+\\)$', '') AS report FROM membership_rows
  UNION ALL
  SELECT phone, name, regexp_replace(regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\\.csv$', ''),
         '{WS}+\\([0-9]+\\)$', '') FROM member_rows
), members AS (
  SELECT {key_sql('phone')} AS phone_key, name FROM m
  WHERE report IN ('active-memberships-report', 'future-memberships-report', 'active-members-report')
)
SELECT phone_key, count(*) AS member_lines, string_agg(DISTINCT name, ', ' ORDER BY name) AS names
FROM members WHERE phone_key NOT IN (SELECT {key_sql('phone')} FROM lead_rows)
GROUP BY phone_key
"""


def _late(table: str, col: str) -> str:
    d = dmy_sql(col)
    return f"""SELECT '{table}' AS source_table, CAST(date_trunc('month', exported_at) AS DATE) AS export_month,
       {d} IS NOT NULL AS dated, coalesce(exported_at > CAST({d} AS TIMESTAMP) + INTERVAL 90 DAY, FALSE) AS late
FROM {table}"""


LATE_ROWS_AUDIT_SQL = f"""
WITH l AS ({_late('lead_rows', 'created_at')} UNION ALL {_late('trial_rows', 'trial_date')})
SELECT source_table, export_month, count(*) AS lines, count(*) FILTER (WHERE dated) AS dated,
       count(*) FILTER (WHERE late) AS late
FROM l GROUP BY source_table, export_month
"""

ORPHAN_CORRECTIONS_SQL = f"""
WITH f AS (SELECT CASE WHEN starts_with(phone, '5') THEN '0' || phone ELSE phone END AS phone, name, source
           FROM phone_fixes),
k AS (SELECT {key_sql('phone')} AS phone_key, phone, name, source FROM f),
g AS (SELECT phone_key, count(*) AS rows FROM k GROUP BY phone_key),
d AS (SELECT phone_key, count(*) AS n FROM (SELECT DISTINCT phone_key, phone, name, source FROM k) GROUP BY phone_key),
r AS (SELECT {key_sql('phone')} AS phone_key, count(*) AS report_lines FROM ({_ALL_PHONES}) GROUP BY 1)
SELECT g.phone_key, g.rows, g.rows - d.n AS repeated_rows, coalesce(r.report_lines, 0) AS report_lines,
       coalesce(r.report_lines, 0) = 0 AS orphan
FROM g JOIN d USING (phone_key) LEFT JOIN r USING (phone_key)
"""

OBJECTION_COUNTS_SQL = f"""
WITH lost AS (SELECT {key_sql('phone')} AS phone_key, objections FROM lead_rows WHERE {strip_sql('status')} = '{LOST}'),
t AS (SELECT phone_key, list_distinct(list_filter(list_transform(string_split(objections, ','), lambda x: {strip_sql('x')}),
                                                  lambda x: x <> '')) AS reasons FROM lost),
e AS (SELECT phone_key, unnest(reasons) AS reason FROM t)
SELECT reason, count(*) AS lines, count(DISTINCT phone_key) AS phone_keys FROM e GROUP BY reason
"""

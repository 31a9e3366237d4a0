"""Reference SQL of the lead table, in DuckDB's dialect.

These statements restate the lead rules as plain SQL over the five tables registered as
views under their own names (lead_rows, trial_rows, member_rows, membership_rows,
phone_fixes). The tests run them in DuckDB and compare with the Spark plans; they are a
second, independent statement of what the jobs compute.
"""

from __future__ import annotations

from leadlake.config import (
    CURRENT_MEMBERSHIP_LABELS,
    FLAG_SET,
    LOST,
    NO,
    NO_SOURCE,
    REPORT_LABELS,
    YES,
)
from leadlake.functions.text import WHITESPACE_CLASS as WS


def strip_sql(x: str) -> str:
    """SQL that removes outer Unicode white space from ``x``."""
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def dmy_sql(x: str) -> str:
    """SQL that reads day/month/four-digit-year text as a date, else null."""
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END")


def decimal_sql(x: str) -> str:
    """SQL that reads stripped text as a finite decimal number, else null."""
    s = strip_sql(x)
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN CAST({s} AS DOUBLE) END")


def key_sql(x: str) -> str:
    """SQL of the six-character phone key."""
    return f"CASE WHEN {x} IS NULL THEN 'nan' ELSE right({x}, 6) END"


def digits_key_sql(x: str) -> str:
    """SQL of the nine-digit phone key; null when the phone has no digit."""
    d = f"regexp_replace({x}, '[^0-9]', '', 'g')"
    return f"CASE WHEN length({d}) > 0 THEN right({d}, 9) END"


def round_pct_sql(part: str, whole: str) -> str:
    """SQL of 100 * part / whole to two decimals, scaled value rounded half to even; 0 if whole is 0."""
    return (f"coalesce(round_even(10000 * CAST({part} AS DOUBLE) / nullif(CAST({whole} AS DOUBLE), 0), 0)"
            f" / 100, 0.0)")


_LABEL_CASE = "CASE report " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in REPORT_LABELS.items()) + " ELSE stem END"


def report_lines_sql(key: str = "suffix") -> str:
    """SQL of the typed report lines of the four tables (one row per line)."""
    key_expr = key_sql("phone") if key == "suffix" else digits_key_sql("phone")
    return f"""
WITH raw AS (
  SELECT 'lead_rows' AS source_table, line_id, file_path, exported_at, phone, name,
         created_at AS created_txt, NULL::VARCHAR AS trial_txt, NULL::VARCHAR AS end_date,
         age AS age_txt, source, status, objections, trial_session, NULL::VARCHAR AS coaches,
         NULL::VARCHAR AS plan, NULL::VARCHAR AS membership
  FROM lead_rows
  UNION ALL
  SELECT 'trial_rows', line_id, file_path, exported_at, phone, name, NULL, trial_date, NULL,
         NULL, NULL, NULL, NULL, NULL, coaches, NULL, NULL
  FROM trial_rows
  UNION ALL
  SELECT 'member_rows', line_id, file_path, exported_at, phone, name, NULL, NULL, NULL,
         age, NULL, NULL, NULL, NULL, NULL, plan, NULL
  FROM member_rows
  UNION ALL
  SELECT 'membership_rows', line_id, file_path, exported_at, phone, name, NULL, NULL, end_date,
         NULL, NULL, NULL, NULL, NULL, NULL, NULL, membership
  FROM membership_rows
), named AS (
  SELECT *, regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\\.csv$', '') AS stem FROM raw
), based AS (
  SELECT *, regexp_replace(stem, '{WS}+\\([0-9]+\\)$', '') AS report FROM named
)
SELECT source_table, line_id, file_path, exported_at, report, {_LABEL_CASE} AS label,
       phone, {key_expr} AS phone_key, name,
       {dmy_sql('created_txt')} AS created_at, {dmy_sql('trial_txt')} AS trial_date,
       end_date, {decimal_sql('age_txt')} AS age, source, status, objections, trial_session,
       coaches, plan, membership,
       contains(report, 'trial') AS is_trial, contains(report, 'expired') AS is_expired
FROM based
"""


INGEST_REPORT_ROWS_SQL = f"""
SELECT * EXCLUDE (is_trial, is_expired) FROM ({report_lines_sql()})
"""


def consolidated_sql(key: str = "suffix", expired_by: str = "text") -> str:
    """SQL of the consolidated leads: one raw row per key, before cleaning."""
    key_expr = key_sql("phone") if key == "suffix" else digits_key_sql("phone")
    keyed = "TRUE" if key == "suffix" else "phone_key IS NOT NULL"
    fix_keyed = "TRUE" if key == "suffix" else f"{key_expr} IS NOT NULL"
    end_order = "end_date" if expired_by == "text" else dmy_sql("end_date")
    texts = ("name", "phone", "source", "status", "objections", "trial_session", "coaches",
             "plan", "membership", "end_date", "source_file")
    aggs = ",\n       ".join(f"string_agg(DISTINCT {c}, ', ' ORDER BY {c}) AS {c}" for c in texts)
    return f"""
WITH lines AS ({report_lines_sql(key)}),
kept AS (
  (SELECT * FROM lines WHERE NOT is_trial AND NOT is_expired)
  UNION ALL
  (SELECT * REPLACE (CASE WHEN is_expired THEN NULL ELSE membership END AS membership)
   FROM lines WHERE is_trial
   QUALIFY row_number() OVER (PARTITION BY file_path, phone_key
                              ORDER BY trial_date DESC NULLS LAST, line_id) = 1)
  UNION ALL
  (SELECT * REPLACE (NULL::VARCHAR AS membership)
   FROM lines WHERE is_expired AND NOT is_trial
   QUALIFY row_number() OVER (PARTITION BY file_path, phone_key
                              ORDER BY {end_order} DESC NULLS LAST, line_id) = 1)
),
fixes AS (
  SELECT CASE WHEN starts_with(phone, '5') THEN '0' || phone ELSE phone END AS phone, name, source
  FROM phone_fixes
),
all_lines AS (
  SELECT phone_key, file_path, line_id, phone, name, created_at, trial_date, end_date, age,
         source, status, objections, trial_session, coaches, plan, membership,
         label AS source_file, is_trial
  FROM kept WHERE {keyed}
  UNION ALL
  SELECT {key_expr}, NULL, NULL, phone, name, NULL, NULL, NULL, NULL, source, NULL, NULL, NULL,
         NULL, NULL, NULL, NULL, FALSE
  FROM fixes WHERE {fix_keyed}
)
SELECT phone_key,
       min(created_at) AS created_at,
       min(trial_date) AS trial_date,
       first(age ORDER BY file_path, line_id) FILTER (WHERE age IS NOT NULL) AS age,
       {aggs},
       bool_or(is_trial) AS did_trial_line
FROM all_lines
WHERE EXISTS (SELECT 1 FROM lines)
GROUP BY phone_key
"""


CONSOLIDATE_LEADS_SQL = f"""
SELECT phone_key, created_at, name, phone, source, status, objections, trial_session, age,
       trial_date, coaches, plan, membership, end_date, source_file
FROM ({consolidated_sql()})
"""


def clean_source_sql(x: str) -> str:
    """SQL of the source cleaning, before the "no source" default."""
    kept = f"list_filter(string_split({x}, ','), lambda t: {strip_sql('t')} <> '{NO_SOURCE}')"
    fixed = (f"list_transform({kept}, lambda t: CASE WHEN regexp_full_match(t, '[\\x{{00}}-\\x{{7F}}]*') "
             f"THEN replace(lower({strip_sql('t')}), 'website', 'whatsapp') ELSE {strip_sql('t')} END)")
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN len({kept}) = 0 THEN {x} "
            f"ELSE array_to_string({fixed}, ', ') END")


def lead_table_sql(key: str = "suffix") -> str:
    """SQL of the lead table: consolidated rows merged, cleaned, imputed and flagged."""
    active, future = CURRENT_MEMBERSHIP_LABELS
    return f"""
WITH consolidated AS ({consolidated_sql(key)}),
merged AS (
  SELECT * EXCLUDE (plan, membership, source),
         CASE WHEN plan IS NOT NULL AND membership IS NOT NULL AND plan <> membership
              THEN plan || ', ' || membership ELSE coalesce(plan, membership) END AS membership,
         {clean_source_sql('source')} AS cleaned_source
  FROM consolidated
)
SELECT phone_key, created_at, name, phone,
       CASE WHEN cleaned_source IS NULL OR cleaned_source = '' THEN '{NO_SOURCE}'
            ELSE cleaned_source END AS source,
       status, objections, trial_session,
       CASE WHEN age < 13 THEN (SELECT avg(age) FROM consolidated) ELSE age END AS age,
       trial_date, coaches, membership, end_date, source_file,
       CASE WHEN status = '{LOST}' THEN '{NO}'
            WHEN status IS NULL OR {strip_sql('status')} = '' THEN ''
            ELSE '{YES}' END AS relevant,
       CASE WHEN did_trial_line THEN '{FLAG_SET}' ELSE '' END AS did_trial,
       CASE WHEN contains(source_file, '{active}') OR contains(source_file, '{future}')
            THEN '{FLAG_SET}' ELSE '' END AS has_membership
FROM merged
"""


LEAD_TABLE_SQL = lead_table_sql()
LEAD_TABLE_BY_DIGITS_SQL = lead_table_sql("digits")


def over_leads(select_sql: str, leads_sql: str = LEAD_TABLE_SQL) -> str:
    """Wrap a query over a ``leads`` relation so that it runs over the base tables."""
    return f"WITH leads AS ({leads_sql})\n{select_sql}"

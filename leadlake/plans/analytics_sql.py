"""Reference SQL of the funnel analytics, in DuckDB's dialect."""

from __future__ import annotations

from leadlake.config import FLAG_SET, LOST, NO, NONE_MEMBERSHIP, YES
from leadlake.plans.lead_sql import WS, dmy_sql, key_sql, over_leads, round_pct_sql as pct, strip_sql
from leadlake.plans.report_sql import CURRENT_MEMBER, HOLDS_MEMBERSHIP, PAID, TRIAL

_MONTH = "CAST(date_trunc('month', created_at) AS DATE)"

MONTHLY_CHURN_SQL = over_leads(f"""
, e AS (SELECT CAST(date_trunc('month', {dmy_sql('end_date')}) AS DATE) AS month FROM leads
        WHERE membership = '{NONE_MEMBERSHIP}')
SELECT month, count(*) AS churned FROM e WHERE month IS NOT NULL GROUP BY month
""")

COHORT_CONVERSION_SQL = over_leads(f"""
, g AS (SELECT {_MONTH} AS month, count(*) AS leads, count(*) FILTER (WHERE {TRIAL}) AS trial_takers,
               count(*) FILTER (WHERE has_membership = '{FLAG_SET}') AS members FROM leads GROUP BY 1)
SELECT month, leads, trial_takers, members, {pct('trial_takers', 'leads')} AS trial_pct,
       {pct('members', 'leads')} AS member_pct FROM g
""")

DAYS_TO_TRIAL_SQL = over_leads("""
, g AS (SELECT source, CAST(trial_date - created_at AS BIGINT) AS gap FROM leads
        WHERE created_at IS NOT NULL AND trial_date IS NOT NULL)
SELECT source, count(*) FILTER (WHERE gap >= 0) AS timed, count(*) FILTER (WHERE gap < 0) AS before_creation,
       avg(gap) FILTER (WHERE gap >= 0) AS mean_days,
       CAST(quantile_disc(gap, 0.5) FILTER (WHERE gap >= 0) AS INTEGER) AS median_days
FROM g GROUP BY source
""")

AGE_BANDS_SQL = over_leads(f"""
, b AS (SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN '<18' WHEN age < 25 THEN '18-24'
                    WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54'
                    ELSE '55+' END AS band, has_membership FROM leads),
g AS (SELECT band, count(*) AS leads, count(*) FILTER (WHERE has_membership = '{FLAG_SET}') AS members
      FROM b GROUP BY band)
SELECT band, leads, members, {pct('members', 'leads')} AS member_pct FROM g
""")

TRIAL_FOLLOWUP_LIST_SQL = over_leads(f"""
SELECT phone_key, name, phone, source, created_at, trial_date, coaches FROM leads
WHERE {TRIAL} AND relevant = '{YES}' AND has_membership = '' AND membership IS NULL
""")

CURRENT_MEMBER_LIST_SQL = over_leads(f"""
SELECT phone_key, name, phone, source, membership, source_file FROM leads WHERE {CURRENT_MEMBER}
""")

COACH_SOURCE_MATRIX_SQL = over_leads(f"""
, g AS (SELECT coaches, source, count(*) AS trials, count(*) FILTER (WHERE {HOLDS_MEMBERSHIP}) AS members
        FROM leads WHERE {TRIAL} GROUP BY coaches, source)
SELECT coaches, source, trials, members, {pct('members', 'trials')} AS pct FROM g
""")

MEMBER_FLAG_GAPS_SQL = over_leads(f"""
, g AS (SELECT phone_key,
          CASE WHEN has_membership = '{FLAG_SET}' AND membership IS NULL THEN 'flag_without_membership'
               WHEN has_membership = '' AND {PAID} THEN 'membership_without_flag' END AS gap,
          membership, source_file, name FROM leads)
SELECT * FROM g WHERE gap IS NOT NULL
""")

LOST_THEN_MEMBER_SQL = over_leads(f"""
, l AS (SELECT source, has_membership FROM leads
        WHERE list_contains(list_transform(string_split(status, ','), lambda t: {strip_sql('t')}), '{LOST}')),
g AS (SELECT source, count(*) AS lost, count(*) FILTER (WHERE has_membership = '{FLAG_SET}') AS won_back
      FROM l GROUP BY source)
SELECT source, lost, won_back, {pct('won_back', 'lost')} AS pct FROM g
""")

MEMBERSHIP_MIX_BY_SOURCE_SQL = over_leads(f"""
, g AS (SELECT source, membership, count(*) AS members FROM leads WHERE {PAID} GROUP BY source, membership)
SELECT source, membership, members,
       {pct('members', 'sum(members) OVER (PARTITION BY source)')} AS source_pct FROM g
""")

STATUS_MIX_SQL = over_leads(f"""
, g AS (SELECT status, count(*) AS leads, min(relevant) AS relevant FROM leads GROUP BY status)
SELECT status, leads, {pct('leads', '(SELECT sum(leads) FROM g)')} AS pct, relevant FROM g
""")

SOURCE_FUNNEL_SQL = over_leads(f"""
, g AS (SELECT source, count(*) AS leads, count(*) FILTER (WHERE {TRIAL}) AS trials,
               count(*) FILTER (WHERE {TRIAL} AND {HOLDS_MEMBERSHIP}) AS trial_members,
               count(*) FILTER (WHERE {CURRENT_MEMBER}) AS current_members FROM leads GROUP BY source)
SELECT source, leads, trials, trial_members, current_members, {pct('trials', 'leads')} AS trial_pct,
       {pct('trial_members', 'trials')} AS close_pct FROM g
""")

RELEVANCE_BY_SOURCE_SQL = over_leads(f"""
, g AS (SELECT source, count(*) AS leads, count(*) FILTER (WHERE relevant = '{YES}') AS relevant_yes,
               count(*) FILTER (WHERE relevant = '{NO}') AS relevant_no,
               count(*) FILTER (WHERE relevant = '') AS relevant_unknown FROM leads GROUP BY source)
SELECT source, leads, relevant_yes, relevant_no, relevant_unknown, {pct('relevant_no', 'leads')} AS lost_pct FROM g
""")

MONTHLY_LEAD_INTAKE_SQL = over_leads(f"""
, g AS (SELECT {_MONTH} AS month, source, count(*) AS leads FROM leads GROUP BY 1, 2)
SELECT month, source, leads, {pct('leads', 'sum(leads) OVER (PARTITION BY month)')} AS month_pct FROM g
""")

SOURCE_CONVERSION_BY_MONTH_SQL = over_leads(f"""
, g AS (SELECT {_MONTH} AS month, source, count(*) AS leads, count(*) FILTER (WHERE {CURRENT_MEMBER}) AS members
        FROM leads GROUP BY 1, 2)
SELECT month, source, leads, members, {pct('members', 'leads')} AS pct FROM g
""")

_REPORT = (f"regexp_replace(regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\\.csv$', ''), "
           f"'{WS}+\\([0-9]+\\)$', '')")

_MEMBERSHIPS = f"""
WITH m AS (SELECT {_REPORT} AS report, {key_sql('phone')} AS phone_key, name, membership, end_date,
                  {dmy_sql('end_date')} AS end_day FROM membership_rows)
"""

EXPIRATIONS_BY_MONTH_SQL = _MEMBERSHIPS + """
SELECT CAST(date_trunc('month', end_day) AS DATE) AS month, membership, count(DISTINCT phone_key) AS people,
       count(*) AS lines
FROM m WHERE report = 'expired-memberships-report' AND end_day IS NOT NULL GROUP BY 1, 2
"""

COACH_TRIAL_LOAD_SQL = f"""
SELECT coaches, CAST(date_trunc('month', {dmy_sql('trial_date')}) AS DATE) AS month, count(*) AS lines,
       count(DISTINCT {key_sql('phone')}) AS people
FROM trial_rows GROUP BY 1, 2
"""

_KINDS = _MEMBERSHIPS + """
, k AS (SELECT phone_key,
          count(*) FILTER (WHERE report = 'expired-memberships-report') AS expired_lines,
          count(*) FILTER (WHERE report IN ('active-memberships-report', 'future-memberships-report')) AS current_lines,
          max(end_day) FILTER (WHERE report = 'expired-memberships-report') AS last_end,
          string_agg(DISTINCT membership, ', ' ORDER BY membership)
            FILTER (WHERE report = 'expired-memberships-report') AS memberships,
          string_agg(DISTINCT name, ', ' ORDER BY name) FILTER (WHERE report = 'expired-memberships-report') AS names
        FROM m GROUP BY phone_key)
"""

RENEWALS_SQL = _KINDS + """
SELECT phone_key, expired_lines, current_lines, last_end FROM k WHERE expired_lines > 0 AND current_lines > 0
"""

LAPSED_MEMBERS_SQL = _KINDS + """
SELECT phone_key, last_end, memberships, names FROM k WHERE expired_lines > 0 AND current_lines = 0
"""

REPEAT_TRIALS_SQL = f"""
WITH t AS (SELECT {key_sql('phone')} AS phone_key, {dmy_sql('trial_date')} AS day, coaches FROM trial_rows)
SELECT phone_key, count(DISTINCT day) AS trial_days, min(day) AS first_trial, max(day) AS last_trial,
       string_agg(DISTINCT coaches, ', ' ORDER BY coaches) AS coaches
FROM t GROUP BY phone_key HAVING count(DISTINCT day) >= 2
"""

LEAD_STATUS_HISTORY_SQL = r"""
WITH days AS (
  SELECT right(coalesce(phone, 'nan'), 6) AS phone_key, CAST(exported_at AS DATE) AS day,
         string_agg(DISTINCT status, ', ' ORDER BY status) AS status
  FROM lead_rows
  WHERE regexp_matches(status, '[^\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
  GROUP BY ALL),
starts AS (
  SELECT *, row_number() OVER key_days AS n, count(*) OVER (PARTITION BY phone_key) AS last_n,
         lag(status) OVER key_days AS before
  FROM days WINDOW key_days AS (PARTITION BY phone_key ORDER BY day))
SELECT phone_key, day AS valid_from, lead(day) OVER later AS valid_to, status,
       coalesce(lead(n) OVER later, last_n + 1) - n AS observations
FROM starts WHERE before IS DISTINCT FROM status
WINDOW later AS (PARTITION BY phone_key ORDER BY day)
"""

"""Reference SQL of the reports on people, in DuckDB's dialect."""

from __future__ import annotations

from leadlake.config import NO_SOURCE
from leadlake.plans.lead_sql import (
    LEAD_TABLE_BY_DIGITS_SQL,
    clean_source_sql,
    digits_key_sql,
    dmy_sql,
    key_sql,
    over_leads,
    strip_sql,
)
from leadlake.plans.report_sql import CURRENT_MEMBER

SOURCE_ATTRIBUTION_SQL = over_leads(f"""
, parts AS (SELECT {digits_key_sql('phone')} AS phone_key, {dmy_sql('created_at')} AS day,
                   unnest(string_split({clean_source_sql('source')}, ',')) AS part FROM lead_rows),
contacts AS (SELECT DISTINCT phone_key, day, {strip_sql('part')} AS channel FROM parts
             WHERE day IS NOT NULL AND {strip_sql('part')} NOT IN ('', '{NO_SOURCE}')
               AND phone_key IN (SELECT phone_key FROM leads WHERE {CURRENT_MEMBER})),
days AS (SELECT phone_key, min(day) AS first_day, max(day) AS last_day, count(DISTINCT channel) AS n
         FROM contacts GROUP BY phone_key),
credits AS (
  SELECT channel, phone_key, 1.0::DOUBLE / count(*) OVER (PARTITION BY phone_key) AS f, 0 AS l, 0 AS a
  FROM contacts JOIN days USING (phone_key) WHERE day = first_day
  UNION ALL
  SELECT channel, phone_key, 0, 1.0::DOUBLE / count(*) OVER (PARTITION BY phone_key), 0
  FROM contacts JOIN days USING (phone_key) WHERE day = last_day
  UNION ALL
  SELECT DISTINCT channel, phone_key, 0, 0, 1.0::DOUBLE / n FROM contacts JOIN days USING (phone_key))
SELECT channel, count(DISTINCT phone_key) AS people, sum(f) AS first_touch, sum(l) AS last_touch, sum(a) AS all_touch
FROM credits GROUP BY channel
""", LEAD_TABLE_BY_DIGITS_SQL)

PEOPLE_COUNTED_TWICE_SQL = over_leads(f"""
, phones AS (SELECT phone FROM lead_rows UNION ALL SELECT phone FROM trial_rows UNION ALL SELECT phone FROM member_rows
             UNION ALL SELECT phone FROM membership_rows
             UNION ALL SELECT CASE WHEN phone LIKE '5%' THEN '0' || phone ELSE phone END FROM phone_fixes),
typed AS (SELECT {digits_key_sql('phone')} AS number, {key_sql('phone')} AS phone_key FROM phones),
numbers AS (SELECT number, list_sort(list(DISTINCT phone_key)) AS phone_keys, count(*) AS lines
            FROM typed WHERE length(number) = 9 GROUP BY number HAVING count(DISTINCT phone_key) > 1),
found AS (SELECT number, did_trial = 'V' AS t, has_membership = 'V' AS m
          FROM (SELECT number, unnest(phone_keys) AS phone_key FROM numbers) JOIN leads USING (phone_key))
SELECT number, phone_keys, lines,
       (SELECT count(*) FROM found f WHERE f.number = n.number AND t) AS trial_leads,
       (SELECT count(*) FROM found f WHERE f.number = n.number AND m) AS member_leads,
       EXISTS (SELECT 1 FROM found f WHERE f.number = n.number AND t AND NOT m)
         AND EXISTS (SELECT 1 FROM found f WHERE f.number = n.number AND m AND NOT t) AS hidden_conversion
FROM numbers n
""")

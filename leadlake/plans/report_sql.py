"""Reference SQL of the funnel reports and the summary, in DuckDB's dialect, over the lead table."""

from __future__ import annotations

from leadlake.config import FLAG_SET, NONE_MEMBERSHIP, PRESALE, TOTAL
from leadlake.plans.lead_sql import over_leads, round_pct_sql as pct

CURRENT_MEMBER = f"(has_membership = '{FLAG_SET}' AND membership IS DISTINCT FROM '{PRESALE}')"
HOLDS_MEMBERSHIP = f"(membership IS NOT NULL AND membership <> '{NONE_MEMBERSHIP}')"
PAID = f"(membership IS NOT NULL AND membership NOT IN ('{NONE_MEMBERSHIP}', '{PRESALE}'))"
TRIAL = f"(did_trial = '{FLAG_SET}')"

_SOURCE_SHARE = f"""
, g AS (SELECT source, count(*) AS leads FROM leads GROUP BY source)
SELECT source, leads, {pct('leads', '(SELECT sum(leads) FROM g)')} AS pct, FALSE AS is_total FROM g
UNION ALL
SELECT '{TOTAL}', CAST(coalesce((SELECT sum(leads) FROM g), 0) AS BIGINT), 100.0, TRUE
"""

_SOURCE_CONVERSION = f"""
, g AS (SELECT source, count(*) AS leads, CAST(count(*) FILTER (WHERE {CURRENT_MEMBER}) AS BIGINT) AS members
        FROM leads GROUP BY source),
t AS (SELECT CAST(coalesce(sum(leads), 0) AS BIGINT) AS leads,
             CAST(coalesce(sum(members), 0) AS BIGINT) AS members FROM g)
SELECT source, leads, members, {pct('members', 'leads')} AS pct, FALSE AS is_total FROM g
UNION ALL
SELECT '{TOTAL}', leads, members, {pct('members', 'leads')}, TRUE FROM t
"""

_TRIALS_BY_SOURCE = f"""
, g AS (SELECT source, count(*) AS trials, CAST(count(*) FILTER (WHERE {HOLDS_MEMBERSHIP}) AS BIGINT) AS members
        FROM leads WHERE {TRIAL} GROUP BY source),
t AS (SELECT CAST(coalesce(sum(trials), 0) AS BIGINT) AS trials,
             CAST(coalesce(sum(members), 0) AS BIGINT) AS members FROM g)
SELECT source, trials, members, {pct('members', 'trials')} AS pct, FALSE AS is_total FROM g
UNION ALL
SELECT '{TOTAL}', trials, members, {pct('members', 'trials')}, TRUE FROM t
"""

_MEMBERSHIP_MIX = f"""
, g AS (SELECT membership, count(*) AS members FROM leads WHERE {PAID} GROUP BY membership),
r AS (SELECT membership, members, {pct('members', '(SELECT sum(members) FROM g)')} AS pct FROM g)
SELECT membership, members, pct, FALSE AS is_total FROM r
UNION ALL
SELECT '{TOTAL}', CAST(coalesce((SELECT sum(members) FROM r), 0) AS BIGINT),
       coalesce((SELECT round_even(sum(pct), 0) FROM r), 0.0), TRUE
"""

_COACH_CLOSURES = f"""
, g AS (SELECT coaches, count(*) AS leads, count(membership) AS closed
        FROM leads WHERE coaches IS NOT NULL GROUP BY coaches),
t AS (SELECT CAST(coalesce(sum(leads), 0) AS BIGINT) AS leads,
             CAST(coalesce(sum(closed), 0) AS BIGINT) AS closed FROM g)
SELECT coaches, leads, closed, {pct('closed', 'leads')} AS pct, FALSE AS is_total FROM g
UNION ALL
SELECT '{TOTAL}', leads, closed, {pct('closed', 'leads')}, TRUE FROM t
"""

_TRIAL_CONVERSION = f"""
, t AS (SELECT CAST(count(*) FILTER (WHERE {TRIAL}) AS BIGINT) AS trials,
               CAST(count(*) FILTER (WHERE {TRIAL} AND {HOLDS_MEMBERSHIP}) AS BIGINT) AS members FROM leads)
SELECT trials, members, {pct('members', 'trials')} AS pct FROM t
"""

_MEAN_AGE = """
SELECT avg(age) AS mean_age FROM leads
"""


def _over_leads(body: str) -> str:
    """A report body over the lead table; a body that starts with ', name AS (...)' extends
    the WITH list that opens with the lead table."""
    return over_leads(body)


SOURCE_SHARE_SQL = _over_leads(_SOURCE_SHARE)
SOURCE_CONVERSION_SQL = _over_leads(_SOURCE_CONVERSION)
TRIALS_BY_SOURCE_SQL = _over_leads(_TRIALS_BY_SOURCE)
MEMBERSHIP_MIX_SQL = _over_leads(_MEMBERSHIP_MIX)
COACH_CLOSURES_SQL = _over_leads(_COACH_CLOSURES)
TRIAL_CONVERSION_SQL = _over_leads(_TRIAL_CONVERSION)
MEAN_AGE_SQL = _over_leads(_MEAN_AGE)


def _section(name: str, body: str, label: str, n: str | None, converted: str | None, value: str,
             by_count: bool = True) -> str:
    """One summary section: the report's rows renamed and numbered in reading order."""
    n_expr = f"CAST({n} AS BIGINT)" if n else "CAST(NULL AS BIGINT)"
    c_expr = f"CAST({converted} AS BIGINT)" if converted else "CAST(NULL AS BIGINT)"
    total = "is_total" if label != "NULL" else "FALSE"
    order = total + (f", {n_expr} DESC" if by_count and n else "") + f", {label}"
    return f"""
SELECT '{name}' AS section, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position,
       CAST({label} AS VARCHAR) AS label, {n_expr} AS n, {c_expr} AS converted,
       CAST({value} AS DOUBLE) AS value, {total} AS is_total
FROM ({_wrap(body)})"""


def _wrap(body: str) -> str:
    # A section body as a subquery: its leading WITH-list continuation becomes a WITH of its own.
    b = body.strip()
    if b.startswith(","):
        return "WITH " + b[1:].strip()
    return b


def summary_sql() -> str:
    parts = [
        ("source_share", _SOURCE_SHARE, "source", "leads", None, "pct", True),
        ("source_conversion", _SOURCE_CONVERSION, "source", "leads", "members", "pct", True),
        ("trials_by_source", _TRIALS_BY_SOURCE, "source", "trials", "members", "pct", False),
        ("membership_mix", _MEMBERSHIP_MIX, "membership", "members", None, "pct", True),
        ("coach_closures", _COACH_CLOSURES, "coaches", "leads", "closed", "pct", True),
        ("trial_conversion", _TRIAL_CONVERSION, "NULL", "trials", "members", "pct", True),
        ("mean_age", _MEAN_AGE, "NULL", None, None, "mean_age", True),
    ]
    selects = [_section(*p[:6], by_count=p[6]) for p in parts]
    body = "\nUNION ALL\n".join(f"({s})" for s in selects)
    return over_leads(f"SELECT * FROM ({body}) WHERE EXISTS (SELECT 1 FROM leads)")


SUMMARY_REPORT_SQL = summary_sql()

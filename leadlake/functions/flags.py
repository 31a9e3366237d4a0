"""Lead flag functions and the membership merge."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from leadlake.config import CURRENT_MEMBERSHIP_LABELS, FLAG_SET, LOST, NO, YES
from leadlake.functions.text import is_blank


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(condition: Column) -> Column:
    """'V' where the condition holds, '' elsewhere (null counts as not holding)."""
    return F.when(condition, F.lit(FLAG_SET)).otherwise(F.lit(""))


def merge_membership(plan: Column | str, membership: Column | str) -> Column:
    """'plan, membership' when both are set and differ, else whichever is set, else null."""
    plan, membership = _col(plan), _col(membership)
    return F.when(
        plan.isNotNull() & membership.isNotNull() & (plan != membership),
        F.concat(plan, F.lit(", "), membership),
    ).otherwise(F.coalesce(plan, membership))


def relevance_flag(status: Column | str) -> Column:
    """'לא' when the status is exactly "marked lost", '' when it is null or blank,
    else 'כן'. A joined status such as 'open, <lost>' is compared whole."""
    status = _col(status)
    return (
        F.when(status == F.lit(LOST), F.lit(NO))
        .when(is_blank(status), F.lit(""))
        .otherwise(F.lit(YES))
    )


def membership_flag(source_file: Column | str) -> Column:
    """'V' when the lead's source files include the active or future memberships report."""
    sf = _col(source_file)
    active, future = CURRENT_MEMBERSHIP_LABELS
    return flag(sf.contains(active) | sf.contains(future))

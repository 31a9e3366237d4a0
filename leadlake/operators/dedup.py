"""Top-1-per-group deduplication of report lines.

A ``row_number() == 1`` filter is planned by Spark as a WindowGroupLimit, which keeps
only the best row of each group inside every map task before the shuffle, so even a
group holding a large share of the lines moves at most one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from leadlake.config import DEFAULT_RULES, LeadRules
from leadlake.functions.dates import parse_dmy


def keep_first(df: DataFrame, partition_by: Sequence[Column | str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each group under a total order; the order must break all ties."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def expired_order(rules: LeadRules = DEFAULT_RULES) -> Column:
    """The value an expired-membership line is ranked by: its end date as text, or as a date."""
    if rules.expired_order == "date":
        return parse_dmy("end_date")
    return F.col("end_date")


def latest_trial(lines: DataFrame, key: str = "phone_key") -> DataFrame:
    """Per file and key, the line with the latest trial date; null dates last, then smallest line id."""
    return keep_first(lines, ["file_path", key],
                      [F.col("trial_date").desc_nulls_last(), F.col("line_id").asc_nulls_last()])


def latest_expired(lines: DataFrame, key: str = "phone_key", rules: LeadRules = DEFAULT_RULES) -> DataFrame:
    """Per file and key, the line with the greatest end date; nulls last, then smallest line id."""
    return keep_first(lines, ["file_path", key],
                      [expired_order(rules).desc_nulls_last(), F.col("line_id").asc_nulls_last()])


def dedup_routed_lines(lines: DataFrame, key: str = "phone_key", rules: LeadRules = DEFAULT_RULES) -> DataFrame:
    """Reduce the lines of trial and expired-membership files to one per file and key.

    One window pass over the table: a routed line is grouped with the other lines of its
    file and key, every other line forms a group of its own and is kept. A trial file keeps
    the latest trial date, an expired-membership file the greatest end date; an expired
    line then loses its membership so that a lapsed subscription is not counted.
    """
    routed = F.col("is_trial") | F.col("is_expired")
    # The path comes last because paths share long beginnings, which makes them slow to sort by.
    w = Window.partitionBy(
        F.when(routed, F.col(key)),
        F.when(~routed, F.col("line_id")),
        F.col("file_path"),
    ).orderBy(
        F.when(F.col("is_trial"), F.col("trial_date")).desc_nulls_last(),
        F.when(~F.col("is_trial") & F.col("is_expired"), expired_order(rules)).desc_nulls_last(),
        F.col("line_id").asc_nulls_last(),
    )
    kept = lines.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
    return kept.withColumn("membership", F.when(~F.col("is_expired"), F.col("membership")))

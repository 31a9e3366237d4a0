"""Relational building blocks of the funnel reports: totals, shares, projections, positions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from leadlake.config import TOTAL
from leadlake.functions.numbers import percent


def select_if_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project and reorder to ``columns`` when all of them exist; otherwise unchanged."""
    if all(c in df.columns for c in columns):
        return df.select(*columns)
    return df


def with_total_row(groups: DataFrame, label_col: str, sums: Sequence[str],
                   extra: Mapping[str, Column] | None = None, label: str = TOTAL,
                   extra_aggs: Mapping[str, Column] | None = None, within: Sequence[str] = ()) -> DataFrame:
    """Append one total row that sums the count columns, with an ``is_total`` flag.

    The total row exists even when there are no groups (its sums are then 0), unlike
    ``rollup``. With ``within`` there is one for each of its values that has a group. ``extra`` gives further total-row columns as expressions over the sums;
    ``extra_aggs`` gives total-row columns as aggregates over the group rows.
    The group rows are small (one per group value), so summing them is cheap.
    """
    extra = dict(extra or {})
    extra_aggs = dict(extra_aggs or {})
    totals = groups.groupBy(*within).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in sums],
                                         *[e.alias(n) for n, e in extra_aggs.items()])
    totals = totals.select(*within, F.lit(label).alias(label_col), *sums, *[e.alias(n) for n, e in extra.items()],
                           *extra_aggs, F.lit(True).alias("is_total"))
    rows = groups.withColumn("is_total", F.lit(False))
    return rows.unionByName(totals, allowMissingColumns=True).select(*rows.columns)


def share_of_total(counts: DataFrame, count_col: str, pct_col: str = "pct",
                   within: Sequence[str] = ()) -> DataFrame:
    """Each group's rounded percentage of the sum over all groups (or over ``within``).

    Without ``within`` the sum is a one-row aggregate that is broadcast.
    """
    if within:
        total = F.sum(count_col).over(Window.partitionBy(*within))
        return counts.withColumn(pct_col, percent(F.col(count_col), total))
    out = attach_row(counts, counts.agg(F.sum(count_col).alias("_total")))
    return out.withColumn(pct_col, percent(F.col(count_col), F.col("_total"))).drop("_total")


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a table of at most one row (a global aggregate, or a
    ``limit(1)`` probe) to every row of ``df``.

    The single row is broadcast; with no row the result is empty. Only for inputs whose
    size is bounded by construction, never for data that grows.
    """
    return df.join(F.broadcast(one_row), how="cross")


def keep_if_any(df: DataFrame, probe: DataFrame) -> DataFrame:
    """``df`` unchanged when ``probe`` has a row, else no rows. Reads one row of ``probe``."""
    flag = probe.select(F.lit(True).alias("_any")).limit(1)
    return attach_row(df, flag).drop("_any")

"""Replacement of implausibly young ages by the mean age."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from leadlake.operators.relational import attach_row


def impute_low_age(df: DataFrame, col: str = "age", threshold: float = 13.0,
                   before_col: str | None = None, flag_col: str | None = None,
                   mean_of: DataFrame | None = None) -> DataFrame:
    """Replace values below ``threshold`` with the mean of all non-null values.

    The mean includes the low values and is not rounded; null stays null. The mean is a
    single global aggregate, broadcast to every task as a one-row table; ``mean_of`` can
    give the values it is taken over, where they come cheaper than from ``df``. Skipped
    when the column is absent.
    """
    if col not in df.columns:
        return df
    out = attach_row(df, (df if mean_of is None else mean_of).agg(F.avg(col).alias("_mean")))
    mean = F.col("_mean")
    low = F.col(col) < F.lit(threshold)
    if before_col:
        out = out.withColumn(before_col, F.col(col))
    if flag_col:
        out = out.withColumn(flag_col, F.coalesce(low, F.lit(False)))
    return out.withColumn(col, F.when(low, mean).otherwise(F.col(col))).drop("_mean")

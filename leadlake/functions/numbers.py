"""Numeric column functions: age parsing, rounded percentages and non-finite values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from leadlake.functions.text import strip_ws

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Read text, outer white space removed, as a finite decimal number; else null.

    'NA', 'nan', 'inf', 'abc' and '' give null; '12.5', '-1' and '150' are read as written.
    """
    s = strip_ws(c)
    return F.when(s.rlike(_DECIMAL), s.try_cast("double"))


def percent(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole to two decimals, halves to even. One division keeps halves exact: 23 of 160 is 14.38.

    A zero or null whole gives 0.0.
    """
    scaled = F.try_divide(_col(part).cast("double") * 10_000, _col(whole).cast("double"))
    return F.coalesce(F.rint(scaled) / 100, F.lit(0.0))


def round_half_even(c: Column | str) -> Column:
    """Round to a whole number, halves to even, keeping a double."""
    return F.rint(_col(c))


def null_non_finite(c: Column | str) -> Column:
    """NaN and plus or minus infinity become null; other values are unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)

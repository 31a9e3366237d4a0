"""Date column functions for the day/month/year texts of the exports."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from leadlake.functions.text import WHITESPACE_CLASS

_DMY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_DMY_SHORT_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"
_DMY_WITH_TIME = rf"^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}{WHITESPACE_CLASS}+[^{WHITESPACE_CLASS[1:]}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_dmy_shape(c: Column | str) -> Column:
    """True for exactly day/month/four-digit-year with one or two digit day and month."""
    return _col(c).rlike(_DMY)


def parse_dmy(c: Column | str) -> Column:
    """Read day/month/four-digit-year text as a date.

    Nothing else may be in the value, and it must be a real calendar date;
    anything else, including '31/02/2025', '01/09/24' and a trailing time, is null.
    """
    c = _col(c)
    return F.when(has_dmy_shape(c), F.try_to_date(c, "d/M/yyyy"))


def date_text_kind(c: Column | str) -> Column:
    """Classify a date text: null, readable, impossible_day, short_year, with_time or other."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("nulls"))
        .when(has_dmy_shape(c) & F.try_to_date(c, "d/M/yyyy").isNotNull(), F.lit("readable"))
        .when(has_dmy_shape(c), F.lit("impossible_day"))
        .when(c.rlike(_DMY_SHORT_YEAR), F.lit("short_year"))
        .when(c.rlike(_DMY_WITH_TIME), F.lit("with_time"))
        .otherwise(F.lit("other"))
    )


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def format_dmy(c: Column | str) -> Column:
    """Render a date as zero-padded dd/MM/yyyy text; null stays null."""
    return F.date_format(_col(c), "dd/MM/yyyy")

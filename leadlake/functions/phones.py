"""Phone column functions: entity keys, the leading-zero fix and layout classes."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from leadlake.functions.text import strip_ws


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def suffix_key(c: Column | str, length: int = 6) -> Column:
    """Last ``length`` characters of the phone as typed; shorter phones are kept whole.

    A missing phone becomes the text 'nan', so all phoneless lines share one key.
    Punctuation is kept: '050-123-4567' and '0501234567' give different keys.
    """
    return F.right(F.coalesce(_col(c), F.lit("nan")), F.lit(length))


def phone_digits(c: Column | str) -> Column:
    """The phone with every character that is not an ASCII digit removed."""
    return F.regexp_replace(_col(c), "[^0-9]+", "")


def digits_key(c: Column | str, length: int = 9) -> Column:
    """Last ``length`` ASCII digits of the phone; null when it has no digit."""
    return F.when(_col(c).rlike("[0-9]"), F.right(phone_digits(c), F.lit(length)))


def restore_leading_zero(c: Column | str) -> Column:
    """Prefix '0' to a phone whose first character is '5' (typed without the trunk zero)."""
    c = _col(c)
    return F.when(c.startswith("5"), F.concat(F.lit("0"), c)).otherwise(c)


def phone_layout(c: Column | str) -> Column:
    """Classify how a phone is written: missing, international, mobile,
    no_leading_zero, short or other (first match wins)."""
    c = _col(c)
    d = phone_digits(c)
    return (
        F.when(c.isNull() | (F.length(d) == 0), F.lit("missing"))
        .when(strip_ws(c).startswith("+"), F.lit("international"))
        .when((F.length(d) == 10) & d.startswith("05"), F.lit("mobile"))
        .when((F.length(d) == 9) & d.startswith("5"), F.lit("no_leading_zero"))
        .when(F.length(d) < 9, F.lit("short"))
        .otherwise(F.lit("other"))
    )

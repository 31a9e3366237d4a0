"""Text column functions: Unicode-aware stripping, blank tests and source cleaning."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from leadlake.config import NO_SOURCE

# The Unicode White_Space characters, as one regular-expression class. Spark's trim()
# removes only spaces, while the exports carry tabs, no-break spaces and ideographic spaces.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}]"
)
_OUTER_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
_NOT_ASCII = r"[^\x{00}-\x{7F}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(c), _OUTER_WHITESPACE, "")


def is_blank(c: Column | str) -> Column:
    """True when the value is null or made only of white space."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == "")


def is_ascii(c: Column | str) -> Column:
    return ~_col(c).rlike(_NOT_ASCII)


def split_tokens(c: Column | str, sep: str = ",") -> Column:
    """Split on a literal separator, keeping empty and trailing tokens."""
    return F.split(_col(c), F.lit(sep), -1)


def clean_source(c: Column | str) -> Column:
    """Normalise an acquisition-source value.

    Splits on ',', strips each token, drops tokens that say "no source", lower-cases
    the tokens that were wholly ASCII before stripping and reads "website" in them as
    "whatsapp", then rejoins with ', '. Empty and repeated tokens are kept. A value
    whose every token says "no source", and a null, are returned unchanged.
    """
    c = _col(c)
    tokens = split_tokens(c)
    kept = F.filter(tokens, lambda t: strip_ws(t) != F.lit(NO_SOURCE))
    cleaned = F.transform(
        kept,
        lambda t: F.when(is_ascii(t), F.replace(F.lower(strip_ws(t)), F.lit("website"), F.lit("whatsapp")))
        .otherwise(strip_ws(t)),
    )
    return F.when(c.isNull() | (F.size(kept) == 0), c).otherwise(F.array_join(cleaned, ", "))


def default_source(c: Column | str) -> Column:
    """A null or empty source becomes the "no source" literal."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(NO_SOURCE)).otherwise(c)


def joined_or_null(arr: Column | str, sep: str = ", ") -> Column:
    """Join an array of texts; an empty or null array gives null rather than ''."""
    arr = _col(arr)
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))

"""Functions on the path of an exported report file."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, functions as F

from leadlake.functions.text import WHITESPACE_CLASS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_stem(path: Column | str) -> Column:
    """File name after the last '/', without a final '.csv'."""
    # Evaluated for every line of a report, so without regular expressions.
    name = F.substring_index(_col(path), "/", -1)
    return F.when(name.endswith(".csv"), F.left(name, F.length(name) - 4)).otherwise(name)


def report_base(stem: Column | str) -> Column:
    """The stem without the ' (n)' suffix that a repeated download adds."""
    stem = _col(stem)
    return F.when(stem.endswith(")"), F.regexp_replace(stem, rf"{WHITESPACE_CLASS}+\([0-9]+\)$", "")).otherwise(stem)


def report_label(base: Column | str, stem: Column | str, labels: Mapping[str, str]) -> Column:
    """Display label of a report kind; an unknown kind is labelled by its stem, suffix included."""
    lookup = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, _col(base)), _col(stem))


def is_trial_report(base: Column | str) -> Column:
    """Trial-class reports are routed by a case-sensitive 'trial' in the kind."""
    return _col(base).contains("trial")


def is_expired_report(base: Column | str) -> Column:
    """Expired-membership reports are routed by a case-sensitive 'expired' in the kind."""
    return _col(base).contains("expired")


def export_folder(path: Column | str) -> Column:
    """The path up to and including its last '/'."""
    return F.regexp_extract(_col(path), r"^(.*/)", 1)

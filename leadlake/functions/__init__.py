"""Column-level functions: each takes and returns Spark Columns and runs inside the JVM."""

from leadlake.functions.dates import date_text_kind, format_dmy, has_dmy_shape, month_start, parse_dmy
from leadlake.functions.files import (
    export_folder,
    file_stem,
    is_expired_report,
    is_trial_report,
    report_base,
    report_label,
)
from leadlake.functions.flags import flag, membership_flag, merge_membership, relevance_flag
from leadlake.functions.numbers import null_non_finite, parse_decimal, percent, round_half_even
from leadlake.functions.phones import digits_key, phone_digits, phone_layout, restore_leading_zero, suffix_key
from leadlake.functions.text import clean_source, default_source, is_ascii, is_blank, joined_or_null, split_tokens, strip_ws

__all__ = [
    "clean_source", "date_text_kind", "default_source", "digits_key", "export_folder", "file_stem",
    "flag", "format_dmy", "has_dmy_shape", "is_ascii", "is_blank", "is_expired_report",
    "is_trial_report", "joined_or_null", "membership_flag", "merge_membership", "month_start",
    "null_non_finite", "parse_decimal", "parse_dmy", "percent", "phone_digits", "phone_layout",
    "relevance_flag", "report_base", "report_label", "restore_leading_zero", "round_half_even",
    "split_tokens", "strip_ws", "suffix_key",
]

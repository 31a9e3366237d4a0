"""Report tables: reading them and typing their lines into one table bound by column name."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType, DoubleType, NumericType, StringType

from leadlake.config import (
    DEFAULT_RULES,
    LEAD_ROWS,
    MEMBER_ROWS,
    MEMBERSHIP_ROWS,
    PHONE_FIXES,
    REPORT_TABLES,
    TEXT_COLUMNS,
    TRIAL_ROWS,
    LeadRules,
)
from leadlake.functions.dates import parse_dmy
from leadlake.functions.files import file_stem, is_expired_report, is_trial_report, report_base, report_label
from leadlake.functions.numbers import null_non_finite, parse_decimal
from leadlake.functions.phones import digits_key, restore_leading_zero, suffix_key

# Columns every typed line carries, in order.
LINE_COLUMNS = (
    "source_table", "line_id", "file_path", "exported_at", "report", "label", "phone",
    "phone_key", "name", "created_at", "trial_date", "end_date", "age", "source", "status",
    "objections", "trial_session", "coaches", "plan", "membership",
)
_IDENTITY = ("line_id", "file_path", "exported_at")
_DATES = ("created_at", "trial_date")
_KNOWN = set(_IDENTITY) | set(_DATES) | set(TEXT_COLUMNS) | {"age"}


class MissingPhoneColumn(ValueError):
    """Raised when a report carries no phone column, so its lines cannot be keyed."""


@dataclass(frozen=True)
class ReportTables:
    """The four report tables and the optional correction table of one refresh."""

    lead_rows: DataFrame
    trial_rows: DataFrame
    member_rows: DataFrame
    membership_rows: DataFrame
    phone_fixes: DataFrame | None = None

    def reports(self) -> dict[str, DataFrame]:
        return {
            LEAD_ROWS: self.lead_rows,
            TRIAL_ROWS: self.trial_rows,
            MEMBER_ROWS: self.member_rows,
            MEMBERSHIP_ROWS: self.membership_rows,
        }

    def map_reports(self, fn) -> "ReportTables":
        """Apply ``fn(table_name, df)`` to each report table; corrections are unchanged."""
        return replace(self, **{name: fn(name, df) for name, df in self.reports().items()})


def _unknown(df: DataFrame) -> dict[str, Column]:
    """Columns that the rules do not know, as text, by the name that typed lines give them.

    That name is spelled in hexadecimal, so that it clashes with no other and needs no quoting.
    """
    return {f"unknown_{c.encode().hex()}": F.col("`" + c.replace("`", "``") + "`").cast(StringType())
            for c in df.columns if c not in _KNOWN}


def unknown_columns(tables: ReportTables) -> dict[str, str]:
    """Columns of any report that the rules do not know: their names in typed lines and in the report."""
    fixes = [] if tables.phone_fixes is None else [tables.phone_fixes]
    return {name: bytes.fromhex(name.removeprefix("unknown_")).decode()
            for df in [*tables.reports().values(), *fixes] for name in _unknown(df)}


def read_report_tables(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> ReportTables:
    """Read ``<tables_dir>/<table>.<fmt>`` for the four report tables and the corrections."""
    base = tables_dir.rstrip("/")

    def load(name: str) -> DataFrame:
        return spark.read.format(fmt).load(f"{base}/{name}.{fmt}")

    return ReportTables(*(load(t) for t in REPORT_TABLES), phone_fixes=load(PHONE_FIXES))


def key_column(phone: Column, rules: LeadRules) -> Column:
    """The entity key of a phone under the given rules."""
    if rules.key == "digits":
        return digits_key(phone, rules.digits_length)
    return suffix_key(phone, rules.key_length)


def _as_text(df: DataFrame, name: str) -> Column:
    if name not in df.columns:
        return F.lit(None).cast(StringType())
    return F.col(name).cast(StringType())


def _as_date(df: DataFrame, name: str) -> Column:
    if name not in df.columns:
        return F.lit(None).cast(DateType())
    if isinstance(df.schema[name].dataType, DateType):
        return F.col(name)
    return parse_dmy(F.col(name).cast(StringType()))


def _as_age(df: DataFrame) -> Column:
    if "age" not in df.columns:
        return F.lit(None).cast(DoubleType())
    if isinstance(df.schema["age"].dataType, NumericType):
        return null_non_finite(F.col("age").cast(DoubleType()))
    return parse_decimal(F.col("age").cast(StringType()))


def type_report_lines(name: str, df: DataFrame, rules: LeadRules = DEFAULT_RULES) -> DataFrame:
    """Type the lines of one report table.

    Columns are bound by name; a column the table lacks is a typed null. Phones stay text.
    Dates are read as day/month/year, ages as finite decimals. Each line gets its file's
    report kind and label, its routing flags and its phone key. Columns the library does
    not know are carried along as text (see ``unknown_columns``).
    """
    if "phone" not in df.columns:
        raise MissingPhoneColumn(f"report table {name!r} has no phone column")
    stem = file_stem("file_path")
    base = report_base(stem)
    return df.select(
        F.lit(name).alias("source_table"),
        F.col("line_id").cast("bigint").alias("line_id"),
        F.col("file_path").cast(StringType()).alias("file_path"),
        F.col("exported_at"),
        base.alias("report"),
        report_label(base, stem, rules.labels).alias("label"),
        F.col("phone").cast(StringType()).alias("phone"),
        key_column(F.col("phone").cast(StringType()), rules).alias("phone_key"),
        _as_text(df, "name").alias("name"),
        _as_date(df, "created_at").alias("created_at"),
        _as_date(df, "trial_date").alias("trial_date"),
        _as_text(df, "end_date").alias("end_date"),
        _as_age(df).alias("age"),
        *[_as_text(df, c).alias(c) for c in ("source", "status", "objections", "trial_session",
                                             "coaches", "plan", "membership")],
        is_trial_report(base).alias("is_trial"),
        is_expired_report(base).alias("is_expired"),
        *[column.alias(name) for name, column in _unknown(df).items()],
    )


def report_lines(tables: ReportTables, rules: LeadRules = DEFAULT_RULES) -> DataFrame:
    """All report lines of the four tables, typed and stacked by column name."""
    typed = [type_report_lines(n, df, rules) for n, df in tables.reports().items()]
    out = typed[0]
    for t in typed[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def correction_lines(fixes: DataFrame, rules: LeadRules = DEFAULT_RULES) -> DataFrame:
    """Correction rows shaped like report lines: the phone's leading zero restored, no label."""
    if "phone" not in fixes.columns:
        raise MissingPhoneColumn("the correction table has no phone column")
    phone = restore_leading_zero(F.col("phone").cast(StringType()))
    return fixes.select(
        F.lit(PHONE_FIXES).alias("source_table"),
        F.lit(None).cast("bigint").alias("line_id"),
        F.lit(None).cast(StringType()).alias("file_path"),
        F.lit(None).cast("timestamp_ntz").alias("exported_at"),
        F.lit(None).cast(StringType()).alias("report"),
        F.lit(None).cast(StringType()).alias("label"),
        phone.alias("phone"),
        key_column(phone, rules).alias("phone_key"),
        _as_text(fixes, "name").alias("name"),
        _as_date(fixes, "created_at").alias("created_at"),
        _as_date(fixes, "trial_date").alias("trial_date"),
        _as_text(fixes, "end_date").alias("end_date"),
        _as_age(fixes).alias("age"),
        *[_as_text(fixes, c).alias(c) for c in ("source", "status", "objections", "trial_session",
                                                "coaches", "plan", "membership")],
        F.lit(False).alias("is_trial"),
        F.lit(False).alias("is_expired"),
        *[column.alias(name) for name, column in _unknown(fixes).items()],
    )

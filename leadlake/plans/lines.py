"""Jobs over report lines: typed ingest, the file catalogue, corrections, the reporting
window, per-file deduplication and the source-cleaning map."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadlake.config import DEFAULT_RULES, MEMBERSHIP_ROWS, TRIAL_ROWS, LeadRules
from leadlake.functions.dates import parse_dmy
from leadlake.functions.files import file_stem, is_expired_report, is_trial_report, report_base, report_label
from leadlake.functions.phones import restore_leading_zero, suffix_key
from leadlake.functions.text import clean_source, default_source
from leadlake.operators.dedup import latest_expired, latest_trial
from leadlake.operators.impute import impute_low_age
from leadlake.plans.leads import consolidate_leads, lead_ages
from leadlake.sources.snapshot import run_folder, write_table
from leadlake.sources.tables import LINE_COLUMNS, ReportTables, read_report_tables, report_lines, type_report_lines

REPORT_WINDOW = (dt.date(2024, 9, 1), dt.date(2025, 12, 31))


def ingest(tables: ReportTables, rules: LeadRules = DEFAULT_RULES) -> DataFrame:
    """Every report line, typed and bound by column name, one row per line."""
    return report_lines(tables, rules).select(*LINE_COLUMNS)


def ingest_report_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type all report lines, write them as a Parquet table and return the stored rows."""
    path = out_dir or run_folder(spark, "typed_report_lines")
    write_table(ingest(read_report_tables(spark, tables_dir)), path)
    return spark.read.parquet(path)


def file_catalogue(tables: ReportTables, rules: LeadRules = DEFAULT_RULES) -> DataFrame:
    """One row per exported file: kind, label, routing flags, line count and export time."""
    files = None
    for df in tables.reports().values():
        part = df.select("file_path", "exported_at")
        files = part if files is None else files.unionByName(part)
    per_file = files.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"),
                                              F.min("exported_at").alias("exported_at"))
    stem = file_stem("file_path")
    base = report_base(stem)
    return per_file.select(
        "file_path", stem.alias("stem"), base.alias("base"), report_label(base, stem, rules.labels).alias("label"),
        is_trial_report(base).alias("is_trial"), is_expired_report(base).alias("is_expired"),
        "lines", "exported_at",
    )


def label_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_catalogue(read_report_tables(spark, tables_dir))


def corrections(fixes: DataFrame) -> DataFrame:
    """Correction rows with the leading zero restored and their phone keys; repeats kept."""
    phone = restore_leading_zero(F.col("phone"))
    return fixes.select(phone.alias("phone"), suffix_key(phone).alias("phone_key"), "name", "source")


def normalize_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrections(read_report_tables(spark, tables_dir).phone_fixes)


def within_report_window(lines: DataFrame, start: dt.date = REPORT_WINDOW[0],
                         end: dt.date = REPORT_WINDOW[1]) -> DataFrame:
    """Keep the lines an export limited to [start, end] on each report's own date would give.

    All-leads lines are limited on their creation date, trial lines on the trial date and
    expired-membership lines on the end date; a null or unreadable date drops such a line.
    Lines of the other reports have no date of their own and are all kept.
    """
    def inside(c):
        return F.coalesce(c.between(F.lit(start), F.lit(end)), F.lit(False))
    keep = (
        F.when(F.col("report") == "all-leads-report", inside(F.col("created_at")))
        .when(F.col("is_trial"), inside(F.col("trial_date")))
        .when(F.col("is_expired"), inside(parse_dmy("end_date")))
        .otherwise(F.lit(True))
    )
    return lines.where(keep)


def filter_report_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = report_lines(read_report_tables(spark, tables_dir))
    return within_report_window(lines).select("source_table", "line_id", "file_path")


def _typed(tables: ReportTables, name: str) -> DataFrame:
    return type_report_lines(name, tables.reports()[name])


def latest_trial_per_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    trials = _typed(read_report_tables(spark, tables_dir), TRIAL_ROWS)
    return latest_trial(trials).select("file_path", "phone_key", "line_id", "phone", "name", "trial_date", "coaches")


def _expired_lines(tables: ReportTables) -> DataFrame:
    return _typed(tables, MEMBERSHIP_ROWS).where(F.col("is_expired"))


def latest_expired_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _expired_lines(read_report_tables(spark, tables_dir))
    return latest_expired(lines).select("file_path", "phone_key", "line_id", "phone", "name", "end_date")


def latest_expired_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _expired_lines(read_report_tables(spark, tables_dir))
    kept = latest_expired(lines, rules=LeadRules(expired_order="date"))
    return kept.select("file_path", "phone_key", "line_id", "end_date", parse_dmy("end_date").alias("end_day"))


def trial_taker_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    trials = _typed(read_report_tables(spark, tables_dir), TRIAL_ROWS)
    return trials.groupBy("phone_key").agg(F.count(F.lit(1)).alias("trial_lines"),
                                           F.countDistinct("file_path").alias("files"))


def source_cleaning_map(tables: ReportTables) -> DataFrame:
    """Each distinct raw source of the lead lines and corrections, its cleaned form and count."""
    raw = tables.lead_rows.select("source")
    if tables.phone_fixes is not None:
        raw = raw.unionByName(tables.phone_fixes.select("source"))
    counts = raw.groupBy(F.col("source").alias("raw_source")).agg(F.count(F.lit(1)).alias("lines"))
    return counts.select("raw_source", default_source(clean_source("raw_source")).alias("clean_source"), "lines")


def clean_source_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_cleaning_map(read_report_tables(spark, tables_dir))


def impute_low_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead's consolidated age before and after replacing young ages by the mean."""
    tables = read_report_tables(spark, tables_dir)
    consolidated = consolidate_leads(tables, columns=["age"])
    out = impute_low_age(consolidated, "age", DEFAULT_RULES.low_age, before_col="age_before", flag_col="imputed",
                         mean_of=lead_ages(tables))
    return out.select("phone_key", "age_before", "age", "imputed")

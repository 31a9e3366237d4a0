"""Data-quality audits of the report exports, run before (or beside) the merge.

They size the problems the lead rules work around: unreadable dates, phone layouts,
repeated lines, keys that merge different people, placeholder phones, late exports,
corrections that match nothing and members with no lead record. Every audit is a
grouped aggregate, and all but the file inventory aggregate partially before their shuffle;
distinct counts are planned by Spark as a two-level aggregation, so hot keys are split first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadlake.config import LEAD_ROWS, LOST, MEMBER_ROWS, MEMBERSHIP_ROWS, PHONE_FIXES, TRIAL_ROWS
from leadlake.functions.dates import date_text_kind, parse_dmy
from leadlake.functions.files import file_stem, report_base
from leadlake.functions.numbers import percent
from leadlake.functions.phones import digits_key, phone_layout, restore_leading_zero, suffix_key
from leadlake.functions.text import is_blank, joined_or_null, split_tokens, strip_ws
from leadlake.operators.consolidate import consolidate_state
from leadlake.operators.relational import attach_row
from leadlake.sources.tables import ReportTables, read_report_tables

# The text column holding each report table's own date, if it has one.
DATE_COLUMNS = {LEAD_ROWS: "created_at", TRIAL_ROWS: "trial_date", MEMBERSHIP_ROWS: "end_date"}


def _phones(tables: ReportTables, with_fixes: bool, restore: bool) -> DataFrame:
    parts = [df.select(F.lit(n).alias("source_table"), "phone", "name") for n, df in tables.reports().items()]
    if with_fixes and tables.phone_fixes is not None:
        phone = restore_leading_zero("phone") if restore else F.col("phone")
        parts.append(tables.phone_fixes.select(F.lit(PHONE_FIXES).alias("source_table"), phone.alias("phone"), "name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_inventory(tables: ReportTables) -> DataFrame:
    """Per file: lines, missing phones, distinct keys, unreadable dates, date range, export time."""
    out = None
    for name, df in tables.reports().items():
        date_col = DATE_COLUMNS.get(name)
        text = F.col(date_col) if date_col else F.lit(None).cast("string")
        day = parse_dmy(text)
        part = df.select(
            F.lit(name).alias("source_table"), "file_path", "exported_at",
            is_blank("phone").alias("_missing"), suffix_key("phone").alias("_key"),
            (text.isNotNull() & day.isNull()).alias("_unreadable"), day.alias("_day"),
        )
        out = part if out is None else out.unionByName(part)
    # These rows compress so well that adaptive execution, which goes by bytes, would give a task
    # too many keys to hold. A number of partitions that is asked for stays as it is. Lines are
    # hardly fewer after a first count, as most keys come once in a file, so they go as they are.
    out = out.repartition(int(out.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file_path", "_key")
    return out.groupBy("source_table", "file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_missing").alias("missing_phones"),
        F.countDistinct("_key").alias("phone_keys"),
        F.count_if("_unreadable").alias("unreadable_dates"),
        F.min("_day").alias("first_date"),
        F.max("_day").alias("last_date"),
        F.min("exported_at").alias("exported_at"),
    )


def report_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_inventory(read_report_tables(spark, tables_dir))


def phone_layouts(tables: ReportTables) -> DataFrame:
    """Lines per table and phone layout, and how many of them carry outer white space."""
    phones = _phones(tables, with_fixes=True, restore=False)
    return phones.groupBy("source_table", phone_layout("phone").alias("layout")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("phone") != strip_ws("phone")).alias("padded"),
    )


def phone_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return phone_layouts(read_report_tables(spark, tables_dir))


def date_parse_counts(tables: ReportTables) -> DataFrame:
    """Per audited date column: lines, nulls and the counts of each kind of date text."""
    kinds = ("nulls", "readable", "impossible_day", "short_year", "with_time", "other")
    out = None
    for name, col in DATE_COLUMNS.items():
        df = tables.reports()[name]
        kind = date_text_kind(col)
        part = df.agg(F.lit(f"{name}.{col}").alias("source_column"), F.count(F.lit(1)).alias("lines"),
                      *[F.count_if(kind == k).alias(k) for k in kinds])
        out = part if out is None else out.unionByName(part)
    return out


def date_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_parse_counts(read_report_tables(spark, tables_dir))


def repeated_lines(tables: ReportTables) -> DataFrame:
    """Groups of two or more lines equal in every column but line id, file and export time."""
    out = None
    for name, df in tables.reports().items():
        content = [c for c in df.columns if c not in ("line_id", "file_path", "exported_at")]
        groups = df.groupBy(*content).agg(
            F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("copies"),
            F.countDistinct("file_path").alias("files"),
        ).where(F.col("copies") >= 2)
        part = groups.select(F.lit(name).alias("source_table"), "first_line_id", "copies", "files")
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_lines(read_report_tables(spark, tables_dir))


def key_collisions(tables: ReportTables) -> DataFrame:
    """Six-character keys that merge at least two different phone numbers (last nine digits)."""
    phones = _phones(tables, with_fixes=True, restore=True)
    keyed = phones.select(suffix_key("phone").alias("phone_key"), digits_key("phone").alias("number"), "name")
    return keyed.groupBy("phone_key").agg(
        F.countDistinct("number").alias("numbers"), F.count(F.lit(1)).alias("lines"),
        F.countDistinct("name").alias("names"),
    ).where(F.col("numbers") >= 2)


def phone_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_collisions(read_report_tables(spark, tables_dir))


def heavy_keys(tables: ReportTables, min_pct: int = 1) -> DataFrame:
    """Keys holding at least ``min_pct`` percent of all report lines, with their share and tables.

    The total is a one-row aggregate broadcast to the per-key counts; the comparison is in
    whole numbers, so the threshold is exact.
    """
    phones = _phones(tables, with_fixes=False, restore=False)
    per_key = phones.groupBy(suffix_key("phone").alias("phone_key")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("source_table").cast("int").alias("tables"))
    total = phones.agg(F.count(F.lit(1)).alias("_all"))
    out = attach_row(per_key, total)
    return out.where(F.col("lines") * 100 >= F.col("_all") * F.lit(min_pct)).select(
        "phone_key", "lines", percent("lines", "_all").alias("share_pct"), "tables")


def hot_phone_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_keys(read_report_tables(spark, tables_dir))


MEMBER_REPORTS = {MEMBERSHIP_ROWS: ("active-memberships-report", "future-memberships-report"),
                  MEMBER_ROWS: ("active-members-report",)}


def members_missing_lead(tables: ReportTables) -> DataFrame:
    """Member keys that never appear in the lead reports, with their lines and names."""
    parts = []
    for name, kinds in MEMBER_REPORTS.items():
        df = tables.reports()[name]
        parts.append(df.where(report_base(file_stem("file_path")).isin(*kinds))
                     .select(suffix_key("phone").alias("phone_key"), "name"))
    members = parts[0].unionByName(parts[1])
    counts = members.groupBy("phone_key").agg(F.count(F.lit(1)).alias("member_lines"))
    names = consolidate_state(members, "phone_key", ["name"])
    lead_keys = tables.lead_rows.select(suffix_key("phone").alias("phone_key")).distinct()
    per_key = counts.join(names, "phone_key").join(lead_keys, "phone_key", "left_anti")
    return per_key.select("phone_key", "member_lines", joined_or_null("name").alias("names"))


def members_without_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members_missing_lead(read_report_tables(spark, tables_dir))


def late_lines(tables: ReportTables, days: int = 90) -> DataFrame:
    """Lines per table and export month, with a readable own date, and exported > ``days`` after it."""
    out = None
    for name in (LEAD_ROWS, TRIAL_ROWS):
        df = tables.reports()[name]
        own = parse_dmy(DATE_COLUMNS[name])
        limit = own.cast("timestamp_ntz") + F.make_dt_interval(F.lit(days))
        part = df.select(F.lit(name).alias("source_table"),
                         F.trunc(F.col("exported_at").cast("date"), "month").alias("export_month"),
                         own.isNotNull().alias("_dated"),
                         F.coalesce(F.col("exported_at") > limit, F.lit(False)).alias("_late"))
        out = part if out is None else out.unionByName(part)
    return out.groupBy("source_table", "export_month").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("_dated").alias("dated"), F.count_if("_late").alias("late"))


def late_rows_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_lines(read_report_tables(spark, tables_dir))


def correction_matches(tables: ReportTables) -> DataFrame:
    """Per correction key: its rows, exact repeats, report lines with the key, and orphan flag."""
    fixes = tables.phone_fixes
    phone = restore_leading_zero("phone")
    keyed = fixes.select(suffix_key(phone).alias("phone_key"), "phone", "name", "source")
    per_key = keyed.groupBy("phone_key").agg(F.count(F.lit(1)).alias("rows"))
    distinct_rows = keyed.distinct().groupBy("phone_key").agg(F.count(F.lit(1)).alias("_distinct"))
    lines = _phones(tables, with_fixes=False, restore=False)
    line_counts = lines.groupBy(suffix_key("phone").alias("phone_key")).agg(F.count(F.lit(1)).alias("report_lines"))
    out = per_key.join(distinct_rows, "phone_key").join(line_counts, "phone_key", "left")
    return out.select(
        "phone_key", "rows", (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
        F.coalesce("report_lines", F.lit(0)).cast("bigint").alias("report_lines"),
        F.coalesce(F.col("report_lines") == 0, F.lit(True)).alias("orphan"),
    )


def orphan_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correction_matches(read_report_tables(spark, tables_dir))


def lost_reasons(tables: ReportTables) -> DataFrame:
    """Objection reasons of lines marked lost: lines naming each, and distinct keys."""
    lost = tables.lead_rows.where(strip_ws("status") == LOST)
    tokens = F.array_distinct(F.filter(F.transform(split_tokens("objections"), lambda t: strip_ws(t)),
                                       lambda t: t != ""))
    reasons = lost.select(suffix_key("phone").alias("phone_key"), F.explode(tokens).alias("reason"))
    return reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"),
                                         F.countDistinct("phone_key").alias("phone_keys"))


def objection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lost_reasons(read_report_tables(spark, tables_dir))

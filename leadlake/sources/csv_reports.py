"""Reading a folder of CRM CSV exports into report tables.

Each export has its own header row (Hebrew column names) and its own set of columns, so
one ``spark.read.csv`` over the folder would bind columns by position. Instead the header
line of every file is read in one Spark job, files are grouped by header, and each group
is read with its header and bound by name. Values stay text; the spreadsheet missing-value
tokens become null. Each line gets its file path, the file's modification time as its
export time, and an id that grows with the line order of its file (files are read whole,
as a multi-line CSV cannot be split).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadlake.config import (
    CSV_HEADERS,
    LEAD_ROWS,
    MEMBER_ROWS,
    MEMBERSHIP_ROWS,
    MISSING_TOKENS,
    TRIAL_ROWS,
)
from leadlake.functions.files import file_stem, report_base
from leadlake.sources.tables import MissingPhoneColumn, ReportTables

_BOM = "﻿"

# The report table each known report kind belongs to.
KIND_TABLES = {
    "all-leads-report": LEAD_ROWS,
    "lost-leads-report": LEAD_ROWS,
    "converted-leads-report": LEAD_ROWS,
    "trial-classes-report": TRIAL_ROWS,
    "active-members-report": MEMBER_ROWS,
    "inactive-members-report": MEMBER_ROWS,
    "active-memberships-report": MEMBERSHIP_ROWS,
    "future-memberships-report": MEMBERSHIP_ROWS,
    "expired-memberships-report": MEMBERSHIP_ROWS,
}


def _table_of(base: str) -> str:
    if base in KIND_TABLES:
        return KIND_TABLES[base]
    if "trial" in base:
        return TRIAL_ROWS
    if "expired" in base:
        return MEMBERSHIP_ROWS
    return LEAD_ROWS


def _decoded_path(col: str) -> F.Column:
    # File paths in the metadata column are URL-encoded ('a%20(1).csv').
    return F.url_decode(F.replace(F.col(col), F.lit("+"), F.lit("%2B")))


def file_headers(spark: SparkSession, folder: str, subfolders: bool = False) -> DataFrame:
    """The header line of every ``*.csv`` file in ``folder``, and in its subfolders if asked: one row per file."""
    files = spark.read.option("pathGlobFilter", "*.csv").option("recursiveFileLookup", subfolders)
    lines = files.text(folder).select(
        _decoded_path("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"), "value")
    first = lines.where(F.col("_start") == 0).groupBy("file_path").agg(F.min_by("value", "_id").alias("header"))
    return first.select("file_path", report_base(file_stem("file_path")).alias("base"),
                        F.regexp_replace("header", f"^{_BOM}", "").alias("header"))


def read_csv_group(spark: SparkSession, paths: Sequence[str], headers: Mapping[str, str] = CSV_HEADERS,
                   missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Read CSV files that share one header; columns renamed to the library's names."""
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("inferSchema", False).csv(list(paths)))
    named = raw.select(*[F.col(f"`{c}`").alias(headers.get(c.lstrip(_BOM), c.lstrip(_BOM))) for c in raw.columns],
                       F.col("_metadata.file_path").alias("_path"),
                       F.col("_metadata.file_modification_time").alias("_mtime"))
    cleaned = [F.when(~F.col(c).isin(*missing), F.col(c)).alias(c) for c in named.columns if not c.startswith("_")]
    return named.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.url_decode(F.replace(F.col("_path"), F.lit("+"), F.lit("%2B"))).alias("file_path"),
        F.col("_mtime").cast("timestamp_ntz").alias("exported_at"),
        *cleaned,
    )


def read_report_folder(spark: SparkSession, folder: str, corrections: str | None = None,
                       headers: Mapping[str, str] = CSV_HEADERS, subfolders: bool = False) -> ReportTables:
    """Report tables from a folder of CSV exports, with its subfolders if asked, plus an optional corrections CSV file."""
    # One small row per file (path, kind, header line): the plan of which files to read together.
    catalogue = file_headers(spark, folder, subfolders).collect()
    groups: dict[tuple[str, str], list[str]] = {}
    for row in catalogue:
        groups.setdefault((_table_of(row["base"]), row["header"]), []).append(row["file_path"])
    tables: dict[str, DataFrame | None] = {t: None for t in (LEAD_ROWS, TRIAL_ROWS, MEMBER_ROWS, MEMBERSHIP_ROWS)}
    for (table, _header), paths in sorted(groups.items()):
        df = read_csv_group(spark, paths, headers)
        if "phone" not in df.columns:
            raise MissingPhoneColumn(f"report files without a phone column: {paths}")
        tables[table] = df if tables[table] is None else tables[table].unionByName(df, allowMissingColumns=True)
    empty = spark.createDataFrame([], "line_id bigint, file_path string, exported_at timestamp_ntz, phone string")
    fixes = None
    if corrections:
        fixes = read_csv_group(spark, [corrections], headers).drop("line_id", "file_path", "exported_at")
    return ReportTables(*(tables[t] if tables[t] is not None else empty
                          for t in (LEAD_ROWS, TRIAL_ROWS, MEMBER_ROWS, MEMBERSHIP_ROWS)), phone_fixes=fixes)

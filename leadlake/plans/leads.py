"""The lead table: report lines and corrections to one cleaned, flagged row per person.

Steps, in order: type the lines of every report (bound by column name), reduce trial and
expired-membership files to one line per file and key, add the corrections, consolidate
per key, merge the two membership fields, clean the sources, replace young ages by the
mean and set the three flags. Cleaning follows consolidation, so it sees joined strings.

A caller that names the lead columns it reads gets a plan that shuffles only the line
values behind them. Report columns that the rules do not know are merged like other texts
and follow the lead table's own columns.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadlake.config import DEFAULT_RULES, DIGIT_RULES, TEXT_COLUMNS, LeadRules
from leadlake.functions.flags import flag, membership_flag, merge_membership, relevance_flag
from leadlake.functions.text import clean_source, default_source
from leadlake.operators.consolidate import consolidate_state, finish_state
from leadlake.operators.dedup import dedup_routed_lines
from leadlake.operators.impute import impute_low_age
from leadlake.sources.tables import (
    ReportTables,
    correction_lines,
    key_column,
    read_report_tables,
    report_lines,
    unknown_columns,
)

# Tables whose files can be trial or expired-membership reports, so need the per-file dedup.
ROUTED_TABLES = ("trial_rows", "membership_rows")

# Text columns of a consolidated lead: the line texts and the labels of the source files.
STATE_TEXT_COLUMNS = TEXT_COLUMNS + ("source_file",)
STATE_EARLIEST_COLUMNS = ("created_at", "trial_date")
STATE_FIRST_COLUMNS = ("age",)
STATE_ANY_COLUMNS = ("did_trial_line", "from_report")

CONSOLIDATED_COLUMNS = ("phone_key", "created_at", "name", "phone", "source", "status", "objections",
                        "trial_session", "age", "trial_date", "coaches", "plan", "membership",
                        "end_date", "source_file")
LEAD_COLUMNS = ("phone_key", "created_at", "name", "phone", "source", "status", "objections",
                "trial_session", "age", "trial_date", "coaches", "membership", "end_date",
                "source_file", "relevant", "did_trial", "has_membership")


# What a lead column is built from, where that is not the consolidated column of its own name.
_BUILT_FROM = {"phone_key": (), "membership": ("plan", "membership"), "relevant": ("status",),
               "did_trial": ("did_trial_line",), "has_membership": ("source_file",)}


def built_from(columns: Iterable[str]) -> list[str]:
    """The consolidated columns that some lead columns are built from, besides the key."""
    return list(dict.fromkeys(p for c in columns for p in _BUILT_FROM.get(c, (c,))))


def kept_report_lines(tables: ReportTables, rules: LeadRules = DEFAULT_RULES) -> DataFrame:
    """Typed report lines after the per-file dedup of trial and expired-membership files."""
    return drop_unkeyed(one_line_per_file(report_lines(tables, rules), rules), rules)


def one_line_per_file(lines: DataFrame, rules: LeadRules = DEFAULT_RULES) -> DataFrame:
    """Reduce the lines of trial and expired-membership files to one per file and key."""
    routed = lines.where(F.col("source_table").isin(*ROUTED_TABLES))
    plain = lines.where(~F.col("source_table").isin(*ROUTED_TABLES))
    return plain.unionByName(dedup_routed_lines(routed, rules=rules))


def drop_unkeyed(lines: DataFrame, rules: LeadRules) -> DataFrame:
    if rules.key == "digits":
        return lines.where(F.col("phone_key").isNotNull())
    if rules.missing_phone == "drop":
        return lines.where(F.col("phone").isNotNull())
    return lines


def consolidation_input(tables: ReportTables, rules: LeadRules = DEFAULT_RULES) -> DataFrame:
    """Kept report lines followed by the corrections, with the label as ``source_file``."""
    lines = kept_report_lines(tables, rules)
    if tables.phone_fixes is not None:
        lines = lines.unionByName(drop_unkeyed(correction_lines(tables.phone_fixes, rules), rules),
                                  allowMissingColumns=True)
    return with_state_columns(lines)


def with_state_columns(lines: DataFrame) -> DataFrame:
    """Add the columns that ``lead_state`` reads besides those of typed lines."""
    is_correction = F.col("source_table") == "phone_fixes"
    return lines.withColumns({"source_file": F.col("label"), "did_trial_line": F.col("is_trial"),
                              "from_report": ~is_correction, "is_correction": is_correction})


def lead_state(lines: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Mergeable per-key state of consolidation input lines (see ``consolidate_state``).

    ``columns`` limits it to some state columns; the default is all that the rules know.
    """
    def wanted(names: Sequence[str]) -> list[str]:
        return [c for c in names if columns is None or c in columns]

    known = set(STATE_TEXT_COLUMNS + STATE_EARLIEST_COLUMNS + STATE_FIRST_COLUMNS + STATE_ANY_COLUMNS)
    others = [c for c in columns or () if c not in known]
    return consolidate_state(
        lines, "phone_key", wanted(STATE_TEXT_COLUMNS) + others,
        earliest_cols=wanted(STATE_EARLIEST_COLUMNS),
        # Corrections come after all report lines.
        first_cols={c: ("is_correction", "file_path", "line_id") for c in wanted(STATE_FIRST_COLUMNS)},
        any_cols=wanted(STATE_ANY_COLUMNS),
    )


def consolidated_from_state(state: DataFrame) -> DataFrame:
    return finish_state(state, STATE_TEXT_COLUMNS, STATE_FIRST_COLUMNS)


def has_report_lines(tables: ReportTables, rules: LeadRules = DEFAULT_RULES) -> bool:
    """Whether any report line can be keyed. Spark reads partition after partition until one has such a line."""
    phones = (df.select(F.col("phone").cast("string").alias("phone")) for df in tables.reports().values())
    keyed = (drop_unkeyed(df.withColumn("phone_key", key_column(F.col("phone"), rules)), rules) for df in phones)
    return any(not df.isEmpty() for df in keyed)


def consolidate_leads(tables: ReportTables, rules: LeadRules = DEFAULT_RULES,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """One raw row per phone key: distinct texts joined, earliest dates, first age.

    ``columns`` names the columns to build besides the key; the default is all, those that
    the rules do not know included. Corrections alone make no leads.
    """
    if columns is None:
        columns = [*CONSOLIDATED_COLUMNS[1:], "did_trial_line", *unknown_columns(tables)]
    state = lead_state(consolidation_input(tables, rules), columns)
    texts = [c for c in columns if c not in STATE_EARLIEST_COLUMNS + STATE_FIRST_COLUMNS + STATE_ANY_COLUMNS]
    out = finish_state(state, texts, [c for c in columns if c in STATE_FIRST_COLUMNS])
    out = out.select("phone_key", *columns)
    return out if has_report_lines(tables, rules) else out.limit(0)


def lead_ages(tables: ReportTables, rules: LeadRules = DEFAULT_RULES) -> DataFrame:
    """Each lead's first age, read from the tables that have ages only."""
    aged = tables.map_reports(lambda _, df: df if "age" in df.columns else df.limit(0))
    if aged.phone_fixes is not None and "age" not in aged.phone_fixes.columns:
        aged = replace(aged, phone_fixes=None)
    lines = consolidation_input(aged, rules).where(F.col("age").isNotNull())
    return finish_state(lead_state(lines, ["age"]), [], ["age"])


def finish_leads(consolidated: DataFrame, rules: LeadRules = DEFAULT_RULES,
                 columns: Sequence[str] = LEAD_COLUMNS, ages: DataFrame | None = None) -> DataFrame:
    """Clean and flag consolidated rows into lead rows with the given columns.

    The mean age is taken over ``ages``, by default over ``consolidated`` itself.
    """
    made = {
        "membership": lambda: merge_membership("plan", "membership"),
        "source": lambda: default_source(clean_source("source")),
        "relevant": lambda: relevance_flag("status"),
        "did_trial": lambda: flag(F.col("did_trial_line")),
        "has_membership": lambda: membership_flag("source_file"),
    }
    if "age" in columns:
        consolidated = impute_low_age(consolidated, "age", rules.low_age, mean_of=ages)
    return consolidated.select(*[made[c]().alias(c) if c in made else F.col(c) for c in columns])


def lead_table(tables: ReportTables, rules: LeadRules = DEFAULT_RULES,
               columns: Sequence[str] | None = None) -> DataFrame:
    """The lead table: one cleaned and flagged row per phone key.

    ``columns`` names the lead columns to build; the default is all of them, followed by the
    report columns that the rules do not know. One of those that is called like a lead
    column, such as ``relevant``, gets ``_in_report`` added to its name.
    """
    others = unknown_columns(tables) if columns is None else {}
    wanted = list(LEAD_COLUMNS if columns is None else columns)
    parts = built_from(wanted)
    consolidated = consolidate_leads(tables, rules, [*parts, *others])
    leads = finish_leads(consolidated, rules, [*wanted, *others], lead_ages(tables, rules) if "age" in wanted else None)
    return leads.toDF(*wanted, *_free_names(others.values(), wanted)) if others else leads


def _free_names(names: Iterable[str], taken: Sequence[str]) -> list[str]:
    """The unknown columns' names, with ``_in_report`` added until no other column has the name."""
    used, free = {c.lower() for c in taken}, []
    for name in names:
        while name.lower() in used:
            name += "_in_report"
        used.add(name.lower())
        free.append(name)
    return free


# Jobs over a folder of report tables -------------------------------------------------------

def consolidate_leads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consolidate_leads(read_report_tables(spark, tables_dir), columns=CONSOLIDATED_COLUMNS[1:])


def build_lead_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lead table of the report tables and corrections in ``tables_dir``."""
    return lead_table(read_report_tables(spark, tables_dir))


def lead_table_by_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lead table keyed on the phone's last nine digits; phones without digits are left out."""
    return lead_table(read_report_tables(spark, tables_dir), DIGIT_RULES)

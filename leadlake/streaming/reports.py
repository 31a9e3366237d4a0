"""Structured Streaming jobs over report lines that land as files.

Each report table has a landing folder of Parquet files (``<landing>/<table>/``); new
export files are picked up as they appear. Progress is kept in each query's checkpoint
folder, so a stopped job resumes where it left off. A batch takes up to ``max_files`` files of
each table: give the number of files that an export is landed in, as the sinks that are stored
anew cost the same for a part of an export as for all of it.

* Ingest appends typed lines to a Parquet file sink and lines without a phone to a
  quarantine sink; the file sink's commit log makes both exactly-once.
* Daily intake is a streaming aggregation (state kept in the checkpoint, no watermark, so
  late lines still count); each batch stores the complete counts as a new snapshot version.
* The latest trial line per file and key, and the lead table, are kept as mergeable state
  stored as snapshot versions. Every merge is a union, minimum, maximum or logical or, so
  a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlake.config import DEFAULT_RULES, LEAD_ROWS, REPORT_TABLES, TRIAL_ROWS, LeadRules
from leadlake.functions.dates import parse_dmy
from leadlake.functions.text import is_blank
from leadlake.operators.consolidate import finish_state, merge_states
from leadlake.plans.leads import (
    built_from,
    drop_unkeyed,
    with_state_columns,
    LEAD_COLUMNS,
    ROUTED_TABLES,
    STATE_ANY_COLUMNS,
    STATE_EARLIEST_COLUMNS,
    STATE_FIRST_COLUMNS,
    STATE_TEXT_COLUMNS,
    lead_state,
)
from leadlake.plans.leads import finish_leads
from leadlake.plans.reports import source_share
from leadlake.operators.relational import keep_if_any
from leadlake.sources.snapshot import latest_version, read_snapshot, write_snapshot
from leadlake.sources.tables import LINE_COLUMNS, correction_lines, type_report_lines

QUARANTINE_REASON = "missing phone"


def line_stream(spark: SparkSession, landing: str, table: str, max_files: int = 1,
                rules: LeadRules = DEFAULT_RULES) -> DataFrame:
    """The lines of one report table as a stream of landing files, typed."""
    path = f"{landing.rstrip('/')}/{table}"
    schema = spark.read.parquet(path).schema
    raw = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)
    return type_report_lines(table, raw, rules)


def all_line_streams(spark: SparkSession, landing: str, tables: Sequence[str] = REPORT_TABLES,
                     max_files: int = 1, rules: LeadRules = DEFAULT_RULES) -> DataFrame:
    streams = [line_stream(spark, landing, t, max_files, rules) for t in tables]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


# Ingest ---------------------------------------------------------------------------------------

def start_ingest(spark: SparkSession, landing: str, out_root: str, checkpoint_root: str,
                 available_now: bool = True, interval: str = "1 minute", max_files: int = 1) -> list[StreamingQuery]:
    """Append typed lines to ``<out_root>/lines`` and phoneless lines to ``<out_root>/quarantine``."""
    lines = all_line_streams(spark, landing, max_files=max_files)
    good = lines.where(~is_blank("phone")).select(*LINE_COLUMNS)
    bad = lines.where(is_blank("phone")).select(*LINE_COLUMNS, F.lit(QUARANTINE_REASON).alias("reason"))
    queries = []
    for name, df in (("lines", good), ("quarantine", bad)):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("path", f"{out_root}/{name}").option("checkpointLocation", f"{checkpoint_root}/{name}"))
        queries.append(_trigger(writer, available_now, interval).start())
    return queries


# Daily intake -------------------------------------------------------------------------------------

def start_daily_intake(spark: SparkSession, landing: str, sink_root: str, checkpoint: str,
                       available_now: bool = True, interval: str = "1 minute", max_files: int = 1) -> StreamingQuery:
    """Running lines per creation day and raw source of the all-leads reports."""
    lines = line_stream(spark, landing, LEAD_ROWS, max_files)
    counts = (lines.where(F.col("report") == "all-leads-report")
              .groupBy(F.col("created_at").alias("day"), "source").agg(F.count(F.lit(1)).alias("lines")))

    def store(batch: DataFrame, _batch_id: int) -> None:
        write_snapshot(batch, sink_root, csv_copy=False)

    writer = counts.writeStream.outputMode("complete").foreachBatch(store).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


# Latest trial per file and key ------------------------------------------------------------------

def _trial_rank(df: DataFrame) -> DataFrame:
    """One struct per line that orders lines by latest trial date (nulls last), then smallest id."""
    return df.select(
        "file_path", "phone_key",
        F.struct(F.col("trial_date").isNotNull().alias("_dated"), F.col("trial_date").alias("_day"),
                 (-F.col("line_id")).alias("_neg_id"), "line_id", "phone", "name", "trial_date", "coaches")
        .alias("_best"),
    )


def _best_per_file_key(ranked: DataFrame) -> DataFrame:
    return ranked.groupBy("file_path", "phone_key").agg(F.max("_best").alias("_best"))


def merge_best(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Merge best-line states by (file, key), keeping the greater line. Idempotent."""
    both = new if old is None else old.unionByName(new)
    return _best_per_file_key(both)


def best_lines(state: DataFrame) -> DataFrame:
    return state.select("file_path", "phone_key", "_best.line_id", "_best.phone", "_best.name",
                        "_best.trial_date", "_best.coaches")


def start_trial_latest(spark: SparkSession, landing: str, sink_root: str, checkpoint: str,
                       available_now: bool = True, interval: str = "1 minute", max_files: int = 1) -> StreamingQuery:
    """Upsert each trial file's latest line per key into a snapshot sink."""
    lines = line_stream(spark, landing, TRIAL_ROWS, max_files)

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        current = latest_version(spark, sink_root)
        old = read_snapshot(spark, sink_root) if current else None
        write_snapshot(merge_best(old, _best_per_file_key(_trial_rank(batch))), sink_root, csv_copy=False)

    writer = lines.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


# Lead table and source share ------------------------------------------------------------------------

# What telling a kept line's file and adding it to its lead's state takes, whatever lead columns are built.
_ROUTED_COLUMNS = ("source_table", "line_id", "file_path", "phone_key", "label", "membership", "is_trial", "is_expired")


def _routed_rank(df: DataFrame, rules: LeadRules, columns: Collection[str]) -> DataFrame:
    """Routed lines (trial and expired-membership files) with the struct that ranks them in their file.

    Of a line's own columns, the struct has those in ``columns`` and what every lead takes.
    """
    end = parse_dmy("end_date") if rules.expired_order == "date" else F.col("end_date")
    trial_day = F.when(F.col("is_trial"), F.col("trial_date"))
    end_order = F.when(~F.col("is_trial") & F.col("is_expired"), end)
    return df.select(
        "file_path", "phone_key",
        F.struct(trial_day.isNotNull().alias("_a"), trial_day.alias("_b"), end_order.isNotNull().alias("_c"),
                 end_order.alias("_d"), (-F.col("line_id")).alias("_e"), *[F.col(c) for c in df.columns if c in _ROUTED_COLUMNS or c in columns])
        .alias("_best"),
    )


def start_lead_refresh(spark: SparkSession, landing: str, fixes: DataFrame, state_root: str, sink_root: str,
                       checkpoint: str, rules: LeadRules = DEFAULT_RULES, available_now: bool = True,
                       interval: str = "1 minute", share_root: str | None = None,
                       max_files: int = 1, columns: Sequence[str] = LEAD_COLUMNS) -> StreamingQuery:
    """Keep the lead table (and optionally the source-share report) current as lines land.

    Two states are stored: the mergeable per-key state of the lines that need no per-file
    deduplication (and of the corrections), and the best line per file and key of trial and
    expired-membership files. After each batch the lead table is rebuilt from both and
    stored as a new version of the sink.

    ``columns`` names the lead columns to keep current; only the line values behind them are
    stored and merged. A stopped job goes on with the columns that it was started with.
    """
    parts = [*built_from(columns), "from_report"]
    texts, earliest, firsts, anys = ([c for c in kind if c in parts] for kind in (
        STATE_TEXT_COLUMNS, STATE_EARLIEST_COLUMNS, STATE_FIRST_COLUMNS, STATE_ANY_COLUMNS))

    def state_of(kept_lines: DataFrame) -> DataFrame:
        return lead_state(with_state_columns(kept_lines), parts)

    def merged(old: DataFrame, new: DataFrame) -> DataFrame:
        return merge_states(old, new, "phone_key", texts, earliest, firsts, anys)

    lines = drop_unkeyed(all_line_streams(spark, landing, max_files=max_files, rules=rules), rules)
    plain_root, routed_root = f"{state_root}/plain", f"{state_root}/routed"
    routed_flag = F.col("source_table").isin(*ROUTED_TABLES) & (F.col("is_trial") | F.col("is_expired"))

    def merge(batch: DataFrame, _batch_id: int) -> None:
        known = (read_snapshot(spark, plain_root) if latest_version(spark, plain_root)
                 else state_of(drop_unkeyed(correction_lines(fixes, rules), rules)))
        write_snapshot(merged(known, state_of(batch.where(~routed_flag))), plain_root, csv_copy=False)
        routed_new = _routed_rank(batch.where(routed_flag), rules, parts).groupBy("file_path", "phone_key").agg(
            F.max("_best").alias("_best"))
        old = read_snapshot(spark, routed_root) if latest_version(spark, routed_root) else None
        routed = routed_new if old is None else old.unionByName(routed_new).groupBy("file_path", "phone_key").agg(
            F.max("_best").alias("_best"))
        write_snapshot(routed, routed_root, csv_copy=False)
        kept = read_snapshot(spark, routed_root).select("_best.*").drop("_a", "_b", "_c", "_d", "_e")
        kept = kept.withColumn("membership", F.when(~F.col("is_expired"), F.col("membership")))
        state = merged(read_snapshot(spark, plain_root), state_of(kept))
        # Whether any report line came is told by the stored states, without merging them again.
        reported = read_snapshot(spark, plain_root).where("from_report").select("phone_key").union(kept.select("phone_key"))
        consolidated = keep_if_any(finish_state(state, texts, firsts), reported)
        leads = finish_leads(consolidated, rules, columns)
        write_snapshot(leads, sink_root, csv_copy=False)
        if share_root:
            write_snapshot(source_share(read_snapshot(spark, sink_root)), share_root, csv_copy=False)

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()

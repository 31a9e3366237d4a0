"""Hand-worked cases of single rules."""

import os
import tempfile

from pyspark.sql import functions as F

from leadlake.functions.dates import date_text_kind
from leadlake.functions.files import file_stem, report_base
from leadlake.functions.numbers import percent
from leadlake.functions.text import clean_source
from leadlake.operators.consolidate import consolidate_state, finish_state


def test_percent_rounds_exact_halves_to_even(spark):
    row = spark.range(1).select(percent(F.lit(23), F.lit(160)), percent(F.lit(1), F.lit(160)), percent(F.lit(1), F.lit(0))).first()
    assert tuple(row) == (14.38, 0.62, 0.0)


def test_a_source_with_a_line_separator_is_not_ascii(spark):
    df = spark.createDataFrame([("Website\u2028",), ("Website",)], "source string")
    assert [r[0] for r in df.select(clean_source("source")).collect()] == ["Website", "whatsapp"]


def test_date_kinds_of_trailing_white_space(spark):
    texts = {"31/12/2025": "readable", "31/12/2025\n": "other", "31/12/2025  ": "other", "31/12/2025 10:00": "with_time",
             "31/02/2025": "impossible_day", "1/2/24": "short_year", "1/2/24\n": "other"}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", date_text_kind("t")).collect()} == texts


def test_ages_of_corrections_come_last(spark):
    rows = [("k", True, None, None, 77.0), ("k", False, "b.csv", 2, 40.0), ("k", False, "a.csv", 9, 30.0), ("c", True, None, None, 50.0)]
    lines = spark.createDataFrame(rows, "k string, is_correction boolean, file_path string, line_id bigint, age double")
    state = consolidate_state(lines, "k", [], first_cols={"age": ("is_correction", "file_path", "line_id")})
    assert {r.k: r.age for r in finish_state(state, [], ["age"]).collect()} == {"k": 30.0, "c": 50.0}


def test_lines_are_shuffled_once_to_be_consolidated(spark):
    lines = spark.createDataFrame([("k", "b", "x"), ("k", "a", "x"), ("k", None, "x")], "k string, s string, t string")
    state = consolidate_state(lines, "k", ["s", "t"])
    assert state._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in state.collect()] == [("k", ["a", "b"], ["x"])]


def test_report_kinds_are_read_from_paths_without_searching_them(spark, capsys):
    kinds = {"a/b/x-report.csv": "x-report", "x (2).csv": "x", "a.csv/x": "x", "x(2).csv": "x(2)", "a/x (b).csv": "x (b)", "a/": "", "x.csv.csv": "x.csv"}
    df = spark.createDataFrame([(p,) for p in kinds], "path string")
    assert {r[0]: r[1] for r in df.select("path", report_base(file_stem("path"))).collect()} == kinds
    df.select(file_stem("path")).explain()
    assert "regexp" not in capsys.readouterr().out

"""Walk-ins placed by name. All names and numbers are made up for the tests."""

from dataclasses import replace

from pyspark.sql import Row, functions as F

from leadlake.operators.checkpoint import stored
from leadlake.plans import walk_ins
from leadlake.plans.walk_ins import leads_of_lines, name_key, placed_lines
from leadlake.sources.tables import read_report_tables, report_lines
from tests.conftest import tables_dir
from tests.golden import EXPORTED, FIX_SCHEMA, LEAD_SCHEMA, golden_tables

DESK = "03-5550000"
FILE = "exports/a/all-leads-report.csv"


def _tables(spark, people, fixes=()):
    rows = [(n, FILE, EXPORTED, "05/09/2024", name, phone, source, None, None, None, None)
            for n, (name, phone, source) in enumerate(people)]
    return replace(golden_tables(spark).map_reports(lambda _, df: df.limit(0)),
                   lead_rows=spark.createDataFrame(rows, LEAD_SCHEMA), phone_fixes=spark.createDataFrame(list(fixes), FIX_SCHEMA))


def test_name_key(spark):
    names = ["‎ Ada \t LEE ", "ada lee", "‏ 　", None, "ÀDA"]
    df = spark.createDataFrame([Row(n=i, name=v) for i, v in enumerate(names)], "n int, name string")
    assert [r[0] for r in df.orderBy("n").select(name_key("name")).collect()] == ["ada lee", "ada lee", None, None, "Àda"]


def test_walk_ins_join_their_person(spark):
    people = [("Ada Lee", "050-1111111", "Web"), ("ADA  lee", None, "Desk"), ("ada lee", DESK, "Phone"),
              ("Bo", "050-2222222", None), ("Bo", "050-3333333", None), ("Bo", "12345", None),
              ("Cy", None, None), (None, DESK, None), ("Di", "+972 54-4444444", "Web")]
    people += [(f"Guest {n}", DESK, None) for n in range(19)]  # with Ada, twenty names on one number
    lines = placed_lines(_tables(spark, people, [("54-4444444", "Di", "Fix")])).cache()
    left = {(r["name"], r["phone"]): r["left_out"] for r in lines.where(F.col("left_out").isNotNull()).collect()}
    assert left == {("Bo", "12345"): "several people", ("Cy", None): "unknown name", (None, DESK): "no name",
                    **{(f"Guest {n}", DESK): "unknown name" for n in range(19)}}
    leads = {r["phone_key"]: r for r in leads_of_lines(lines.where(F.col("left_out").isNull()).drop("left_out")).collect()}
    assert set(leads) == {"501111111", "502222222", "503333333", "544444444"}
    assert leads["501111111"]["source"] == "desk, phone, web" and leads["501111111"]["phone"] == f"{DESK}, 050-1111111"
    assert leads["544444444"]["source"] == "fix, web"


def test_a_number_with_nineteen_names_is_a_person_and_corrections_alone_make_no_leads(spark):
    lines = placed_lines(_tables(spark, [(f"Guest {n}", DESK, None) for n in range(19)]))
    assert {r[0] for r in lines.select("phone_key").collect()} == {"035550000"}
    only_fixes = placed_lines(_tables(spark, [("Cy", None, None)], [("54-4444444", "Di", "Fix")])).where("left_out is null")
    assert only_fixes.count() == 1 and leads_of_lines(only_fixes.drop("left_out")).count() == 0


def test_only_lines_without_a_number_of_their_own_are_stored(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(walk_ins, "stored", lambda df: kept.append(df) or stored(df))
    walk_ins.place_walk_ins(spark, tables_dir("sf0.001"))
    all_lines = report_lines(read_report_tables(spark, tables_dir("sf0.001"))).count()
    assert 0 < sum(df.count() for df in kept if "line_id" in df.columns) < all_lines / 2

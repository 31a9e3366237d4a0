"""The hand-worked example through the lead table and every report."""

import datetime as dt

from leadlake.config import LOST, NO, NO_SOURCE, NONE_MEMBERSHIP, PRESALE, TOTAL, YES
from leadlake.plans import reports
from leadlake.plans.leads import lead_table
from tests.golden import golden_tables


def _by_key(df):
    return {r["phone_key"]: r for r in df.collect()}


def test_golden_lead_table(spark):
    leads = _by_key(lead_table(golden_tables(spark)))
    assert sorted(leads) == ["111111", "222222", "333333", "444444", "nan"]
    a, b, c, d, n = (leads[k] for k in ["111111", "222222", "333333", "444444", "nan"])
    assert a["created_at"] == dt.date(2024, 9, 1) and c["created_at"] is None
    assert d["name"] == "Dee, Dot" and n["name"] == "Eve, Fay"
    assert d["phone"] == "050-4444444, 052-9444444" and n["phone"] is None
    assert a["source"] == "whatsapp, whatsapp" and b["source"] == NO_SOURCE
    assert c["source"] == "instagram" and d["source"] == "instagram" and n["source"] == NO_SOURCE
    assert a["status"] == f"open, {LOST}" and b["status"] == LOST
    assert [x["age"] for x in (a, b, c, d, n)] == [30.0, 25.0, None, 20.0, 40.0]
    assert a["trial_date"] == dt.date(2024, 10, 2) and c["trial_date"] == dt.date(2024, 9, 12)
    assert [x["coaches"] for x in (a, b, c, d, n)] == ["Lee", "Kim", "Lee", None, None]
    assert [x["membership"] for x in (a, b, c, d, n)] == ["Annual, Monthly", NONE_MEMBERSHIP, PRESALE, None, None]
    assert d["end_date"] == "30/09/2024"
    assert [x["relevant"] for x in (a, b, c, d, n)] == [YES, NO, "", YES, ""]
    assert [x["did_trial"] for x in (a, b, c, d, n)] == ["V", "V", "V", "", ""]
    assert [x["has_membership"] for x in (a, b, c, d, n)] == ["V", "", "V", "", ""]


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_golden_reports(spark):
    leads = lead_table(golden_tables(spark))
    assert _rows(reports.source_share(leads), "source", "leads", "pct") == sorted(
        [("instagram", 2, 40.0), (NO_SOURCE, 2, 40.0), ("whatsapp, whatsapp", 1, 20.0), (TOTAL, 5, 100.0)])
    assert _rows(reports.source_conversion(leads), "source", "leads", "members", "pct") == sorted(
        [("instagram", 2, 0, 0.0), (NO_SOURCE, 2, 0, 0.0), ("whatsapp, whatsapp", 1, 1, 100.0), (TOTAL, 5, 1, 20.0)])
    assert _rows(reports.trials_by_source(leads), "source", "trials", "members", "pct") == sorted(
        [("instagram", 1, 1, 100.0), ("whatsapp, whatsapp", 1, 1, 100.0), (NO_SOURCE, 1, 0, 0.0),
         (TOTAL, 3, 2, 66.67)])
    assert _rows(reports.membership_mix(leads), "membership", "members", "pct") == sorted(
        [("Annual, Monthly", 1, 100.0), (TOTAL, 1, 100.0)])
    assert _rows(reports.coach_closures(leads), "coaches", "leads", "closed", "pct") == sorted(
        [("Lee", 2, 2, 100.0), ("Kim", 1, 1, 100.0), (TOTAL, 3, 3, 100.0)])
    assert _rows(reports.trial_conversion(leads), "trials", "members", "pct") == [(3, 2, 66.67)]
    assert reports.mean_age(leads).first()["mean_age"] == 28.75


def test_golden_summary_order(spark):
    summary = reports.summary_report(lead_table(golden_tables(spark)))
    trials = summary.where("section = 'trials_by_source'").orderBy("position").collect()
    assert [r["label"] for r in trials] == ["instagram", "whatsapp, whatsapp", NO_SOURCE, TOTAL]
    coaches = summary.where("section = 'coach_closures'").orderBy("position").collect()
    assert [r["label"] for r in coaches] == ["Lee", "Kim", TOTAL]
    assert [r["section"] for r in summary.where("position = 1").collect()].__len__() == 7


def test_empty_leads_give_no_summary(spark):
    leads = lead_table(golden_tables(spark)).limit(0)
    assert reports.summary_report(leads).count() == 0

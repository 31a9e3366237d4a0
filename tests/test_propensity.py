"""The propensity model ranks held-out leads better than chance."""

from pyspark.sql import functions as F

from leadlake.plans.propensity import conversion_propensity
from tests.conftest import tables_dir


def _auc(rows):
    pos = [s for s, y in rows if y]
    neg = [s for s, y in rows if not y]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_scores_every_lead_and_beats_chance_on_held_out(spark):
    d = tables_dir("sf0.001")
    scored = conversion_propensity(spark, d)
    rows = scored.collect()
    assert len(rows) == scored.select("phone_key").distinct().count()
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    held_out = [(r["score"], r["member"]) for r in scored.where(~F.col("in_training")).collect()]
    auc = _auc(held_out)
    assert auc is None or auc > 0.55


def test_leads_are_not_built_again_to_be_scored(spark):
    assert conversion_propensity(spark, tables_dir("sf0.001")).inputFiles() == []

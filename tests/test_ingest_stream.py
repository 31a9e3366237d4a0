"""The ingest stream over a few made-up exports: stop and resume, quarantine, and columns that only one report has."""

from pyspark.sql import functions as F

from leadlake.config import REPORT_TABLES
from leadlake.streaming.reports import QUARANTINE_REASON, start_ingest
from tests.golden import golden_tables


def test_ingest_goes_on_where_it_stopped(spark, tmp_path):
    landing, out, tables = tmp_path / "landing", tmp_path / "out", golden_tables(spark).reports()

    def land(lines):
        for name in REPORT_TABLES:
            df = tables[name].withColumn("room", F.lit("A")) if name == "trial_rows" else tables[name]
            df.where(lines).coalesce(1).write.mode("append").parquet(str(landing / name))

    def ingested():
        for query in start_ingest(spark, str(landing), str(out), str(tmp_path / "checkpoints")):
            query.awaitTermination()
        return [spark.read.parquet(str(out / part)) for part in ("lines", "quarantine")]

    land("line_id % 2 = 0")
    lines, quarantine = ingested()
    assert sorted(r.line_id for r in lines.collect()) == [2, 4, 12, 14, 22, 32, 34]
    assert [(r.line_id, r.reason) for r in quarantine.collect()] == [(6, QUARANTINE_REASON)]
    land("line_id % 2 = 1")
    lines, quarantine = ingested()
    assert sorted(r.line_id for r in lines.collect()) == [1, 2, 3, 4, 7, 11, 12, 13, 14, 15, 21, 22, 31, 32, 33, 34]
    assert sorted((r.line_id, r.reason) for r in quarantine.collect()) == [(5, QUARANTINE_REASON), (6, QUARANTINE_REASON)]

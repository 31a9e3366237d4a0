"""The corpus pipeline's stages on the small tables and on an empty one."""

import corpus_pipeline
from tests.conftest import tables_dir


def test_stages_keep_the_columns_of_documents(spark):
    folder = tables_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(200)
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, rows, folder).columns == docs.columns, name


def test_run_returns_token_ids(spark):
    found = corpus_pipeline.run(spark, tables_dir("sf0.001")).toPandas()
    assert len(found) > 100 and (found["n_tokens"] > 0).all()
    assert found["token_ids"].map(len).eq(4 * found["n_tokens"]).all()

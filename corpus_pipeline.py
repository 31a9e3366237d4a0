"""Prepare a training corpus: documents in, token ids out.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)``, works on all
documents that the step before it kept, and returns a DataFrame; all but the last return the
columns of ``docs``. ``run`` applies them to the ``documents`` table (doc_id, text, lang,
source, n_chars) of a folder and stores what each step returns, so that a lost executor
costs at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadlake.llm import language, line_dedup, mixing, simhash, tokens
from leadlake.llm.storage import store

#: Below this posterior, several languages are about as likely, and a text counts as unidentified.
LEAST_SCORE = 0.3


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents whose text is in a language that the labelled documents teach.

    Texts that are null, or have no letter, go. If no document has a language label, all
    others stay.
    """
    path = tokens.default_vocabulary()
    found = language.prediction(spark, language.train(docs, path), path, "text")
    kept = F.col("found.has_letters") & ((F.col("found.lang_pred") == language.UNDETERMINED) | (F.col("found.score") >= LEAST_SCORE))
    return docs.select(F.struct("*").alias("document"), found.alias("found")).where(kept).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines that repeat across documents out of all but one of them; ``n_chars`` follows the text."""
    kept = line_dedup.apply_line_bitmaps(docs, line_dedup.line_bitmaps(docs))
    changed = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType))
    return kept.select(F.when(F.col("n_dropped") > 0, changed).otherwise(F.col("document")).alias("document")).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, simhash.near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for; a document can occur several times."""
    mix = mixing.mix_sources(docs, mixing.word_count(F.col("text")), mixing.letter_share(F.col("text")))
    return mixing.repeat_documents(docs, mix)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` (little-endian unsigned 32-bit integers) and the ``text`` they decode to."""
    path = tokens.default_vocabulary()
    encoded = tokens.encode_texts(docs, path)
    return encoded.select(F.col("id").alias("doc_id"), (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                          "token_ids", tokens.decode_column(encoded, path).cast("string").alias("text"))


STAGES = [
    ("language ID", identify_language),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``; returns the last one's stored result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = store(stage(spark, docs, tables_dir), f"corpus-stage-{number}")
    return docs

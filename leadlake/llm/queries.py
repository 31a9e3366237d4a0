"""The training-data operators applied to whole tables of a folder.

Every function takes ``(spark, tables_dir)`` and reads Parquet tables: ``documents``
(doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url,
html) or ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadlake.llm import (
    alignment,
    html_text,
    language,
    line_dedup,
    mixing,
    neighbours,
    quality,
    repeats,
    simhash,
    tokens,
    top_k,
    warc,
    whitening,
)
from leadlake.llm.storage import store
from leadlake.sources.snapshot import run_folder


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def _is_query() -> F.Column:
    return F.col("id") % 20 == 0


def top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the largest inner product of components in 64ths, rounded down."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("bigint"))
    terms = F.filter(F.transform("weights", lambda w, i: F.struct(i.alias("term"), w.alias("weight"))), lambda t: t["weight"] != 0)
    vectors = (_read(spark, tables_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), weights.alias("weights"))
               .select("id", terms.alias("entries")).select("id", F.col("entries.term").alias("terms"), F.col("entries.weight").alias("weights")))
    return top_k.exact_top_k(vectors, vectors.where(_is_query()), 20).withColumnRenamed("id", "vec_id")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighted 5, 2, 1 in turn, takes from each document."""
    mix = mixing.mix_sources(_read(spark, tables_dir, "documents"), mixing.word_count(F.col("text")), mixing.letter_share(F.col("text")))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.col("taken").cast("bigint").alias("taken"), "source", "repeats")


def classify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's perplexity under a model of the documents labelled good and not toxic, and whether it passes."""
    trusted = _read(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0")
    return quality.classify(_read(spark, tables_dir, "documents"), trusted).withColumnsRenamed({"id": "doc_id", "language": "lang"})


def dedup_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of lines, how many repeat elsewhere and go, and the digest of the text that stays."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    kept = line_dedup.apply_line_bitmaps(docs, line_dedup.line_bitmaps(docs))
    n_lines = F.size(F.split(F.coalesce("document.text", F.lit("")), "\n", -1)).cast("bigint")
    return kept.select("document.doc_id", n_lines.alias("n_lines"), "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest document it is linked to by near-equal fingerprints."""
    found = simhash.near_duplicates(_read(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def tokenize_documents(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Each document's number of tokens, and digests of its token ids and of the bytes they decode to."""
    path = vocabulary_path or tokens.default_vocabulary()
    encoded = tokens.encode_texts(_read(spark, tables_dir, "documents"), path)
    decoded = tokens.decode_column(encoded, path)
    return encoded.select(F.col("id").alias("doc_id"), (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(decoded, 256).alias("decoded_sha256"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each web page's main text."""
    found = html_text.extract_main_text(_read(spark, tables_dir, "pages"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("bigint").alias("n_chars"))


def identify_languages(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Each document's language, learnt from two thirds of the labelled documents; the others are held out."""
    path = vocabulary_path or tokens.default_vocabulary()
    docs = _read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = language.prediction(spark, language.train(docs.where(~held_out), path), path, "text")
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read every record back and report what it holds."""
    folder = run_folder(spark, "warc")
    index = warc.write_archives(_read(spark, tables_dir, "pages"), folder)
    return warc.read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 nearest others that the permutation index finds."""
    vectors = _read(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbours.nearest_neighbours(vectors, vectors.where(_is_query()), 20).withColumnRenamed("id", "vec_id")


def align_tokenizers(spark: SparkSession, tables_dir: str, byte_bpe_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how typical those links are of the corpus."""
    aligned = alignment.align_tokens(_read(spark, tables_dir, "documents"),
                                     byte_bpe_path or tokens.default_vocabulary("byte_bpe_50k.json"),
                                     piece_path or tokens.default_vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    documents = aligned.select("row", F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups",
                               F.size("links").cast("bigint").alias("n_links"), digest.alias("groups_sha256"))
    return documents.join(alignment.link_strength(aligned), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding, in 64ths rounded down, projected on the 32 components with the largest variance and scaled to unit variance."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))) & (F.size("embedding") > 0)
    entries = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("bigint") + 1_000_000)
    vectors = _read(spark, tables_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), entries.alias("vector"))
    columns = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    model = whitening.fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], columns)
    whitened = store(whitening.whiten(vectors, model), "whitened")
    error = whitening.identity_error(whitened, len(model.variances))
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    return (whitened.select(F.col("id").alias("vec_id"), "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document goes as it repeats 100 bytes of an earlier place, and the digest of what stays."""
    kept = repeats.remove_repeats(_read(spark, tables_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, r: total + r["end"] - r["start"])
    return kept.select(F.col("id").alias("doc_id"), "n_bytes", n_removed.alias("n_removed"),
                       F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

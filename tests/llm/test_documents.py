"""Document operators on small made-up texts, with odd rows, against plain Python."""

import base64
import os
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from leadlake.llm import language, line_dedup, mixing, quality, simhash, tokens
from leadlake.llm.components import connected_components

DOCS = "doc_id bigint, text string, lang string, source string, id string, document int"


def docs(spark, rows):
    """A documents table with two extra columns whose names the operators use inside."""
    return spark.createDataFrame([(*r, *[None] * (4 - len(r)), "x", 1) for r in rows], DOCS)


def test_lines_stay_in_the_largest_document(spark):
    shared, short = "A line that many documents have, of forty characters.", "short line"
    rows = [(i, f"{short}\n own text {i}\n  {shared.upper() if i % 2 else shared}\t\n{shared}") for i in range(12)]
    rows += [(20, None), (21, ""), (None, shared), (5, rows[5][1]), (30, f"{'long ' * 30000}\n")]
    table = docs(spark, rows)
    found = line_dedup.apply_line_bitmaps(table, line_dedup.line_bitmaps(table)).select("document.*", "kept_text", "n_dropped").collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is not None and row.doc_id < 11:
            assert (row.kept_text, row.n_dropped) == (f"{short}\n own text {row.doc_id}", 2)
        else:
            kept = "" if row.doc_id is None else row.text or ""
            assert (row.kept_text, row.n_dropped) == (kept, int(row.doc_id is None))


def test_lines_in_four_documents_stay(spark):
    table = docs(spark, [(i, "x" * 40) for i in range(4)] + [(3, "x" * 40)])
    assert line_dedup.line_bitmaps(table).count() == 0
    assert line_dedup.line_bitmaps(table.limit(0)).count() == 0


def test_links_between_fingerprints_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**63, 300, dtype=np.uint64)
    for bits in (1, 2, 3, 3, 4, 5):
        flips = [sum(1 << int(b) for b in rng.choice(64, bits, replace=False)) for _ in range(300)]
        prints = np.concatenate([prints, prints[:300] ^ np.array(flips, np.uint64)])
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint bigint")
    roots = dict(connected_components(simhash.near_fingerprints(table)).collect())
    found = [roots.get(p, p) for p in prints.view(np.int64).tolist()]
    label = np.arange(len(prints))
    for _ in range(len(prints)):
        before = label.copy()
        for i in range(len(prints)):
            near = np.bitwise_count(prints ^ prints[i]) <= 3
            label[near] = label[near].min()
        if (label == before).all():
            break
    assert len(set(zip(found, label.tolist()))) == len(set(found)) == len(set(label.tolist()))


def test_one_document_stays_of_each_group(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(3, text), (9, text.upper()), (4, text + " end"), (3, text), (5, None), (6, " \n"), (None, text), (7, "quite another text"), (None, "alone")]
    table = docs(spark, rows)
    groups = simhash.near_duplicates(table)
    assert {(r.id, r.component_id) for r in groups.collect()} == {(3, 3), (9, 3), (4, 3), (5, 5), (6, 5), (None, 3), (7, 7), (None, None)}
    kept = simhash.keep_one_per_group(table, groups)
    assert kept.columns == table.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "alone"), (3, text), (5, None), (7, "quite another text")]
    assert simhash.near_duplicates(table.limit(0)).count() == 0


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 37 + 1), None, "a" if i % 3 else "b" if i % 2 else None) for i in range(600)] + [(None, None, None, "c")]
    table = docs(spark, rows)
    mix = mixing.mix_sources(table, mixing.word_count(F.col("text")), mixing.letter_share(F.col("text")))
    found = mix.toPandas()
    assert len(found) == 601 and (found["taken"] <= 3 * found["size"]).all()
    size = {s: int(g["size"].sum()) for s, g in found.groupby("source", dropna=False)}
    by_source = found.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"))
    assert by_source["target"].sum() == pytest.approx(sum(size.values()))
    assert (abs(by_source["target"] - by_source["taken"]) <= 2).all()
    assert sorted(map(str, mix.collect())) == sorted(map(str, mixing.mix_sources(
        table.repartition(5), mixing.word_count(F.col("text")), mixing.letter_share(F.col("text"))).collect()))
    mixed = mixing.repeat_documents(table, mix)
    assert mixed.columns == table.columns and mixed.count() == found["repeats"].sum()
    assert mixing.mix_sources(table.limit(0), F.lit(1), F.lit(1.0)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokens.default_vocabulary()


def test_tokens_equal_the_library_and_decode_to_the_text(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "CHUNK_CHARS", 50)
    monkeypatch.setattr(tokens, "OVERLAP_CHARS", 12)
    texts = ["It's we'll  do \n\n 12345 !!!  <|endoftext|> déjà vu 漢字 🙂  " * 20, "a" * 333 + " b" * 99, " " * 200 + "x", "'" * 120 + "re", "", None, "short"]
    table = docs(spark, [(i, t) for i, t in enumerate(texts)] + [(0, texts[0])])
    encoded = tokens.encode_texts(table, vocabulary)
    library = tiktoken.Encoding("own", pat_str=tokens.PATTERN, mergeable_ranks=tokens._ranks(tokens.read_ranks(vocabulary)), special_tokens={})
    rows = encoded.withColumn("bytes", tokens.decode_column(encoded, vocabulary)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.bytes).decode() == text


def test_forward_pass_sums_all_segmentations(vocabulary):
    ranks = tokens.read_ranks(vocabulary)
    pieces = language.Pieces(ranks)
    probability = np.random.default_rng(4).random((pieces.count, 2)) / 100
    probability[pieces.missing] = 0
    number = {int(k).to_bytes(8, "little").rstrip(b"\0"): i for i, k in enumerate(pieces.table.keys)}
    number |= {piece: i for longer in pieces.longer.values() for piece, i in longer}
    assert {t for t in (base64.b64decode(line.split()[0]) for line in ranks.splitlines()) if b"\0" not in t} <= number.keys()

    def total(word):
        sums = [np.ones(2)]
        for end in range(1, len(word) + 1):
            sums.append(sum(sums[start] * probability[number[word[start:end]]] for start in range(end) if word[start:end] in number))
        return sums[-1]

    words = ["the", "über", "nation", "x", "internationalization", "использовать", "ありがとうございました", "responsibilities" * 3]
    assert language.log_likelihoods(pieces, probability, words) == pytest.approx(np.log([total(b" " + w.encode()) for w in words]))


def test_long_words_of_rare_letters_keep_a_likelihood(spark, vocabulary):
    known = [("the house is on the other side of the street", "en"), ("das haus steht auf der anderen seite", "de")]
    languages, probability = language.train(docs(spark, [(i, *k) for i, k in enumerate(known * 5)]), vocabulary)
    # As after far more text, in which these letters never occur.
    probability = np.where(probability > probability.min(axis=0), probability, probability / 1e4)
    texts = docs(spark, [(1, "The other house is on the street " + "\U0001d51e" * 24), (2, "\u10d0" * 500)])
    found = {r.doc_id: r.p for r in texts.select("doc_id", language.prediction(spark, (languages, probability), vocabulary, "text").alias("p")).collect()}
    assert found[1].lang_pred == "en" and all(0 <= p.score <= 1 for p in found.values())


def test_languages_are_told_apart(spark, vocabulary):
    known = [(i, t, lang) for i, (t, lang) in enumerate([("the house is on the other side of the street", "en"), ("das haus steht auf der anderen seite", "de")] * 5)]
    new = docs(spark, [(1, "The other house"), (2, "die andere straße"), (3, None), (4, "12 + 3"), (5, ""), (6, "house " * 50000)])
    model = language.train(docs(spark, known + [(50, None, "fr"), (51, "x", None)]), vocabulary)
    found = {r.doc_id: r.p for r in new.select("doc_id", language.prediction(spark, model, vocabulary, "text").alias("p")).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= p.score <= 1 for p in found.values())
    untrained = language.train(new, vocabulary)
    assert {r.p.lang_pred for r in new.select(language.prediction(spark, untrained, vocabulary, "text").alias("p")).collect()} == {"und"}


def test_model_is_a_distribution_and_rejects_noise(spark):
    rng = np.random.default_rng(5)
    words = ["river", "stone", "light", "under", "early", "garden", "a", "the"]
    good = [(i, " ".join(rng.choice(words, 60)), "en" if i % 2 else None) for i in range(400)]
    bad = [(1000, "}{#~ " * 40, "en"), (1001, None, "en"), (1002, " ", "en"), (1003, "".join(rng.choice(list("qxzjkvw"), 300)), "xx")]
    table = docs(spark, good + bad)
    trusted = table.where("doc_id < 300").select("doc_id")
    found = {r.id: r for r in quality.classify(table, trusted).collect()}
    assert not any(found[i].is_good for i in range(1000, 1004))
    held_out = {r.doc_id for r in trusted.where(F.pmod(F.xxhash64("doc_id"), F.lit(quality.HELD_OUT)) == 0).collect()}
    limit = max(found[i].perplexity for i in held_out if i % 2)  # the 99% quantile of so few is the largest
    assert all(found[i].threshold == limit and found[i].is_good == (found[i].perplexity <= limit) for i in range(1, 400, 2))
    assert all(found[i].is_good for i in held_out) and sum(found[i].is_good for i in range(400)) > 360
    grams = spark.createDataFrame([(g, n) for g, n in Counter(["\n\n\n\na", "\n\n\nab", "\n\nabc", "\nabca", "abcab", "bcabc", "\n\n\n\na"]).items()], "gram string, n bigint")
    model = [r for r in quality.kneser_ney(grams).collect() if r.size == 1 and not r.is_weight]
    unseen = [r for r in quality.kneser_ney(grams).collect() if r.size == 0][0]
    assert sum(np.exp(r.value) for r in model) + np.exp(unseen.value) / (len(model) + 1) == pytest.approx(1)
    assert quality.classify(table, trusted.limit(0)).where("is_good").count() == 402
    assert quality.classify(table.limit(0), trusted).count() == 0


def test_long_texts_with_white_space_get_the_same_ids(monkeypatch):
    rng = np.random.default_rng(8)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding = tokens._encoding(tokens.read_ranks(path))
    for _ in range(300):
        text = "".join(rng.choice(["\n", " ", "\n\n", "\t", "a", "bc", "'ll", "7", "é!"], 120))
        chunks = [text[i:i + 24] for i in range(0, len(text), 16)]
        parts = tokens.stitch(chunks, [tokens._boundaries(c) for c in chunks], 16)
        assert "".join(parts) == text
        assert [i for part in parts for i in encoding.encode_ordinary(part)] == encoding.encode_ordinary(text)


def test_numerals_are_no_letters():
    assert language._WORD.findall("½ ² 3 Ⅷ x² ªb 四 _") == ["x", "ªb", "四"]


def test_copies_of_one_document_meet_the_target(spark):
    table = docs(spark, [(1, "seven words that are all the same", "en", "a")] * 200 + [(2, "two words", "en", "b")] * 300)
    found = mixing.mix_sources(table, mixing.word_count(F.col("text")), F.lit(1.0)).toPandas()
    by_source = found.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"), size=("size", "max"))
    assert len(found) == 500 and ((by_source["target"] - by_source["taken"]).abs() < by_source["size"]).all()

"""Training-data queries over small made-up tables, odd rows included, against brute force."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from leadlake.llm import queries, repeats

DOCS = "doc_id bigint, text string, lang string, source string, id string, place int, row int"
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture
def tables(spark, tmp_path):
    """Write tables to a new folder, documents with columns whose names the operators use inside."""
    def write(**rows):
        for name, (data, schema) in rows.items():
            spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def _documents(texts):
    return [(i, t, "en", "web", "x", 1, 2) for i, t in texts], DOCS


def _without_repeats(texts, length=100):
    """(bytes, removed bytes, stretches, digest of the rest) of each text, by remembering every string."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for start in range(len(data) - length + 1):
            if data[start:start + length] in seen:
                gone[start:start + length] = True
            seen.add(data[start:start + length])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return out


def _repeating_texts():
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdé "), 9)) for _ in range(4000)]
    passage, line = " ".join(words[:60]), " ".join(words[60:67])
    texts = [" ".join(rng.choice(words, 80)) for _ in range(60)]
    texts[5:20] = [t[:300] + passage[i:] + t[300:] + line + t[:99 + i % 3] for i, t in enumerate(texts[5:20])]
    return texts + [None, "", texts[7], texts[7][150:], "ab" * 400, "a" * 5000, "\0" * 150, passage[:99], passage[:100], "é" * 60_000]


def test_repeated_strings_go_as_by_brute_force(spark, tables):
    texts = _repeating_texts()
    found = queries.remove_repeated_strings(spark, tables(documents=_documents(enumerate(texts)))).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == dict(enumerate(_without_repeats(texts)))


def test_common_anchors_are_split_without_changing_the_result(spark, tables, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_VARIANTS", 4)
    texts = _repeating_texts()
    found = queries.remove_repeated_strings(spark, tables(documents=_documents(enumerate(texts)))).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == dict(enumerate(_without_repeats(texts)))


def test_repeats_of_odd_ids_and_of_nothing(spark):
    text = " ".join(map(str, range(50)))
    rows = spark.createDataFrame(_documents([(None, text), (3, text), (3, text), (2, text[:110])])[0], DOCS)
    found = repeats.remove_repeats(rows).collect()
    assert sorted((r.id is not None, len(r.kept)) for r in found) == [(False, len(text)), (True, 0), (True, 0), (True, 0)]
    assert repeats.remove_repeats(rows.limit(0)).count() == 0


def test_merged_transforms_equal_one_sort():
    rng = np.random.default_rng(5)
    shards = [rng.integers(97, 99, n).astype(np.uint8) for n in (300, 120, 7)]
    orders = [repeats.sort_suffixes(s) for s in shards]
    shard, common = repeats.merge_transforms([repeats.letters_at(s)[o - repeats.LETTER] for s, o in zip(shards, orders)])
    strings = sorted((bytes(np.resize(np.roll(s, -i), repeats.LENGTH)), n) for n, s in enumerate(shards) for i in range(len(s)))
    assert shard.tolist() == [n for _, n in strings]
    shared = [len(os.path.commonprefix([a, b])) // repeats.LETTER for (a, _), (b, _) in zip(strings, strings[1:])]
    assert common.tolist() == [0, *shared]


def _aligned(texts):
    """Groups and links of each text as written down in ``align_tokens``, token by token."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    documents = []
    for text in texts:
        x, y = a.encode(" " + text, add_special_tokens=False), b.encode(text)
        ends = np.cumsum([0] + [len(c.encode()) for c in " " + text])
        a_spans = [(ends[s], ends[e], i) for i, (s, e) in zip(x.ids, x.offsets)]
        sizes = np.cumsum([0] + [1 if b.is_byte(j) else len(b.id_to_piece(j).replace("▁", " ").encode()) for j in y])
        b_spans = [(sizes[n], sizes[n + 1], j) for n, j in enumerate(y)]
        shared = sorted({e for _, e, _ in a_spans} & {e for _, e, _ in b_spans})
        groups = [[",".join(str(i) for _, e, i in side if low < e <= high) for side in (a_spans, b_spans)] for low, high in zip([0, *shared], shared)]
        links = [(i, j) for s, e, i in a_spans for t, f, j in b_spans if max(s, t) < min(e, f)]
        documents.append((len(a_spans), len(b_spans), ["|".join(g) for g in groups], links))
    return documents


@needs_tokenizers
def test_alignment_equals_a_token_by_token_comparison(spark, tables):
    texts = ["The cat sat on the mat, unbelievably.", "Unbelievable: the   cat\n\n\tsat.", "the cat", "the cat", "élan vital 12345",
             "<|endoftext|> and </s> are text", "internationalization " * 50, "x"]
    odd = [None, "", "a▁b"]  # the last is not reproduced, as the piece model writes blanks so
    found = queries.align_tokenizers(spark, tables(documents=_documents(enumerate(texts + odd)))).collect()
    expected = _aligned(texts)
    counts = Counter(link for *_, links in expected for link in links)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    assert len(found) == len(texts) + len(odd)
    for row in found:
        if row.doc_id >= len(texts):
            assert tuple(row)[1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, groups, links = expected[row.doc_id]
        assert tuple(row)[1:] == (n_a, n_b, len(groups), len(links), sum(counts[link] == best[link[1]] for link in links),
                                  sum(counts[link] for link in links), hashlib.sha256(";".join(groups).encode()).hexdigest())


def test_whitened_vectors_equal_a_plain_decomposition(spark, tables):
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(400, 40)) * np.linspace(0.1, 2, 40)).astype(np.float32)
    vectors[50:60] = vectors[50]
    odd = [(900, None), (901, [None] * 40), (902, [float("nan")] * 40), (903, [float("inf")] * 40), (None, [0.5] * 40)]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(i, v, 0) for i, v in odd]
    found = queries.whiten_embeddings(spark, tables(embeddings=(rows, "vec_id bigint, embedding array<float>, id int"))).toPandas()
    x = np.floor(64 * np.vstack([vectors, np.full(40, 0.5)]).astype(float))
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = np.abs((x - x.mean(axis=0)) @ components[:, ::-1][:, :32] / np.sqrt(values[::-1][:32]))
    assert len(found) == 401 * 32 and set(found["n"]) == {401} and found["identity_error"].max() < 1e-12
    got = found.fillna({"vec_id": 400}).pivot(index="vec_id", columns="component", values="whitened")
    assert np.abs(got.to_numpy()) == pytest.approx(expected, abs=1e-9)
    assert found.groupby("component")["explained"].first().to_numpy() == pytest.approx(values[::-1][:32] / values.sum())
    whole = x.astype(int)
    deviation = ((401 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert found[found["component"] == 1].fillna({"vec_id": 400}).sort_values("vec_id")["deviation"].tolist() == deviation.tolist()


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_vectors_without_variance_have_no_components(spark, tables, vectors):
    rows = [(i, v) for i, v in enumerate(vectors)]
    assert queries.whiten_embeddings(spark, tables(embeddings=(rows, "vec_id bigint, embedding array<float>"))).count() == 0


def test_equal_variances_get_orthogonal_components(spark, tables):
    corners = [(i, [float(i >> b & 1) for b in range(4)]) for i in range(16)]
    found = queries.whiten_embeddings(spark, tables(embeddings=(corners, "vec_id bigint, embedding array<double>"))).toPandas()
    assert len(found) == 64 and found["identity_error"].max() < 1e-12 and found["explained"].to_numpy() == pytest.approx(0.25)

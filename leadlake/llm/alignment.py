"""Align the tokens that two tokenizers cut the same text into.

Wherever a token of each ends at the same byte, both token sequences can be cut. The cuts
are found by divide and conquer: an interval is split at the common end nearest to its
middle, which a bisection among the other tokenizer's ends finds, and both halves are
split further; an interval without a common end is a group of tokens that belong together.
All open intervals of a batch take each step at once.

Tokens whose bytes overlap are linked. How often two token ids are linked in the whole corpus
tells how well they correspond.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, functions as F

from leadlake.llm.storage import store
from leadlake.llm.tokens import PATTERN

CHARS_AT_ONCE = 1 << 18
#: A pair of ids is frequent if it makes up at least this share of all links, so there are at most 250,000.
FREQUENT_SHARE = 1 / 250_000
ID_BITS = 32
SEPARATORS = (",", "|", ";", "")


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, and the others as the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + n): b for n, b in enumerate(others)}


class _Vocabulary:
    """The bytes of each token id, and its decimal number followed by each separator."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens])
        self.names = np.array([f"{i}{s}" for i in range(len(tokens)) for s in SEPARATORS], dtype=object)

    def spell(self, ids: list[int]) -> bytes:
        return b"".join([self.tokens[i] for i in ids])


@lru_cache(maxsize=2)
def _byte_tokenizer(definition: str) -> tuple[tiktoken.Encoding, _Vocabulary]:
    """Byte-level BPE merges the pair that makes the token with the smallest id first, as ids follow the order of merges."""
    byte, definition = _byte_of_letter(), json.loads(definition)
    special = {token["content"] for token in definition["added_tokens"]}
    ids = {bytes(byte[c] for c in token): i for token, i in definition["model"]["vocab"].items() if token not in special}
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = token
    return tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={}), _Vocabulary(tokens)


@lru_cache(maxsize=2)
def _piece_tokenizer(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, _Vocabulary]:
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    return pieces, _Vocabulary([bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i)
                                else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())])


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions, in both rising arrays, of the numbers that occur in both. The last numbers must be equal."""
    partner = np.full(len(a_ends), -1)
    partner[-1] = len(b_ends) - 1
    # Open intervals low <= i < high of a_ends, of which left <= i < right, around the middle, are known to hold no cut.
    low, high = np.array([0]), np.array([len(a_ends) - 1])
    middle = left = right = (low + high) // 2
    while True:
        is_open = (low < left) | (right < high)
        low, high, middle, left, right = (v[is_open] for v in (low, high, middle, left, right))
        if not len(low):
            cuts = np.flatnonzero(partner >= 0)
            return cuts, partner[cuts]
        upwards = (right < high) & ((left == low) | (right - middle <= middle - left))
        probe = np.where(upwards, right, left - 1)
        left, right = np.where(upwards, left, probe), np.where(upwards, probe + 1, right)
        place = np.searchsorted(b_ends, a_ends[probe])
        found = b_ends[place] == a_ends[probe]
        partner[probe[found]] = place[found]
        # A cut makes two intervals of what is left on both sides; otherwise the search goes on outwards.
        halves = np.append(low[found], right[found]), np.append(left[found], high[found])
        low, high = np.append(low[~found], halves[0]), np.append(high[~found], halves[1])
        middle, left, right = (np.append(v[~found], (halves[0] + halves[1]) // 2) for v in (middle, left, right))


def _align(texts: list[str], a_definition: str, b_model: bytes) -> pd.DataFrame:
    """One row per text; see ``align_tokens``."""
    (a_tokenizer, a), (b_tokenizer, b) = _byte_tokenizer(a_definition), _piece_tokenizer(b_model)
    a_ids = [a_tokenizer.encode_ordinary(" " + t) for t in texts]
    b_ids = b_tokenizer.encode(texts, num_threads=1)
    whole = [(" " + t).encode() for t in texts]
    usable = [bool(t) and a.spell(x) == w == b.spell(y) for t, w, x, y in zip(texts, whole, a_ids, b_ids)]
    a_ids, b_ids = ([ids if u else [] for ids, u in zip(of, usable)] for of in (a_ids, b_ids))
    out = pd.DataFrame({"n_a": [len(i) for i in a_ids], "n_b": [len(i) for i in b_ids]})
    out["n_groups"], out["groups"], out["links"] = 0, "", [np.zeros(0, np.int64)] * len(texts)
    if not any(usable):
        return out

    a_all, b_all = (np.concatenate([np.array(ids, np.int64) for ids in of]) for of in (a_ids, b_ids))
    a_ends, b_ends = np.cumsum(a.lengths[a_all]), np.cumsum(b.lengths[b_all])
    a_cuts, b_cuts = shared_cuts(a_ends, b_ends)

    # Written order: the A tokens of a group, its B tokens, then the next group.
    a_group, b_group = (np.searchsorted(cuts, np.arange(len(ids))) for cuts, ids in ((a_cuts, a_all), (b_cuts, b_all)))
    a_separator, b_separator = np.zeros(len(a_all), np.int64), np.zeros(len(b_all), np.int64)
    a_separator[a_cuts], b_separator[b_cuts] = SEPARATORS.index("|"), SEPARATORS.index(";")
    text_ends = np.cumsum(out["n_b"])
    b_separator[text_ends[usable] - 1] = SEPARATORS.index("")
    names = np.empty(len(a_all) + len(b_all), dtype=object)
    names[np.arange(len(a_all)) + np.append(0, b_cuts + 1)[a_group]] = a.names[a_all * len(SEPARATORS) + a_separator]
    names[np.arange(len(b_all)) + a_cuts[b_group] + 1] = b.names[b_all * len(SEPARATORS) + b_separator]
    token_ends = np.cumsum(out["n_a"] + out["n_b"]).tolist()
    out["groups"] = ["".join(names[s:e].tolist()) for s, e in zip([0, *token_ends], token_ends)]
    out["n_groups"] = np.diff(np.searchsorted(b_cuts, text_ends), prepend=0)

    # Between two neighbouring ends, of either kind, lies one token of each: a link.
    ends = np.sort(np.append(a_ends, np.delete(b_ends, b_cuts)), kind="stable")
    links = (a_all[np.searchsorted(a_ends, ends)] << ID_BITS) | b_all[np.searchsorted(b_ends, ends)]
    link_ends = np.searchsorted(ends, np.append(0, b_ends)[text_ends], side="right")
    out["links"] = np.split(links, link_ends[:-1])
    return out


def align_tokens(docs: DataFrame, byte_bpe_path: str, piece_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Token groups of every text: ``id, row, n_a, n_b, n_groups, groups, links``, stored.

    Tokenizer A is a byte-level BPE definition (JSON) and reads the text after a blank, B a
    sentencepiece model that adds the blank itself. ``groups`` lists the ids of each group as
    ``a1,a2|b1;a3|b2,b3``. ``links`` has A's id * 2^32 + B's id for every two tokens that
    overlap. ``row`` numbers the rows, whose ids may repeat or be null. Special tokens' names
    are ordinary text. Null and empty texts, and those that one of the tokenizers doesn't
    reproduce byte by byte, have no tokens: counts of 0, an empty string and an empty array.
    """
    with open(byte_bpe_path, encoding="utf-8") as a_file, open(piece_path, "rb") as b_file:
        models = docs.sparkSession.sparkContext.broadcast((a_file.read(), b_file.read()))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Copies of a text in a batch are aligned once.
            copy_of, texts = pd.factorize(batch["text"].fillna(""))
            part = np.array(list(accumulate(map(len, texts)))) // CHARS_AT_ONCE
            for number in np.unique(part):
                low, high = np.searchsorted(part, [number, number + 1])
                copies = np.flatnonzero((copy_of >= low) & (copy_of < high))
                found = _align(list(texts[low:high]), *models.value).take(copy_of[copies] - low).reset_index(drop=True)
                yield found.assign(id=batch["id"].to_numpy()[copies])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    aligned = rows.mapInPandas(align, f"id {id_type}, n_a bigint, n_b bigint, n_groups bigint, groups string, links array<bigint>")
    return store(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens", "zstd")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the corpus: ``link, n``, and ``is_best`` if no
    other link of its B id is more frequent."""
    counts = store(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")), "link-counts")
    b_id = F.col("link") % (1 << ID_BITS)
    # At most one row per id of B's vocabulary.
    best = counts.groupBy(b_id.alias("b_id")).agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(best), b_id == F.col("b_id")).select("link", "n", (F.col("n") == F.col("most")).alias("is_best"))


def link_strength(aligned: DataFrame) -> DataFrame:
    """Per ``row`` with links: ``count_sum``, the corpus-wide counts of its links added up, and
    ``n_best``, how many of them are the most frequent one of their B id.

    Frequent pairs, of which there can only be so many, are broadcast; no other pair has more
    than a small share of all links, so joining those by pair burdens no single task.
    """
    counts = store(link_counts(aligned), "link-strength")
    total = aligned.agg(F.sum(F.size("links"))).first()[0] or 0
    is_frequent = F.col("n") >= total * FREQUENT_SHARE
    frequent, rare = F.broadcast(counts.where(is_frequent)), counts.where(~is_frequent)
    links = aligned.select("row", F.explode("links").alias("link"))
    sums = [F.sum("n").alias("count_sum"), F.count_if("is_best").alias("n_best")]
    by_row = [links.join(frequent, "link").groupBy("row").agg(*sums),
              links.join(frequent, "link", "left_anti").join(rare, "link").groupBy("row").agg(*sums)]
    return by_row[0].unionByName(by_row[1]).groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))

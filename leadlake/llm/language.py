"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word's
probability in a language is the sum, over every way to cut the word into pieces, of the
product of the pieces' probabilities; a forward pass over the word's bytes computes it
without listing the segmentations. A text's language is the one that makes its words most
likely.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from leadlake.llm.hashing import KeyTable
from leadlake.llm.tokens import read_ranks

UNDETERMINED = "und"
#: Pieces of up to so many bytes are looked up as 64-bit numbers.
PIECE_BYTES = 8
TEXTS_AT_ONCE = 500
BYTES_AT_ONCE = 1 << 20
WORDS_REMEMBERED = 400_000
LETTERS_REMEMBERED = 20_000_000
_WORD = regex.compile(r"\p{L}+")


class Matches(NamedTuple):
    """Where the vocabulary's pieces fit in some words, the longest word first.

    ``short`` has the piece number at [place, piece length - 1] for pieces of up to eight
    bytes; a word's places begin at its ``offset``. Longer pieces are rare and have a row each.
    """

    word: np.ndarray
    length: np.ndarray
    offset: np.ndarray
    short: np.ndarray
    long: pd.DataFrame


class Pieces:
    """The vocabulary's pieces, numbered. ``missing`` is the number that stands for no piece."""

    def __init__(self, vocabulary: bytes):
        tokens = {base64.b64decode(line.split()[0]) for line in vocabulary.splitlines()}
        packed = {int.from_bytes(t, "little") for t in tokens if len(t) <= PIECE_BYTES and b"\0" not in t}
        # Every single byte is a piece, so that every word has a segmentation.
        keys = np.array(sorted(packed | set(range(1, 256))), dtype=np.uint64)
        self.table, self.missing = KeyTable(keys), len(keys)
        self.longer = defaultdict(list)
        longer = sorted(t for t in tokens if len(t) > PIECE_BYTES)
        for number, token in enumerate(longer, self.missing + 1):
            self.longer[token[:PIECE_BYTES]].append((token, number))
        self.starts = KeyTable(np.array([int.from_bytes(start, "little") for start in self.longer], dtype=np.uint64))
        self.count = self.missing + 1 + len(longer)

    def matches(self, words: list[str]) -> Iterator[Matches]:
        """The pieces in each word, some words at a time. A word is preceded by a blank, as in running text."""
        encoded = [b" " + w.encode() for w in words]
        lengths = np.array([len(w) for w in encoded], np.int64)
        block = np.cumsum(lengths) // BYTES_AT_ONCE
        for some in np.split(np.arange(len(words)), np.flatnonzero(np.diff(block)) + 1):
            if len(some):
                some = some[np.argsort(-lengths[some], kind="stable")]
                yield self._match(some, lengths[some], b"".join([encoded[n] + b"\0" * PIECE_BYTES for n in some]))

    def _match(self, numbers: np.ndarray, lengths: np.ndarray, joined: bytes) -> Matches:
        offsets = np.cumsum(lengths + PIECE_BYTES) - lengths - PIECE_BYTES
        text = np.frombuffer(joined + b"\0" * PIECE_BYTES, np.uint8).astype(np.uint64)
        window, short = np.zeros(len(joined), np.uint64), np.empty((len(joined), PIECE_BYTES), np.int32)
        for byte in range(PIECE_BYTES):
            last = text[byte:byte + len(joined)]
            window |= last << np.uint64(8 * byte)
            # Windows that reach past the word repeat a shorter one and must not count twice.
            short[:, byte] = np.where(last > 0, self.table.find(window), self.missing)
        places = np.flatnonzero((last > 0) & (self.starts.find(window) < len(self.longer)))
        long = [(place, len(token), number) for place in places.tolist()
                for token, number in self.longer[joined[place:place + PIECE_BYTES]] if joined.startswith(token, place)]
        found = pd.DataFrame(long, columns=["place", "size", "piece"], dtype=np.int64)
        found["word"] = np.searchsorted(offsets, found["place"], "right") - 1
        found["start"] = found["place"] - offsets[found["word"]]
        return Matches(numbers, lengths, offsets, short, found)


def _words(texts: list[str | None], number: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """For each lower-case word in some texts, its text and its ``number``, where new words are added."""
    found = [_WORD.findall((t or "").lower()) for t in texts]
    occurrences = np.fromiter((number.setdefault(w, len(number)) for w in chain.from_iterable(found)), np.int64)
    return np.repeat(np.arange(len(texts)), [len(f) for f in found]), occurrences


def _by_position(positions: np.ndarray) -> dict[int, np.ndarray]:
    """The rows that have each position."""
    order = np.argsort(positions, kind="stable")
    distinct, first = np.unique(positions[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, first[1:])))


def log_likelihoods(pieces: Pieces, probability: np.ndarray, words: list[str]) -> np.ndarray:
    """log P(word) per language, summed over all segmentations. ``probability``: a row per piece,
    that of ``missing`` being zeros, and a column per language."""
    result = np.empty((len(words), probability.shape[1]))
    for found in pieces.matches(words):
        # All words advance together, byte by byte. ``ahead`` has the open sums of the next eight positions, relative
        # to the current one's, as long words of rare pieces are less likely than the smallest number.
        ahead = np.zeros((PIECE_BYTES, len(found.word), probability.shape[1]))
        ahead[0] = 1
        log_sum = np.zeros(ahead.shape[1:])
        word, piece = found.long["word"].to_numpy(), found.long["piece"].to_numpy()
        begins, ends = _by_position(found.long["start"].to_numpy()), _by_position((found.long["start"] + found.long["size"]).to_numpy())
        before = np.empty((len(piece), probability.shape[1]))
        reaching = np.searchsorted(-found.length, -np.arange(found.length[0] + 1), "right")
        for position, n in enumerate(reaching.tolist()):
            current = ahead[position % PIECE_BYTES, :n].copy()
            if position in ends:
                rows = ends[position]
                np.add.at(current, word[rows], np.exp(before[rows] + np.log(probability[piece[rows]]) - log_sum[word[rows]]))
            log_sum[:n] += np.log(current)  # never of 0, as each byte is a piece
            if position in begins:
                before[begins[position]] = log_sum[word[begins[position]]]
            ahead[:, :n] /= current
            ahead[position % PIECE_BYTES, :n] = 0
            fitting = found.short[found.offset[:n] + position]
            for size in range(PIECE_BYTES):
                ahead[(position + size + 1) % PIECE_BYTES, :n] += probability[fitting[:, size]]
        result[found.word] = log_sum
    return result


class _Scorer:
    """Scores the words of texts, remembering those of earlier texts up to a number."""

    def __init__(self, pieces: Pieces, probability: np.ndarray):
        self.pieces, self.probability = pieces, probability
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.letters = 0
        self.likelihood = np.zeros((0, self.probability.shape[1]))

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The text of each word, and the word's ``log_likelihoods``."""
        if len(self.number) > WORDS_REMEMBERED or self.letters > LETTERS_REMEMBERED:
            self.forget()
        of_text, occurrences = _words(texts, self.number)
        new = list(islice(self.number, len(self.likelihood), None))
        self.letters += sum(map(len, new))
        self.likelihood = np.concatenate([self.likelihood, log_likelihoods(self.pieces, self.probability, new)])
        return of_text, self.likelihood[occurrences]


def train(labelled: DataFrame, vocabulary_path: str, text_column: str = "text", language_column: str = "lang",
          most_documents: int = 5_000) -> tuple[list[str], np.ndarray]:
    """The languages, and each one's piece probabilities as ``log_likelihoods`` takes them.

    Learns from about ``most_documents`` labelled texts per language, chosen by a hash of
    the text. A piece counts wherever it fits in a word, and once more everywhere, so that
    none is impossible. The counts that come to the driver are at most one per piece and
    language.
    """
    spark = labelled.sparkSession
    vocabulary = read_ranks(vocabulary_path)
    shared = spark.sparkContext.broadcast(vocabulary)
    rows = labelled.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")).dropna()
    sizes = rows.groupBy("language").agg(F.count("*").alias("documents"))
    # A row per language, fewer than the model itself has; so no text is shuffled for it.
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) * F.col("documents") < F.lit(most_documents << 20)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, counts = Pieces(shared.value), {}
        for batch in batches:
            for language, texts in batch.groupby("language")["text"]:
                total = counts.setdefault(language, np.zeros(pieces.count, np.int64))
                for start in range(0, len(texts), TEXTS_AT_ONCE):
                    number: dict[str, int] = {}
                    _, occurrences = _words(texts.iloc[start:start + TEXTS_AT_ONCE].tolist(), number)
                    often = np.bincount(occurrences, minlength=len(number))
                    for found in pieces.matches(list(number)):
                        weight = np.repeat(often[found.word], (found.length + PIECE_BYTES) * PIECE_BYTES)
                        total += np.bincount(found.short.ravel(), weight, len(total)).astype(np.int64)
                        np.add.at(total, found.long["piece"].to_numpy(), often[found.word[found.long["word"]]])
        for language, total in counts.items():
            total[pieces.missing] = 0
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"language": language, "piece": seen, "n": total[seen]})

    counted = (rows.join(F.broadcast(sizes), "language").where(share).select("language", "text")
               .mapInPandas(count, "language string, piece int, n bigint")
               .groupBy("language", "piece").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["language"].unique())
    pieces = Pieces(vocabulary)
    probability = np.ones((pieces.count, len(languages)))
    for column, language in enumerate(languages):
        own = counted[counted["language"] == language]
        probability[own["piece"], column] += own["n"]
    probability[pieces.missing] = 0
    return languages, probability / probability.sum(axis=0, keepdims=True)


def prediction(spark: SparkSession, model: tuple[list[str], np.ndarray], vocabulary_path: str, text: Column | str) -> Column:
    """A struct ``lang_pred, score, has_letters`` for each whole text.

    ``score`` is the best language's posterior probability, all languages being equally
    likely before; ties go to the first in code-point order. A text that is null or has no
    letter is ``und`` with score 0, as is every text if the model knows no language.
    """
    shared = spark.sparkContext.broadcast(model)
    vocabulary = spark.sparkContext.broadcast(read_ranks(vocabulary_path))

    def predict(scorer: _Scorer, texts: list[str | None]) -> pd.DataFrame:
        languages = shared.value[0]
        of_text, likelihood = scorer.score(texts)
        has_letters = np.bincount(of_text, minlength=len(texts)) > 0
        if not languages or not len(of_text):
            return pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "has_letters": has_letters})
        total = np.stack([np.bincount(of_text, of_word, len(texts)) for of_word in likelihood.T], axis=1)
        posterior = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        best = np.array(languages, dtype=object)[total.argmax(axis=1)]
        return pd.DataFrame({"lang_pred": np.where(has_letters, best, UNDETERMINED),
                             "score": np.where(has_letters, posterior, 0.0), "has_letters": has_letters})

    @F.pandas_udf("lang_pred string, score double, has_letters boolean")
    def predictions(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _Scorer(Pieces(vocabulary.value), shared.value[1])
        for batch in batches:
            starts = range(0, max(len(batch), 1), TEXTS_AT_ONCE)
            yield pd.concat([predict(scorer, batch.iloc[s:s + TEXTS_AT_ONCE].tolist()) for s in starts], ignore_index=True)

    return predictions(text)

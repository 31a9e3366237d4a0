"""Remove long strings that occurred before, in the same document or in an earlier one.

A string of ``LENGTH`` bytes counts as repeated if it also starts at an earlier place. Places
number all bytes of the corpus in document order.

To compare only what can be equal, every window of ``LENGTH`` bytes is assigned to its anchor,
the substring of ``ANCHOR`` bytes with the least hash in it; equal windows have equal anchors.
Neighbouring windows with the same anchor form a piece, and equal pieces are counted as one,
with the place of the first. Different pieces around one anchor are compared in tasks of
bounded size: a task sorts the suffixes of each of its shards of text, and merges the shards'
Burrows-Wheeler transforms by refining their interleaving letter by letter. That never compares
suffixes of different shards. It shows how long a prefix neighbouring suffixes share, and so the
intervals of suffixes that repeat one string; all but the earliest of an interval go.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from leadlake.llm.storage import store

LENGTH = 100
ANCHOR = 24
LETTER = 4  # transforms are read in letters of so many bytes, which takes so many times fewer rounds
WINDOWS = LENGTH - ANCHOR + 1  # a window has so many substrings, and a piece at most so many windows
BYTES_AT_ONCE = 1 << 20
PIECES_PER_TASK = 4_096
PIECES_PER_SHARD = 1_024
#: An anchor with more different pieces, and more than a millionth of all, is too common to be compared in one task.
MOST_VARIANTS = 16_384
_BASE = 0x9E3779B97F4A7C15


# Places and pieces ------------------------------------------------------------------------------

def place_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id, place, text`` (bytes) of all documents in the order of their ids, stored; ``place`` is that of the first byte."""
    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = TaskContext.get().partitionId() << 40
        for batch in batches:
            ends = place + np.cumsum(batch["text"].map(len).to_numpy(dtype=np.int64) + 1)
            yield batch.assign(place=np.append(place, ends[:-1]) if len(batch) else ends)
            place = int(ends[-1]) if len(batch) else place

    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    # Repeated ids and rows are told apart, so that none fills a partition.
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text"), F.col("_row")]
    id_type = rows.schema["id"].dataType.simpleString()
    return store(rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
                 .select("id", "text").mapInPandas(number, f"id {id_type}, text binary, place bigint"), "placed-texts", "zstd")


@lru_cache(maxsize=4)
def _powers(base: int, number: int) -> np.ndarray:
    factors = np.full(number, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


class _Hashes:
    """Hashes of any substrings of a text, from sums over its beginnings."""

    def __init__(self, text: np.ndarray):
        size = 1 << max(1, len(text)).bit_length()
        self.sums = np.append(np.uint64(0), np.cumsum((text + np.uint64(1)) * _powers(_BASE, size)[:len(text)], dtype=np.uint64))
        self.back = _powers(pow(_BASE, -1, 1 << 64), size)

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return _mixed((self.sums[starts + lengths] - self.sums[starts]) * self.back[starts] + np.asarray(lengths).astype(np.uint64))


def _least_of_next(values: np.ndarray, number: int) -> np.ndarray:
    """The least of each value and the ``number - 1`` that follow it."""
    width = 1
    while 2 * width <= number:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - number + width], values[number - width:])


def find_pieces(texts: list[bytes], common: np.ndarray | None) -> pd.DataFrame:
    """The pieces of some texts: number of the ``text``, ``start`` in it, ``windows``, ``anchor`` and ``content`` hashes.

    With ``common`` anchors, only the windows that have one of them, each as a piece and an anchor of its own.
    """
    lengths = np.array([len(t) for t in texts])
    text = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    if len(text) < LENGTH:
        return pd.DataFrame({"text": [], "start": [], "windows": [], "anchor": [], "content": []}, dtype=np.int64)
    hashes, ends = _Hashes(text), np.cumsum(lengths)
    # The high half of a hash, and its position for the lower half: the leftmost of equal ones is the least.
    ranked = hashes.of(np.arange(len(text) - ANCHOR + 1), ANCHOR) >> np.uint64(32) << np.uint64(32)
    anchor_at = (_least_of_next(ranked | np.arange(len(ranked), dtype=np.uint64), WINDOWS) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    window = np.flatnonzero(np.arange(len(anchor_at)) + LENGTH <= np.repeat(ends, lengths)[:len(anchor_at)])
    if common is None:
        first = np.flatnonzero(np.diff(anchor_at[window], prepend=-1))
        start, windows = window[first], np.diff(np.append(first, len(window)))
    else:
        start = window[np.isin(hashes.of(anchor_at[window], ANCHOR).view(np.int64), common)]
        windows = np.ones(len(start), np.int64)
    content = hashes.of(start, windows + LENGTH - 1).view(np.int64)
    number = np.searchsorted(ends, start, side="right")
    return pd.DataFrame({"text": number, "start": start - (ends - lengths)[number], "windows": windows, "content": content,
                         "anchor": hashes.of(anchor_at[start], ANCHOR).view(np.int64) if common is None else content})


def repeated_pieces(texts: DataFrame, common: np.ndarray | None = None) -> DataFrame:
    """The pieces whose anchor occurs more than once, each with the place of its text (``of_text``), stored."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = np.cumsum(batch["text"].map(len)) // BYTES_AT_ONCE
            for _, rows in batch.groupby(part):
                found = find_pieces(rows["text"].tolist(), common)
                yield found.assign(of_text=rows["place"].to_numpy()[found["text"]]).drop(columns="text")

    pieces = texts.select("place", "text").mapInPandas(find, "of_text bigint, start int, windows int, anchor bigint, content bigint")
    if common is not None:
        pieces = store(pieces, "common-windows")  # few; all pieces would take more room than the texts, and are found again instead
    anchors = store(pieces.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    return store(pieces.join(anchors, "anchor"), "repeated-pieces", "zstd")


# Merging Burrows-Wheeler transforms -------------------------------------------------------------

def letters_at(text: np.ndarray) -> np.ndarray:
    """The letter of ``LETTER`` bytes that begins at each byte of a text, which goes on at its beginning."""
    return sum(np.roll(text, -i).astype(np.uint32) << np.uint32(8 * (LETTER - 1 - i)) for i in range(LETTER))


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Where the suffixes of a text start, sorted by their first ``LENGTH`` bytes; the text goes on at its beginning."""
    keys, known = letters_at(text).astype(np.int64), LETTER
    while True:
        order = np.argsort(keys, kind="stable")
        if known == LENGTH:
            return order
        rank = np.empty(len(text), np.int64)
        rank[order] = np.append(0, np.cumsum(np.diff(keys[order]) != 0))
        step = min(known, LENGTH - known)
        keys, known = rank * len(text) + np.roll(rank, -step), known + step


def merge_transforms(transforms: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the sorted suffixes of several texts, given only each one's Burrows-Wheeler
    transform: the letters that precede its suffixes, in sorted order.

    Returns the shard of each suffix in the merged order, and how many letters it has in common
    with the suffix before it, up to ``LENGTH`` bytes. An interleaving sorted by the first n
    letters, stably sorted by the letters that precede its suffixes, is sorted by the first n + 1.
    """
    alphabet, letters = np.unique(np.concatenate(transforms), return_inverse=True)
    letters = letters.astype(np.min_scalar_type(len(alphabet)))  # 16 bits sort much faster than more
    shard = np.repeat(np.arange(len(transforms), dtype=np.min_scalar_type(len(transforms))), [len(t) for t in transforms])
    group, common = np.zeros(len(letters), np.int32), np.full(len(letters), LENGTH // LETTER)
    for length in range(LENGTH // LETTER):
        preceding = np.empty_like(letters)
        preceding[np.argsort(shard, kind="stable")] = letters
        order = np.argsort(preceding, kind="stable")
        shard, preceding, group = shard[order], preceding[order], group[order]
        differs = np.append(True, (preceding[1:] != preceding[:-1]) | (group[1:] != group[:-1]))
        common[differs & (common == LENGTH // LETTER)] = length
        group = np.cumsum(differs, dtype=np.int32)
    return shard, common


def repeated_windows(pieces: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of some pieces (``text, windows, place``) that also start at an earlier place in
    another piece: number of the piece, offset of the first and number of each run of them."""
    transforms, starts, base = [], [], 0
    for first in range(0, len(pieces), PIECES_PER_SHARD):
        text = np.frombuffer(b"".join(pieces["text"].iloc[first:first + PIECES_PER_SHARD]), np.uint8)
        order = sort_suffixes(text)
        transforms.append(letters_at(text)[order - LETTER])
        starts.append(order + base)
        base += len(text)
    shard, common = merge_transforms(transforms)
    suffix = np.empty(base, np.int64)
    suffix[np.argsort(shard, kind="stable")] = np.concatenate(starts)

    lengths = pieces["text"].map(len).to_numpy()
    begins = np.cumsum(lengths) - lengths
    piece = np.repeat(np.arange(len(pieces)), lengths)[suffix]
    offset = suffix - begins[piece]
    is_window = offset < pieces["windows"].to_numpy()[piece]
    place = np.where(is_window, pieces["place"].to_numpy()[piece] + offset, np.iinfo(np.int64).max)
    intervals = np.flatnonzero(common < LENGTH // LETTER)
    earliest = np.repeat(np.minimum.reduceat(place, intervals), np.diff(np.append(intervals, base)))
    repeated = is_window & (place > earliest)
    found = np.sort(piece[repeated] * LENGTH + offset[repeated])
    first = np.flatnonzero(np.diff(found, prepend=-2) != 1)
    return *np.divmod(found[first], LENGTH), np.diff(np.append(first, len(found)))


# The operator -----------------------------------------------------------------------------------

def _compare(firsts: DataFrame, texts: DataFrame) -> DataFrame:
    """``of_text, start, windows`` of what repeats another piece's string, from the first places of different pieces around one anchor."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(p["task"], place, p["start"], p["windows"], text[p["start"]:p["start"] + p["windows"] + LENGTH - 1])
                                for place, text, pieces in zip(batch["place"], batch["text"], batch["pieces"]) for p in pieces],
                               columns=["task", "of_text", "start", "windows", "text"])

    def merge(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.assign(place=pieces["of_text"] + pieces["start"])
        piece, offset, windows = repeated_windows(pieces)
        return pd.DataFrame({"of_text": pieces["of_text"].to_numpy()[piece], "start": pieces["start"].to_numpy()[piece] + offset, "windows": windows})

    tasks = max(1, math.ceil(firsts.count() / PIECES_PER_TASK))
    by_text = firsts.groupBy("of_text").agg(F.collect_list(F.struct(
        F.pmod("anchor", F.lit(tasks)).cast("int").alias("task"), "start", "windows")).alias("pieces"))
    return (texts.join(by_text, F.col("place") == F.col("of_text")).select("place", "text", "pieces")
            .mapInPandas(cut, "task int, of_text bigint, start int, windows int, text binary")
            .groupBy("task").applyInPandas(merge, "of_text bigint, start int, windows int"))


def _first_places(pieces: DataFrame) -> DataFrame:
    place = F.col("of_text") + F.col("start")
    return pieces.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(place).alias("first"))


def repeated_strings(texts: DataFrame) -> DataFrame:
    """``of_text, start, windows``: from ``start`` on, so many strings of ``LENGTH`` bytes that start earlier, too."""
    pieces = repeated_pieces(texts)
    firsts = store(_first_places(pieces), "first-places", "zstd")
    variants = firsts.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    is_common = F.col("variants") > max(MOST_VARIANTS, pieces.count() // 1_000_000)
    common = variants.where(is_common).select("anchor").toPandas()["anchor"].to_numpy()

    is_first = F.col("of_text") + F.col("start") == F.col("first")
    marked = firsts.join(variants.where(~is_common), "anchor", "left").where("n > 1 OR variants > 1")
    found = store(pieces.join(marked, ["anchor", "content"]).withColumn("is_first", is_first).where("variants > 1 OR NOT is_first")
                  .select("of_text", "start", "windows", "anchor", "is_first"), "found-pieces", "zstd")
    strings = ["of_text", "start", "windows"]
    repeated = found.where("NOT is_first").select(strings).unionByName(_compare(found.where("is_first"), texts))
    if len(common):
        windows = repeated_pieces(texts, common)
        later = windows.join(_first_places(windows), ["anchor", "content"]).where(~is_first)
        repeated = repeated.unionByName(later.select(strings))
    return repeated


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_bytes, kept, removed`` for every document.

    Every byte goes that a string of 100 bytes covers which also starts earlier: in a document
    with a smaller id, or before in the same one. ``kept`` is what is left of the text's UTF-8
    bytes, ``removed`` lists the ``start`` and ``end`` of each stretch that went. Strings are
    judged on the texts as given, and never reach across documents. Null texts count as empty.
    Null ids come first; of rows with the same id one counts as the earlier one.
    """
    texts = place_texts(docs, id_column, text_column)
    by_text = repeated_strings(texts).groupBy("of_text").agg(
        F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept, removed = [], []
            for text, starts, windows in zip(batch["text"], batch["starts"], batch["windows"]):
                change = np.zeros(len(text) + 1, np.int64)
                if starts is not None:
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + windows + LENGTH - 1, -1)
                gone = np.cumsum(change) > 0
                edges = np.flatnonzero(np.diff(gone, prepend=False)).reshape(-1, 2)
                kept.append(np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes())
                removed.append([{"start": s, "end": e} for s, e in edges.tolist()])
            yield pd.DataFrame({"id": batch["id"], "n_bytes": batch["text"].map(len), "kept": kept, "removed": removed})

    id_type = texts.schema["id"].dataType.simpleString()
    return (texts.join(by_text, F.col("place") == F.col("of_text"), "left").select("id", "text", "starts", "windows")
            .mapInPandas(cut, f"id {id_type}, n_bytes bigint, kept binary, removed array<struct<start: int, end: int>>"))

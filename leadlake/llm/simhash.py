"""Near-duplicate documents by SimHash, with pigeonring filtering of the candidates.

A 64-bit fingerprint is seen as a ring of eight segments of eight bits. If two fingerprints
differ in at most three bits, then from some segment on, every chain of consecutive
segments stays within its share of the budget: l segments differ in at most 3 * l / 8 bits.
So the first two segments of that chain are equal, and of the next three at most one
differs. These are the index keys: for each of the eight starts, the two equal segments and
two of the next three, 32 bits in all. Pairs that meet under a key must keep within the
budget for chains of six and seven segments as well, before all 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from leadlake.llm.components import connected_components
from leadlake.llm.storage import store

MAX_BITS = 3
SEGMENTS = 8
CELL_ROWS = 4096
EDGES_AT_ONCE = 1 << 20
#: Offsets from the chain's start of the four segments that a key holds.
KEPT_SEGMENTS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4))


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles; 0 without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts[:last].tolist(), ends[-last:].tolist())),
                         np.uint64, last)
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, last // 65536 + 1):
        counts += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > last).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``text_key`` (a hash of the text) and ``fingerprint`` (64 bits as a signed BIGINT) of every row."""
    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        values = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return docs.select(F.col(id_column).cast("bigint").alias("id"), F.xxhash64(text_column).alias("text_key"), fingerprint(F.col(text_column)).alias("fingerprint"))


def _segments_mask(start: int, offsets: range | tuple[int, ...]) -> int:
    return sum(0xFF << 8 * ((start + o) % SEGMENTS) for o in offsets)


def _index_keys(prints: DataFrame) -> DataFrame:
    """A row per fingerprint and key: ``slot`` (start and kept segments) and ``bits``."""
    keys = [F.struct(F.lit(start * len(KEPT_SEGMENTS) + n).alias("slot"),
                     F.col("fingerprint").bitwiseAND(F.lit(_signed(_segments_mask(start, kept)))).alias("bits"))
            for start in range(SEGMENTS) for n, kept in enumerate(KEPT_SEGMENTS)]
    return prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


class _Forest:
    """Components of the fingerprints in one task; links are merged in batches."""

    def __init__(self, size: int):
        self.label, self.waiting, self.count = np.arange(size), [], 0

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        self.waiting.append((a, b))
        self.count += len(a)
        if self.count >= EDGES_AT_ONCE:
            self.merge()

    def merge(self) -> None:
        if not self.waiting:
            return
        a, b = (np.concatenate(x) for x in zip(*self.waiting))
        self.waiting, self.count = [], 0
        while True:
            x, y = self.label[a], self.label[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.label, np.maximum(x, y), np.minimum(x, y))
            while (shorter := self.label[self.label]).tobytes() != self.label.tobytes():
                self.label = shorter


def _link_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the fingerprints of each cell; return a link from each to its component's root in this task."""
    rows = pd.concat(list(batches), ignore_index=True)
    if rows.empty:
        return
    prints, number = np.unique(rows["fingerprint"].to_numpy().view(np.uint64), return_inverse=True)
    cell = np.cumsum((rows[["slot", "bits", "low", "high"]].diff() != 0).any(axis=1).to_numpy())
    start = rows["slot"].to_numpy() // len(KEPT_SEGMENTS)
    chains = [np.array([_segments_mask(s, range(length)) for s in range(SEGMENTS)], np.uint64)[start] for length in (6, 7)]
    forest = _Forest(len(prints))
    left, step = np.arange(len(rows)), 0
    while True:
        step += 1
        left = left[left + step < len(rows)]
        left = left[cell[left] == cell[left + step]]
        if not len(left):
            break
        near, differing = left, prints[number[left]] ^ prints[number[left + step]]
        for length, chain in zip((6, 7, 8), (*chains, None)):
            within = np.bitwise_count(differing if chain is None else differing & chain[near]) <= MAX_BITS * length // SEGMENTS
            near, differing = near[within], differing[within]
        forest.link(number[near], number[near + step])
    forest.merge()
    linked = np.flatnonzero(forest.label != np.arange(len(prints)))
    yield pd.DataFrame({"node": prints[linked].view(np.int64), "other": prints[forest.label[linked]].view(np.int64)})


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``node, other`` that connect all distinct ``fingerprint`` values within three bits of each other.

    A key shared by more than ``CELL_ROWS`` fingerprints is split into blocks, and each pair
    of blocks is a cell of its own, so no task has to hold or compare a whole large group.
    """
    keys = _index_keys(prints.select("fingerprint").distinct())
    shared = keys.groupBy("slot", "bits").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / CELL_ROWS)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    cells = (keys.join(shared, ["slot", "bits"])
             .select("slot", "bits", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
             .select("slot", "bits", "fingerprint", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    cell = ["slot", "bits", "low", "high"]
    return cells.repartition(*cell).sortWithinPartitions(*cell).mapInPandas(_link_cells, "node bigint, other bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of every row: ``id, text_key, fingerprint, root, component_id``.

    Rows are in one group if links of at most three differing bits lead from one to the
    other. ``root`` is a fingerprint that names the group, ``component_id`` its smallest id.
    Texts are compared as words without ASCII white space, with A-Z in lower case. Texts
    without words, null among them, have fingerprint 0 and are linked like any other. Equal
    fingerprints are one node, so a large group of copies adds no links. A null id is never
    a ``component_id``, which is null if a group has no other; repeated rows stay; an empty
    table gives an empty result.
    """
    prints = store(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    roots = connected_components(near_fingerprints(prints))
    smallest = prints.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    rooted = (smallest.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")))
    names = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = store(rooted.join(names, "root").select("fingerprint", "root", "component_id"), "components")
    return prints.join(named, "fingerprint").select("id", "text_key", "fingerprint", "root", "component_id")


def keep_one_per_group(docs: DataFrame, groups: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with their columns, that stand for their group in ``groups`` (from
    ``near_duplicates``): the one with the smallest id, null last. Of repeated rows one stays."""
    first = (groups.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "text_key")).alias("first"))
             .select(_known("first.id").alias("kept_id"), F.col("first.text_key").alias("kept_text")))
    rows = docs.select(F.struct("*").alias("document"), _known(id_column).alias("kept_id"), F.xxhash64(text_column).alias("kept_text"))
    return rows.join(first, ["kept_id", "kept_text"]).dropDuplicates(["kept_id", "kept_text"]).select("document.*")


def _known(id_column: str) -> Column:
    return F.coalesce(F.col(id_column).cast("bigint"), F.lit(-(1 << 63)))

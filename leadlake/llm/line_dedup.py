"""Remove lines that repeat across documents, keeping each in one document.

Lines are hashed, and the hashes range-partitioned with a secondary sort by document
(largest id first) and position. One pass over a sorted partition sees a line's first
document before all others and so decides every later occurrence. What comes back is not
text but a compressed bitmap per document with one bit per line; only documents that lose
lines have one.

The ranges are cut by (hash, document), so a line found in a large part of all documents
spreads over many partitions. Only the first and last hash of a partition can continue in
another one; their rows are decided afterwards from the partitions' totals.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BinaryType, StringType

from leadlake.llm.storage import store

BLANKS = b" \t\n\x0b\f\r"
_HASHED = "doc bigint, text_key bigint, position int, high bigint, low bigint"


def _hash_lines(min_chars: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, keys = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rows: list[tuple[int, int, int]] = []
            digests = bytearray()
            for number, text in enumerate(batch.column(2)):
                for position, line in enumerate((text.as_py() or "").encode().split(b"\n")):
                    # bytes.lower changes A-Z only. A code point has one byte at least.
                    line = line.strip(BLANKS).lower()
                    if len(line) >= min_chars and len(line.decode()) >= min_chars:
                        rows.append((docs[number], keys[number], position))
                        digests += xxhash.xxh3_128_digest(line)
            if rows:
                doc, key, position = zip(*rows)
                halves = np.frombuffer(bytes(digests), dtype=">i8").astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(key, pa.int64()), pa.array(position, pa.int32()),
                     pa.array(halves[::2]), pa.array(halves[1::2])], ["doc", "text_key", "position", "high", "low"])

    return hashed


def _first_occurrences(min_docs: int):
    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        if rows.empty:
            return
        new_line = ((rows["high"].diff() != 0) | (rows["low"].diff() != 0)).to_numpy()
        new_doc = new_line | ((rows["doc"].diff() != 0) | (rows["text_key"].diff() != 0)).to_numpy()
        group = np.cumsum(new_line) - 1
        docs = np.bincount(group, new_doc).astype(np.int64)[group]
        first_doc = rows["doc"].to_numpy()[np.flatnonzero(new_line)][group]
        is_open = (group == 0) | (group == group[-1])
        # An open group's documents are counted in its first row, to be summed over partitions.
        rows["docs"], rows["is_open"] = np.where(is_open & new_line, docs, 0), is_open
        yield rows[is_open | ((docs >= min_docs) & (rows["doc"].to_numpy() != first_doc))]

    return decide


@F.pandas_udf(BinaryType())
def _keep_bitmap(dropped: pd.Series) -> pd.Series:
    def bitmap(positions: np.ndarray) -> bytes:
        keep = np.ones((positions.max() // 8 + 1) * 8, dtype=bool)
        keep[positions] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(bitmap)


@F.pandas_udf(StringType())
def _kept_lines(text: pd.Series, bitmap: pd.Series) -> pd.Series:
    def kept(text: str | None, bitmap: bytes | None) -> str | None:
        if bitmap is None:
            return None
        lines = text.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)).tolist()
        return "\n".join(compress(lines, bits + [1] * (len(lines) - len(bits))))

    return pd.Series([kept(t, b) for t, b in zip(text, bitmap)], dtype=object)


def line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """A row for each document that loses lines: ``doc, text_key, keep, n_dropped``.

    Lines are compared without outer white space and with A-Z in lower case. A line of at
    least ``min_chars`` characters found in at least ``min_docs`` documents stays only in
    the one with the largest id (all its occurrences there). ``keep`` is a zlib-compressed
    bitmap, a bit per line, most significant first, with 1 for a kept line; lines beyond
    its end are kept. ``text_key`` is a hash of the text, which tells apart documents that
    share an id; rows that repeat exactly are one document. A null id counts as the smallest;
    a null text has no lines to drop.
    """
    source = docs.select(_doc(id_column).alias("doc"), F.xxhash64(text_column).alias("text_key"),
                         F.col(text_column).cast("string").alias("text"))
    # Stored, as range partitioning reads its input twice.
    hashed = store(source.mapInArrow(_hash_lines(min_chars), _HASHED), "line-hashes")
    order = [F.col("high"), F.col("low"), F.col("doc").desc(), F.col("text_key")]
    found = store(hashed.repartitionByRange(*order).sortWithinPartitions(*order, "position")
                  .mapInPandas(_first_occurrences(min_docs), f"{_HASHED}, docs bigint, is_open boolean"), "repeated-lines")
    # At most two lines per partition are open: a proven bound, so their totals are broadcast.
    totals = (found.where("is_open").groupBy("high", "low")
              .agg(F.sum("docs").alias("all_docs"), F.max("doc").alias("first_doc")))
    reopened = (found.where("is_open").join(F.broadcast(totals), ["high", "low"])
                .where((F.col("all_docs") >= min_docs) & (F.col("doc") != F.col("first_doc"))))
    columns = ["doc", "text_key", "position"]
    dropped = found.where("NOT is_open").select(columns).unionByName(reopened.select(columns))
    return (dropped.groupBy("doc", "text_key").agg(F.collect_set("position").alias("positions"))
            .select("doc", "text_key", _keep_bitmap("positions").alias("keep"), F.size("positions").cast("bigint").alias("n_dropped")))


def _doc(id_column: str) -> Column:
    return F.coalesce(F.col(id_column).cast("bigint"), F.lit(-(1 << 63)))


def apply_line_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs``' columns in a struct ``document``, with ``kept_text`` and ``n_dropped``.

    ``kept_text`` joins the kept lines with a line feed; it is empty for a null text and
    where all lines go.
    """
    keys = bitmaps.withColumnsRenamed({"doc": "_doc", "text_key": "_text_key"})
    rows = docs.select(F.struct("*").alias("document"), _doc(id_column).alias("doc"), F.xxhash64(text_column).alias("text_key"))
    text = F.col("document")[text_column]
    changed = _kept_lines(F.when(F.col("keep").isNotNull(), text), "keep")
    return (rows.join(keys, (F.col("doc") == F.col("_doc")) & (F.col("text_key") == F.col("_text_key")), "left")
            .select("document", F.coalesce(changed, text, F.lit("")).alias("kept_text"),
                    F.coalesce("n_dropped", F.lit(0)).alias("n_dropped")))

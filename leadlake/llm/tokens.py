"""Byte-level BPE encoding and decoding with a public vocabulary.

A text is encoded piece by piece, and pieces are found by a split pattern that only looks
ahead. So a long text can be cut into overlapping chunks that are split independently, on
different tasks: a chunk may start in the middle of a piece, but once one of its piece
boundaries meets one of its predecessor's, all later ones agree too. The stretches between
such meeting points are then encoded independently and their ids joined in order.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 32768
OVERLAP_CHARS = 1024
#: The longest look-ahead of the pattern past a piece's end: the letters of 're, 've and 'll.
LOOK_AHEAD = 2


def read_ranks(path: str) -> bytes:
    """The bytes of a vocabulary file: a base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _ranks(vocabulary: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


@lru_cache(maxsize=2)
def _encoding(vocabulary: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=_ranks(vocabulary), special_tokens={})


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def _boundaries(text: str) -> list[int]:
    """Where the pieces of a text end."""
    return [m.end() for m in regex.finditer(PATTERN, text)]


@F.pandas_udf(ArrayType(IntegerType()))
def _chunk_boundaries(chunks: pd.Series) -> pd.Series:
    return chunks.map(_boundaries)


def stitch(chunks: list[str], boundaries: list[list[int]], step: int) -> list[str]:
    """Cut the text behind overlapping ``chunks`` (one every ``step`` characters) at true piece ends.

    ``boundaries`` are those found in each chunk on its own. From one chunk to the next, the
    text is cut at the first boundary that both have and that doesn't follow white space, which
    is split by what comes after it; from there on the next chunk's are true. If they share none (a piece is longer than the overlap), the text is split again
    from the last true boundary on.
    """
    text = "".join(chunk[:step] for chunk in chunks[:-1]) + chunks[-1]
    cuts, true, reach = [0], list(boundaries[0]), len(chunks[0])
    for number in range(1, len(chunks)):
        begin = number * step
        # A piece that ends near the end of what was seen might go on after it.
        known = {end for end in true if end + LOOK_AHEAD < reach}
        own = [begin + end for end in boundaries[number]]
        reach = begin + len(chunks[number])
        meeting = next((end for end in own if end in known and not text[end - 1].isspace()), None)
        if meeting is None:
            last = max(known, default=cuts[-1])
            true = [last + end for end in _boundaries(text[last:reach])]
        else:
            cuts.append(meeting)
            true = [end for end in own if end > meeting]
    return [text[a:b] for a, b in pairwise([*cuts, len(text)])]


def _encode_column(vocabulary):
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoding = _encoding(vocabulary.value)
        return texts.map(lambda t: _packed(encoding.encode_ordinary(t or "")))

    return encode


def encode_texts(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``token_ids`` of every row: the ids as little-endian unsigned 32-bit integers.

    Special tokens' names in a text are ordinary text. A null text counts as empty and has
    no ids. Rows with the same long text share one encoding of it.
    """
    encode = _encode_column(docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary_path)))
    text = F.col("text")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    is_long = F.coalesce(F.length(text) > CHUNK_CHARS, F.lit(False))
    whole = rows.where(~is_long).select("id", encode(text).alias("token_ids"))

    long_rows = rows.where(is_long)
    digest = F.sha2(text, 256).alias("digest")
    starts = F.sequence(F.lit(0), F.length(text) - 1, F.lit(CHUNK_CHARS))
    chunks = (long_rows.select(digest, "text", F.posexplode(starts).alias("number", "start"))
              .select("digest", "number", F.substring(text, F.col("start") + 1, F.lit(CHUNK_CHARS + OVERLAP_CHARS)).alias("chunk"))
              .dropDuplicates(["digest", "number"]))

    def stretches(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        found = stitch(rows["chunk"].tolist(), rows["boundaries"].tolist(), CHUNK_CHARS)
        return pd.DataFrame({"digest": key[0], "number": range(len(found)), "stretch": found})

    encoded = (chunks.withColumn("boundaries", _chunk_boundaries("chunk")).groupBy("digest").applyInPandas(stretches, "digest string, number int, stretch string")
               .repartition("digest", "number").select("digest", "number", encode("stretch").alias("part"))
               .groupBy("digest").agg(F.array_sort(F.collect_list(F.struct("number", "part"))).alias("parts"))
               .select("digest", F.aggregate("parts", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["part"])).alias("token_ids")))
    return whole.unionByName(long_rows.select("id", digest).join(encoded, "digest").select("id", "token_ids"))


def decode_column(docs: DataFrame, vocabulary_path: str, token_ids: Column | str = "token_ids") -> Column:
    """The bytes that packed token ids stand for: each token's raw bytes, one after the other."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary_path))

    @F.pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        token = _tokens(vocabulary.value)
        return packed.map(lambda ids: b"".join([token[i] for i in np.frombuffer(ids, "<u4").tolist()]))

    return decode(token_ids)


@lru_cache(maxsize=2)
def _tokens(vocabulary: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in _ranks(vocabulary).items()}


def default_vocabulary(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

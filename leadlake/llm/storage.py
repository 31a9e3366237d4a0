"""Intermediate tables and files in the cluster's shared checkpoint folder."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame

from leadlake.sources.snapshot import run_folder


def store(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and return it as read back.

    Later reads start from the files, so a lost executor costs no recomputation, and the
    planner knows the table's size when it chooses between broadcast and shuffle joins.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_files(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the path on it, for byte-level work inside tasks.

    Takes the URIs that Spark prints (``file:/x``, ``hdfs://…``, ``s3://…``) and plain paths.
    """
    if re.match(r"file:/|/", uri):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)

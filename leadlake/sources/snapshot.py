"""Stored tables: versioned snapshots, published sheets and job output folders.

A snapshot root holds one folder per version, ``v=<UTC time>-<id>``. Writing never touches
an existing version: a new version is written beside the old ones and becomes current
once Spark's committer has marked its Parquet data complete with ``_SUCCESS``. Readers take the newest
complete version, so a job that fails half way (or loses executors mid-write) leaves the
previous snapshot current. Old versions are kept; pruning them is left to the owner of
the folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadlake.operators.checkpoint import checkpoint_dir

_BOM = "﻿"


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's output, under the session's shared checkpoint folder."""
    root = checkpoint_dir(spark.range(0)).rstrip("/")
    return f"{root}/leadlake-output/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` to a path that must not exist yet."""
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def new_version(root: str, part: str) -> str:
    """The folder for one part of a new version below ``root``; ``data`` is the part that completes it."""
    return f"{root.rstrip('/')}/{_new_version_name()}/{part}"


def _new_version_name() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v={now}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders directly in an existing folder."""
    p, fs = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]


def list_versions(spark: SparkSession, root: str) -> list[str]:
    """Complete versions under a snapshot root, oldest first."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and fs.exists(status.getPath().suffix("/data/_SUCCESS")):
            names.append(name)
    return sorted(names)


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = list_versions(spark, root)
    return f"{root.rstrip('/')}/{versions[-1]}" if versions else None


def write_snapshot(df: DataFrame, root: str, csv_copy: bool = True) -> str:
    """Store ``df`` as the new current version of the snapshot at ``root``; returns its path.

    The version holds the table as Parquet (``data``) and, for interchange, as CSV with a
    header row in UTF-8 with a byte-order mark (``csv``), taken from the Parquet files so
    that ``df`` is computed once.
    """
    path = f"{root.rstrip('/')}/{_new_version_name()}"
    df.write.mode("errorifexists").parquet(f"{path}/data")
    if csv_copy:
        write_csv(df.sparkSession.read.schema(df.schema).parquet(f"{path}/data"), f"{path}/csv")
    return path


def read_snapshot(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """The current version of a snapshot, with the schema it was stored with."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{path}/data")


def write_csv(df: DataFrame, path: str) -> str:
    """Write CSV part files, each with a header row, UTF-8 with a byte-order mark.

    Values are written as they are: outer spaces kept, null as an empty field and the
    empty string as a quoted empty field, so the two stay apart.
    """
    first, *rest = df.columns
    out = df.withColumnRenamed(first, _BOM + first)
    (out.write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path))
    return path

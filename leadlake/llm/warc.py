"""WARC archives with an index that is written first and read first.

Each task writes its pages to one archive of separately compressed records, and returns an
index row per record: file, offset, length, URL and digest. The index is stored as a table.
To read records, index rows are selected and sorted by file and offset, near ones are
joined into one byte range, and only those ranges are read.

A payload that several pages share is stored once, in a ``response`` record; the others are
``revisit`` records that name it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import uuid4

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from leadlake.llm.storage import shared_files, store

#: Records at most so far apart are read together, up to so many bytes.
NEAR_BYTES = 64 << 10
RANGE_BYTES = 8 << 20
TASK_BYTES = 16 << 20
_RECORD_ID = "urn:page:"
_INDEX = "file string, offset bigint, length bigint, url string, digest string, page_id bigint"
_RECORDS = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
            "payload_digest string, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A WARC record; a revisit has the response's HTTP header, with its length, but no payload."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    header = {"WARC-Type": kind, "WARC-Record-ID": f"<{_RECORD_ID}{'' if page_id is None else page_id}>", "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
              "Content-Length": len(block)}
    if url is not None:
        header["WARC-Target-URI"] = "".join(url.splitlines())
    if refers_to is not None:
        header["WARC-Refers-To"] = f"<{_RECORD_ID}{refers_to}>"
        header["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:] if ": " in line)


def _page(record_id: str) -> int | None:
    number = record_id.strip("<>").removeprefix(_RECORD_ID)
    return int(number) if number else None


def parse_record(record: bytes) -> dict:
    """The fields of one uncompressed record; the digest is taken from the payload itself where it has one."""
    header, block = record.split(b"\r\n\r\n", 1)
    warc = _fields(header)
    http, payload = block[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    is_response = warc["WARC-Type"] == "response"
    return {"page_id": _page(warc["WARC-Record-ID"]), "url": warc.get("WARC-Target-URI"), "record_type": warc["WARC-Type"],
            "refers_to": None if is_response else _page(warc["WARC-Refers-To"]),
            "payload_bytes": len(payload) if is_response else int(_fields(http)["Content-Length"]),
            "payload_digest": payload_digest(payload) if is_response else warc["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": payload if is_response else None}


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write a record per page below ``folder``, a shared folder, and return the stored index.

    The payload is the html in UTF-8; a null html is an empty one. Of pages with equal
    payloads of at least ``least_revisit_bytes`` bytes, the one with the largest id is
    stored in full. Rows that share that id as well are all stored in full. Null ids and
    urls are allowed; a null id is never referred to. An attempt that fails leaves a file
    that no index row names. Line breaks in urls are dropped.
    """
    html = F.coalesce(F.col(html_column).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_column).cast("bigint").alias("page_id"), F.col(url_column).cast("string").alias("url"),
                        html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    # Few payloads repeat. Read back from files, their list is broadcast only if it is small.
    shared = store(rows.where(F.octet_length("html") >= least_revisit_bytes).groupBy("digest")
                   .agg(F.max("page_id").alias("first_id"), F.count("*").alias("pages"))
                   .where("pages > 1").select("digest", "first_id"), "shared-payloads")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = shared_files(folder)
        name, offset, out = f"{uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            index = []
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                page_id, url, text, refers_to = (value.as_py() for value in row)
                payload = text.encode()
                digest = payload_digest(payload)
                record = gzip.compress(_record(page_id, url, payload, digest, refers_to, date), 6, mtime=0)
                if out is None:
                    system.create_dir(path, recursive=True)
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                out.write(record)
                index.append({"file": name, "offset": offset, "length": len(record), "url": url, "digest": digest, "page_id": page_id})
                offset += len(record)
            if index:
                yield pa.RecordBatch.from_pylist(index, schema=pa.schema(
                    [("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()),
                     ("digest", pa.string()), ("page_id", pa.int64())]))
        if out is not None:
            out.close()

    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    joined = rows.join(shared, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))
    return store(joined.mapInArrow(write, _INDEX), "warc-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records of the selected ``index`` rows: ``page_id, url, record_type, refers_to, payload_bytes,
    payload_digest`` and ``payload`` (null for revisits)."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = shared_files(folder)
        for batch in batches:
            end = batch["offset"] + batch["length"]
            apart = (batch["file"] != batch["file"].shift()) | (batch["offset"] - end.shift() > NEAR_BYTES)
            piece = (batch["length"].cumsum() // RANGE_BYTES).diff() != 0
            for _, records in batch.groupby((apart | piece).cumsum()):
                start = int(records["offset"].iloc[0])
                with system.open_input_file(f"{path}/{records['file'].iloc[0]}") as file:
                    data = file.read_at(int(records["offset"].iloc[-1] + records["length"].iloc[-1]) - start, start)
                found = [parse_record(gzip.decompress(data[o - start:o - start + n])) for o, n in zip(records["offset"], records["length"])]
                table = pd.DataFrame(found)
                yield table.astype({"page_id": "Int64", "refers_to": "Int64"})

    # The index is small and its records are not, so the number of tasks follows the records' bytes.
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = total // TASK_BYTES + 1
    return (index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
            .mapInPandas(read, _RECORDS))

"""Write pages to Zstandard-compressed WARC archives with an embedded dictionary, and read them back.

An archive begins with a skippable frame that holds a dictionary trained on
the archive's own first records. Every record is a frame of its own, so one
record can be read without the others. A payload that was already archived is
written as a revisit record that refers to the first response.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import ROW, stored

DICTIONARY_FRAME = (0x184D2A5D).to_bytes(4, "little")  # skippable frame that holds a dictionary
DICTIONARY_BYTES = 32768
SAMPLE_RECORDS = 256  # records of an archive that its dictionary is trained on, at most
HELD_BYTES = 16 << 20  # records are held together up to this size, and always at least one
LEAST_REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
ARROW_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
    }
)


def plan_records(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Add refers_row and refers_to to ``pages`` (_row, page_id, url, html).

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest page_id (null ids last, then the first in the table) is archived
    in full and the others refer to it. A null html counts as empty. Digests
    are grouped without the payloads; only rows that revisit are joined back.
    Columns of these names in ``pages`` are replaced.
    """
    digest = F.sha2(F.coalesce("html", F.lit("")), 256)
    narrow = pages.where(F.octet_length("html") >= least_bytes).select(ROW, "page_id", digest.alias("digest"))
    narrow = stored(narrow, "page-digests")
    rank = F.struct(F.col("page_id").isNull().alias("unknown"), "page_id", ROW)
    firsts = stored(narrow.groupBy("digest").agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-pages")
    revisits = narrow.join(firsts, "digest").where(F.col(f"first.{ROW}") != F.col(ROW))
    revisits = stored(revisits.select(ROW, F.col(f"first.{ROW}").alias("refers_row"), F.col("first.page_id").alias("refers_to")), "revisits")
    return pages.drop("refers_row", "refers_to").join(revisits, ROW, "left")


def _record_id(run: str, row: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.UUID(run), str(row))}>"


def record(page: dict, run: str, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the HTTP header only."""
    payload = (page["html"] or "").encode("utf-8", "replace")
    revisit = page["refers_row"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(run, page[ROW]),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((page["url"] or "about:blank").split()),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": page["page_id"],
    }
    if revisit:
        fields |= {
            "WARC-Profile": PROFILE,
            "WARC-Refers-To": _record_id(run, page["refers_row"]),
            "Refers-To-Page-ID": page["refers_to"],
        }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def take(items: Iterator, most: int, size: Callable[[Any], int]) -> list:
    """The next items: ``most`` of them, or fewer once they reach ``HELD_BYTES`` together."""
    out, held = [], 0
    while len(out) < most and held < HELD_BYTES and (item := next(items, None)) is not None:
        out.append(item)
        held += size(item)
    return out


def folder_of(root: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or URI; Hadoop's ``s3a`` and ``s3n`` are the scheme ``s3`` here."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", root))


def write_archive(records: Iterator[bytes], out) -> int:
    """Write records to a binary stream; returns how many. Too few to train on: no dictionary frame."""
    records = iter(records)
    sample = take(records, SAMPLE_RECORDS, len)
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=1024, d=8)
        data = dictionary.as_bytes()
        out.write(DICTIONARY_FRAME + len(data).to_bytes(4, "little") + data)
    except zstandard.ZstdError:
        dictionary = None
    compressor, written = zstandard.ZstdCompressor(dict_data=dictionary), 0
    for written, item in enumerate(chain(sample, records), 1):
        out.write(compressor.compress(item))
    return written


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of a binary stream: header fields and payload (empty for revisits)."""
    source = io.BufferedReader(source, 1 << 20)
    dictionary = None
    if source.peek(4)[:4] == DICTIONARY_FRAME:
        size = int.from_bytes(source.read(8)[4:], "little")
        dictionary = zstandard.ZstdCompressionDict(source.read(size))
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    stream = io.BufferedReader(decompressor.stream_reader(source, read_across_frames=True), 1 << 20)
    while stream.readline():
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        head, _, payload = block.partition(b"\r\n\r\n")
        fields["HTTP-Length"] = head.rpartition(b":")[2].strip().decode()
        yield fields, payload


def write_archives(planned: DataFrame, root: str) -> DataFrame:
    """Write an archive per partition of ``planned`` under the folder or URI ``root``.

    Returns the manifest: path and records of each archive. A retried task
    writes a new file; the manifest names the finished one of each partition.
    """
    run, date = str(uuid.uuid4()), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(start, 16) for batch in batches for start in range(0, batch.num_rows, 16))  # few pages as Python rows at once
        pages = (page for part in parts for page in part.to_pylist())
        first = next(pages, None)
        if first is None:
            return
        store, folder = folder_of(root)
        store.create_dir(folder, recursive=True)
        path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        with store.open_output_stream(path) as out:
            written = write_archive((record(p, run, date) for p in chain([first], pages)), out)
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [written]})

    columns = planned.select(ROW, "page_id", "url", "html", "refers_row", "refers_to")
    return stored(columns.mapInArrow(write, "path string, records bigint"), "warc-manifest")


def read_archives(manifest: DataFrame, root: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``manifest``, with payload_bytes and payload_digest of the full payload.

    A response's size and digest are taken from its payload as read back.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = folder_of(root)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with store.open_input_stream(path) as source:
                records = read_archive(source)
                while rows := [_row_of(*r, payloads) for r in take(records, 500, lambda r: len(r[1]))]:
                    yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)

    return manifest.select("path").repartition(max(1, manifest.count())).mapInArrow(read, READ_SCHEMA)


def _row_of(fields: dict[str, str], payload: bytes, keep: bool) -> dict:
    full = fields["WARC-Type"] == "response"
    page, refers = (int(v) if (v := fields.get(name)) else None for name in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "page_id": page,
        "url": fields["WARC-Target-URI"],
        "payload": payload if keep and full else None,
        "payload_bytes": len(payload) if full else int(fields["HTTP-Length"]),
        "payload_digest": hashlib.sha256(payload).hexdigest() if full else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "record_type": fields["WARC-Type"],
        "refers_to": refers,
    }

"""Writing pages to WARC files and reading such files back.

An archive is a sequence of records, each a gzip member of its own. The reader walks a file
from start to end with incremental decompression: it never holds more than one record, frames
each block by its stated length and checks both digests. A page whose payload equals that of
a newer page is stored as a short revisit record that points to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.common import stored
from starcast.session import scratch_path
from starcast.sources.archive import read_table

ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")


def _open(uri: str, write: bool = False):
    """A byte stream on any store that the uri names."""
    store, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://"))
    if write:
        store.create_dir(path.rpartition("/")[0], recursive=True)
        return store.open_output_stream(path)
    return store.open_input_stream(path)


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, newest: int | None, date: str) -> bytes:
    """One record as a gzip member; ``newest`` is the page to refer to, if not this one."""
    revisit = newest is not None and newest != page_id
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
             + (b"" if revisit else payload))
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": " ".join((url or "").split()), "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}", "WARC-Block-Digest": f"sha1:{_digest(block)}",
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{newest}>"}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode()) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z",
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write every page to WARC files under ``folder``; returns the files' paths and record counts.

    Of pages with equal payloads the one with the largest page_id is a response and the others
    revisit it. A null html has an empty payload. Each attempt of a task writes files of its
    own and only a finished attempt's files are listed, so retries leave no double records.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    # Only payloads that repeat are looked up; with both sides read from files, a join splits a common payload.
    newest = stored(pages.groupBy("digest").agg(F.max("page_id").alias("newest"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "warc-newest")
    rows = pages.join(newest, "digest", "left").select("page_id", "url", "payload", "newest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, written, records = None, "", 0, 0
        done: list[tuple[str, int]] = []
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    path, written, records = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = _open(path, write=True)
                data = _record(*(batch.column(c)[i].as_py() for c in range(4)), date)
                out.write(data)
                written, records = written + len(data), records + 1
                if written >= archive_bytes:
                    out.close()
                    out = None
                    done.append((path, records))
        if out is not None:
            out.close()
            done.append((path, records))
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.string()),
                                          pa.array([d[1] for d in done], pa.int64())], names=["path", "records"])

    return stored(rows.mapInArrow(write, "path string, records long"), "warc-files")


def _members(stream) -> Iterator[Iterator[bytes]]:
    """Each gzip member of ``stream`` as an iterator of decompressed chunks."""
    left = b""

    def member() -> Iterator[bytes]:
        nonlocal left
        unpack = zlib.decompressobj(31)
        while not unpack.eof:
            data = left or stream.read(CHUNK)
            if not data:
                raise ValueError("archive ends inside a record")
            # At most one chunk comes out at a time, however well the record is compressed.
            chunk = unpack.decompress(data, CHUNK)
            left = unpack.unconsumed_tail or unpack.unused_data
            if chunk:
                yield chunk

    while True:
        left = left or stream.read(CHUNK)
        if not left:
            return
        yield member()


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record; a wrong length or digest is an error."""
    for chunks in _members(stream):
        data = bytearray()
        while (end := data.find(b"\r\n\r\n")) < 0:
            data += next(chunks, b"") or _fail("a record without the end of its header")
        version, *lines = data[:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            _fail("a member that is no record")
        fields = {k.strip(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        del data[:end + 4]
        for chunk in chunks:
            data += chunk
        length = int(fields["Content-Length"])
        if data[length:] != b"\r\n\r\n":
            _fail("a record whose length is not the one stated")
        block = bytes(data[:length])
        if fields["WARC-Block-Digest"] != f"sha1:{_digest(block)}":
            _fail("a record whose digest doesn't match")
        yield fields, block


def _fail(what: str):
    raise ValueError(f"archive holds {what}")


def _page(fields: dict[str, str], block: bytes) -> tuple:
    """A record as a row of RECORD_SCHEMA; a revisit has no payload of its own."""
    head, _, payload = block.partition(b"\r\n\r\n")
    size = int(next(v for k, _, v in (h.partition(b":") for h in head.split(b"\r\n")) if k == b"Content-Length"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or _digest(payload) != digest):
        _fail("a payload whose length or digest doesn't match")

    def number(urn: str | None) -> int | None:
        found = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(found) if found not in ("", "None") else None

    return (number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"],
            number(fields.get("WARC-Refers-To")), size, digest, None if revisit else payload)


def read_archives(files: DataFrame) -> DataFrame:
    """Every record of the archives listed in column ``path``; one task reads a file from start to end."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with _open(path) as stream:
                    for fields, block in read_records(stream):
                        rows.append(_page(fields, block))
                        held += len(block)
                        if held > 8 * ARCHIVE_BYTES // 256 or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return files.select("path").repartition("path").mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC files, read them back, and report what each record holds."""
    files = write_archives(read_table(spark, root, "pages"), scratch_path(spark, "warc"))
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

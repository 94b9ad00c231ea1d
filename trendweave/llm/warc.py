"""Write pages to WARC archives and read archives back record by record.

Every record is a gzip member of its own. A payload that several pages share is stored once, as the
response of the smallest page id; the other pages become revisit records that refer to it. The
reader streams an archive from front to back: it inflates a few kilobytes at a time, cuts records
by their content length and checks the digests. Spark spreads the archives over the executors.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from trendweave.llm.batches import stored, text_bytes, to_batches
from trendweave.session import scratch_path

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URN = "urn:page:"
CHUNK = 1 << 16

RECORD_SCHEMA = ("path string, record_id string, record_type string, url string, refers_to string, date string, "
                 "payload binary, payload_bytes long, payload_digest string, intact boolean")
RECORD_ARROW = pa.schema([(name, {"binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_()}.get(kind, pa.string()))
                          for name, kind in (column.split() for column in RECORD_SCHEMA.split(", "))])


def warc_record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One record as a gzip member: a revisit if ``refers_to`` is set, else a response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_URN}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{RECORD_URN}{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def open_folder(address: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an address as Spark writes it: ``s3a`` and ``s3n`` are its names for S3."""
    scheme, colon, rest = address.partition("://")
    return fs.FileSystem.from_uri(f"s3://{rest}" if colon and scheme in ("s3a", "s3n") else address)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_shared_bytes: int = 100,
                   max_archive_bytes: int = 1 << 30) -> DataFrame:
    """Write (page_id, url, html) rows as .warc.gz files in ``folder``; return their paths.

    Null html is an empty payload. Payloads shorter than ``min_shared_bytes`` are always stored in
    full, and so is every row that repeats the smallest page id of its payload. The list of paths is
    stored: it names the files of finished tasks only, so what a lost executor left half written is
    never read.
    """
    pages = pages.select("page_id", "url", text_bytes("html").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    first = (pages.where(F.length("payload") >= min_shared_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    rows = pages.join(first, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_folder(folder)
        files.create_dir(base, recursive=True)
        out, paths = None, []
        for batch in batches:
            columns = [batch.column(k) for k in range(5)]
            for k in range(batch.num_rows):
                if out is None or out.tell() >= max_archive_bytes:
                    if out is not None:
                        out.close()
                    paths.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = files.open_output_stream(f"{base}/{paths[-1]}", compression=None)
                out.write(warc_record(*(column[k].as_py() for column in columns), date))
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{p}" for p in paths], pa.string())], ["path"])

    return stored(rows.mapInArrow(write, "path string"), "archive-list")


class MemberStream:
    """Reads a file of gzip members front to back without ever holding more than a chunk."""

    def __init__(self, file) -> None:
        self.file, self.ready, self.packed = file, b"", b""
        self.inflater = None

    def next_member(self) -> bool:
        """Go to the next member; False at the end of the file."""
        self.ready = b""
        self.packed = self.packed or self.file.read(CHUNK)
        self.inflater = zlib.decompressobj(31) if self.packed else None
        return bool(self.packed)

    def _more(self) -> bool:
        if self.inflater.eof:
            return False
        self.packed = self.packed or self.file.read(CHUNK)
        if not self.packed:
            raise EOFError("the archive ends within a record")
        self.ready += self.inflater.decompress(self.packed, CHUNK)
        self.packed = self.inflater.unused_data if self.inflater.eof else self.inflater.unconsumed_tail
        return True

    def line(self) -> bytes:
        """The next line without its line end."""
        while b"\r\n" not in self.ready and self._more():
            pass
        line, _, self.ready = self.ready.partition(b"\r\n")
        return line

    def fields(self) -> dict[str, str]:
        """Header lines up to the empty one, names in lower case."""
        found = {}
        while line := self.line():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            found[name.lower()] = value.strip()
        return found

    def blocks(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in parts."""
        while size:
            if not self.ready and not self._more():
                raise EOFError("the record is shorter than its content length")
            part, self.ready = self.ready[:size], self.ready[size:]
            size -= len(part)
            yield part

    def finish(self) -> bytes:
        """What is left of the member."""
        while self._more():
            pass
        return self.ready


def read_records(file) -> Iterator[tuple]:
    """(record id, type, url, refers to, date, payload, payload bytes, payload digest, intact) per record.

    ``intact`` says that framing and digests hold. An archive that ends early or is damaged yields
    the record where that shows as not intact, and then stops.
    """
    stream = MemberStream(file)
    fields: dict[str, str] = {}
    urn = lambda value: value.strip("<>").removeprefix(RECORD_URN) if value else None
    entry = lambda payload, size, digest, intact: (
        urn(fields.get("warc-record-id")), fields.get("warc-type"), fields.get("warc-target-uri"),
        urn(fields.get("warc-refers-to")), fields.get("warc-date"), payload, size, digest, intact)
    try:
        while stream.next_member():
            fields = {}
            version = stream.line()
            fields = stream.fields()
            block, seen = hashlib.sha256(), bytearray()
            for part in stream.blocks(int(fields["content-length"])):
                block.update(part)
                seen += part
            framed = version.startswith(b"WARC/") and stream.finish() == b"\r\n\r\n"
            head, _, payload = bytes(seen).partition(b"\r\n\r\n")
            size = next((int(line[15:]) for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")), len(payload))
            digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
            intact = framed and fields.get("warc-block-digest") == f"sha256:{block.hexdigest()}"
            if fields.get("warc-type") != "revisit":
                intact = intact and size == len(payload) and hashlib.sha256(payload).hexdigest() == digest
            yield entry(payload, size, digest, intact)
    except (EOFError, zlib.error, KeyError, ValueError):
        yield entry(None, None, None, False)


def read_archives(paths: DataFrame) -> DataFrame:
    """The records of the archives named in column ``path``, which are dealt out evenly, one to a task."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for path in batch.column(0).to_pylist():
                    files, at = open_folder(path)
                    with files.open_input_stream(at, compression=None) as file:
                        for record in read_records(file):
                            yield path, *record

        yield from to_batches(rows(), RECORD_ARROW, max_rows=512)

    # The list is tiny: without a number Spark would join it into a single task.
    return paths.select("path").repartition(max(1, paths.count())).mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all crawled pages and list them as the archives hold them."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    records = read_archives(write_archives(pages, scratch_path(spark, "archives")))
    id_type = pages.schema["page_id"].dataType
    number = lambda name: F.when(F.col(name) != "", F.col(name)).cast(id_type).alias(name)
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"), "intact")

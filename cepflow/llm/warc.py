"""Write pages as WARC archives, the same bytes on every run, and read them back.

Records are ordered by a hash of page and payload; equal ranges of the hash are
the shards, so no sampling decides which record goes where.  A task writes the
files of a shard, starting a new one when the compressed size is reached.  Each
file is written under a temporary name and renamed when complete; the manifest,
written last, lists the files that count, so a lost executor leaves nothing
half done.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import bound_batches, stored

RECORD = "application/http; msgtype=response"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_label(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def warc_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    fields = fields | {"WARC-Block-Digest": sha1_label(hashlib.sha1(block).digest()),
                       "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def page_urn(page_id: str | None) -> str:
    return f"<urn:page:{'' if page_id is None else quote(page_id)}>"


def page_record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response with its payload, or a revisit with the HTTP headers alone."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = refers_to is not None
    return warc_record({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": page_urn(page_id), "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": sha1_label(hashlib.sha1(payload).digest()),
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": page_urn(refers_to) if revisit else None,
        "Content-Type": RECORD}, http if revisit else http + payload)


class ArchiveFiles:
    """Writes the records of one shard to files of about ``file_bytes``."""

    def __init__(self, folder: str, shard: int, file_bytes: int, date: str):
        self.store, self.folder = pafs.FileSystem.from_uri(folder)
        self.shard, self.file_bytes, self.date = shard, file_bytes, date
        self.done: list[dict] = []
        self.out = None

    def add(self, record: bytes) -> None:
        if self.out is not None and self.size >= self.file_bytes:
            self.close()
        if self.out is None:
            self.name = f"pages-{self.shard:06d}-{len(self.done):05d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.out = self.store.open_output_stream(self.temporary, compression=None)
            self.size = self.records = 0
            self._put(warc_record({"WARC-Type": "warcinfo", "WARC-Date": self.date,
                                   "WARC-Record-ID": f"<urn:file:{self.name}>", "WARC-Filename": self.name,
                                   "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
        self._put(record)
        self.records += 1

    def _put(self, record: bytes) -> None:
        self.out.write(record)
        self.size += len(record)

    def close(self) -> None:
        if self.out is None:
            return
        self.out.close()
        final = f"{self.folder}/{self.name}"
        if self.store.get_file_info(final).type != pafs.FileType.NotFound:
            self.store.delete_file(final)  # an earlier attempt of this task made the same file
        self.store.move(self.temporary, final)
        self.done.append({"file": self.name, "records": self.records, "bytes": self.size})
        self.out = None


def earlier_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, digest, refers_to) of every page whose payload, of at least
    ``least_bytes``, is that of a page with a larger id."""
    slim = stored(pages.where(F.col("payload_bytes") >= least_bytes).select("page_id", "digest"), "payload-digests")
    shared = slim.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    shared = stored(shared.where("n > 1 AND refers_to IS NOT NULL").drop("n"), "shared-payloads")
    return slim.join(shared, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, file_bytes: int = 1 << 30,
                   shard_bytes: int = 8 << 20, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of (page_id, url, html) to the new ``folder`` and
    return the manifest (file, records, bytes), also stored there.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest id is a response and the others revisit it.  A null html is an empty
    payload, a null url leaves out its header, a page without an id is never
    referred to, and rows that repeat id and payload are records of equal kind.
    Other columns are not read.  ``folder`` is any URI that pyarrow can open.
    """
    spark = pages.sparkSession
    bound_batches(spark)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns({
        "payload_bytes": F.length("payload"), "digest": F.sha1("payload")})
    copies = stored(earlier_copies(rows, least_bytes), "revisits")
    total = rows.agg(F.sum("payload_bytes")).first()[0] or 0
    shards = max(1, math.ceil(total / shard_bytes))
    # A revisit's target comes just before its page, so that no join moves payloads.
    both = copies.select("page_id", "digest", F.col("refers_to").cast("string").alias("refers_to"),
                         F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"))
    both = both.unionByName(rows.select("page_id", "digest", F.lit(None).cast("string").alias("refers_to"), "url", "payload"))
    place = F.shiftrightunsigned(F.xxhash64("page_id", "digest"), 1)
    shard = F.floor(place / F.lit(2.0 ** 63) * shards).cast("int")
    ordered = (both.withColumns({"place": place, "shard": F.least(shard, F.lit(shards - 1))})
               .repartitionById(shards, F.col("shard"))
               .sortWithinPartitions("shard", "place", "page_id", "digest", F.col("payload").isNotNull(), "url")
               .select("shard", F.col("page_id").cast("string"), "digest", "refers_to", "url", "payload"))
    store, path = pafs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, target = None, (None, None, None)
        for batch in batches:
            for number, page, digest, refers_to, url, payload in zip(*(c.to_pylist() for c in batch.columns)):
                if payload is None:
                    target = (page, digest, refers_to)
                    continue
                files = files or ArchiveFiles(folder, number, file_bytes, date)
                refers_to = target[2] if target[:2] == (page, digest) else None
                files.add(page_record(page, url, payload, refers_to, date))
        if files:
            files.close()
            yield pa.RecordBatch.from_pylist(files.done)

    ordered.mapInArrow(write, "file string, records long, bytes long").write.parquet(f"{folder}/manifest")
    return spark.read.schema("file string, records long, bytes long").parquet(f"{folder}/manifest")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and block of every record of an uncompressed stream."""
    while stream.readline():
        fields = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if sha1_label(hashlib.sha1(block).digest()) != fields["WARC-Block-Digest"]:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        stream.read(4)
        yield fields, block


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload)
    of every page record in the files of the manifest; ids are strings, the
    digest is hexadecimal, and a revisit has no payload of its own."""
    from urllib.parse import unquote

    def page_of(urn: str | None) -> str | None:
        return unquote(urn.removeprefix("<urn:page:").removesuffix(">")) or None if urn else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for fields, block in read_records(stream):
                        if fields["WARC-Type"] == "warcinfo":
                            continue
                        head, _, payload = block.partition(b"\r\n\r\n")
                        length = int(head.lower().rpartition(b"content-length:")[2])
                        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
                        revisit = fields["WARC-Type"] == "revisit"
                        if not revisit and hashlib.sha1(payload).digest() != digest:
                            raise ValueError(f"damaged payload {fields['WARC-Record-ID']}")
                        rows.append({"page_id": page_of(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
                                     "payload_bytes": length, "payload_digest": digest.hex(),
                                     "record_type": fields["WARC-Type"], "refers_to": page_of(fields.get("WARC-Refers-To")),
                                     "payload": None if revisit else payload})
                        held += len(block)
                        if held > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    text = ["page_id", "url", "payload_digest", "record_type", "refers_to"]
    schema = pa.schema([(n, pa.string() if n in text else pa.int64() if n == "payload_bytes" else pa.binary())
                        for n in ("page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload")])
    manifest = spark.read.schema("file string").parquet(f"{folder}/manifest")
    return manifest.repartition(max(1, manifest.count()), "file").mapInArrow(
        read, "page_id string, url string, payload_bytes long, payload_digest string, "
              "record_type string, refers_to string, payload binary")

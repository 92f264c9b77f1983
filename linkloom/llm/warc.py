"""WARC archives with revisit records for repeated payloads.

Only headers are shuffled to find repeats: each payload's digest and size meet
by digest, the page with the largest id becomes the response, and the others
revisit it. Every record then gets a fresh header, and revisits carry no payload.

Archives are WARC/1.1 files in which every record is a gzip member of its own,
so common tools read them and can start at any record. Each task attempt writes
files of its own name, and the ``index`` table beside them lists only those of
committed tasks, so a lost executor never adds half-written or repeated records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.common import map_batches, stored
from linkloom.sources import storage

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "name string, n_records bigint"

#: Compressed bytes that a reader holds besides the record at hand.
READ_BYTES = 2**16


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Headers of ``pages (page_id, html)``: ``page_id``, ``payload_bytes``,
    ``sha1`` (hexadecimal) and ``refers_to``, the page whose equal payload is
    stored, or NULL for the pages that store their own.

    Payloads under ``min_bytes`` are always stored. The largest page id of each
    repeated digest is found with map-side combining and stored, then joined as
    a plain table, so Spark can split the rows of a very common payload.
    """
    html = F.coalesce("html", F.lit(""))
    headers = pages.select("page_id", F.octet_length(html).cast("bigint").alias("payload_bytes"), _sha1().alias("sha1"))
    originals = stored(
        headers.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n"),
        "warc-originals",
    )
    revisits = (F.col("payload_bytes") >= min_bytes) & (F.col("original") != F.col("page_id"))
    return headers.join(originals, "sha1", "left").select(
        "page_id", "payload_bytes", "sha1", F.when(revisits, F.col("original")).alias("refers_to")
    )


def _sha1():
    return F.sha1(F.coalesce("html", F.lit("")).cast("binary"))


def record_id(page_id: int | None, digest: str) -> str:
    """A stable record id for a payload of a page."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page:{page_id}:{digest}')}>"


def _record(page_id, url, html, refers_to) -> bytes:
    payload = (html or "").encode("utf-8", "surrogatepass")
    digest = payload_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode("ascii") + (payload if refers_to is None else b"")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", record_id(page_id, digest)),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", "".join((url or "").split())),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("X-Page-ID", "" if page_id is None else str(page_id)),
        ("X-Payload-Length", str(len(payload))),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields[4:4] = [
            ("WARC-Profile", PROFILE),
            ("WARC-Refers-To", record_id(refers_to, digest)),
            ("X-Refers-To-Page", str(refers_to)),
        ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def _gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(data) + packer.flush()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, records_per_file: int = 20_000) -> None:
    """Write one record per row of ``pages (page_id, url, html)`` to archives
    under ``folder``, which must not exist yet.

    A NULL html is an empty payload and a NULL url an empty address. Repeated
    page ids write a record each, also with different payloads; the copies of
    the largest id all store the payload. A NULL page id revisits nothing.
    Other columns are ignored.
    """
    revisits = (
        resolve_revisits(pages, min_bytes)
        .where("refers_to IS NOT NULL")
        .select(F.col("page_id").alias("revisit"), F.col("sha1").alias("repeated"), "refers_to")
        .distinct()
    )
    wanted = pages.select("page_id", "url", "html")
    same = (F.col("page_id") == F.col("revisit")) & (_sha1() == F.col("repeated"))
    joined = wanted.join(revisits, same, "left").select("page_id", "url", "html", "refers_to")
    target = storage.qualified(pages.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = storage.open_in_task(target)
        fs.create_dir(root, recursive=True)
        out, name, n = None, "", 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if out is None:
                    name, n = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = fs.open_output_stream(f"{root}/{name}", compression=None)
                out.write(_gzip_member(_record(*row)))
                n += 1
                if n == records_per_file:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"name": [name], "n_records": [n]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"name": [name], "n_records": [n]})

    joined.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def members(source) -> Iterator[bytes]:
    """The unpacked gzip members of a binary stream, one at a time."""
    unpacker, pieces = zlib.decompressobj(wbits=31), []
    data = source.read(READ_BYTES)
    while data:
        pieces.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(pieces)
            unpacker, pieces = zlib.decompressobj(wbits=31), []
        data = data or source.read(READ_BYTES)
    if pieces:
        raise ValueError("the archive ends within a record")


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields of one record and the payload behind its HTTP head."""
    end = record.index(b"\r\n\r\n")
    lines = record[:end].decode("utf-8", "surrogatepass").split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("no WARC record")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    stop = end + 4 + int(fields["Content-Length"])
    return fields, record[record.index(b"\r\n\r\n", end + 4) + 4 : stop]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of every archive in ``folder``: ``page_id``, ``url``,
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and
    ``body`` (empty for revisits). Stored bodies must match their digest."""
    source = storage.qualified(spark, folder)

    def records(names):
        fs, root = storage.open_in_task(source)
        for name in names:
            with fs.open_input_stream(f"{root}/{name}", compression=None) as data:
                for fields, body in map(parse_record, members(data)):
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    kind = fields["WARC-Type"]
                    if kind == "response" and payload_digest(body) != digest:
                        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
                    page, target = fields["X-Page-ID"], fields.get("X-Refers-To-Page")
                    yield (
                        int(page) if page else None,
                        fields["WARC-Target-URI"],
                        int(fields["X-Payload-Length"]),
                        digest,
                        kind,
                        int(target) if target else None,
                        body,
                    )

    schema = (
        "page_id bigint, url string, payload_bytes bigint, payload_digest string, "
        "record_type string, refers_to bigint, body binary"
    )
    index = spark.read.parquet(f"{folder}/index")
    return map_batches(index.repartition(max(1, index.count()), "name"), schema, records, "name")

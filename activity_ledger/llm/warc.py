"""Web archives (WARC): written by Spark, read back record by record.

An archive file is a sequence of gzip members with one record each.  The
reader goes through a file in order: it inflates piece by piece, takes each
record's length from its header, and checks the digests of the block and of
the payload, so a damaged record is found and named.

A payload that was archived before is not stored again; its record is a
revisit that refers to the first one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE = 1 << 16
DATE = "2024-01-01T00:00:00Z"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# A gzip member without content. Spark's text writer puts it after each record, and readers pass over it.
EMPTY_MEMBER = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\x03\x03\x00\x00\x00\x00\x00\x00\x00\x00\x00"

MEMBER_START = b"\x1f\x8b\x08"
PAGE_ID = re.compile(r"<urn:page:(-?\d+)>")

RECORD = (
    "record_type string, record_id string, page_id bigint, refers_to bigint, url string, payload binary, "
    "payload_digest string, payload_bytes bigint, intact boolean"
)


def digest(data: bytes) -> str:
    """Base32 SHA-1, as archives label their payloads."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(identifier: str | None) -> int | None:
    """The page of a record written here; records of other archives have ids of other forms."""
    found = PAGE_ID.fullmatch(identifier or "")
    return int(found[1]) if found else None


def pack_record(page_id: int | None, url: str | None, payload: bytes, first: int | None, revisit: bool) -> bytes:
    """One record as a gzip member."""
    block = HTTP_HEAD if revisit else HTTP_HEAD + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": DATE,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Payload-Length": str(len(payload)),
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        head |= {"WARC-Refers-To": record_id(first), "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    data = b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)  # half the time of the default level, and hardly larger
    return packer.compress(data) + packer.flush()


def _beginning(packed: memoryview) -> bytes:
    """As much of a damaged gzip member as can be inflated."""
    inflate, parts = zlib.decompressobj(31), []
    try:
        for at in range(0, len(packed), 64):
            parts.append(inflate.decompress(packed[at : at + 64]))
    except zlib.error:
        pass
    return b"".join(parts)


def members(archive: bytes) -> Iterator[tuple[bytes, bool]]:
    """Inflate the gzip members of an archive one after the other, piece by piece, and tell whether each is whole.

    After a damaged member, of which the readable beginning is given, reading
    goes on at the next one.
    """
    view, at, broken = memoryview(archive), 0, False
    while at < len(view):
        start, inflate, parts = at, zlib.decompressobj(31), []
        try:
            while not inflate.eof and at < len(view):
                piece = view[at : at + PIECE]
                parts.append(inflate.decompress(piece))
                at += len(piece) - len(inflate.unused_data)
            whole = inflate.eof
        except zlib.error:
            whole = False
        if whole:
            if data := b"".join(parts):
                yield data, True
        else:
            data = _beginning(view[start : at + PIECE])
            # What looks like a member inside a damaged one is not another record.
            if not broken or data.startswith(b"WARC/"):
                yield data, False
            following = archive.find(MEMBER_START, start + 1)
            at = len(view) if following < 0 else following
        broken = not whole


def read_record(data: bytes, whole: bool = True) -> dict:
    """One record.  Without a readable header its type is ``damaged``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    readable = version.startswith("WARC/") and "warc-type" in fields and length.isdecimal()
    block = rest[: int(length)] if readable else rest
    payload = block.partition(b"\r\n\r\n")[2] if "application/http" in fields.get("content-type", "") else block
    revisit = fields.get("warc-type") == "revisit"
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or digest(payload)
    block_digest = fields.get("warc-block-digest", "")
    intact = (
        whole
        and readable
        and len(block) == int(length)
        and (not block_digest.startswith("sha1:") or block_digest == f"sha1:{digest(block)}")
        and (revisit or ":" in stated or stated == digest(payload))
    )
    stated_length = fields.get("warc-payload-length", "")
    return {
        "record_type": fields["warc-type"] if readable else "damaged",
        "record_id": fields.get("warc-record-id"),
        "page_id": page_of(fields.get("warc-record-id")),
        "refers_to": page_of(fields.get("warc-refers-to")),
        "url": fields.get("warc-target-uri"),
        "payload": None if revisit else payload,
        "payload_digest": stated,
        "payload_bytes": int(stated_length) if stated_length.isdecimal() else len(payload),
        "intact": intact,
    }


def read_records(archive: bytes) -> Iterator[dict]:
    """The records of an archive, in order; damaged ones are not intact."""
    for data, whole in members(archive):
        yield read_record(data, whole)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("page_id", "url", "payload", "first", "revisit")
    for batch in batches:
        columns = [batch.column(name) for name in names]
        records = [pack_record(*(column[i].as_py() for column in columns)) for i in range(batch.num_rows)]
        yield pa.RecordBatch.from_pydict({"record": pa.array(records, pa.binary())})


def write_archives(
    pages: DataFrame, path: str, *, smallest_revisit: int = 0, records_per_file: int = 5_000, bytes_per_file: int = 1 << 28
) -> None:
    """Archive a (page_id, url, html) table under ``path``.

    Of the pages with equal payloads of at least ``smallest_revisit`` bytes,
    the one with the smallest page_id is stored and the others refer to it;
    smaller payloads are all stored.  NULL html is an empty payload.  Rows
    without a page_id refer to one that has an id.  Rows that repeat the
    smallest page_id are all stored, so a payload is never lost, in whatever
    order the rows come.  An archive has at most ``records_per_file`` records
    and payloads of ``bytes_per_file`` bytes, or a single larger one.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    size = F.octet_length("payload")
    repeated = (
        rows.where(size >= smallest_revisit)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first", F.lit(True).alias("repeated"))
    )
    revisit = F.coalesce("repeated", F.lit(False)) & ~F.col("page_id").eqNullSafe(F.col("first")) & (size >= smallest_revisit)
    records = rows.join(repeated, "digest", "left").select("page_id", "url", "payload", "first", revisit.alias("revisit"))

    def write(part: DataFrame, most: int) -> None:
        (
            part.mapInArrow(_packed, "record binary")
            .select(F.col("record").cast("string"))
            .write.mode("append")
            .option("encoding", "ISO-8859-1")
            .option("lineSep", EMPTY_MEMBER.decode("latin-1"))
            .option("maxRecordsPerFile", most)
            .text(path)
        )

    # Large pages go to files of their own, with fewer records.
    usual = bytes_per_file // records_per_file
    largest = rows.agg(F.max(size)).first()[0] or 0
    write(records.where(size <= usual) if largest > usual else records, records_per_file)
    if largest > usual:
        write(records.where(size > usual), max(1, bytes_per_file // largest))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read every record of the archives under ``path``.

    Returns record_type, record_id, page_id, refers_to, url, payload (NULL for revisits),
    payload_digest and payload_bytes (both of the full payload), and whether
    the record is whole and its digests hold.  Pages are numbered in archives
    that were written here; records of others have their ``record_id``.  A
    record whose header cannot be read has the type ``damaged``.  One task reads a file from its start to its
    end, so a file must fit into memory in its packed form.
    """

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows, size = [], 0
                for record in read_records(archive.as_py()):
                    rows.append(record)
                    size += len(record["payload"] or b"")
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema=FIELDS)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=FIELDS)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(unpacked, RECORD)


FIELDS = pa.schema(
    [
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("page_id", pa.int64()),
        ("refers_to", pa.int64()),
        ("url", pa.string()),
        ("payload", pa.binary()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("intact", pa.bool_()),
    ]
)

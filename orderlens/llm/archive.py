"""Web pages in WARC files whose records are compressed one by one with a shared dictionary.

Small records compress poorly alone, so a Zstandard dictionary is built from a bounded sample of
the records. Every file begins with a skippable frame that holds it, and every record is a frame
of its own, so a reader can decompress any record without the ones before it.

Spark's own file writer stores the files, which makes the archive safe when tasks are tried again
and works in every file system Spark can write to. A row is the content of one file, closed once it has
``FILE_BYTES``. The writer puts a separator after each row; here it is an empty skippable frame, which
Zstandard readers pass over.

Records with equal payloads of at least ``LEAST_SHARED`` bytes are stored once: the page with the
smallest id is the response, the others are revisits that refer to it.

Defined results: a NULL page body is an empty payload; a NULL address is written as an empty one; rows that
repeat the smallest id with an equal payload are responses too; a NULL id is written as an empty one and never
referred to, unless no equal payload has an id; an empty table gives an archive without records.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import stored
from orderlens.session import fresh_folder

LEAST_SHARED = 100
DICTIONARY_BYTES = 64 << 10
SAMPLE_RECORDS, SAMPLE_BYTES = 1000, 16 << 10
LEVEL = 6
FILE_BYTES = 64 << 20
READ_BYTES = 64 << 10

DICTIONARY_MAGIC = 0x184D2A5D  # the skippable frame that holds a dictionary
SEPARATOR = "\x50\x2a\x4d\x18\x00\x00\x00\x00"  # an empty skippable frame

_SAFE = {c: f"%{c:02X}" for c in [*range(33), 127]}


def record_bytes(page_id, url: str, body: bytes, size: int, digest: str, refers_to, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit without. ``date`` is in UTC, as ``2025-01-31T12:00:00Z``."""
    name = "" if page_id is None else page_id
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {url.translate(_SAFE)}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"X-Payload-Length: {size}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: text/html; charset=utf-8", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary from sampled records; none where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def with_references(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``size``, ``digest`` and ``refers_to`` of each page.

    Shared payloads are found from digests alone and stored as a table of their own. Where that table is known to be
    small enough to broadcast, no payload leaves the task that reads it; otherwise Spark joins by digest and splits
    digests with very many pages.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumns({"size": F.length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    shared = (
        pages.where(F.col("size") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.min("page_id").alias("_first"), F.count("*").alias("_pages"))
        .where("_pages > 1")
        .drop("_pages")
    )
    again = F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first"))
    return pages.join(stored(shared, "shared-payloads"), "digest", "left").withColumn("refers_to", again).drop("_first")


def write_archive(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, written_at: datetime | None = None) -> None:
    """Writes one record per page to WARC files in ``folder``.

    A file ends with the record that takes it to ``file_bytes`` or beyond. All records are dated ``written_at``, by
    default the current time.
    """
    date = (written_at or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    sample = pages.orderBy(F.xxhash64("page_id", "url")).limit(SAMPLE_RECORDS).select("page_id", "url", F.expr(f"substring(encode(html, 'utf-8'), 1, {SAMPLE_BYTES})").alias("body"))
    dictionary = build_dictionary(
        [record_bytes(r.page_id, r.url or "", bytes(r.body or b""), len(r.body or b""), "0" * 64, None, date) for r in sample.toLocalIterator()]
    )
    shared = pages.sparkSession.sparkContext.broadcast(dictionary)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(shared.value) if shared.value else None
        writer = zstandard.ZstdCompressor(level=LEVEL, dict_data=trained, write_checksum=True)
        head = struct.pack("<II", DICTIONARY_MAGIC, len(shared.value)) + shared.value
        file = bytearray(head)
        for batch in batches:
            for i in range(0, len(batch), 64):
                for r in batch.slice(i, 64).to_pylist():
                    body = r["payload"] if r["refers_to"] is None else b""
                    file += writer.compress(record_bytes(r["page_id"], r["url"], body, r["size"], r["digest"], r["refers_to"], date))
                    if len(file) >= file_bytes:
                        yield pa.record_batch([pa.array([file], pa.binary())], ["file"])
                        file = bytearray(head)
        if len(file) > len(head):
            yield pa.record_batch([pa.array([file], pa.binary())], ["file"])

    files = with_references(pages).mapInArrow(compress, "file binary").select(F.col("file").cast("string").alias("value"))
    files.write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 1).text(folder)


def _frames(data: bytes) -> Iterator[bytes]:
    """The records of one archive file, decompressed one at a time."""
    reader, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_MAGIC and size:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[at + 8 : at + 8 + size]))
            at += 8 + size
            continue
        one, parts = reader.decompressobj(), []
        while not one.eof:
            if at >= len(data):
                raise ValueError("the archive file ends within a record")
            parts.append(one.decompress(data[at : at + READ_BYTES]))
            at += READ_BYTES
        at = min(at, len(data)) - len(one.unused_data)
        yield b"".join(parts)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records in ``folder``: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest``, ``payload``."""
    files = spark.read.format("binaryFile").load(folder).select("content")
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda text: int(text) if text else None
        kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for record in _frames(content.as_py()):
                    fields, block = parse_record(record)
                    rows.append(
                        {
                            "page_id": number(fields["WARC-Record-ID"][10:-1]),
                            "url": fields["WARC-Target-URI"],
                            "record_type": fields["WARC-Type"],
                            "refers_to": number(fields.get("WARC-Refers-To", "")[10:-1]),
                            "payload_bytes": int(fields["X-Payload-Length"]),
                            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                            "payload": block if fields["WARC-Type"] == "response" else None,
                        }
                    )
                    held += len(block)
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return files.mapInArrow(parse, schema)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives every page under ``root`` and lists what the archive holds; digests of responses are taken anew."""
    folder = fresh_folder(spark, "archive")
    write_archive(spark.read.parquet(f"{root}/pages.parquet"), folder)
    return read_archive(spark, folder).select(
        "page_id",
        F.coalesce(F.length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )

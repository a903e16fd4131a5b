"""Web archives in dictionary-compressed WARC files.

A file is a sequence of Zstandard frames: a skippable frame that holds the
dictionary, then a frame of its own for every record, so a reader can start
at any record.  Spark's text writer stores the frames, which makes the files
appear whole or not at all on any file system Spark can write.  The "line
separator" between them is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.scratch import Scratch
from moodlake.sources.tables import read_table

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URN = "urn:page:"

DICTIONARY_BYTES = 110 << 10
SAMPLE_RECORDS = 400
LEVEL = 3


def train_dictionary(pages: DataFrame, payload: str, sample_records: int = SAMPLE_RECORDS,
                     size: int = DICTIONARY_BYTES) -> bytes:
    """A Zstandard dictionary of at most ``size`` bytes from archived payloads.

    It is trained, in one task, on the ``sample_records`` distinct payloads
    with the smallest hashes.  Payloads too few or too short to train on are
    joined into a plain content dictionary; without any, the result is empty.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = [x.as_py() for batch in batches for x in batch.column(0)]
        try:
            found = zstandard.train_dictionary(size, samples).as_bytes()
        except (zstandard.ZstdError, ValueError):
            found = b"".join(samples)[-size:]
        yield pa.RecordBatch.from_arrays([pa.array([found], pa.binary())], names=["found"])

    sample = (pages.select(F.col(payload).cast("binary").alias("payload"))
              .where(F.octet_length("payload") > 0)
              .orderBy(F.xxhash64("payload"), F.length("payload")).limit(sample_records))
    found = sample.coalesce(1).mapInArrow(train, "found binary").first()
    return bytes(found[0]) if found else b""


def _header(kind: str, record_id: str, date: str, block: bytes, *more: tuple[str, str]) -> bytes:
    lines = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date), *more,
             ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines).encode() + b"\r\n"


def _record(key, url, payload: bytes, digest: str, first_key, date: str) -> bytes:
    """A response record, or a revisit record if ``first_key`` names an equal payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    common = [("WARC-Target-URI", quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]")),
              ("Content-Type", "application/http; msgtype=response"),
              ("WARC-Payload-Digest", f"sha256:{digest}")]
    record_id = RECORD_URN + ("" if key is None else str(key))
    if first_key is None:
        block, kind = http + payload, "response"
    else:
        block, kind = http, "revisit"
        common += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{RECORD_URN}{first_key}>")]
    return _header(kind, record_id, date, block, *common) + block + b"\r\n\r\n"


def _frames(dictionary: bytes, date: str):
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=trained, write_checksum=True).compress
        about = b"software: moodlake\r\nformat: WARC File Format 1.1\r\n"
        head = [compress(_header("warcinfo", "urn:archive:info", date, about,
                                 ("Content-Type", "application/warc-fields")) + about + b"\r\n\r\n")]
        if dictionary:
            head.insert(0, struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
        for batch in batches:
            rows = zip(*(batch.column(c) for c in ("key", "url", "payload", "digest", "first_key")), strict=True)
            made = head + [compress(_record(*(x.as_py() for x in row), date)) for row in rows]
            head = []
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], names=["frame"])
    return frames


def write_archive(pages: DataFrame, path: str, key: str, url: str, payload: str,
                  least_shared: int = 100, date: datetime | None = None) -> None:
    """Writes a WARC record for each row; the folder ``path`` gets a file per partition.

    ``payload`` is a text or binary column; null counts as empty.  Of records
    with equal payloads of ``least_shared`` bytes or more, the one with the
    smallest key is a response and the others are revisits that refer to it.
    Rows that share that smallest key, and rows whose group has no key at
    all, are responses; a row without a key still revisits one that has one.
    ``date`` goes into every record and defaults to the present.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Only digests that occur again are joined, so few repeats make a small join side.
    repeated = Scratch(spark, "archive").keep(
        rows.where(F.octet_length("payload") >= least_shared).groupBy("digest")
        .agg(F.min("key").alias("first_key"), F.count("*").alias("n"))
        .where("n > 1 and first_key is not null").select("digest", "first_key"), "repeated")
    marked = rows.join(repeated, "digest", "left").withColumn(
        "first_key", F.when(~F.col("key").eqNullSafe(F.col("first_key")), F.col("first_key")))
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    (marked.mapInArrow(_frames(train_dictionary(pages, payload), stamp), "frame binary")
     .select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", SEPARATOR).text(path))


def _split_frames(data: bytes) -> Iterator[bytes]:
    """The decompressed records of one archive file, in order."""
    view, at, reader = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic, length = struct.unpack_from("<II", data, at)
        if magic in SKIPPABLE:
            if magic == DICTIONARY_MAGIC and at == 0:
                trained = zstandard.ZstdCompressionDict(bytes(view[8:8 + length]))
                reader = zstandard.ZstdDecompressor(dict_data=trained)
            at += 8 + length
            continue
        frame, out = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("an archive file ends inside a record")
            piece = view[at:at + (32 << 10)]
            out.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(out)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}


def _parse(record: bytes, payloads: bool) -> dict | None:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    http, _, payload = block[:int(fields["content-length"])].partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    response = fields["warc-type"] == "response"
    if response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {fields['warc-record-id']}")
    name = lambda x: x.strip("<>").removeprefix(RECORD_URN) or None
    return {"key": name(fields["warc-record-id"]), "url": fields["warc-target-uri"],
            "record_type": fields["warc-type"], "payload_digest": digest,
            "payload_bytes": int(_fields(http)["content-length"]),
            "refers_to": name(fields.get("warc-refers-to", "")),
            "payload": payload if payloads and response else None}


_RECORD = pa.schema([("key", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                     ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                     ("refers_to", pa.string()), ("payload", pa.binary())])


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The response and revisit records of the archives in a folder, digests checked.

    Columns: ``key``, ``url``, ``record_type``, ``payload_digest``,
    ``payload_bytes``, ``refers_to`` and ``payload``, which is null for
    revisits and if ``payloads`` is off.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                found, size = [], 0
                for record in _split_frames(content.as_py()):
                    if row := _parse(record, payloads):
                        found.append(row)
                        size += len(row["payload"] or b"") + 300
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(found, schema=_RECORD)
                        found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, schema=_RECORD)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(records, "key string, url string, record_type string, payload_digest string,"
                                     " payload_bytes long, refers_to string, payload binary")


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archives every page and lists the records as read back from the archives."""
    path = Scratch(spark, "warc").path("pages")
    write_archive(read_table(spark, base, "pages", "page_id", "url", "html"), path, "page_id", "url", "html")
    return read_archive(spark, path, payloads=False).select(
        F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "url")

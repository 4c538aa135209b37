"""Web pages as dictionary-compressed WARC archives.

Each archive (``.warc.zst``) begins with a skippable frame that holds a Zstandard
dictionary built from its own records; every record follows as a frame of its own, so
that any record can be read knowing only its place and the dictionary.
"""

from __future__ import annotations

import io
import struct
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.workspace import one_task_each, shared_file, written

# Uncompressed bytes of one archive, of its dictionary, and of the records that the dictionary is built from.
ARCHIVE_BYTES, DICTIONARY_BYTES, TRAINING_BYTES = 64 << 20, 64 << 10, 4 << 20
DICTIONARY_FRAME = 0x184D2A5D  # the skippable frame that .warc.zst readers look for
RECORD_ID, PLAIN = "urn:x-page:", "!#$%&'()*+,/:;=?@[]~"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page: dict, date: str) -> bytes:
    payload = page["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = page["page_id"] if page["page_id"] is not None else uuid4()
    fields = {
        "WARC-Type": "revisit" if page["revisit"] else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if page["url"] is None else quote(page["url"], safe=PLAIN),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(page['digest'])).decode()}",
        "WARC-Profile": REVISIT_PROFILE if page["revisit"] else None,
        "WARC-Refers-To": f"<{RECORD_ID}{page['original']}>" if page["revisit"] else None,
        "Content-Type": "application/http; msgtype=response",
    }
    block = http if page["revisit"] else http + payload
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"".join((b"WARC/1.1\r\n", head.encode(), f"Content-Length: {len(block)}\r\n\r\n".encode(), block, b"\r\n\r\n"))


def _dictionary(records: list[bytes]) -> bytes:
    """A dictionary from records spread evenly over the archive; empty where there are too few to build one."""
    step = max(1, -(-sum(map(len, records)) // TRAINING_BYTES))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [x[:TRAINING_BYTES] for x in records[::step]]).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 0) -> None:
    """Write every page (page_id, url, html) as one WARC record to archives in the new ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the
    largest page_id is stored whole as a response; the others become revisits that refer to
    it. A null html is an empty payload; a page without an id or url has none in its record.
    ``date`` is the capture time in WARC form, such as 2024-05-01T00:00:00Z. The Parquet
    table ``archives`` lists the finished files, so what a lost task left behind is never read.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("size", F.length("payload"))
    originals = rows.groupBy("digest", "size").agg(F.max("page_id").alias("original"))
    revisit = (F.col("size") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("original"))
    rows = rows.join(originals, ["digest", "size"]).withColumn("revisit", revisit)

    def finish(records: list[bytes]) -> dict:
        name = f"pages-{uuid4().hex}.warc.zst"
        dictionary = _dictionary(records)
        known = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        compress = zstandard.ZstdCompressor(write_checksum=True, **known).compress
        system, path = shared_file(f"{folder}/{name}")
        with system.open_output_stream(path) as out:
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            for record in records:
                out.write(compress(record))
        return {"name": name, "records": len(records)}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for page in (x for batch in batches for row in range(batch.num_rows) for x in batch.slice(row, 1).to_pylist()):
            held.append(_record(page, date))
            size += len(held[-1])
            if size >= ARCHIVE_BYTES:
                yield pa.RecordBatch.from_pylist([finish(held)])
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist([finish(held)])

    files = rows.select("page_id", "url", "payload", "digest", "original", "revisit").mapInArrow(write, "name string, records long")
    written(files, "archives").write.parquet(f"{folder}/archives")


def _fields(head: bytes) -> dict[str, str]:
    return dict(x.split(": ", 1) for x in head.decode().split("\r\n") if ": " in x)


def _head(stream: io.BufferedReader) -> bytes:
    """Everything up to and with the next empty line."""
    lines = []
    while (line := stream.readline()) not in (b"\r\n", b""):
        lines.append(line)
    return b"".join(lines)


def read_records(source: io.RawIOBase) -> Iterator[dict]:
    """The page records of one archive, in order; a payload that doesn't match its digest is an error."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't start with a dictionary frame")
    dictionary = source.read(size)
    known = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    stream = io.BufferedReader(zstandard.ZstdDecompressor(**known).stream_reader(source, read_across_frames=True), 1 << 20)
    while head := _head(stream):
        warc = _fields(head)
        block = io.BytesIO(stream.read(int(warc["Content-Length"])))
        stream.read(4)
        http, revisit = _fields(_head(block)), warc["WARC-Type"] == "revisit"
        payload, digest = None if revisit else block.read(), warc["WARC-Payload-Digest"].removeprefix("sha1:")
        if not revisit and b32encode(sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged payload of {warc['WARC-Record-ID']}")
        ids = [warc.get(x, "").strip("<>").removeprefix(RECORD_ID) for x in ("WARC-Record-ID", "WARC-Refers-To")]
        page_id, refers_to = (int(x) if x.removeprefix("-").isdigit() else None for x in ids)
        yield {
            "page_id": page_id, "url": warc.get("WARC-Target-URI"), "record_type": warc["WARC-Type"], "refers_to": refers_to,
            "payload_bytes": int(http["Content-Length"]), "payload_digest": digest, "payload": payload,
        }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``: page_id, url, record_type (response or revisit), refers_to,
    payload_bytes and payload_digest (base32 SHA-1) of the full payload, and payload (null for revisits)."""
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        schema = pa.schema(list(zip(names, kinds)))
        for name in (x for batch in batches for x in batch.column(0).to_pylist()):
            system, path = shared_file(f"{folder}/{name}")
            with system.open_input_stream(path, buffer_size=1 << 20) as source:
                held, size = [], 0
                for record in read_records(source):
                    held.append(record)
                    size += len(record["payload"] or b"")
                    if size >= 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return one_task_each(spark.read.parquet(f"{folder}/archives").select("name")).mapInArrow(read, schema)

"""Writing and reading WARC archives of web pages.

Every record is a gzip member of its own.  Pages whose payload another page
already has become revisit records, which refer to it and carry no payload.
The reader goes through an archive once from start to end: it inflates piece
by piece, takes each block's length from its header and checks its digests.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import staged, text_or_empty
from sightline.session import scratch_path, ship_package

CHUNK = 1 << 20
# A new archive is begun when one has grown beyond this many bytes.
ARCHIVE_BYTES = 1 << 28
# More archives than this share reading tasks.
MOST_READERS = 50_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Pages have no capture time; records carry a fixed one so that reruns agree.
UNDATED = "1970-01-01T00:00:00Z"


def digest_of(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_uri(page_id: object) -> str:
    return f"<urn:page:{page_id}>"


def make_record(page_id: object, url: str, payload: bytes | None, length: int, digest: str, refers_to: object = None) -> bytes:
    """One record as a gzip member; a ``payload`` of None makes a revisit to page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http + (payload or b"")
    # Header lines end at line breaks, so a URL's own are percent-encoded.
    uri = url.replace("\r", "%0D").replace("\n", "%0A")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if payload is not None else 'revisit'}",
        f"WARC-Record-ID: {record_uri(page_id)}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Date: {UNDATED}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{digest_of(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if payload is None:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: {record_uri(refers_to)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _members(source) -> Iterator[bytearray]:
    """The inflated bytes of each gzip member of a file-like source, read once."""
    data = source.read(CHUNK)
    while data:
        unpacker, record = zlib.decompressobj(31), bytearray()
        while not unpacker.eof:
            if not data:
                raise ValueError("archive ends within a record")
            record += unpacker.decompress(data)
            data = unpacker.unused_data if unpacker.eof else source.read(CHUNK)
        yield record
        data = data or source.read(CHUNK)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(source) -> Iterator[dict]:
    """Records of one archive in order, framed by their stated lengths, with block and payload digests verified."""
    for member in _members(source):
        head, found, rest = bytes(member).partition(b"\r\n\r\n")
        if not found or not head.startswith(b"WARC/"):
            raise ValueError("a record has no WARC header")
        warc = _headers(head)
        length = int(warc["content-length"])
        block, end = rest[:length], rest[length:]
        if len(block) != length or end != b"\r\n\r\n":
            raise ValueError(f"record {warc.get('warc-record-id')} has another length than stated")
        if warc["warc-block-digest"] != f"sha1:{digest_of(block)}":
            raise ValueError(f"record {warc.get('warc-record-id')} has another block digest than stated")
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = warc["warc-payload-digest"].removeprefix("sha1:")
        response = warc["warc-type"] == "response"
        if response and digest_of(payload) != digest:
            raise ValueError(f"record {warc.get('warc-record-id')} has another payload digest than stated")
        yield {
            "page": warc["warc-record-id"].removeprefix("<urn:page:").removesuffix(">"),
            "url": warc["warc-target-uri"],
            "payload_bytes": int(_headers(http)["content-length"]),
            "payload_digest": digest,
            "record_type": warc["warc-type"],
            "refers_to": warc.get("warc-refers-to", "").removeprefix("<urn:page:").removesuffix(">") or None,
            "payload": payload if response else None,
        }


def plan_records(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Which record each page becomes: page_id, url, length, digest, refers_to and html (null for revisits)."""
    payload = F.encode(text_or_empty("html"), "UTF-8")
    # Digests only: the group of a payload held by many pages stays a few bytes a row.
    light = staged(
        pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.octet_length(payload).alias("length"), F.sha1(payload).alias("hex")),
        "page-digests",
    )
    firsts = light.where(F.col("length") >= min_bytes).groupBy("hex", "length").agg(F.min("page_id").alias("first_id"))
    typed = light.join(firsts, ["hex", "length"], "left").withColumn(
        "refers_to", F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))
    )
    responses = typed.where("refers_to is null").select("page_id", "url", "length", "hex").distinct()
    texts = pages.select(F.col("page_id").alias("stored_id"), F.coalesce("url", F.lit("")).alias("stored_url"), text_or_empty("html").alias("html"))
    full = responses.join(
        texts, F.col("page_id").eqNullSafe(F.col("stored_id")) & (F.col("url") == F.col("stored_url")) & (F.sha1(F.encode("html", "UTF-8")) == F.col("hex"))
    )
    columns = ["page_id", "url", F.col("length").cast("long").alias("length"), "hex"]
    return full.select(*columns, F.lit(None).cast("string").alias("refers_to"), "html").unionByName(
        typed.where("refers_to is not null").select(*columns, F.col("refers_to").cast("string"), F.lit(None).cast("string").alias("html"))
    )


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` below ``folder``; returns the archives' paths and record counts.

    A task writes archives under names of its own attempt; only the archives
    of attempts that succeeded are listed, so a task that ran twice counts
    once.  Null html is an empty payload.  The smallest page_id of a payload of
    at least ``min_bytes`` bytes is the response that the others revisit.
    """
    ship_package(pages.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, count = None, None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                payload = None if row["html"] is None else row["html"].encode()
                digest = base64.b32encode(bytes.fromhex(row["hex"])).decode()
                out.write(make_record(row["page_id"], row["url"], payload, row["length"], digest, row["refers_to"]))
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [count]})
                    out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [count]})

    return staged(plan_records(pages, min_bytes).mapInArrow(write, "archive string, records long"), "archives")


def read_archives(spark: SparkSession, archives: DataFrame, payloads: bool = False) -> DataFrame:
    """The records of the listed archives, each archive read by one task in one pass.

    Returns page_id, url, payload_bytes, payload_digest, record_type and
    refers_to, and with ``payloads`` the payload of responses.
    """
    ship_package(spark)
    kept = {"page": "string", "url": "string", "payload_bytes": "bigint", "payload_digest": "string", "record_type": "string", "refers_to": "string"}
    kept |= {"payload": "binary"} if payloads else {}
    types = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in kept.items()])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                store, path = fs.FileSystem.from_uri(archive)
                with store.open_input_stream(path, compression=None) as source:
                    some, held = [], 0
                    for record in read_records(source):
                        some.append({name: record[name] for name in kept})
                        held += 1000 + (len(record["payload"] or b"") if payloads else 0)
                        if held >= 1 << 24:
                            yield pa.RecordBatch.from_pylist(some, schema)
                            some, held = [], 0
                    yield pa.RecordBatch.from_pylist(some, schema)

    # A stated number of tasks, since Spark would join tasks for a list as short as this.
    spread = archives.select("archive").repartition(min(max(archives.count(), 1), MOST_READERS))
    return spread.mapInArrow(read, ", ".join(f"{name} {kind}" for name, kind in kept.items()))


def archive_round_trip(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write all pages as archives in the shared folder and return what the reader finds in them.

    One row per row of ``pages``: page_id, payload_bytes, payload_digest,
    record_type and refers_to; rows equal in id, address and payload are told
    apart no further.
    """
    spark = pages.sparkSession
    archives = write_archives(pages, _uri(scratch_path(spark, "warc")), min_bytes)
    kind = pages.schema["page_id"].dataType

    def id_of(column: str) -> Column:
        return F.when(F.col(column) != "None", F.col(column)).cast(kind)

    return read_archives(spark, archives).select(
        id_of("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", id_of("refers_to").alias("refers_to")
    )


def _uri(path: str) -> str:
    return path if ":" in path else f"file://{path}"

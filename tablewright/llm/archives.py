"""Web pages archived as WARC records, compressed one by one with a shared dictionary.

An archive begins with a skippable Zstandard frame that holds the dictionary;
every record follows as a frame of its own, so a reader can start at any record.
Equal payloads are stored once, other records refer to that one.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import read, saved, text_batches
from tablewright.operators.relational import bounded_broadcast, fact_join
from tablewright.session import work_dir

#: Marks of the skippable frames for the dictionary and for the filler at the end.
DICTIONARY_FRAME = 0x184D2A5D
FILLER_FRAME = 0x184D2A50

#: Size of the dictionary, and the most records and bytes that it is built from.
DICTIONARY_BYTES = 110 << 10
SAMPLE_ROWS = 1000
SAMPLE_BYTES = 8 << 20

#: Bytes handed to Spark's writer at once.
WRITE_BYTES = 1 << 20

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
KEY = "urn:x-page:"
RECORDS = "page_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"


def page_uri(page_id: str | None) -> str:
    return KEY + quote(page_id or "", safe="")


def warc_record(page_id: str | None, url: str | None, digest: str, size: int, payload: bytes | None, first: str | None, date: str) -> bytes:
    """One record: a response with its payload, or without one a revisit of page ``first``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if payload is not None else "revisit",
        "WARC-Record-ID": f"<{page_uri(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": page_uri(page_id) if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(payload or b""),
    }
    if payload is None:
        fields |= {"WARC-Refers-To": f"<{page_uri(first)}>", "WARC-Profile": PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"".join((b"WARC/1.1\r\n", head.encode(), b"\r\n", http, payload or b"", b"\r\n\r\n"))


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(pages: DataFrame, date: str) -> bytes:
    """A Zstandard dictionary built from at most ``SAMPLE_ROWS`` records spread over all pages.

    It changes the archives' size, never their content.  Too few records for a
    dictionary give an empty one.
    """
    n = pages.count()
    share = min(1.0, 1.2 * SAMPLE_ROWS / max(n, 1))
    longest = SAMPLE_BYTES // SAMPLE_ROWS * 8
    spread = F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    rows = pages.where(spread & (F.octet_length("payload") <= longest)).limit(SAMPLE_ROWS).toLocalIterator()
    records, size = [], 0
    for r in rows:
        record = warc_record(r.page_id, r.url, base32_sha1(r.payload), len(r.payload), bytes(r.payload), None, date)
        if size + len(record) > SAMPLE_BYTES:
            break
        records.append(record)
        size += len(record)
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 10), records, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def skippable(mark: int, content: bytes) -> bytes:
    return struct.pack("<II", mark, len(content)) + content


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0) -> None:
    """Write every row of ``pages`` as a WARC record into new archives in the folder ``path``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are not read.
    The payload is the html in UTF-8, a null being empty.  Of records with equal
    payloads of at least ``least_revisit_bytes``, the one with the largest
    ``page_id`` is the response and the others revisit it; rows that repeat that
    page are responses too, and a null ``page_id`` ranks last.  A null url is
    replaced by the record's own name.

    There is one archive per task, named by Spark; a lost task is written again.
    Spark's text writer puts a line feed after each row, so the archive is handed
    over in rows that end before one, and closes with a filler frame.
    """
    spark = pages.sparkSession
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    dictionary = spark.sparkContext.broadcast(train_dictionary(pages.withColumn("page_id", F.col("page_id").cast("string")), date))

    # The digest's text is made in the tasks; here its 20 bytes do.
    digest = F.unhex(F.sha1("payload"))
    size = F.octet_length("payload")
    counted = pages.where(size >= least_revisit_bytes).groupBy(digest.alias("digest"))
    counted = counted.agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    shared = saved(counted.where("n > 1 and first is not null").select("digest", "first"), "shared-payloads")
    keyed = pages.withColumn("digest", digest)
    (few,) = bounded_broadcast([shared])
    joined = fact_join(keyed, shared, "digest", "left") if few is shared else keyed.join(few, "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first")) & (size >= least_revisit_bytes)
    records = joined.select(
        F.col("page_id").cast("string"), "url", "digest", size.alias("size"),
        F.when(~again, F.col("payload")).alias("payload"), F.when(again, F.col("first").cast("string")).alias("first"))

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        content = dictionary.value
        options = {"dict_data": zstandard.ZstdCompressionDict(content)} if content else {}
        compressor = zstandard.ZstdCompressor(level=3, write_checksum=True, **options)
        held = bytearray(skippable(DICTIONARY_FRAME, content)) if content else bytearray()
        any_row = False
        for batch in batches:
            for page_id, url, digest, size, payload, first in batch.itertuples(index=False):
                any_row = True
                text = base64.b32encode(digest).decode()
                held += compressor.compress(warc_record(page_id, url, text, size, payload, first, date))
                if len(held) >= WRITE_BYTES and (end := held.rfind(b"\n")) >= 0:
                    yield pd.DataFrame({"part": [bytes(held[:end])]})
                    del held[: end + 1]
        if any_row:
            yield pd.DataFrame({"part": [bytes(held) + skippable(FILLER_FRAME, b"\n")[:-1]]})

    parts = text_batches(records, 500).mapInPandas(compress, "part binary")
    parts.select(F.col("part").cast("string")).write.option("lineSep", "\n").option("maxRecordsPerFile", 0).text(path)


def parse_archive(content: bytes) -> Iterator[tuple]:
    """Fields of ``RECORDS`` for each record of an archive."""
    options = {}
    if len(content) >= 8:
        mark, size = struct.unpack_from("<II", content)
        if mark == DICTIONARY_FRAME:
            options["dict_data"] = zstandard.ZstdCompressionDict(content[8 : 8 + size])
    frames = zstandard.ZstdDecompressor(**options).stream_reader(content, read_across_frames=True)
    stream = io.BufferedReader(frames, 1 << 18)
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"a record starts with {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) != b"\r\n":
            name, value = line.decode().rstrip("\r\n").split(": ", 1)
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields['WARC-Record-ID']} has another length than it says")
        head, payload = block.split(b"\r\n\r\n", 1)
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        own, first = (unquote(fields[x][1:-1].removeprefix(KEY)) if x in fields else None for x in ("WARC-Record-ID", "WARC-Refers-To"))
        if fields["WARC-Type"] == "response":
            if base32_sha1(payload) != digest:
                raise ValueError(f"record {own} is damaged")
            size = len(payload)
        else:
            size, payload = int(head.rsplit(b"Content-Length: ", 1)[1]), None
        url = fields["WARC-Target-URI"]
        yield own, None if url.startswith(KEY) else url, fields["WARC-Type"], size, digest, first, payload


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder, one row each; damaged ones are an error.

    Without ``payloads`` that column is null, for readers of the records' fields.
    A revisit gives size and digest of the payload it refers to.
    """
    names = [x.split()[0] for x in RECORDS.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                held, size = [], 0
                for row in parse_archive(content):
                    held.append(row if payloads else (*row[:-1], None))
                    size += len(row[-1] or b"") if payloads else 100
                    if size >= WRITE_BYTES:
                        yield pd.DataFrame(held, columns=names)
                        held, size = [], 0
                if held:
                    yield pd.DataFrame(held, columns=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORDS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """``pages`` written to archives and read back: size, digest and kind of every record."""
    path = work_dir(spark, "llm/archives", fresh=True)
    write_archives(read(spark, root, "pages"), path)
    return read_archives(spark, path, payloads=False).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"))

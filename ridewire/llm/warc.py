"""Web pages in WARC archives: written by Spark's text writer, read back record by record.

An archive is a row of gzip members, one for each record.  The writer needs
nothing but Spark: a member ends with the high byte of its record's length,
which is zero below 16 MB, so a zero byte as line separator completes the
member.  After a larger record it is padding, which gzip readers skip.

The reader goes through an archive from front to back.  It inflates a member
bit by bit, takes as much content as the record's header announces and checks
the digests.  A damaged record is reported, and reading goes on behind it.
"""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewire.llm.common import python_ready, stored

CHUNK = 1 << 16  # compressed bytes inflated at once
BATCH_BYTES = 4 << 20
RECORDS_PER_ARCHIVE = 5_000
GZIP_START = b"\x1f\x8b\x08"
HEADER_END = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_MARKS = "%/:=&?~#+!$,;'@()*[]|"

RECORDS_SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, payload binary, "
                  "payload_bytes long, payload_digest string, problem string")


class Record(NamedTuple):
    """One record; ``problem`` says what is wrong with it, if anything."""

    record_id: str | None = None
    record_type: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    problem: str | None = None


def sha1_base32(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def page_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, response_id: int | None, date: str) -> bytes:
    """A page's record as one gzip member; with ``response_id`` it only refers to the page that holds the payload."""
    revisit = response_id is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if revisit else payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": page_name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=URI_MARKS),
        "WARC-Refers-To": page_name(response_id) if revisit else None,
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Payload-Digest": "sha1:" + sha1_base32(payload),
        "WARC-Block-Digest": "sha1:" + sha1_base32(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    deflate = zlib.compressobj(wbits=31)
    return deflate.compress(b"WARC/1.1\r\n" + header.encode() + b"\r\n" + block + HEADER_END) + deflate.flush()


class Member:
    """Content of the gzip member that starts at ``at``, inflated as far as it is asked for."""

    def __init__(self, data: bytes, at: int):
        self.data, self.at = data, at
        self.inflate = zlib.decompressobj(wbits=31)
        self.held = bytearray()

    def more(self) -> bool:
        """Inflate the next chunk; false at the member's end."""
        if self.inflate.eof:
            return False
        chunk = self.data[self.at:self.at + CHUNK]
        if not chunk:
            raise EOFError
        self.held += self.inflate.decompress(chunk)
        self.at += len(chunk) - len(self.inflate.unused_data)
        return True

    def header(self) -> dict[str, str]:
        """Fields up to the first empty line, by lower-case name."""
        searched = 0
        while (end := self.held.find(HEADER_END, searched)) < 0:
            searched = max(0, len(self.held) - len(HEADER_END))
            if not self.more():
                raise ValueError("no header")
        lines = self.take(end + len(HEADER_END)).decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError("no record")
        pairs = (line.partition(":") for line in lines[1:] if line)
        return {name.strip().lower(): value.strip() for name, _, value in pairs}

    def take(self, size: int) -> bytes:
        """The next ``size`` bytes, fewer at the member's end."""
        while len(self.held) < size and self.more():
            pass
        taken = bytes(self.held[:size])
        del self.held[:size]
        return taken


def _http_length(head: bytes) -> int | None:
    for line in head.lower().split(b"\r\n"):
        name, _, value = line.partition(b":")
        if name.strip() == b"content-length" and value.strip().isdigit():
            return int(value)
    return None


def _framed(member: Member) -> Record:
    """The record in ``member``, its length and digests checked."""
    fields = member.header()
    size = int(fields.get("content-length", ""))
    block = member.take(size)
    whole = len(block) == size and member.take(len(HEADER_END) + 1) == HEADER_END
    kind, payload, announced = fields.get("warc-type"), block, None
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(HEADER_END)
        announced = _http_length(head)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    right = fields.get("warc-block-digest", "sha1:" + sha1_base32(block)) == "sha1:" + sha1_base32(block)
    if kind == "revisit":  # the payload lies in the record it refers to
        payload, length = None, announced
    else:
        length, own = len(payload), sha1_base32(payload)
        right, digest = right and digest in (None, own), digest or own
    problem = None if whole and right else "digest" if whole else "length"
    return Record(fields.get("warc-record-id"), kind, fields.get("warc-refers-to"), fields.get("warc-target-uri"),
                  payload, length, digest, problem)


def read_records(archive: bytes) -> Iterator[Record]:
    """Every record of an archive in order.

    ``problem`` is ``length`` or ``digest`` where a record does not keep to its
    header, ``truncated`` where the archive ends within it, and ``unreadable``
    for a stretch that holds no record.
    """
    at, lost = 0, False
    while at < len(archive):
        if archive[at] == 0:  # padding between members
            at += 1
            continue
        member = Member(archive, at)
        try:
            record = _framed(member)
            while member.more():  # the end of the member has its own checksum
                member.held.clear()
        except EOFError:
            yield Record(problem="truncated")
            return
        except (zlib.error, ValueError):
            if not lost:
                yield Record(problem="unreadable")
            lost = True
            at = archive.find(GZIP_START, at + 1)
            if at < 0:
                return
            continue
        yield record
        at, lost = member.at, False


def _write(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*batch.columns):
                page_id, url, html, response_id = (x.as_py() for x in row)
                member = record_bytes(page_id, url, html, response_id, date)
                held.append(member[:-1] if member[-1] == 0 else member)
                size += len(member)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["member"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["member"])

    return run


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = dict(zip(Record._fields, [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string(), pa.string()]))
    held: list[Record] = []
    size = 0

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types.values())], names=list(types))

    for batch in batches:
        for archive in batch.column(0):
            for record in read_records(archive.as_py()):
                held.append(record)
                size += len(record.payload or b"") + 200
                if size > BATCH_BYTES:
                    yield packed()
                    held, size = [], 0
    if held:
        yield packed()


def with_responses(pages: DataFrame, revisit_from: int = 0) -> DataFrame:
    """``page_id, url, html`` (bytes) and ``response_id``: the page that holds an equal payload, if that is another.

    A payload that over a thousandth of all repeats share is looked up in a
    broadcast table, which therefore has at most a thousand rows.  So no task
    of the join that follows gets a large group of copies.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    rows = rows.withColumn("same", F.when(F.length("html") >= revisit_from, F.sha2("html", 256)))
    groups = rows.where(F.col("same").isNotNull()).groupBy("same").agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
    groups = stored(groups.where("n > 1"), "equal-payloads", narrow=True)
    repeats = groups.agg(F.sum("n")).first()[0] or 0
    large = groups.where(F.col("n") * 1000 > repeats).select("same", F.col("last").alias("large"))
    rows = rows.join(F.broadcast(large), "same", "left")
    # rows whose payload was found above are dealt by themselves
    key = F.when(F.col("large").isNull() & F.col("same").isNotNull(), F.col("same")).otherwise(F.concat(F.lit("page "), F.coalesce("page_id", F.lit(0)), F.length("html")))
    small = groups.where(F.col("n") * 1000 <= repeats).select(F.col("same").alias("key"), "last")
    found = F.coalesce("large", "last")
    return rows.withColumn("key", key).join(small, "key", "left").select(
        "page_id", "url", "html", F.when(~found.eqNullSafe(F.col("page_id")), found).alias("response_id"))


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0, date: str | None = None) -> None:
    """Write a record for each row of ``pages`` to WARC archives in ``folder``.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored.  Null
    html is an empty payload, a null url leaves the record without a target.
    Of equal payloads of at least ``revisit_from`` bytes, the page with the
    largest id is a response and the others revisit it; rows that repeat that
    id are responses too.  An empty table gives no archive.  ``date`` is when
    the pages were taken (now, if not given).
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    members = with_responses(python_ready(pages), revisit_from).mapInArrow(_write(date), "member binary")
    (members.select(F.col("member").cast("string")).write.option("lineSep", "\0")
     .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the WARC archives in ``folder``, damaged ones with their ``problem``.

    A task holds one archive at a time, so archives should stay below a
    gigabyte.  A revisit has no payload, but the length and digest of the one
    it refers to.
    """
    archives = python_ready(spark.read.format("binaryFile").load(folder)).select("content")
    return archives.mapInArrow(_read, RECORDS_SCHEMA)

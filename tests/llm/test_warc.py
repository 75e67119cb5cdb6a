"""Web archives: round trips, other readers and damaged files.  All pages are invented for the tests."""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from pathlib import Path

import pytest

from ridewire.llm import warc
from ridewire.session import new_run_dir

SCHEMA = "page_id long, url string, html string, payload string, same int"
DATE = "2026-01-01T00:00:00Z"


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    copies = [(i, f"http://a.test/{i}", "<p>copied page</p>") for i in range(100, 400)]
    return copies + [(1, None, None), (2, "http://b.test/ä b\r\nX: y", ""), (3, "http://b.test/", "é\r\n\r\nWARC/1.1\0"),
                     (4, "http://c.test/", "twice"), (5, "http://c.test/", "twice"), (5, "http://c.test/", "twice"),
                     (None, "http://d.test/", "no id"), (7, "http://e.test/", "long " * 400_000)]


@pytest.mark.parametrize("least", [0, 10])
def test_round_trip(spark, pages, least):
    folder = new_run_dir(spark, "warc-test") + "/archives"
    frame = spark.createDataFrame([(*p, "x", 1) for p in pages], SCHEMA).repartition(3)
    warc.write_archives(frame, folder, revisit_from=least)
    found = warc.read_archives(spark, folder).collect()
    last = {}
    for page_id, _, html in pages:
        last[html or ""] = max(last.get(html or "", -1), -1 if page_id is None else page_id)
    expected = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        revisit = len(data) >= least and last[html or ""] not in (-1, page_id)
        expected.append((warc.page_name(page_id), "revisit" if revisit else "response",
                         warc.page_name(last[html or ""]) if revisit else None, None if revisit else data, len(data),
                         b32encode(hashlib.sha1(data).digest()).decode(), None))
    rows = [(r.record_id, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload), r.payload_bytes, r.payload_digest, r.problem)
            for r in found]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)
    assert {r.target_uri for r in found} >= {None, "http://b.test/%C3%A4%20b%0D%0AX:%20y", "http://a.test/100"}
    # any gzip reader finds the same records
    texts = [gzip.decompress(f.read_bytes()) for f in Path(folder.replace("file:", "")).glob("part-*")]
    assert sum(t.count(b"WARC-Record-ID: ") for t in texts) == len(pages)


def member(page_id: int, payload: bytes) -> bytes:
    return warc.record_bytes(page_id, None, payload, None, DATE)


def test_damaged_archives():
    good = [member(i, b"payload %d" % i * 50) for i in range(4)]

    def problems(data: bytes) -> list:
        return [r.problem or r.record_id for r in warc.read_records(data)]

    names = [warc.page_name(i) for i in range(4)]
    assert problems(b"\0\0".join(good)) == names
    broken = bytearray(good[1])
    broken[40:60] = bytes(20)
    assert problems(good[0] + broken + good[2]) == [names[0], "unreadable", names[2]]
    assert problems(good[0] + good[1][:-20]) == [names[0], "truncated"]
    changed = gzip.compress(gzip.decompress(good[1]).replace(b"payload 1", b"payload 9"))
    longer = gzip.compress(gzip.decompress(good[2]) + b"more")
    assert problems(changed + longer + gzip.compress(b"no record\r\n\r\n") + good[3]) == ["digest", "length", "unreadable", names[3]]
    assert problems(b"") == []


def test_records_over_16_megabytes():
    from random import Random

    data = Random(1).randbytes(1 << 20) * 17
    (record,) = warc.read_records(member(1, data) + b"\0")
    assert record.payload == data and record.problem is None


def test_no_pages(spark):
    folder = new_run_dir(spark, "warc-test") + "/archives"
    warc.write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert warc.read_archives(spark, folder).count() == 0

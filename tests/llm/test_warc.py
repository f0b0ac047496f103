"""WARC archives: exact round trips, and recovery from damage done for the test."""

from __future__ import annotations

import gzip
import random

import pyarrow as pa
import pytest

from lakemarts.llm import warc
from lakemarts.llm.warc import Gap, Record

DATE = "2024-01-01T00:00:00Z"


def read(data):
    return list(warc.read_archive(pa.BufferReader(data)))


def made_up_records(n=12):
    draw = random.Random(4)
    payloads = [bytes(draw.randrange(256) for _ in range(draw.randint(0, 4000))) for _ in range(n)]
    payloads[2] = b"WARC/1.1\r\n\r\n\x1f\x8b\x08 looks like a start \r\n\r\n"
    return payloads, [warc.record(f"urn:page:{i}", f"http://a/{i}\r\nb", p, DATE) for i, p in enumerate(payloads)]


@pytest.mark.parametrize("pack", [gzip.compress, bytes], ids=["members", "plain"])
def test_undamaged_archives(pack):
    payloads, records = made_up_records()
    found = read(b"".join(map(pack, records)))
    assert [r.payload for r in found] == payloads
    assert found[0].headers["warc-target-uri"] == "http://a/0%0D%0Ab"
    assert found[-1].end == sum(len(pack(r)) for r in records)


@pytest.mark.parametrize("pack", [gzip.compress, bytes], ids=["members", "plain"])
def test_salvage_after_damage(pack):
    """Deliberately flip, cut and insert bytes: all records but the damaged ones come back."""
    payloads, records = made_up_records()
    parts = [pack(r) for r in records]
    ends = [sum(map(len, parts[: i + 1])) for i in range(len(parts))]
    draw = random.Random(5)
    for _ in range(60):
        hit = draw.randrange(len(parts))
        damaged = list(parts)
        part = damaged[hit]
        at = draw.randrange(20, len(part) - 8)
        damaged[hit] = draw.choice([part[:at] + bytes([part[at] ^ 0x55]) + part[at + 1 :], part[:at], part[:at] + b"junk" + part[at:]])
        found = read(b"".join(damaged))
        records_found = {r.headers["warc-record-id"]: r.payload for r in found if isinstance(r, Record)}
        for i, payload in enumerate(payloads):
            if i != hit:
                assert records_found[f"<urn:page:{i}>"] == payload
        gaps = [g for g in found if isinstance(g, Gap)]
        start = ends[hit] - len(parts[hit])
        assert all(start <= g.start < g.end <= start + len(damaged[hit]) for g in gaps)
        assert gaps or payloads[hit] in records_found.values()  # a changed header alone loses nothing


def test_many_records_in_one_member(monkeypatch):
    payloads, records = made_up_records()
    whole = gzip.compress(b"".join(records))
    for chunk in (warc.CHUNK, 3000):  # the smaller one makes the reader forget what it has read
        monkeypatch.setattr(warc, "CHUNK", chunk)
        found = read(whole + gzip.compress(records[0]))
        assert [r.payload for r in found] == [*payloads, payloads[0]]
        assert {(r.start, r.end) for r in found[:-1]} == {(0, len(whole))} and found[-1].start == len(whole)
        # Records damaged on purpose before packing: the others come back.
        damaged = [*records[:4], records[4][:-900], b"junk", *records[5:]]
        packed = gzip.compress(b"".join(damaged))
        *found, gap = read(packed)
        assert [r.payload for r in found] == payloads[:4] + payloads[5:]
        assert (gap.start, gap.end) == (0, len(packed))
        # The packed bytes themselves are damaged: what lies before comes back, and the next member.
        at = len(whole) * 2 // 3
        found = read(whole[:at] + b"junk, put here on purpose" + whole[at:] + gzip.compress(records[0]))
        kept = [r.payload for r in found if isinstance(r, Record)]
        assert len(kept) > 5 and kept == [*payloads[: len(kept) - 1], payloads[0]]
        assert [type(f) for f in found[-2:]] == [Gap, Record]


def test_headers_of_any_length():
    long = warc.record("urn:page:1", "http://a/" + "x" * (3 << 20), b"payload", DATE)
    next_one = warc.record("urn:page:2", None, b"", DATE)
    for data in (long + next_one, gzip.compress(long) + next_one):
        assert [r.payload for r in read(data)] == [b"payload", b""]
    wrong = next_one.replace(b"Content-Length: ", b"Content-Length: " + b"9" * 5000, 1)
    assert [type(f) for f in read(wrong + next_one)] == [Gap, Record]


def test_nothing_but_junk():
    assert read(b"") == []
    junk = bytes(range(256)) * 20 + b"WARC/1.1" + b"\x1f\x8b\x08"
    assert [(g.start, g.end) for g in read(junk)] == [(0, len(junk))]


def test_pages_come_back(spark, tmp_path):
    long = "<p>é</p>" * 40_000
    rows = [(1, "http://a/", "same"), (2, None, "same"), (3, "http://c/ x", ""), (4, "u", None), (5, "u", long), (9, "u", "same"), (None, "u", "own")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string")
    found = warc.archive_pages(pages, str(tmp_path / "new" / "folder")).collect()
    assert len(found) == len(rows)
    expected = {i: (len((h or "").encode()), warc.digest((h or "").encode())) for i, _, h in rows}
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in found} == expected
    refers = {r.page_id: (r.record_type, r.refers_to) for r in found}
    assert refers == {
        1: ("revisit", 9), 2: ("revisit", 9), 9: ("response", None), 3: ("revisit", 4), 4: ("response", None),
        5: ("response", None), None: ("response", None),
    }
    least = warc.archive_pages(pages, str(tmp_path / "least"), min_bytes=1).collect()
    assert {r.page_id: r.record_type for r in least}[3] == "response"
    assert warc.archive_pages(pages.limit(0), str(tmp_path / "none")).collect() == []


def test_gaps_are_reported_with_their_place(spark, tmp_path):
    _, records = made_up_records(3)
    parts = [gzip.compress(r) for r in records]
    (tmp_path / "a.warc.gz").write_bytes(parts[0] + b"junk, put here on purpose" + parts[1] + parts[2])
    rows = warc.read_archives(spark.createDataFrame([(str(tmp_path / "a.warc.gz"),)], "path string")).collect()
    assert [r.record_id for r in rows] == ["urn:page:0", None, "urn:page:1", "urn:page:2"]
    assert (rows[1].start, rows[1].end, rows[1].problem) == (len(parts[0]), len(parts[0]) + 25, "no record starts here")

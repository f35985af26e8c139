"""Pages through web archives and back, and archives with damaged or missing segments."""

import base64
import gzip
import hashlib
import os
import random

from pyspark.sql import functions as F

from clickwise.llm import web_archive
from clickwise.llm.web_archive import chunked, read_archive, read_records, records_of, reassemble, unchunked, write_archive

BLANK = b"\r\n\r\n"


def round_trip(spark, scratch, rows, **options):
    pages = spark.createDataFrame(rows, "id long, uri string, payload binary, target_uri string")
    write_archive(pages, f"{scratch}/archive", **options)
    return read_archive(spark, f"{scratch}/archive").collect()


def test_pages_come_back_whole_and_equal_ones_refer_to_the_last(spark, scratch):
    rng = random.Random(2)
    long = bytes(rng.randrange(256) for _ in range(100_000))  # invented bytes, not only text
    payloads = [None, b"", b"one", b"two", b"one", b"one", long, b"a\r\n\r\nWARC/1.1\r\n\r\n\r", long, BLANK * 9, b"\r\n", "é日本".encode()]
    rows = [(k, f"http://example.org/{k} ü\r\nX: y" if k % 2 else None, p and bytearray(p), "clash") for k, p in enumerate(payloads)]
    found = {int(r.id): r for r in round_trip(spark, scratch, rows, most=1000)}
    assert len(found) == len(rows)
    for k, payload in enumerate(payloads):
        payload = payload or b""
        last = max(j for j, other in enumerate(payloads) if (other or b"") == payload)
        row = found[k]
        assert row.payload_bytes == len(payload) and row.intact
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if last == k else ("revisit", str(last)))
        assert row.payload is None if last != k else bytes(row.payload) == payload


def test_repeated_rows_ids_and_null_ids_are_all_kept(spark, scratch):
    long = bytearray(b"x" * 5000)
    rows = [(1, "u", long, None), (1, "u", long, None), (1, "u", bytearray(b"y" * 5000), None), (None, None, bytearray(b"z" * 5000), None), (None, "u", long, None)]
    found = sorted((r.id or "", r.record_type, r.payload_bytes, r.intact) for r in round_trip(spark, scratch, rows, most=700))
    assert found == [("", "response", 5000, True), ("", "revisit", 5000, True)] + [("1", "response", 5000, True)] * 3


def test_an_empty_table_gives_an_empty_archive(spark, scratch):
    assert round_trip(spark, scratch, []) == []


def test_rare_payloads_refer_to_each_other_like_frequent_ones(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archive, "MOST_FREQUENT", 2)
    rows = [(k, None, bytearray(b"hot" if k % 3 else b"%d" % (k % 9)), None) for k in range(60)]
    found = {int(r.id): r.refers_to for r in round_trip(spark, scratch, rows)}
    last = {bytes(p): k for k, _, p, _ in rows}
    assert found == {k: None if last[bytes(p)] == k else str(last[bytes(p)]) for k, _, p, _ in rows}


def write(path, records):
    os.makedirs(path)
    with open(f"{path}/one.warc.gz", "wb") as file:  # each record compressed by itself, as crawlers do
        file.write(b"".join(gzip.compress(r + BLANK) for r in records))


def test_segments_in_any_order_are_joined_and_missing_ones_are_noticed(spark, scratch):
    records = {k: list(records_of(str(k), "u", b"%d" % k * 900, None, "2025-01-01T00:00:00Z", 300)) for k in range(3)}
    assert all(len(r) > 3 for r in records.values())
    mixed = records[0][::-1] + records[1][:2] + records[1][3:] + records[2]
    random.Random(3).shuffle(mixed)
    write(f"{scratch}/a", mixed)
    pages = {r.id: r for r in read_archive(spark, f"{scratch}/a").collect()}
    assert {k: r.intact for k, r in pages.items()} == {"0": True, "1": False, "2": True}
    assert bytes(pages["2"].payload) == b"2" * 900 and pages["1"].payload is None
    joined = reassemble(read_records(spark, f"{scratch}/a")).where(F.col("blocks").isNull())
    assert [r.record_id.split(":")[2] for r in joined.collect()] == ["1"]


def test_a_changed_payload_and_a_cut_archive_are_noticed(spark, scratch):
    good, bad = (next(records_of(k, None, b"text of " + k.encode(), None, "2025-01-01T00:00:00Z", 10_000)) for k in "ab")
    write(f"{scratch}/b", [good, bad.replace(b"text", b"test"), good[:-20]])
    assert sorted((r.id, r.intact) for r in read_archive(spark, f"{scratch}/b").collect()) == [("a", True), ("b", False)]


def test_chunked_framing():
    for n in (0, 1, 4095, 4096, 4097, 20_000):
        assert unchunked(chunked(b"x" * n)) == b"x" * n
    assert unchunked(b"3;name=value\r\nabc\r\n0\r\nTrailer: x\r\n\r\n") == b"abc"
    assert unchunked(b"5\r\nabc\r\n0\r\n\r\n") is None and unchunked(b"") is None

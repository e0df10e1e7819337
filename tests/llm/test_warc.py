"""Archives read back as written, with revisits of equal payloads."""

from __future__ import annotations

import base64
import hashlib

import pytest

from emporium.llm.warc import archive_pages, pack_records, read_archives, unpack_records
from tests.llm.corpus import odd_texts


def test_round_trip_with_revisits(spark):
    texts = odd_texts()
    urls = [None, "http://a.example/ü?q=1", "not a url\r\nX: y", ""]
    rows = [(i, urls[i % 4], t, "x") for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3)
    for smallest in (0, 100):
        got = {r.page_id: r for r in read_archives(archive_pages(pages, min_revisit_bytes=smallest, archive_bytes=50_000)).collect()}
        assert len(got) == len(texts)
        first = {}
        for i, text in enumerate(texts):
            data = (text or "").encode()
            response = first.setdefault(data, i) if len(data) >= smallest else i
            row = got[i]
            assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
            assert (row.record_type, row.refers_to) == (("response", None) if response == i else ("revisit", response))
            assert (None if row.payload is None else bytes(row.payload)) == (data if response == i else None)


def test_records_are_separate_frames_behind_a_dictionary():
    records = [f"header {i} common words and more common words {i * i}".encode() * 9 for i in range(500)]
    packed = pack_records(records)
    assert packed[:4] == b"\x5d\x2a\x4d\x18"
    assert list(unpack_records(packed)) == records
    few = [f"WARC/1.1 WARC-Type: response number {i}".encode() for i in range(3)]
    assert pack_records(few)[:4] == packed[:4]
    for some in (few, few[:1], [b"one"]):
        assert list(unpack_records(pack_records(some))) == some
    with pytest.raises(ValueError):
        list(unpack_records(packed[:-3]))


def test_empty_table_and_missing_ids(spark):
    schema = "page_id long, url string, html string"
    assert read_archives(archive_pages(spark.createDataFrame([], schema))).count() == 0
    rows = read_archives(archive_pages(spark.createDataFrame([(None, None, "a"), (3, None, "a"), (3, None, "a")], schema))).collect()
    assert sorted((str(r.page_id), r.record_type) for r in rows) == [("3", "response"), ("3", "response"), ("None", "revisit")]

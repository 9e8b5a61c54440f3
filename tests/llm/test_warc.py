"""Archives give back what was written; damage is noticed."""

import gzip
import hashlib
import io
import os

import pytest

from rowforge.llm.warc import archived_pages, read_archives, read_records, write_archives, write_record


def _expected(rows):
    firsts = {}
    for page_id, _, html in rows:
        data = (html or "").encode()
        if page_id is not None and len(data) >= 100:
            firsts[data] = min(page_id, firsts.get(data, page_id))
    out = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        first = firsts.get(data, page_id)
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(),
                    "response" if first == page_id else "revisit", None if first == page_id else first))
    return sorted(out, key=str)


def _result(frame):
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return sorted((tuple(r) for r in frame.select(columns).collect()), key=str)


def test_odd_pages(spark, scratch):
    long_page = "<p>é\r\n\r\n" * 200_000
    rows = [(9, "u", "x" * 100), (3, None, "x" * 100), (4, "a\r\nb", "x" * 99), (5, "", "x" * 99), (6, "u", None),
            (7, "u", ""), (8, "u", long_page), (2, "u", long_page), (None, "u", "y"), (3, None, "x" * 100),
            (None, "u", "x" * 100), (None, "u", "z" * 100), (None, "v", "z" * 100)]
    pages = spark.createDataFrame([(*row, "extra") for row in rows], "page_id long, url string, html string, digest string")
    archives = write_archives(pages, scratch, archive_bytes=50)
    back = read_archives(archives, scratch)
    assert _result(back) == _expected(rows)
    payloads = {r.page_id: r.payload for r in back.filter("record_type = 'response'").collect()}
    assert bytes(payloads[2]).decode() == long_page and bytes(payloads[6]) == b""
    for path in [r.path for r in archives.collect()]:
        assert os.path.exists(path)


def test_no_pages(spark, scratch):
    archives = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    assert read_archives(archives, scratch).count() == 0


def test_all_pages(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url", "html").collect()]
    assert _result(archived_pages(spark, sf001)) == _expected(rows)


def test_damage_is_noticed():
    payload = b"the payload"
    good = write_record(1, "u", payload, hashlib.sha256(payload).hexdigest(), None)
    assert [r.payload for r in read_records(io.BytesIO(good + good))] == [payload] * 2
    with pytest.raises(ValueError, match="digest"):
        list(read_records(io.BytesIO(write_record(1, "u", payload, "0" * 64, None))))
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(io.BytesIO(good[:-9])))
    with pytest.raises(ValueError, match="length"):
        list(read_records(io.BytesIO(gzip.compress(gzip.decompress(good) + b"more"))))

import hashlib

import pytest

from tidemark.llm.web_archive import chunked, read_archives, reassemble, run_archive_pages, unchunked, write_archives

SCHEMA = "page_id long, url string, html string, digest string"


def test_chunked_framing():
    for body in (b"", b"a", b"0\r\n\r\n" * 5000, "é".encode() * 9000):
        assert unchunked(chunked(body)) == body
    assert unchunked(b"3;x=1\r\nabc\r\n0\r\nTrailer: 1\r\n\r\n") == b"abc"


def test_pages_read_back(spark, scratch_dir):
    big = "é<p>\r\n\r\nWARC/1.1\r\n" * 3000
    rows = [(1, "http://a/\r\nx: y", "same " * 300, "x"), (9, "u", "same " * 300, "x"), (4, None, "same " * 300, "x"),
            (2, "u", "short", ""), (3, "u", "short", ""), (5, "u", None, None), (6, "u", big, None), (None, "u", "", None), (2, "u", "short", "")]
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{scratch_dir}/w", segment_bytes=10_000, records_per_file=2)
    got = {r.record_id.split(":")[2]: r for r in read_archives(spark, f"{scratch_dir}/w").collect()}
    assert sorted(got) == sorted(["", *"1234569"])
    for page, _, html, _ in rows:
        r, body = got[str(page or "")], (html or "").encode()
        assert (r.digest, r.payload_bytes) == (hashlib.sha1(body).hexdigest(), len(body))
        assert r.type == ("revisit" if page in (1, 4) else "response")
        assert r.payload == (None if page in (1, 4) else body)
        assert r.refers_to == (got["9"].record_id if page in (1, 4) else None)


def test_a_missing_segment_is_an_error(spark):
    columns = "record_id string, type string, refers_to string, digest string, number int, total long, block binary"
    rows = [("a", "response", None, "", 1, None, b"12"), ("a", "continuation", None, "", 3, 6, b"56")]
    with pytest.raises(Exception, match="segments missing"):
        reassemble(spark.createDataFrame(rows, columns)).collect()
    whole = spark.createDataFrame([*rows[::-1], ("a", "continuation", None, "", 2, None, b"34")], columns)
    assert bytes(reassemble(whole).first().block) == b"123456"


def test_archived_pages_of_the_sample(spark, tables):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{tables}/sf0.001/pages.parquet").collect()]
    largest = {}
    for page, body in pages:
        if len(body) >= 1000:
            largest[body] = max(page, largest.get(body, page))
    expected = {(page, len(body), hashlib.sha1(body).hexdigest(), *(("response", None) if largest.get(body, page) == page
                                                                   else ("revisit", largest[body]))) for page, body in pages}
    got = run_archive_pages(spark, f"{tables}/sf0.001").collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_no_pages(spark, scratch_dir):
    write_archives(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/w")
    assert read_archives(spark, f"{scratch_dir}/w").count() == 0

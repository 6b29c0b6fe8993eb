"""WARC archives: what is read back equals what was written. All pages are made up."""

import hashlib

from millrace.llm import warc

LONG = "<p>é</p>\r\n\r\n" * 20


def test_round_trip(spark, tmp_out):
    rows = [(5, "http://a/5", LONG), (3, "http://a/3\r\nX: y", LONG), (9, None, LONG), (None, "http://a/n", LONG),
            (3, "http://a/3\r\nX: y", LONG), (1, "http://b", "short"), (2, "http://c", "short"), (6, "http://d", None),
            (7, "http://e", ""), (8, "http://f", "x" * 3_000_000), (10, "http://g", "é" * 50), (11, "http://h", "é" * 50)]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, digest string")
    files = warc.write_archives(pages.repartition(3), tmp_out)
    found = warc.resolved(warc.read_archives(files)).collect()
    refers = {5: 3, 9: 3, None: 3, 11: 10}
    expected = [(k, "revisit" if k in refers else "response", refers.get(k), (h or "").encode()) for k, _, h in rows]
    assert sorted(((r.page_id, r.record_type, r.refers_to, bytes(r.payload)) for r in found), key=str) == sorted(
        expected, key=str)
    assert all(r.payload_digest == hashlib.sha256(r.payload).hexdigest() and r.payload_bytes == len(r.payload)
               for r in found)
    assert {r.url for r in found if r.page_id == 3} == {"http://a/3 X: y"}


def test_no_pages(spark, tmp_out):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, tmp_out)).collect() == []

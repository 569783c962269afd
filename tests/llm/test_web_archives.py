import base64
import hashlib

from delaycast.llm.web_archives import read_archives, write_archives

PAGES = [
    (5, "http://a/1", "<p>é</p>"), (3, "http://a/2", "<p>é</p>"), (9, None, "<p>é</p>"), (1, "http://b c", None), (2, "http://b", ""),
    (4, "http://c", "WARC/1.1\r\n\r\n\r\nContent-Length: 3\r\n\r\n"), (6, "http://d", "\n\n"), (7, "http://e", "x" * 300_000), (8, "http://f", "x" * 300_000),
]


def expected(pages, least):
    out = {}
    for page, _, html in pages:
        payload = (html or "").encode()
        first = min(p for p, _, h in pages if (h or "") == (html or ""))
        again = len(payload) >= least and first < page
        out[page] = (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if again else "response", first if again else None, None if again else html or "")
    return out


def test_archives_return_each_page(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, refers_to string")
    for least in (0, 100):
        write_archives(pages, f"{tmp_path}/{least}", "2024-05-01T00:00:00Z", least)
        rows = read_archives(spark, f"{tmp_path}/{least}").collect()
        assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.html) for r in rows} == expected(PAGES, least)
        assert len(rows) == len(PAGES)


def test_repeated_rows_get_a_record_each(spark, tmp_path):
    """Rows given twice, also two payloads under one id, and pages of a megabyte."""
    rows = [(1, "http://a", "x"), (2, "http://b", "x"), (2, "http://b", "x"), (2, "http://b", "y"), *[(i, "http://c", f"{i}" + "z" * (1 << 20)) for i in range(3, 15)]]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/twice", "2024-05-01T00:00:00Z")
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in read_archives(spark, f"{tmp_path}/twice").collect()]
    assert sorted(got, key=str) == sorted([(1, "response", None, 1), (2, "revisit", 1, 1), (2, "revisit", 1, 1), (2, "response", None, 1),
                                           *[(r[0], "response", None, len(r[2])) for r in rows[4:]]], key=str)


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none", "2024-05-01T00:00:00Z")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0

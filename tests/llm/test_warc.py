import gzip

from pyspark.sql import functions as F

from ledgerlens.llm import warc
from ledgerlens.llm.storage import new_path

PAGES = [(1, "http://a/", "same"), (2, None, "same"), (3, "http://a/ b\n", None), (4, "u", ""), (5, "u", "é<p>\r\n\r\nWARC/1.1" * 9000), (6, "v", "same"), (6, "v", "same")]


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, refers_to string")
    folder = new_path(spark, "archives")
    index = warc.write_archives(pages, folder)
    rows = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    assert index.count() == len(PAGES)
    last = {html or "": max(p for p, _, h in PAGES if (h or "") == (html or "")) for _, _, html in PAGES}
    for page_id, url, html in PAGES:
        r, payload = rows[page_id], (html or "").encode()
        first = last[html or ""]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payload), warc.digest(payload))
        assert r.record_type == ("response" if page_id == first else "revisit")
        assert bytes(r.payload) == (payload if page_id == first else b"")
        assert r.refers_to_record == (None if page_id == first else warc.record_id(first))


def test_small_payloads_can_be_kept_whole(spark):
    pages = spark.createDataFrame(PAGES[:4], "page_id long, url string, html string")
    assert warc.revisits(pages, least_bytes=5).count() == 0
    assert {tuple(r) for r in warc.revisits(pages).collect()} == {(1, 2), (3, 4)}


def test_archives_are_plain_gzip_and_reads_are_selective(spark):
    pages = spark.range(200).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.col("id").cast("string"), 500).alias("html"))
    folder = new_path(spark, "archives")
    index = warc.write_archives(pages.coalesce(1), folder)
    data = gzip.open(index.first().file).read()
    assert data.count(b"WARC/1.1\r\n") == index.where(F.col("file") == index.first().file).count()
    assert {r.page_id for r in warc.read_records(index.where("page_id % 7 = 0"), folder).collect()} == set(range(0, 200, 7))


def test_neighbouring_records_share_a_read():
    rows = [("a", 0, 10), ("a", 10, 10), ("a", 20 + warc.GAP, 5), ("a", 10**9, 5), ("b", 10**9 + 5, 5)]
    assert list(warc.ranges(rows)) == [(0, 3), (3, 4), (4, 5)]


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = new_path(spark, "archives")
    assert warc.read_records(warc.write_archives(pages, folder), folder).count() == 0

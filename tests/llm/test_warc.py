"""Pages survive the way through an archive, whatever their payloads hold."""

import hashlib
import tempfile

from lakelab.llm.warc import MAGIC, read_archive, write_archive


def test_round_trip(spark):
    # Made-up pages, some of which hold whole records or parts of them
    fake = MAGIC + "WARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    long = "<p>é" + "x" * 1500
    pages = [(1, "http://a/é\r\nb", "<p>one"), (2, None, None), (3, "u", ""), (4, "u", fake), (5, "u", "a" + fake * 3 + MAGIC),
             (6, "u", MAGIC * 4), (7, "u", long), (8, "v", long), (9, "w", long), (10, "u", "x" * 999), (11, "u", "x" * 999),
             (12, "u", "\r\n\r\n" + fake + "é" * 2000), (-5, "u", "\r\n\r\n"), (14, "u", fake + long), (15, "u", "z" * 300_000)]
    for split in ("128m", "700", "3000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            path = tempfile.mkdtemp(prefix="archive-") + "/w"
            write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), path)
            rows = {r.record_id: r for r in read_archive(spark, path).collect()}
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert set(rows) == {p[0] for p in pages}
        for page, _, html in pages:
            row, data = rows[page], (html or "").encode()
            revisit = page in (7, 8)
            assert (row.record_type, row.refers_to) == (("revisit", 9) if revisit else ("response", None))
            assert bytes(row.payload) == (b"" if revisit else data)
            assert row.payload_size == len(data) and row.declared_digest == hashlib.sha1(data).hexdigest()


def test_no_pages(spark):
    path = tempfile.mkdtemp(prefix="archive-") + "/w"
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archive(spark, path).count() == 0

"""Archives of pages against what each page should become."""

import hashlib

from encore.llm import warc


def expected(pages):
    firsts = {}
    for page_id, _, html in pages:
        body = (html or "").encode()
        if len(body) >= 100:
            firsts[body] = min(page_id, firsts.get(body, page_id))
    for page_id, _, html in pages:
        body = (html or "").encode()
        first = firsts.get(body, page_id)
        again = page_id != first
        yield page_id, len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response", first if again else None


def test_archived_pages(spark, scratch):
    # Made-up pages, some of which hold record headers that are false or even complete.
    fake = f"{warc.MAGIC}WARC-Type: response\r\nContent-Length: %d\r\n\r\n"
    bodies = [f"<p>{k}</p>" * (k % 40) for k in range(300)]
    bodies += [None, "", "é" * 60, "é" * 60, "x" * 300_000, fake % 5 + "hello\r\n\r\n", "a" + fake % 9999, fake % 0 + "\r\n\r\n" + fake % 3]
    bodies += [warc.MAGIC * 40, "tail " + fake % 4 + "tail\r\n\r\n", warc.MAGIC * 40, "\r\n\r\n"]
    pages = [(k, f"http://example.org/{k}", body) for k, body in enumerate(bodies)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    frame.repartition(3).write.parquet(f"{scratch}/pages.parquet")
    for size in (None, "20000"):
        if size:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            found = [tuple(r) for r in warc.archived_pages(spark, scratch).collect()]
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert sorted(found) == sorted(expected(pages))
    frame.limit(0).write.parquet(f"{scratch}/none/pages.parquet")
    assert warc.archived_pages(spark, f"{scratch}/none").count() == 0


def test_reading_stops_at_damage(spark, scratch):
    record = lambda k, body: f"{warc.MAGIC}WARC-Record-ID: <urn:page:{k}>\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n"
    text = record(1, "one") + record(2, "two").replace("Content-Length: 3", "Content-Length: x") + record(3, "three")
    spark.createDataFrame([(text[:-1],)], "value string").write.option("lineSep", "\n").text(f"{scratch}/damaged")
    assert [bytes(r.payload) for r in warc.read_archives(spark, f"{scratch}/damaged").collect()] == [b"one"]

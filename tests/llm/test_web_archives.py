"""Round trip of pages through web archives, on made-up pages."""

import hashlib

from logtide.llm import warc


def test_pages_come_back(spark, tmp_path):
    same, big = "<p>same</p>" * 100, "é" * 200_000
    rows = [(1, "http://a/1", same), (2, "http://a/2 x\r\n", same), (3, None, same), (4, "http://b", None), (5, "http://b", ""),
            (6, "u", "short"), (7, "u", "short"), (8, "u", big), (None, "u", "<p>none</p>"), (9, "u", "\r\n\r\nWARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    chunks = warc.read_chunks(warc.archive_pages(pages, f"file://{tmp_path}")).collect()
    held: dict = {}
    for c in sorted(chunks, key=lambda c: c["chunk"]):
        assert c["start"] == len(held.get(c["page_id"], b""))
        held[c["page_id"]] = held.get(c["page_id"], b"") + bytes(c["data"])
        assert c["digest_so_far"] == hashlib.sha1(held[c["page_id"]]).hexdigest()
        assert len(c["data"]) <= warc.CHUNK_BYTES
    ends = {c["page_id"]: c for c in chunks if c["last"]}
    assert len(ends) == len(rows)
    for key, _, html in rows:
        payload, end = (html or "").encode(), ends[key]
        revisits = key in (1, 2)
        assert (end["payload_bytes"], end["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (end["record_type"], end["refers_to"]) == (("revisit", 3) if revisits else ("response", None))
        assert held[key] == (b"" if revisits else payload)


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.read_chunks(warc.archive_pages(pages, f"file://{tmp_path}")).count() == 0

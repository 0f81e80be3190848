from __future__ import annotations

import hashlib

from encore.llm import warc

BIG = "<p>" + "x" * 2000
PAGES = [(1, "http://a.org/", BIG), (2, "http://b.org/\r\nX: y", BIG), (9, None, BIG), (3, "http://c.org/", "é" * 499),
         (4, "http://d.org/", "é" * 499), (5, "u", None), (6, "u", ""), (7, "u", "é" * 500), (8, "u", "é" * 500),
         (10, "long", "z" * 3_000_000)]


def test_archive_gives_back_every_record(spark, folder):
    df = spark.createDataFrame([(*p, b"clash") for p in PAGES], "page_id long, url string, html string, payload binary")
    warc.write_archive(df.repartition(4), folder)
    records = warc.read_archive(spark, folder)
    got = {r["page_id"]: r for r in warc.describe_records(records).collect()}
    raw = {r["page_id"]: bytes(r["record"]) for r in records.collect()}
    assert len(got) == len(PAGES)
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        owner = max(p for p, _, h in PAGES if (h or "") == (html or ""))
        revisit = len(payload) >= 1000 and owner != page_id
        r = got[page_id]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", owner) if revisit else ("response", None))
        head, _, block = raw[page_id].partition(b"\r\n\r\n")
        length = int(head.rpartition(b"Content-Length: ")[2])
        assert block[length:] == b"\r\n\r\n" and block[:length].endswith(b"\r\n\r\n" + (b"" if revisit else payload))
        assert (b"WARC-Target-URI" in head) == (url is not None)
    assert spark.read.parquet(f"{folder}/payloads").count() == len({h or "" for _, _, h in PAGES})


def test_repeated_pages_and_an_empty_table(spark, folder):
    df = spark.createDataFrame([(1, "u", BIG)] * 3, "page_id long, url string, html string")
    warc.write_archive(df, folder + "/twice")
    assert [r["record_type"] for r in warc.describe_records(warc.read_archive(spark, folder + "/twice")).collect()] == ["response"] * 3
    warc.write_archive(df.limit(0), folder + "/none")
    assert warc.read_archive(spark, folder + "/none").count() == 0

import base64
import gzip
import hashlib
import re
from pathlib import Path

from cdrlens.llm import warc


def archive(spark, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string, archive string")
    folder, index = warc.write_archives(pages, "2026-01-07T12:00:00Z", **options)
    return index, warc.read_records(folder, index)


def test_every_page_comes_back_with_its_first_copy(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 4000)
    monkeypatch.setattr(warc, "RANGE_BYTES", 2000)
    texts = ["<p>one</p>", "<p>été\r\n\r\nWARC/1.1\r\n日本</p>", "", None, "x" * 100_000, "<p>one</p>"]
    rows = [(i, f"http://h/{i % 7}?a b", texts[i % 6], "d", "a") for i in range(60)] + [(None, None, "<p>one</p>", None, None), (None, None, "alone", None, None)]
    index, records = archive(spark, rows)
    found = sorted(records.collect(), key=str)
    assert len(found) == len(rows) and index.select("archive").distinct().count() > 3
    smallest = {"<p>one</p>": 0, texts[1]: 1, "": 2, texts[4]: 4, "alone": None}
    by_id = {r["page_id"]: r for r in found if r["page_id"] is not None}
    for page, _, html, *_ in rows[:60]:
        payload, first, r = (html or "").encode(), smallest[html or ""], by_id[page]
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r["payload_bytes"] == len(payload)
        assert (r["record_type"], r["refers_to"]) == (("response", None) if page == first else ("revisit", first))
        assert r["payload"] is None if r["refers_to"] is not None else bytes(r["payload"]) == payload
    assert {(r["record_type"], r["refers_to"]) for r in found if r["page_id"] is None} == {("response", None), ("revisit", 0)}


def test_selected_records_small_payloads_and_repeated_rows(spark):
    rows = [(1, "u", "same", "", ""), (2, "v", "same", "", ""), (2, "v", "same", "", ""), (3, "w", "a longer page", "", ""), (4, "w", "a longer page", "", "")]
    index, records = archive(spark, rows, min_revisit_bytes=5)
    assert sorted((r["page_id"], r["record_type"]) for r in records.collect()) == [
        (1, "response"), (2, "response"), (2, "response"), (3, "response"), (4, "revisit"),
    ]
    index, records = archive(spark, [])
    assert index.count() == records.count() == 0


def test_neighbouring_records_are_read_together():
    near = [(0, 0, 100), (0, 100, 50), (0, 150 + warc.RANGE_GAP, 10), (0, 10**7 + warc.RANGE_GAP, 5), (1, 0, 10**8), (1, 10**8, 1)]
    assert [(a, len(spans)) for a, spans in warc._ranges(iter(near))] == [(0, 3), (0, 1), (1, 1), (1, 1)]


def test_many_tasks_read_one_archive(spark):
    pages = spark.createDataFrame([(i, f"http://h/{i}", str(i) * 3000) for i in range(200)], "page_id long, url string, html string")
    folder, index = warc.write_archives(pages, "2026-01-07T12:00:00Z")
    assert index.select("archive").distinct().count() == 1
    readers = warc.read_records(folder, index, task_bytes=3_000).selectExpr("spark_partition_id() AS task").distinct().count()
    assert readers > 5


def test_archives_are_plain_gzip_files(spark):
    pages = spark.createDataFrame([(i, f"http://h/{i}", f"<p>été {i}</p>") for i in range(20)], "page_id long, url string, html string")
    folder, _ = warc.write_archives(pages, "2026-01-07T12:00:00Z")
    text = b"".join(gzip.decompress(path.read_bytes()) for path in Path(folder.removeprefix("file:")).glob("archive=*/part-*")).decode()
    assert re.findall(r"<p>été (\d+)</p>\r\n\r\n(?=WARC/1.1|$)", text) == [str(i) for i in range(20)]


def test_registered_query_returns_every_page_with_its_digest(spark, scratch):
    rows = [(7, "u", "same"), (3, "v", "same"), (5, None, None), (9, "w", "")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    digest = lambda text: base64.b32encode(hashlib.sha1(text).digest()).decode()
    found = warc.archived_pages(spark, scratch).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, found.collect())) == [
        (3, 4, digest(b"same"), "response", None),
        (5, 0, digest(b""), "response", None),
        (7, 4, digest(b"same"), "revisit", 3),
        (9, 0, digest(b""), "revisit", 5),
    ]

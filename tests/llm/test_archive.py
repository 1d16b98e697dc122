import hashlib
import os
from datetime import datetime, timedelta, timezone

import pytest
import zstandard

from orderlens.llm import archive


def test_archive_round_trip(spark, scratch):
    body = "<p>größer</p>\r\n\r\n" * 20
    pages = [(5, "http://a/ b", body), (3, "u", body), (9, None, body), (3, "u", body), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (7, "u", ""), (8, "u\nv", "x" * 3_000_000)]
    folder = f"{scratch}/archive"
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), folder)
    rows = archive.read_archive(spark, folder).collect()
    got = sorted((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in rows)
    want = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        again = data == body.encode() and page_id != 3
        want.append((page_id, "revisit" if again else "response", 3 if again else None, len(data), hashlib.sha256(data).hexdigest()))
    assert got == sorted(want)
    assert {r.page_id: bytes(r.payload) for r in rows if r.record_type == "response"} == {i: (h or "").encode() for i, _, h in pages if i not in (5, 9)}


def test_any_reader_can_decompress_a_file_with_its_own_dictionary(spark, scratch):
    pages = [(i, f"http://x/{i}", f"<html><body>page {i} of many, with much in common</body></html>" * 3) for i in range(300)]
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{scratch}/one")
    for name in os.listdir(f"{scratch}/one"):
        if name.startswith("part-"):
            data = open(f"{scratch}/one/{name}", "rb").read()
            assert data[:4] == archive.DICTIONARY_MAGIC.to_bytes(4, "little")
            size = int.from_bytes(data[4:8], "little")
            reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]) if size else None)
            text = reader.stream_reader(data[8 + size :], read_across_frames=True).read()
            assert text.count(b"WARC/1.1\r\n") == text.count(b"WARC-Type: response") > 0


def test_a_full_file_is_followed_by_another(spark, scratch):
    made_up = [(i, f"http://x/{i}", hashlib.sha512(str(i).encode()).hexdigest() * 40) for i in range(500)]
    pages = spark.createDataFrame(made_up, "page_id long, url string, html string").coalesce(1)
    archive.write_archive(pages, f"{scratch}/many", file_bytes=100_000, written_at=datetime(2025, 1, 31, 13, tzinfo=timezone(timedelta(hours=1))))
    files = [f"{scratch}/many/{n}" for n in os.listdir(f"{scratch}/many") if n.startswith("part-")]
    sizes = sorted(os.path.getsize(f) for f in files)
    assert len(files) > 1 and sizes[-1] < 110_000 and all(s >= 100_000 for s in sizes[1:])
    assert {r.page_id: bytes(r.payload).decode() for r in archive.read_archive(spark, f"{scratch}/many").collect()} == {i: h for i, _, h in made_up}
    for f in files:
        for record in archive._frames(open(f, "rb").read()):
            assert archive.parse_record(record)[0]["WARC-Date"] == "2025-01-31T12:00:00Z"


def test_payloads_stay_where_they_are_read(spark, scratch):
    pages = spark.createDataFrame([(i, "u", "x" * 200) for i in range(20)], "page_id long, url string, html string")
    pages.write.parquet(f"{scratch}/pages")
    plan = archive.with_references(spark.read.parquet(f"{scratch}/pages"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_an_empty_table_gives_an_archive_without_records(spark, scratch):
    archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/empty")
    assert archive.read_archive(spark, f"{scratch}/empty").count() == 0


def test_a_file_that_breaks_off_is_reported():
    data = zstandard.ZstdCompressor().compress(b"some text" * 100)
    with pytest.raises(ValueError):
        list(archive._frames(data[:-3]))

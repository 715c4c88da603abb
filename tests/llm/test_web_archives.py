import base64
import gzip
import hashlib

from wattlens.llm.web_archives import format_record, page_archives, payload_digest, read_archives, salvage, write_archives


def expected_rows(pages):
    largest = {}
    for page_id, html in pages:
        largest[html or ""] = max(page_id, largest.get(html or "", page_id))
    for page_id, html in pages:
        payload = (html or "").encode()
        first = largest[html or ""] == page_id
        yield (page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
               "response" if first else "revisit", None if first else largest[html or ""])


def test_job_on_pages(spark, sf_dir):
    pages = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "html").collect()]
    found = page_archives(spark, sf_dir).collect()
    assert sorted(map(tuple, found)) == sorted(expected_rows(pages))


def test_copies_nulls_and_long_payloads(spark, tmp_path):
    html = [None, "", "é<p>", "é<p>", "WARC/1.1\r\n\r\n", "x" * 3_000_000, "é<p>", "\r\n\r\n"]
    rows = [(i, "http://a/b c\r\nd" if i else None, h, "extra") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, sha1 string")
    names = write_archives(pages, str(tmp_path / "a"))
    found = read_archives(spark, str(tmp_path / "a"), names, with_payload=True).collect()
    got = sorted((int(r.record_id[10:-1]), r.payload_bytes, r.payload_digest, r.record_type,
                  int(r.refers_to[10:-1]) if r.refers_to else None) for r in found)
    assert got == sorted(expected_rows([(i, h) for i, h in enumerate(html)]))
    stored = {int(r.record_id[10:-1]): bytes(r.payload).decode() for r in found if r.record_type == "response"}
    assert stored == {1: "", 4: html[4], 5: html[5], 6: html[6], 7: html[7]}
    assert read_archives(spark, str(tmp_path / "a"), write_archives(pages.limit(0), str(tmp_path / "b"))).count() == 0


def test_salvage_of_damaged_archives():
    # The damage below is made for the test.
    records = [format_record(i, "u", b"payload %d" % i * 50, payload_digest(b"payload %d" % i * 50), None, "d") for i in range(6)]
    damaged = bytearray(records[2])
    damaged[len(damaged) // 2] ^= 0xFF
    wrong = format_record(9, "u", b"other", payload_digest(b"payload"), None, "d")
    plain = gzip.decompress(records[4])
    data = b"junk" + records[0] + records[1][:-20] + bytes(damaged) + records[3] + wrong + plain + plain[:150] + records[5] + records[0][:30]
    found = list(salvage(memoryview(data)))
    assert [r["warc-record-id"] for r in found if "problem" not in r] == [f"<urn:page:{i}>" for i in (0, 3, 4, 5)]
    gaps = [(r["start"], r["end"]) for r in found if "problem" in r]
    cover = sorted([(r["start"], r["end"]) for r in found])
    assert len(gaps) == 5 and cover[0][0] == 0 and cover[-1][1] == len(data)
    assert all(a[1] == b[0] for a, b in zip(cover, cover[1:]))
    assert list(salvage(memoryview(b""))) == []

"""Pages survive the round trip through archives; broken archives are refused.  All pages are made up for the test."""

import gzip
import io

import pytest

from relform.llm import warc

PAGES = [(1, "http://a/", "<p>é</p>"), (2, "http://b/\r\nX: y", "<p>é</p>"), (3, None, None), (4, "u", ""), (0, "v", "<p>é</p>"),
         (0, "v", "<p>é</p>"), (None, "n", "<p>é</p>"), (None, "m", "only"), (None, "m", "only"), (9, "big", "x\r\n\r\n" * 700_000)]


def test_round_trip(spark, tmp_path):
    folder = f"file://{tmp_path}/archives"
    pages = spark.createDataFrame([(*p, "z") for p in PAGES], "page_id bigint, url string, html string, digest string")
    written = warc.write_archives(pages, folder, most_bytes=500)
    assert written.agg({"n_records": "sum"}).first()[0] == len(PAGES)
    got = warc.read_archives(written, folder).collect()
    first = {"<p>é</p>": 0, "": 3}
    expected = []
    for page_id, _, html in PAGES:
        html = html or ""
        target = first.get(html, page_id)
        revisit = page_id != target
        expected.append((page_id, warc.payload_digest(html.encode()), len(html.encode()), "revisit" if revisit else "response",
                         target if revisit else None, None if revisit else html.encode()))
    rows = [(r["page_id"], r["payload_digest"], r["payload_bytes"], r["record_type"], r["refers_to"],
             None if r["payload"] is None else bytes(r["payload"])) for r in got]
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_empty_table(spark, tmp_path):
    written = warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path))
    assert warc.read_archives(written, str(tmp_path)).count() == 0


def test_each_record_is_a_member_and_damage_is_found():
    one = warc.write_record(1, "u", b"hello", warc.payload_digest(b"hello"), None)
    two = warc.write_record(2, "u", b"hello", warc.payload_digest(b"hello"), 1)
    assert gzip.decompress(one).startswith(b"WARC/1.1\r\n")
    assert [h["warc-type"] for h, _ in warc.read_records(io.BytesIO(one + two))] == ["response", "revisit"]
    # Deliberately corrupted archives.
    for broken in (one[:-9], one + two[:50], gzip.compress(gzip.decompress(one).replace(b"hello", b"hallo")),
                   gzip.compress(gzip.decompress(one) + b"more"), b"plain text"):
        with pytest.raises(warc.WarcError):
            list(warc.read_records(io.BytesIO(broken)))

"""Archives keep every record, and the reader skips what nobody asked for."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest

from partnerbook.llm import warc
from partnerbook.llm.warc import read_archives, with_revisits, write_archives
from partnerbook.session import run_folder


@pytest.fixture(scope="module")
def archive(spark):
    # Made-up pages, one with a record boundary in its text and one with a broken address.
    long, tricky = b"x" * 1200, b"\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    pages = [(1, "http://a", long), (2, "http://b c\r\nX: 1", long), (3, None, b""), (4, "http://d", None)]
    pages += [(5, "http://e", tricky), (6, "http://f", b"y" * 999), (7, "http://g", b"y" * 999), (9, "", long)]
    path = run_folder(spark, "archives")
    frame = spark.createDataFrame(pages, "page_id long, target_uri string, payload binary")
    write_archives(with_revisits(frame), path)
    return pages, path


def test_round_trip(spark, archive):
    pages, path = archive
    found = {r.record_id: r for r in read_archives(spark, path).collect()}
    assert len(found) == len(pages)
    for page_id, _, payload in pages:
        row = found[f"urn:page:{page_id}"]
        assert row.payload_digest == hashlib.sha1(payload or b"").hexdigest()
        assert row.payload_length == len(payload or b"")
        if page_id in (1, 2):
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", "urn:page:9", None)
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload or b"")


def test_filters_reach_the_reader(spark, archive):
    revisits = read_archives(spark, archive[1], payload=False).where("record_type = 'revisit'")
    plan = revisits._jdf.queryExecution().executedPlan().toString()
    assert "Filter (" not in plan  # Spark has nothing left to filter
    assert sorted(r.record_id for r in revisits.collect()) == ["urn:page:1", "urn:page:2"]
    assert read_archives(spark, archive[1]).where("payload_length > 1000 AND record_type = 'response'").count() == 1


def test_unwanted_records_are_skipped_and_compressed_files_read():
    writer = warc.WarcWriter("file:///unused")
    row = dict.fromkeys(("target_uri", "refers_to")) | {"record_type": "response", "payload_digest": "0"}
    rows = [row | {"record_id": f"urn:page:{i}", "payload": b"ab" * i, "payload_length": 2 * i} for i in range(4)]
    data = b"".join(gzip.compress(writer.record(r)) for r in rows)
    stream = gzip.GzipFile(fileobj=io.BytesIO(data))
    kept = list(warc.records(stream, lambda r: r["record_id"] != "urn:page:2", True))
    assert [r["payload"] for r in kept] == [b"", b"abab"[:2], b"ababab"]


def test_no_pages(spark):
    path = run_folder(spark, "archives")
    empty = spark.createDataFrame([], "page_id long, target_uri string, payload binary")
    write_archives(with_revisits(empty), path)
    assert read_archives(spark, path).count() == 0

"""Test WARC I/O with round trips and by parsing the files independently of the library."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import Counter
from datetime import UTC, datetime

import duckdb
import pytest

from logloom.llm import jobs, warc
from logloom.llm.warc_format import CorruptArchiveError, RecordWriter, read_chunks
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def sha1(text: str | None) -> str:
    return hashlib.sha1((text or "").encode()).hexdigest()


def test_round_trip_with_revisits_and_edge_cases(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = generate_text(1, 30_000, "fr")
    # Synthetic page content that looks like a WARC record boundary.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    responses = [
        (9, "u9", large_html),
        (9, "u9", large_html),
        (3, "u", small_html),
        (4, "u", small_html),
    ]
    responses += [
        (5, None, None),
        (6, "a b\r\nPage-ID: 0", ""),
        (7, "ü", fake_boundary),
        (8, "u", huge_html),
    ]
    revisits = [
        (1, "u1", large_html),
        (1, "u1", large_html),
        (None, "u", large_html),
        (9, "u0", large_html),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(responses + revisits, PAGES_SCHEMA).coalesce(2)
    )

    archive_dir = str(tmp_path / "archives")
    manifest = warc.write_archives(pages, archive_dir, chunk_bytes=333, file_bytes=1000)
    chunks = warc.read_chunk_table(manifest, archive_dir, chunk_bytes=500)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    actual = warc.index_records(chunks).select(*columns).collect()

    assert manifest.count() > 2
    assert Counter(map(tuple, actual)) == Counter(
        (page_id, len((html or "").encode()), sha1(html), *record_fields)
        for rows, record_fields in (
            (responses, ("response", None)),
            (revisits, ("revisit", 9)),
        )
        for page_id, _, html in rows
    )
    [record] = chunks.filter("fields['page-id'] = '8'").collect()
    payload = b""
    for chunk in (
        chunks.filter(chunks.record_id == record.record_id)
        .sort("chunk_number")
        .collect()
    ):
        payload += chunk.data
        assert len(chunk.data) <= 500
        assert chunk.payload_end == len(payload)
        assert chunk.digest == hashlib.sha1(payload).hexdigest()
    assert payload.decode() == huge_html


def test_output_conforms_to_warc_standard(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>hi")], PAGES_SCHEMA)
    warc.write_archives(
        pages, str(tmp_path), captured_at=datetime(2024, 5, 6, tzinfo=UTC)
    )
    [archive_path] = tmp_path.glob("*.warc.gz")
    header, _, block = gzip.decompress(archive_path.read_bytes()).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ") for line in lines)

    assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2024-05-06T00:00:00Z")
    assert base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex() == sha1("<p>hi")
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        b"\r\n\r\n<p>hi\r\n\r\n"
    )
    assert int(fields["Content-Length"]) == len(block) - 4
    # The second payload is deliberately corrupted to fail the digest check.
    for payload, intact in ((b"<p>hi", True), (b"<p>ho", False)):
        content = gzip.decompress(archive_path.read_bytes()).replace(b"<p>hi", payload)
        assert [row["intact"] for row in read_chunks(io.BytesIO(content), 3)] == [
            None,
            intact,
        ]
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, str(tmp_path))


def test_oversized_record_is_streamed_with_bounded_memory():
    buffer = io.BytesIO()
    chunk = bytes(1 << 16)
    num_chunks = 1500
    tracemalloc.start()
    writer = RecordWriter(buffer)
    writer.begin({"WARC-Type": "resource"}, b"", len(chunk) * num_chunks)
    for _ in range(num_chunks):
        writer.write(chunk)
    writer.end()
    buffer.seek(0)
    bytes_read = sum(
        len(row["data"])
        for row in read_chunks(gzip.GzipFile(fileobj=buffer), len(chunk))
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == len(chunk) * num_chunks > 30 * peak_memory


# These archives are deliberately corrupt.
@pytest.mark.parametrize(
    "content",
    [
        b"<html>",
        b"WARC/1.0\r\nA: b\r\n\r\n",
        b"WARC/1.0\r\nContent-Length: 9\r\n\r\nabc",
    ],
)
def test_corrupt_archive_raises_error(content):
    with pytest.raises(CorruptArchiveError):
        list(read_chunks(io.BytesIO(content), 100))


def test_empty_table(spark, tmp_path):
    manifest = warc.write_archives(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)
    )
    assert (
        warc.index_records(warc.read_chunk_table(manifest, str(tmp_path))).collect()
        == []
    )


def test_job_matches_sql(spark, sample_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_data}/pages.parquet").to_view("pages")
        expected = connection.sql(jobs.ARCHIVED_PAGES_SQL).fetchall()
    actual = jobs.archived_pages(spark, sample_data).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)

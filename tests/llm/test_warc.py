"""Tests for writing and reading WARC archives. All pages and archives are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
import zlib
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.llm.texts import EDGE_CASE_TEXTS, make_random_text
from tests.support import assert_rows
from zonewright.llm import warc
from zonewright.llm.warc import build_page_chunks, read_records, write_warc
from zonewright.llm.warc_chunks import read_chunks, write_chunks
from zonewright.llm.warc_format import WarcRecord, read_stream, write_record

PAGE_SCHEMA = "page_id long, url string, html string"
LARGE_TEXT = "é" * 500


def sha1(text):
    return hashlib.sha1((text or "").encode()).hexdigest()


def test_chunked_payloads_round_trip_with_running_digests(frame, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        "y" * 4096,
    ]
    pages = frame(
        PAGE_SCHEMA,
        *[
            (page_id, f"http://site.example/{page_id}", text)
            for page_id, text in enumerate(texts)
        ],
    )
    original_files = write_chunks(
        build_page_chunks(pages.coalesce(1), chunk_bytes=1024),
        f"{tmp_path}/first",
        file_bytes=1000,
    )
    assert original_files.count() > 1
    copied_files = write_chunks(
        read_chunks(original_files, chunk_bytes=777), f"{tmp_path}/copy"
    )
    payloads, text_by_page = {}, {}
    for chunk in (
        read_chunks(copied_files, chunk_bytes=4096)
        .orderBy("record_id", "chunk_no")
        .collect()
    ):
        payload = payloads[chunk.record_id] = (
            payloads.get(chunk.record_id, b"") + chunk.data
        )
        assert len(chunk.data) <= 4096
        assert chunk.digest_so_far == hashlib.sha1(payload).hexdigest()
        if chunk.is_last:
            header_digest = chunk.fields["WARC-Payload-Digest"].removeprefix("sha1:")
            assert (chunk.payload_bytes, base64.b32decode(header_digest).hex()) == (
                len(payload),
                chunk.digest_so_far,
            )
            text_by_page[int(chunk.fields["Page-ID"])] = payload.decode()
    assert text_by_page == {page_id: text or "" for page_id, text in enumerate(texts)}


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_large_duplicates_become_revisit_records_of_max_page_id(
    frame, tmp_path, monkeypatch, configure, broadcast_rows
):
    monkeypatch.setattr(warc, "_MAX_BROADCAST_ROWS", broadcast_rows)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    small_text = "s" * 999
    pages = frame(
        PAGE_SCHEMA,
        (9, "u", LARGE_TEXT),
        (10, "u", LARGE_TEXT),
        (2, "v", LARGE_TEXT),
        (3, "u", small_text),
        (4, "u", small_text),
    )
    records = read_records(write_warc(pages, str(tmp_path)))
    assert_rows(
        records.select(
            "page_id",
            "record_type",
            "refers_to_page",
            "payload_bytes",
            "payload_digest",
        ),
        ("10", "response", None, 1000, sha1(LARGE_TEXT)),
        ("9", "revisit", "10", 1000, sha1(LARGE_TEXT)),
        ("2", "revisit", "10", 1000, sha1(LARGE_TEXT)),
        ("3", "response", None, 999, sha1(small_text)),
        ("4", "response", None, 999, sha1(small_text)),
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert decompressed.count(LARGE_TEXT.encode()) == 1


def test_handles_nulls_duplicates_line_breaks_and_column_name_collisions(
    frame, tmp_path
):
    rows = [
        (1, None, None),
        (2, "a\r\nWARC-Type: x", LARGE_TEXT),
        (2, "a\r\nWARC-Type: x", LARGE_TEXT),
        (None, "b", LARGE_TEXT),
    ]
    pages = frame(
        f"{PAGE_SCHEMA}, digest string, size string",
        *[(*row, "mine", "mine") for row in rows],
    )
    records = read_records(write_warc(pages, str(tmp_path)))
    assert_rows(
        records.select(
            "page_id", "url", "record_type", "refers_to_page", "payload_bytes"
        ),
        ("1", "about:blank", "response", None, 0),
        *[("2", "a%0D%0AWARC-Type: x", "response", None, 1000)] * 2,
        (None, "b", "revisit", "2", 1000),
    )


def test_empty_input_writes_no_records_and_existing_output_raises(frame, tmp_path):
    assert read_records(write_warc(frame(PAGE_SCHEMA), str(tmp_path))).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(frame(PAGE_SCHEMA, (1, "u", "x")), str(tmp_path))


@pytest.mark.parametrize("missing", [0, 1, 2])
def test_rejects_record_with_missing_chunk(frame, tmp_path, missing):
    chunks = build_page_chunks(frame(PAGE_SCHEMA, (1, "u", "abc")), chunk_bytes=1)
    with pytest.raises(
        PythonException, match="missing or out of order|2 bytes instead of 3"
    ):
        write_chunks(chunks.filter(f"chunk_no <> {missing}"), str(tmp_path))


def test_ignores_orphan_files_from_failed_attempt(frame, tmp_path):
    output_dir = tmp_path / "100% of a crawl"
    files = write_warc(frame(PAGE_SCHEMA, (1, "u", "text")), str(output_dir))
    (output_dir / "lost.warc.gz").write_bytes(
        next(output_dir.glob("*.warc.gz")).read_bytes()
    )
    assert read_records(files).count() == 1


def test_each_record_is_a_gzip_member_with_mandatory_fields(frame, tmp_path):
    write_warc(
        frame(
            PAGE_SCHEMA,
            (1, "u", make_random_text(1, 50)),
            (2, "v", make_random_text(2, 50)),
        ).coalesce(1),
        str(tmp_path),
    )
    data = next(tmp_path.glob("*.warc.gz")).read_bytes()
    member_count = 0
    while data:
        decompressor = zlib.decompressobj(31)
        header, _, block = decompressor.decompress(data).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().splitlines()[1:])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and {"WARC-Type", "WARC-Record-ID", "WARC-Date"} <= fields.keys()
        )
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        data = decompressor.unused_data
        member_count = member_count + 1
    assert member_count == 2


def test_reads_uncompressed_third_party_archive(frame, tmp_path):
    file = Path(tmp_path, "other.warc")
    file.write_bytes(
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <a>\r\nContent-Length: 4\r\n\r\na: b\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type:\r\n revisit\r\nWARC-Refers-To: <gone>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    records = read_records(frame("path string", (file.as_uri(),)))
    assert_rows(
        records.select("record_type", "payload_bytes"),
        ("warcinfo", 4),
        ("revisit", None),
    )


@pytest.mark.parametrize(
    "data",
    [b"<html>", b"WARC/1.1\r\n\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"],
)
def test_corrupt_archive_raises(data):
    with pytest.raises(ValueError):
        list(read_stream(io.BytesIO(data), 4))


def test_streams_large_record_with_bounded_memory():
    chunk = bytes(1 << 16)
    num_chunks = 1000
    archive = io.BytesIO()
    tracemalloc.start()
    write_record(
        archive, WarcRecord({}, b"", num_chunks * len(chunk), [chunk] * num_chunks), 1
    )
    archive.seek(0)
    sizes = [
        sum(map(len, record.chunks))
        for record in read_stream(gzip.GzipFile(fileobj=archive), len(chunk))
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [num_chunks * len(chunk)] and peak_bytes < 30 * len(chunk)

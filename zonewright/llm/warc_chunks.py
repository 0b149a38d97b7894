"""Read and write WARC archives as a chunk table, so that no row or task has to hold a whole payload in memory.

Each row is one chunk of a record: ``record_id``, zero-based ``chunk_no``, ``is_last``, the record's ``payload_bytes``
and the chunk's ``data``. The first and last chunks also include the header ``fields``, and the first ``http_head``.
An empty payload has one empty chunk. Executors open the files directly, on any file system that Arrow supports.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonewright.llm.warc_format import WarcRecord, read_stream, write_record
from zonewright.sources.folders import Folder
from zonewright.sources.layout import Layout

CHUNK_BYTES = 1 << 16
TARGET_FILE_BYTES = 1 << 30

_WRITTEN_COLUMNS = (
    "record_id",
    "chunk_no",
    "is_last",
    "payload_bytes",
    "fields",
    "http_head",
    "data",
)
_READ_SCHEMA = """
    record_id string, chunk_no long, is_last boolean, payload_bytes long, fields map<string, string>,
    http_head binary, data binary, digest_so_far string, path string
"""
_MANIFEST = "manifest"
_MANIFEST_COLUMNS = "path string, records long, bytes long"
_GZIP_MAGIC = b"\x1f\x8b"
_BUFFER_BYTES = 1 << 20
_BYTES_PER_BATCH = 4 << 20


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path (a URI without percent-encoding) to an Arrow file system and path."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[WarcRecord]:
    rows = (
        row
        for batch in batches
        for i in range(0, len(batch), 64)
        for row in batch.slice(i, 64).to_pylist()
    )

    def iter_chunks(first: dict) -> Iterator[bytes]:
        for chunk_no, row in zip(count(), chain([first], rows)):
            if (row["record_id"], row["chunk_no"]) != (first["record_id"], chunk_no):
                raise ValueError(
                    f"chunk {chunk_no} of record {first['record_id']} is missing or out of order"
                )
            yield row["data"]
            if row["is_last"]:
                return

    for first in rows:
        yield WarcRecord(
            dict(first["fields"] or ()),
            first["http_head"] or b"",
            first["payload_bytes"],
            iter_chunks(first),
        )


def write_chunks(
    chunks: DataFrame,
    folder: str,
    file_bytes: int = TARGET_FILE_BYTES,
    gzip_level: int = 1,
) -> DataFrame:
    """Stream a chunk table into gzipped archives of about ``file_bytes`` each, and return :func:`list_archive_files`.

    A record's chunks must be contiguous and in order within one partition, or the job fails.

    Each task attempt writes uniquely named files, and Spark commits a manifest of those from successful attempts, so
    losing an executor never drops or duplicates records. The write fails if the folder already has a manifest.
    """
    folder = Folder(chunks.sparkSession, folder).path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, base_dir), records = _resolve_path(folder), _iter_records(batches)
        while first_record := next(records, None):
            filename = f"{uuid.uuid4().hex}.warc.gz"
            fs.create_dir(base_dir)
            with fs.open_output_stream(
                f"{base_dir}/{filename}", compression=None, buffer_size=_BUFFER_BYTES
            ) as stream:
                for record_count, record in enumerate(
                    chain([first_record], records), start=1
                ):
                    write_record(stream, record, gzip_level)
                    if (file_size := stream.tell()) >= file_bytes:
                        break
            yield pa.record_batch(
                {
                    "path": [f"{folder}/{filename}"],
                    "records": [record_count],
                    "bytes": [file_size],
                }
            )

    Layout().write(
        chunks.select(*_WRITTEN_COLUMNS).mapInArrow(write_partition, _MANIFEST_COLUMNS),
        f"{folder}/{_MANIFEST}",
    )
    return list_archive_files(chunks.sparkSession, folder)


def list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path``, ``records`` and ``bytes`` of each archive :func:`write_chunks` committed in ``folder``."""
    return spark.read.schema(_MANIFEST_COLUMNS).parquet(f"{folder}/{_MANIFEST}")


def _read_file_chunks(path: str, chunk_bytes: int, with_data: bool) -> Iterator[dict]:
    fs, fs_path = _resolve_path(path)
    with io.BufferedReader(
        fs.open_input_stream(fs_path, compression=None), _BUFFER_BYTES
    ) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if raw.peek(2).startswith(_GZIP_MAGIC)
            else raw
        )
        for record in read_stream(stream, chunk_bytes):
            digest, bytes_read = hashlib.sha1(), 0
            for chunk_no, chunk in enumerate(record.chunks):
                digest.update(chunk)
                bytes_read += len(chunk)
                yield {
                    "record_id": record.field("WARC-Record-ID"),
                    "chunk_no": chunk_no,
                    "is_last": bytes_read == record.size,
                    "payload_bytes": record.size,
                    "fields": (
                        record.fields
                        if chunk_no == 0 or bytes_read == record.size
                        else None
                    ),
                    "http_head": (
                        record.http_head if chunk_no == 0 and with_data else None
                    ),
                    "data": chunk if with_data else None,
                    "digest_so_far": digest.hexdigest(),
                    "path": path,
                }


def read_chunks(
    files: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True
) -> DataFrame:
    """Read the plain or gzipped archive at each absolute ``path`` into a chunk table. A corrupt file fails the job.

    Each row also has its source ``path`` and ``digest_so_far``, the running hex SHA-1 of the payload through that
    chunk. If ``with_data`` is false, sizes and digests are still computed but ``data`` and ``http_head`` are null.
    """
    schema = StructType.fromDDL(_READ_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in _read_file_chunks(path, chunk_bytes, with_data):
                buffer.append(row)
                buffered_bytes += 1024 + len(row["data"] or b"")
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    paths = files.select("path").dropna()
    return paths.repartition(max(1, paths.count())).mapInArrow(read_partition, schema)

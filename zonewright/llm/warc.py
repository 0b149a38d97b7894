"""Write web pages as WARC records and read archives back, using a chunk table in both directions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.llm.expressions import bind_once
from zonewright.llm.warc_chunks import CHUNK_BYTES, read_chunks, write_chunks
from zonewright.operators.joins import broadcast_if_small, lookup_join
from zonewright.sources.scratch import materialize

# The profile that the WARC standard defines for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The base32 alphabets used by Spark's conv and by RFC 4648, respectively.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_MAX_BROADCAST_ROWS = 200_000


def _record_id(*columns: str) -> Column:
    """Build a deterministic, name-based UUID so that retried tasks produce the same record ids."""
    hex_digest = F.md5(F.to_json(F.array(*columns)))
    return F.regexp_replace(
        hex_digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_digest(hex_digest: str) -> Column:
    """Convert a hex SHA-1 digest to the conventional WARC format, ``sha1:<base32>``."""
    groups = [
        F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    return F.concat(F.lit("sha1:"), F.translate(F.concat(*groups), *_BASE32_DIGITS))


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``size``, ``digest`` and ``record_id`` to each page, and point ``refers_to`` at a revisit's original."""
    derived = {
        "size": F.length("payload"),
        "digest": F.sha1("payload"),
        "label": F.col("page_id").cast("string"),
    }
    records = pages.withColumns(derived).withColumn(
        "record_id", _record_id("label", "url", "digest")
    )
    by_digest = records.filter(F.col("size") >= min_revisit_bytes).groupBy("digest")
    original_id = F.max(F.struct("page_id", "record_id"))["record_id"]
    originals = by_digest.agg(original_id.alias("original"), F.count("*").alias("n"))
    originals = broadcast_if_small(
        materialize(originals.filter("n > 1").drop("n")), _MAX_BROADCAST_ROWS
    )
    return lookup_join(records, originals, "digest").withColumn(
        "refers_to", F.nullif("original", "record_id")
    )


def _build_header_fields(captured_at: datetime) -> Column:
    is_revisit = F.col("refers_to").isNotNull()
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(
            captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        ),
        "WARC-Target-URI": F.coalesce("url", F.lit("about:blank")),
        "WARC-Payload-Digest": _format_digest("digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("refers_to"),
        "Page-ID": F.col("label"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    fields = F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values()))
    return F.map_filter(fields, lambda _, value: value.isNotNull())


def _chunk_payload(payload: Column, chunk_bytes: int) -> Column:
    def split_into_chunks(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(chunk_bytes)
        )
        return F.transform(
            starts, lambda start: F.substring(data, start, F.lit(chunk_bytes))
        )

    return bind_once(payload, split_into_chunks)


def build_page_chunks(
    pages: DataFrame,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Build a chunk table with one record per row of ``page_id``, ``url`` and ``html``. Other columns are not read.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id becomes the
    response record and the others become revisit records. The id is stored in the ``Page-ID`` header field.
    A null payload is treated as empty, a null URL becomes ``about:blank``, and a null id ranks lowest. Line breaks
    in a URL are percent-encoded on write. Duplicate rows produce duplicate records.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    normalised = pages.select(
        "page_id", F.make_valid_utf8("url").alias("url"), payload.alias("payload")
    )
    stored_payload = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(
        F.lit(b"")
    )
    records = _plan_records(normalised, min_revisit_bytes).withColumn(
        "payload", stored_payload
    )
    sized = records.withColumn("payload_bytes", F.length("payload").cast("long"))
    chunks = sized.select(
        "*",
        F.posexplode(_chunk_payload(F.col("payload"), chunk_bytes)).alias(
            "chunk_no", "data"
        ),
    )
    chunk_no = F.col("chunk_no").cast("long")
    is_last = (chunk_no + 1) * chunk_bytes >= F.col("payload_bytes")
    return chunks.select(
        "record_id",
        chunk_no,
        is_last.alias("is_last"),
        "payload_bytes",
        F.when(
            (chunk_no == 0) | is_last,
            _build_header_fields(captured_at or datetime.now()),
        ).alias("fields"),
        F.when(
            chunk_no == 0, F.format_string(_HTTP_HEADER_TEMPLATE, "size").cast("binary")
        ).alias("http_head"),
        "data",
    )


def write_warc(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages to WARC archives in ``folder`` using :func:`build_page_chunks`, and return the file manifest."""
    return write_chunks(build_page_chunks(pages), folder)


def read_records(files: DataFrame) -> DataFrame:
    """Read one row per WARC record, resolving each revisit to the response that stores its payload.

    The columns are ``record_id``, ``record_type``, ``page_id`` (as a string), ``url``, ``payload_bytes``,
    ``payload_digest`` and ``refers_to_page``. Size and digest are computed from the stored bytes, not read from the
    header fields. A revisit gets those of its response, or null if the response is missing from the archives.
    """
    last_chunks = read_chunks(files, with_data=False).filter("is_last")
    fields = F.col("fields")
    records = last_chunks.withColumn(
        "fields", F.transform_keys(fields, lambda name, _: F.lower(name))
    ).select(
        "record_id",
        fields["warc-type"].alias("record_type"),
        fields["page-id"].alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        "payload_bytes",
        F.col("digest_so_far").alias("payload_digest"),
        fields["warc-refers-to"].alias("refers_to"),
    )
    records = materialize(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_cols = ["payload_bytes", "payload_digest"]
    non_revisits = records.filter(~is_revisit).drop("refers_to")
    originals = non_revisits.select(
        F.col("record_id").alias("refers_to"),
        *payload_cols,
        F.col("page_id").alias("refers_to_page"),
    )
    revisits = lookup_join(
        records.filter(is_revisit).drop(*payload_cols),
        originals.distinct(),
        "refers_to",
    )
    return non_revisits.unionByName(
        revisits.drop("refers_to"), allowMissingColumns=True
    )

"""Read and write deduplicated WARC archives, storing each payload once and its duplicates as revisit records.

Deduplication groups only the headers by payload digest. Payloads are never shuffled by digest, so a page that makes up
much of a crawl does not skew a single task.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.batches import SLICE_BYTES, Columns, materialise
from kerbline.llm.file_sets import read_file_set, write_file_set
from kerbline.llm.warc_records import format_record, parse_records
from kerbline.operators.grouping import with_group_aggregates

# The standard WARC profile for revisits with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_COPIES_PER_ROW = 4096
_RECORD_SCHEMA = """record_id string, record_type string, page_id bigint, url string, payload_digest string,
    original_record_id string, stored_bytes bigint, payload binary"""


def _prepare_captures(pages: DataFrame) -> DataFrame:
    """Return pages with their payload, its size and digest, and a ``capture`` key shared only by identical rows."""
    payloads = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    with_digest = payloads.withColumns(
        {"digest": F.sha1("payload"), "size": F.length("payload")}
    )
    return with_digest.withColumn(
        "capture", F.sha1(F.to_json(F.struct("page_id", "url", "digest")))
    )


def _explode_copies(headers: DataFrame, first: Column, last: Column) -> DataFrame:
    """Return one row per ``copy`` from ``first`` to ``last``, exploding in two steps to keep the arrays small."""
    chunks = headers.withColumn(
        "run", F.explode(F.sequence(first, last, F.lit(_COPIES_PER_ROW)))
    )
    return chunks.withColumn(
        "copy",
        F.explode(F.sequence("run", F.least(last, F.col("run") + _COPIES_PER_ROW - 1))),
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per record to write: responses with their ``payload``, revisits with their ``original``."""
    captures = _prepare_captures(pages)
    header_cols = ("capture", "page_id", "url", "digest", "size")
    headers = materialise(
        captures.groupBy(*header_cols).agg(F.count("*").alias("copies")), "warc-headers"
    )
    is_large = F.col("size") >= min_revisit_bytes
    copies = F.col("copies")
    with_original = with_group_aggregates(
        headers, ["digest"], original=F.max(F.struct("page_id", "url", "capture"))
    )
    # The number of copies of a capture to write as responses; the rest become revisits.
    stored = F.when(
        is_large, (F.col("capture") == F.col("original.capture")).cast("bigint")
    ).otherwise(copies)
    dupes = materialise(
        with_original.withColumn("stored", stored).filter("stored = 0 OR copies > 1"),
        "warc-revisits",
    )
    stored_dupes = materialise(
        dupes.filter("stored > 0").select("capture", "stored"), "warc-repeats"
    )

    single_responses = captures.join(dupes, "capture", "left_anti").withColumn(
        "copy", F.lit(1)
    )
    repeated_responses = _explode_copies(
        captures.join(stored_dupes, "capture").distinct(), F.lit(1), F.col("stored")
    )
    revisits = _explode_copies(
        dupes.filter("stored < copies"), F.col("stored") + 1, copies
    )
    return (
        single_responses.select(*header_cols, "copy", "payload")
        .union(repeated_responses.select(*header_cols, "copy", "payload"))
        .unionByName(
            revisits.select(*header_cols, "copy", "original"), allowMissingColumns=True
        )
    )


def _make_record_id(archive_id: uuid.UUID, capture_key: str, copy_number: int) -> str:
    return f"<{uuid.uuid5(archive_id, f'{capture_key}/{copy_number}').urn}>"


def _format_target_uri(url: str | None) -> str:
    return quote(url, safe=_URI_SAFE_CHARS) if url else "about:blank"


def _format_page_record(record: dict, archive_id: uuid.UUID, date: str) -> bytes:
    original = record["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(
            archive_id, record["capture"], record["copy"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(record["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(record["digest"])).decode(),
        "Page-ID": record["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(archive_id, original["capture"], 1)
        fields["WARC-Refers-To-Target-URI"] = _format_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    return format_record(
        fields, _HTTP_HEADER_TEMPLATE % record["size"] + (record["payload"] or b"")
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
) -> None:
    """Write each ``(page_id, url, html)`` row as a WARC record with generated headers to a new folder of archives.

    Among rows sharing a payload of at least ``min_revisit_bytes``, the one with the largest ``page_id`` becomes the
    response and the rest become revisits. Smaller payloads are always stored, since a revisit would save little.

    Null html is written as an empty payload, and payload size is not limited. A null url is written as ``about:blank``,
    and characters that are invalid in a URI are percent-encoded. Null ids sort lowest, and ties go to the largest url.
    Duplicate rows each get a record, but only one of them can be the response that revisits refer to. Empty input
    produces a folder with no archives. Other columns are ignored.
    """
    archive_id = uuid.uuid4()
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_file(batches: Iterator[pa.RecordBatch], stream: pa.NativeFile) -> int:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": date,
            "Content-Type": "application/warc-fields",
        }
        stream.write(
            format_record(
                fields, b"software: kerbline\r\nformat: WARC File Format 1.1\r\n"
            )
        )
        record_count = 0
        for batch in batches:
            stream.write(
                b"".join(
                    _format_page_record(record, archive_id, date)
                    for record in batch.to_pylist()
                )
            )
            record_count += len(batch)
        return record_count

    write_file_set(
        _plan_records(pages, min_revisit_bytes),
        "payload",
        folder,
        ".warc.gz",
        write_file,
        file_bytes,
    )


def _record_to_row(fields: dict[str, str], block: bytes, with_payload: bool) -> tuple:
    payload = block.partition(b"\r\n\r\n")[2]
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    if fields["warc-type"] == "response" and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"the payload of record {fields['warc-record-id']} does not match its digest"
        )
    return (
        fields["warc-record-id"],
        fields["warc-type"],
        int(fields["page-id"]) if "page-id" in fields else None,
        fields["warc-target-uri"],
        digest.hex(),
        fields.get("warc-refers-to"),
        len(payload),
        payload if with_payload else None,
    )


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records written by ``write_archives``.

    ``payload`` is null if ``with_payloads`` is false. Every stored payload is verified against its digest, and a
    mismatch raises an error.
    """

    def read_file(stream: pa.NativeFile, _record_offset: int) -> Iterator[Columns]:
        rows, batch_bytes = [], 0
        for fields, block in parse_records(stream):
            if fields["warc-type"] in ("response", "revisit"):
                rows.append(_record_to_row(fields, block, with_payloads))
                batch_bytes += len(block)
            if batch_bytes >= SLICE_BYTES:
                yield list(zip(*rows, strict=True))
                rows, batch_bytes = [], 0
        if rows:
            yield list(zip(*rows, strict=True))

    return read_file_set(spark, folder, read_file, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response on payload digest and referenced record id.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the response's page id,
    for revisits), ``url`` and ``payload`` for every record. Unmatched revisits have nulls in the response's columns.
    """
    records = materialise(records, "warc-records")
    responses = records.filter("record_type = 'response'").withColumnRenamed(
        "stored_bytes", "payload_bytes"
    )
    originals = responses.selectExpr(
        "payload_digest",
        "record_id AS original_record_id",
        "page_id AS refers_to",
        "payload_bytes",
        "payload",
    )
    revisits = records.filter("record_type = 'revisit'").drop("stored_bytes", "payload")
    resolved = revisits.join(
        originals, ["payload_digest", "original_record_id"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "payload",
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``(page_id, url, html)`` per record. Re-archiving pages from several crawls deduplicates across them."""
    return resolve_revisits(records).select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )

"""Write pages to WARC archives, and read arbitrary WARC archives into a DataFrame of records.

Each page is written as a response or revisit record, plus a request and a metadata record that
reference it through `WARC-Concurrent-To`. `captures.py` reassembles these records into captures.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from checklake.llm import storage
from checklake.llm.batches import SLICE_BYTES
from checklake.llm.skew import salted_left_join
from checklake.llm.warc_format import (
    DamagedArchive,
    HeaderFields,
    decode_records,
    compute_payload_digest,
    encode_record,
    parse_http_message,
)
from checklake.sources import files
from checklake.sources.scratch import materialize
from checklake.workers import ship_library

ARCHIVE_BYTES = 256 << 20
ROWS_PER_BATCH = 256
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, date string, target_uri string, "
    "concurrent_to array<string>, refers_to string, http_status int, http_head string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write each (`page_id`, `url`, `html`) row as a capture to a new or empty folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is
    written as a response and its duplicates as revisits. Null html becomes an empty payload, a null
    url becomes `about:blank`, and null ids sort first. Record ids are derived from the row, so rows
    identical in all three columns are written with the same ids and read back as one capture.
    Other columns are ignored. The folder's `manifest` table, committed last, lists the archives.
    """
    spark = pages.sparkSession
    ship_library(spark)
    archives_dir = storage.create_empty_folder(spark, f"{folder}/archives")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_df = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
    ).withColumn("key", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))

    # Find duplicates by digest alone, so payloads are only joined with the revisit keys.
    digests = hashed_df.where(F.length("payload") >= min_revisit_bytes).drop(
        "payload", "url"
    )
    digests = materialize(digests, "digests")
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "key"))["key"].alias("original"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
    )
    revisits = salted_left_join(digests, originals, "digest", "key").where(
        "original <> key"
    )
    revisits = materialize(revisits.select("key", "original").distinct(), "revisits")

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_archives, archives_dir, date, archive_bytes)
    captures_df = hashed_df.drop("digest").join(revisits, "key", "left")
    captures_df.mapInArrow(
        write_partition, "name string, n_pages long, bytes long"
    ).write.parquet(f"{folder}/manifest")


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read a folder's archives into one row per record, streaming each archive in a single task.

    Reads the archives listed in the manifest or, if there is none, all `*.warc` and `*.warc.gz`
    files recursively. `payload` is the body for HTTP messages and the whole block otherwise; its
    size and digest are computed from the bytes read. With `payloads=False`, response and resource
    payloads are null, which reduces downstream data volume. A corrupt archive raises
    `DamagedArchive` with its path.
    """
    ship_library(spark)
    if files.exists(spark, f"{folder}/manifest"):
        prefix = F.lit(files.qualify_path(spark, f"{folder}/archives") + "/")
        paths = spark.read.parquet(f"{folder}/manifest").select(
            F.concat(prefix, "name")
        )
    else:
        reader = spark.read.format("binaryFile").options(
            recursiveFileLookup="true", pathGlobFilter="*.{warc,warc.gz}"
        )
        paths = reader.load(folder).select("path")
    # Range partitioning gives each archive its own task, which hash partitioning would not.
    partitioned_paths = paths.toDF("path").repartitionByRange(
        max(paths.count(), 1), "path"
    )
    schema = StructType.fromDDL(RECORD_SCHEMA)
    return partitioned_paths.mapInArrow(
        partial(_read_archives, to_arrow_schema(schema), payloads), schema
    )


def _record_id(key: str, role: int = 0) -> str:
    """Build a version 8 (application-defined) UUID URN whose variant digit encodes the role."""
    return f"<urn:uuid:{key[:8]}-{key[8:12]}-8{key[13:16]}-{8 + role:x}{key[17:20]}-{key[20:]}>"


def _encode_capture(page: dict, date: str) -> bytes:
    url = quote(page["url"], URL_SAFE_CHARACTERS)
    payload = page["payload"]
    host, _, path = url.partition("//")[2].partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    http_head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_head += f"Content-Length: {len(payload)}\r\n\r\n"
    metadata = "" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n"

    def build_record(
        record_type: str, role: int, content_type: str, block: bytes, extra_fields: dict
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(page["key"], role),
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "Content-Type": content_type,
        }
        return encode_record(fields | extra_fields, block)

    mime_prefix = "application/http; msgtype="
    concurrent_to = {"WARC-Concurrent-To": _record_id(page["key"])}
    response_fields = {"WARC-Payload-Digest": f"sha1:{compute_payload_digest(payload)}"}
    if page["original"]:
        response_fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["original"]),
        }
        response = build_record(
            "revisit", 0, f"{mime_prefix}response", http_head.encode(), response_fields
        )
    else:
        response = build_record(
            "response",
            0,
            f"{mime_prefix}response",
            http_head.encode() + payload,
            response_fields,
        )
    return (
        build_record(
            "request", 1, f"{mime_prefix}request", request.encode(), concurrent_to
        )
        + response
        + build_record(
            "metadata", 2, "application/warc-fields", metadata.encode(), concurrent_to
        )
    )


def _write_archives(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    captures = (
        _encode_capture(page, date)
        for batch in batches
        for offset in range(0, len(batch), ROWS_PER_BATCH)
        for page in batch.slice(offset, ROWS_PER_BATCH).to_pylist()
    )
    capture = next(captures, None)
    while capture:
        name = storage.make_part_file_name(".warc.gz")
        n_pages = 0
        size = 0
        with storage.create(f"{folder}/{name}") as archive:
            while capture and size < archive_bytes:
                size, n_pages = size + archive.write(capture), n_pages + 1
                capture = next(captures, None)
        yield pa.record_batch({"name": [name], "n_pages": [n_pages], "bytes": [size]})


def _record_to_row(
    path: str, fields: HeaderFields, block: bytes, payloads: bool
) -> tuple:
    def get_header(name: str) -> str | None:
        return fields[name][0] if name in fields else None

    record_type = get_header("warc-type")
    is_http = (get_header("content-type") or "").lower().startswith("application/http")
    http_head, status, payload = (
        parse_http_message(block) if is_http else (None, None, block)
    )
    return (
        path,
        get_header("warc-record-id"),
        record_type,
        get_header("warc-date"),
        get_header("warc-target-uri"),
        fields.get("warc-concurrent-to", []),
        get_header("warc-refers-to"),
        status,
        http_head,
        len(payload),
        compute_payload_digest(payload),
        payload if payloads or record_type not in ("response", "resource") else None,
    )


def _read_archives(
    schema: pa.Schema, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows, strict=True)), schema)

    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        rows, buffered_bytes = [], 0
        with storage.open_stream(path) as stream:
            try:
                for fields, block in decode_records(
                    io.BufferedReader(stream, SLICE_BYTES)
                ):
                    rows.append(_record_to_row(path, fields, block, payloads))
                    buffered_bytes += len(block) + 1024
                    if buffered_bytes > SLICE_BYTES:
                        yield to_record_batch(rows)
                        rows, buffered_bytes = [], 0
            except (DamagedArchive, OSError) as error:
                raise DamagedArchive(f"{path}: {error}") from error
        if rows:
            yield to_record_batch(rows)

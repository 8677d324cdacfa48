"""Write web pages to WARC archives and read archives back, tolerating corruption.

Archives are written with Spark's built-in writer, so any storage the cluster can access is
supported, and failed or retried tasks leave no partial output.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.tables import scratch_tables
from tillbook.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    batch_by_size,
    slice_batches,
)
from tillbook.llm.warc_format import (
    Gap,
    build_record,
    gzip_member,
    format_digest,
    escape_uri,
    recover_records,
)
from tillbook.sources.storage import join_path, get_hadoop_fs_and_path

ENTRY_SCHEMA = "archive string, start long, end long, gap_reason string, fields map<string, string>, payload binary"
ENTRY_OVERHEAD_BYTES = 2048

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
NO_URL = "about:blank"


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    per_archive: int = 10_000,
) -> None:
    """Write one gzipped record per (``page_id``, ``url``, ``html``) row to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
    is stored as a response and the others as revisits that refer to it. Each task rolls over to a new
    archive after ``per_archive`` records.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Pages with a
    null id are always stored as responses. Duplicate rows produce duplicate records with the same type
    and id. Other columns are ignored, and an empty input produces no records.
    """
    spark = pages_df.sparkSession
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures_df = pages_df.select(
        "page_id",
        F.coalesce(F.make_valid_utf8("url"), F.lit(NO_URL)).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("sha1", F.unhex(F.sha1("payload")))

    def encode(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "payload"):
            lines = [
                _strip_final_zero_byte(gzip_member(_build_page_record(page, warc_date)))
                for page in batch.to_pylist()
            ]
            yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    with scratch_tables(spark, "warc-originals") as materialize:
        originals_df = materialize(
            captures_df.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("sha1")
            .agg(
                F.max(F.struct("page_id", "url")).alias("original"),
                F.min("page_id").alias("first_id"),
            )
            .where("first_id < original.page_id")
            .drop("first_id")
        )
        lines_df = map_batches(
            captures_df.join(originals_df, "sha1", "left"), encode, "line binary"
        )
        writer = lines_df.select(F.col("line").cast("string")).write.option(
            "maxRecordsPerFile", per_archive
        )
        writer.text(output_dir, compression="none", lineSep="\0")

    fs, part_glob = get_hadoop_fs_and_path(spark, join_path(output_dir, "part-*.txt"))
    for status in fs.globStatus(part_glob):
        _, archive_path = get_hadoop_fs_and_path(
            spark, status.getPath().toString().removesuffix(".txt") + ".warc.gz"
        )
        if not fs.rename(status.getPath(), archive_path):
            raise OSError(f"could not name the archive {archive_path.toString()}")


def read_archives(
    spark: SparkSession, path: str, whole_file_bytes: int = 128 << 20
) -> DataFrame:
    """Read plain or gzipped archives, returning one row per valid record or corrupt byte range (gap).

    ``archive``, ``start`` and ``end`` identify the byte range. Records have header ``fields``, keyed by
    lowercase name, and a ``payload`` with any HTTP header removed. Gaps have only a ``gap_reason``
    and serve as a log of unrecoverable data. Corruption never fails the job, and empty files produce
    no rows.

    Spark loads archives of up to ``whole_file_bytes`` into memory in full. Tasks stream larger ones
    directly from storage, so that storage must be accessible to pyarrow.
    """
    schema = to_arrow_schema(StructType.fromDDL(ENTRY_SCHEMA))

    def decode(batches: Batches) -> Batches:
        for rows in batch_by_size(
            _read_entries(batches), _estimate_entry_bytes, SLICE_BYTES
        ):
            yield pa.RecordBatch.from_pylist(rows, schema)

    files_df = spark.read.format("binaryFile").load(path)
    small_files_df = files_df.where(F.col("length") <= whole_file_bytes).select(
        "path", "content"
    )
    large_files_df = files_df.where(F.col("length") > whole_file_bytes).select(
        "path", F.lit(None)
    )
    return map_batches(small_files_df.union(large_files_df), decode, ENTRY_SCHEMA)


def extract_pages(entries_df: DataFrame) -> DataFrame:
    """Extract response and revisit records from :func:`read_archives` output, with header fields as columns.

    Revisits have the size and digest of the full payload but a null ``payload``. Page ids and revisit
    sizes come from custom fields added by :func:`write_archives`, and are null if those are missing.
    """
    return (
        entries_df.withColumn("record_type", F.col("fields")["warc-type"])
        .where("record_type IN ('response', 'revisit')")
        .selectExpr(
            "try_cast(fields['page-id'] AS long) AS page_id",
            "if(record_type = 'response', length(payload), try_cast(fields['payload-length'] AS long))"
            " AS payload_bytes",
            "substring_index(fields['warc-payload-digest'], ':', -1) AS payload_digest",
            "record_type",
            "try_cast(fields['refers-to-page-id'] AS long) AS refers_to",
            "fields['warc-target-uri'] AS url",
            "if(record_type = 'response', payload, NULL) AS payload",
        )
    )


def _build_page_record(page: dict, warc_date: str) -> bytes:
    digest = format_digest(page["sha1"])
    original = page["original"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": escape_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = HTTP_HEADER % len(page["payload"])
    if original is None or page["page_id"] in (None, original["page_id"]):
        return build_record(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest, warc_date),
        "WARC-Refers-To-Target-URI": escape_uri(original["url"]),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": original["page_id"],
        "Payload-Length": len(page["payload"]),
    }
    return build_record(fields | revisit_fields, http_header)


def _record_id(page: dict, digest: str, warc_date: str) -> str:
    """Return a deterministic id for the capture, so that any task can reference any record."""
    name = f"{page['url']} {page['page_id']} {digest} {warc_date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _strip_final_zero_byte(member: bytes) -> bytes:
    """Strip a gzip member's final zero byte, which Spark's text writer restores as the line separator.

    This is the most significant byte of the uncompressed size. It is nonzero for records of 16 MB or
    more, so those first get an empty member appended, which readers skip.
    """
    return (member if member[-1] == 0 else member + gzip_member(b""))[:-1]


def _read_entries(file_batches: Batches) -> Iterator[dict]:
    for batch in file_batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with _open_archive(path, content) as file:
                for item in recover_records(file):
                    location = {"archive": path, "start": item.start, "end": item.end}
                    if isinstance(item, Gap):
                        yield location | {"gap_reason": item.reason}
                    else:
                        yield location | {
                            "fields": item.fields,
                            "payload": item.payload,
                        }


def _open_archive(path: str, content: pa.BinaryScalar) -> BinaryIO:
    if content.is_valid:
        return io.BytesIO(content.as_py())
    fs, fs_path = FileSystem.from_uri(
        quote(path, safe=":/@").replace("s3a://", "s3://", 1)
    )
    return io.BufferedReader(fs.open_input_file(fs_path), SLICE_BYTES)


def _estimate_entry_bytes(entry: dict) -> int:
    return len(entry.get("payload", b"")) + ENTRY_OVERHEAD_BYTES

"""Read and write WARC archives with payload deduplication.

A *capture* has ``page_id``, ``url``, ``date``, ``http_headers`` and ``payload``. Among captures
with identical payloads, one becomes a response and the rest become revisit records that reference it.
Duplicate detection shuffles only headers, pre-aggregated to one per digest in each task.
"""

import gzip
import io
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm.warc_format import (
    FIELDS,
    RESPONSE,
    REVISIT,
    MalformedArchiveError,
    decode_records,
    encode_record,
)
from larder.operators.skew import Lookup
from larder.sources.files import Location
from larder.sources.scratch import materialize, temporary_scratch

RECORD_SCHEMA = """
    record_type string, record_id string, date string, url string, payload_digest string,
    refers_to_id string, refers_to_url string, refers_to_date string, page_id long,
    http_headers binary, payload binary, archive string
"""

_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 4 << 20
_BATCH_RECORDS = 256
_MAX_CONCURRENT_RENAMES = 32


def build_html_captures(
    pages: DataFrame, captured_at: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Convert ``page_id``, ``url`` and ``html`` rows to UTF-8 HTTP 200 captures. Null html gives an empty payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return pages.select(
        "page_id",
        "url",
        F.lit(captured_at).alias("date"),
        F.format_string(http_headers, F.octet_length(payload))
        .cast("binary")
        .alias("http_headers"),
        payload.alias("payload"),
    )


def deduplicate(captures: DataFrame, min_payload_bytes: int = 100) -> DataFrame:
    """Return one response or revisit record per capture, with a new record id and SHA-256 digest.

    Among duplicate payloads, the smallest ``page_id`` (nulls last) becomes the response. Ties are
    broken by date and then randomly, so exact duplicate rows also become revisits. Payloads under
    ``min_payload_bytes`` are always responses, because a reference would save no space.
    """
    http_headers, payload = (
        F.coalesce(name, F.lit(b"")).alias(name) for name in ("http_headers", "payload")
    )
    digest = F.concat(F.lit("sha256:"), F.sha2(payload, 256)).alias("payload_digest")
    record_id = F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")).alias("record_id")
    # Materialize so that a task retry cannot generate UUIDs that differ from those the revisits reference.
    records = materialize(
        captures.select(
            "page_id", "url", "date", http_headers, payload, digest, record_id
        )
    )
    originals = _find_originals(
        records.where(F.octet_length("payload") >= min_payload_bytes), "url"
    )
    joined = Lookup.of(originals.where(F.col("n_records") > 1)).join_to(
        records, ["payload_digest"], "left"
    )
    original = F.when(
        F.col("original.record_id") != F.col("record_id"), F.col("original")
    )
    return joined.withColumns(
        {
            "record_type": F.when(F.isnull(original), RESPONSE).otherwise(REVISIT),
            "refers_to_id": original["record_id"],
            "refers_to_url": original["url"],
            "refers_to_date": original["date"],
            "payload": F.when(F.isnull(original), F.col("payload")).otherwise(
                F.lit(b"")
            ),
        }
    ).select(*FIELDS, "http_headers", "payload")


def _find_originals(headers: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each digest's record count as ``n_records`` and its first header in sort order as ``original``."""
    first_header = F.min(_sortable_header(*extra_cols)).alias("original")
    return headers.groupBy("payload_digest").agg(
        first_header, F.count("*").alias("n_records")
    )


def _sortable_header(*extra_cols: str) -> Column:
    return F.struct(
        F.isnull("page_id").alias("lacks_id"),
        "page_id",
        "date",
        "record_id",
        *extra_cols,
    )


def write_archives(
    records: DataFrame, output_dir: str, records_per_archive: int = 20_000
) -> None:
    """Write the result of :func:`deduplicate` as ``.warc.gz`` files to a new ``output_dir``.

    Uses Spark's text writer, so any supported file system works and failed attempts leave no files behind.
    """

    @F.arrow_udf("binary")
    def encode_gzip_members(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_RECORDS):
                encoded = map(
                    encode_record, batch.slice(start, _BATCH_RECORDS).to_pylist()
                )
                yield pa.array(map(_strip_trailing_zero, encoded), pa.binary())

    lines = records.select(
        encode_gzip_members(F.struct(*FIELDS, "http_headers", "payload")).cast("string")
    )
    lines.write.option("maxRecordsPerFile", records_per_archive).text(
        output_dir, compression="none", lineSep="\0"
    )
    _rename_archive_files(records.sparkSession, output_dir)


def _rename_archive_files(spark: SparkSession, output_dir: str) -> None:
    """Rename the ``.txt`` output files to ``.warc.gz``. Renames are I/O-bound, so they run concurrently."""

    def rename(stem: str) -> None:
        Location(spark, f"{output_dir}/{stem}.txt").move_to(
            Location(spark, f"{output_dir}/{stem}.warc.gz")
        )

    stems = [
        name.removesuffix(".txt")
        for name in Location(spark, output_dir).child_names()
        if name.endswith(".txt")
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, stems))


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip a gzip member's final zero byte, which the text writer restores as its mandatory line separator.

    This is the high byte of the uncompressed size. At 16 MiB or more it is nonzero, so an empty member is appended.
    """
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the uncompressed or gzip archives at ``path`` with :data:`RECORD_SCHEMA`.

    Each task holds its raw archive files in memory and decompresses a few megabytes at a time. A corrupt
    archive fails the job with an error that includes its path.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                try:
                    yield from _iter_record_batches(
                        archive_path, content.as_py(), schema
                    )
                except (
                    MalformedArchiveError,
                    EOFError,
                    gzip.BadGzipFile,
                    zlib.error,
                ) as error:
                    raise MalformedArchiveError(f"{archive_path}: {error}") from error

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(parse_archives, RECORD_SCHEMA)
    )


def _iter_record_batches(
    archive_path: str, content: bytes, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )
    records, n_bytes = [], 0
    for record in decode_records(stream):
        records.append(record | {"archive": archive_path})
        n_bytes += len(record["payload"])
        if n_bytes >= _BATCH_BYTES or len(records) == _BATCH_RECORDS:
            yield pa.RecordBatch.from_pylist(records, schema)
            records, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the headers of all responses and revisits, each with the ``original`` that stores its payload.

    ``original`` has ``page_id``, ``record_id``, ``date``, and the ``payload_bytes`` and
    ``payload_sha256`` computed from the stored payload. A response is its own original. Revisits are
    joined on digest, since crawlers may omit the reference headers; unmatched revisits get a null ``original``.
    """
    metrics = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_sha256": F.sha2("payload", 256),
    }
    record_type = F.col("record_type")
    headers = materialize(
        records.where(record_type.isin(RESPONSE, REVISIT))
        .withColumns(metrics)
        .select(*FIELDS, *metrics)
    )
    responses = headers.where(record_type == RESPONSE)
    revisits = headers.where(record_type == REVISIT)
    originals = _find_originals(responses, *metrics).join(
        revisits.select("payload_digest").distinct(), "payload_digest"
    )
    resolved = Lookup.of(originals.drop("n_records")).join_to(
        revisits, ["payload_digest"], "left"
    )
    combined = responses.withColumn("original", _sortable_header(*metrics)).unionByName(
        resolved
    )
    return combined.select(
        *FIELDS, F.col("original").dropFields("lacks_id").alias("original")
    )


def restore_captures(records: DataFrame) -> DataFrame:
    """Convert responses and revisits to captures with full payloads. A revisit without an original fails the job."""
    record_type = F.col("record_type")
    responses = records.where(record_type == RESPONSE)
    revisits = materialize(records.where(record_type == REVISIT).drop("payload"))
    originals = Lookup.of(revisits.select("payload_digest").distinct()).join_to(
        responses, ["payload_digest"], "semi"
    )
    payloads = Lookup.of(
        originals.select("payload_digest", "payload").dropDuplicates(["payload_digest"])
    )
    orphan_error = F.raise_error(
        F.concat_ws(" ", F.lit("no response holds the payload of revisit"), "record_id")
    )
    restored = payloads.join_to(revisits, ["payload_digest"], "left").withColumn(
        "payload", F.ifnull("payload", orphan_error)
    )
    return responses.unionByName(restored).select(
        "page_id", "url", "date", "http_headers", "payload"
    )


def merge_archives(
    spark: SparkSession, input_path: str, output_dir: str, min_payload_bytes: int = 100
) -> None:
    """Merge the archives at ``input_path``, e.g. from several crawls, deduplicating payloads across them."""
    with temporary_scratch(spark):
        write_archives(
            deduplicate(
                restore_captures(read_archives(spark, input_path)), min_payload_bytes
            ),
            output_dir,
        )

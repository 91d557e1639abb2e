"""Unpack deliveries from an archive table with one row per file (``file_id``, ``file_text``)."""

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.names import columns
from larder.sources.files import Location, resolve_arrow_file_system, get_uri_path
from larder.sources.tsv import SOURCE_FILE, Dump


def unpack_files(
    archive_df: DataFrame, output_dir: str, delivery_col: Column | None = None
) -> list[str]:
    """Write each ``file_text``, byte for byte, to ``<output_dir>/<delivery>/<file_id>.tsv``.

    Returns the sorted delivery directories. If ``delivery_col`` is omitted, all files form one delivery.
    Spark's writers cannot name individual files, so tasks write through Arrow file systems.
    Each file is written atomically, and task retries are idempotent.
    """
    output_location = Location(archive_df.sparkSession, output_dir)
    output_location.make_folder()
    fs, path_prefix = resolve_arrow_file_system(output_location.uri())
    base_path = path_prefix + get_uri_path(output_location.uri())

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_deliveries = set()
        for batch in batches:
            for delivery, file_stem, text in zip(
                batch["delivery"].to_pylist(), batch["file_id"], batch["file_text"]
            ):
                if delivery not in seen_deliveries:
                    fs.create_dir(f"{base_path}/{delivery}")
                    seen_deliveries.add(delivery)
                temp_path = f"{base_path}/{delivery}/_draft-{uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                fs.move(temp_path, f"{base_path}/{delivery}/{file_stem}.tsv")
        yield pa.record_batch(
            {"delivery": pa.array(sorted(seen_deliveries), pa.string())}
        )

    delivery_col = (
        F.lit("files") if delivery_col is None else delivery_col.cast("string")
    )
    files_df = archive_df.select(delivery_col.alias("delivery"), "file_id", "file_text")
    deliveries = (
        files_df.mapInArrow(write_files, "delivery string").distinct().collect()
    )
    return sorted(f"{output_location}/{row.delivery}" for row in deliveries)


def file_id() -> Column:
    """Extract the archive's ``file_id`` from the source path of an unpacked file."""
    return (
        F.substring_index(F.substring_index(SOURCE_FILE, "/", -1), ".", 1)
        .cast("long")
        .alias("file_id")
    )


def delivery_name() -> Column:
    """Extract the delivery name from the source path of an unpacked file."""
    return F.substring_index(F.substring_index(SOURCE_FILE, "/", -2), "/", 1)


def with_file_id(df: DataFrame) -> DataFrame:
    """Replace the ``source_file`` of rows read from unpacked files with the archive's ``file_id``."""
    return df.select(
        file_id(), *columns(name for name in df.columns if name != SOURCE_FILE)
    )


def dump_with_file_ids(dump: Dump) -> Dump:
    """Apply :func:`with_file_id` to a dump's records and file metadata."""
    return Dump(with_file_id(dump.records), with_file_id(dump.files))

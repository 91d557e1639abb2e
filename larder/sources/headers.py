"""Read the header and format metadata of each dump file on the executors, before any records are parsed."""

import sys
from codecs import BOM_UTF8
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from larder.functions.numbers import total
from larder.functions.records import missing_header_names, header_names
from larder.operators.skew import Lookup
from larder.sources.large_files import find_record_ends

# Pickle this module's functions by value so executors do not need the package installed.
register_pickle_by_value(sys.modules[__name__])

SOURCE_FILE = "source_file"
# Whether a file starts with a byte-order mark (BOM), and whether its header ends in CRLF.
FORMAT_FLAGS = ("has_bom", "has_crlf")

_COMPRESSED_SUFFIXES = (".gz", ".bz2", ".lz4", ".zst")
_FIRST_BLOCK_BYTES = 8 << 10
_HEADER_SCHEMA = pa.schema(
    {SOURCE_FILE: "string", "path": "string", "file_bytes": "int64", "header": "string"}
    | dict.fromkeys(["is_compressed", *FORMAT_FLAGS], "bool")
)


def fetch_headers(
    spark: SparkSession, filesystem: FileSystem | None, paths: Mapping[str, str]
) -> DataFrame:
    """Return one row per file with its size, format flags and ``header`` (null if the file has none).

    ``paths`` maps each ``source_file`` to its path in ``filesystem``.
    """

    def read_file_metadata(file: dict[str, str]) -> dict[str, object]:
        with filesystem.open_input_stream(file["path"], compression="detect") as stream:
            header_info = _read_header(stream)
        size = filesystem.get_file_info(file["path"]).size
        is_compressed = file["path"].endswith(_COMPRESSED_SUFFIXES)
        return file | header_info | {"file_bytes": size, "is_compressed": is_compressed}

    def fetch_partition_headers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(read_file_metadata, batch.to_pylist())), _HEADER_SCHEMA
            )

    files = pa.table(
        [pa.array(values, pa.string()) for values in (list(paths), paths.values())],
        [SOURCE_FILE, "path"],
    )
    return spark.createDataFrame(files).mapInArrow(
        fetch_partition_headers, from_arrow_schema(_HEADER_SCHEMA)
    )


def _read_header(stream: pa.NativeFile) -> dict[str, object]:
    """Return the header and format flags, reading increasingly large blocks until the first record is complete."""
    buffer = b""
    while True:
        block = stream.read(max(len(buffer), _FIRST_BLOCK_BYTES))
        buffer += block
        content = buffer.removeprefix(BOM_UTF8).lstrip(b"\n")
        if has_crlf := _extract_first_record(content).endswith(b"\r\n"):
            content = content.replace(b"\r\n", b"\n").lstrip(b"\n")
        if (record := _extract_first_record(content)) or not block:
            header = (record[:-1] or content).decode(errors="replace")
            return {
                "header": header or None,
                "has_bom": buffer.startswith(BOM_UTF8),
                "has_crlf": has_crlf,
            }


def _extract_first_record(content: bytes) -> bytes:
    """Return the first record including its line feed, or empty bytes if ``content`` has no complete record."""
    return content[: next(iter(find_record_ends(content)), 0)]


def check_headers(
    headers_df: DataFrame, required_columns: Sequence[str], underscores: bool = False
) -> Lookup:
    """Validate each file's header against ``required_columns``.

    Return a lookup with each file's column ``names``, ``missing_columns`` and ``is_accepted`` flag.
    If ``underscores`` is true, replace hyphens in the column names with underscores after validation.
    """
    names = F.col("names")
    is_accepted = F.col("is_accepted")
    validated_df = (
        headers_df.withColumn("names", header_names(F.col("header")))
        .drop("header")
        .withColumn("missing_columns", missing_header_names(names, required_columns))
        .withColumn(
            "is_accepted", (F.size(names) > 0) & (F.size("missing_columns") == 0)
        )
    )
    if underscores:
        validated_df = validated_df.withColumn(
            "names", F.transform(names, lambda name: F.translate(name, "-", "_"))
        )
    rejection_message = F.format_string(
        "%s, which lacks %s", SOURCE_FILE, F.col("missing_columns").cast("string")
    )
    return Lookup.of(
        validated_df,
        total_bytes=total("file_bytes"),
        largest_bytes=F.coalesce(F.max("file_bytes"), F.lit(0)),
        n_crlf=F.count_if("has_crlf"),
        n_refused=F.count_if(~is_accepted),
        refusal=F.min(F.when(~is_accepted, rejection_message)),
        width=F.max(F.when(is_accepted, F.size(names))),
        least_names=F.min(names),
        greatest_names=F.max(names),
    )

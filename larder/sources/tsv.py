"""Read and write TSV dump files, plain or compressed, each with its own header.

Quoted fields may contain tabs, line feeds and doubled quotes. Empty fields are null, short records
are padded, extra fields are dropped, and values are neither trimmed nor cast. One leading byte-order
mark is stripped. If the header ends in CRLF, every CRLF in that file is normalized to LF; any
other carriage return is preserved as text.

Spark's CSV reader does the parsing, but it applies one header to all files. Tasks therefore fetch
the :mod:`.headers` first, records are read by position, and each file's header maps positions to
columns. CRLF files are scanned separately. Files that are too large for one task, or that have
bare line feeds after a CRLF header, are first split into records by :mod:`.large_files`.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from larder.functions.names import sanitize_column_names
from larder.operators.skew import Lookup
from larder.sources.files import (
    resolve_arrow_file_system,
    input_files,
    get_uri_path,
    escape_glob,
)
from larder.sources.headers import (
    FORMAT_FLAGS,
    SOURCE_FILE,
    check_headers,
    fetch_headers,
)
from larder.sources.large_files import read_raw_records

logger = logging.getLogger(__name__)

# A directory, a single file, or a list of ``source_file`` values. A list skips directory listing.
Source = str | list[str]

# Spark CSV reader and writer options for the dump file format.
FORMAT = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "utf-8",
    "header": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Maximum number of columns that Spark's CSV reader accepts.
_MAX_COLUMNS = 20_480

# Files above this size are split across tasks, unless there are enough other files to keep all cores equally busy.
LARGE_FILE_BYTES_SETTING = "spark.larder.largeFileBytes"
DEFAULT_LARGE_FILE_BYTES = 128 << 20

# A task reads only a few dozen files, however small they are. Rebalance inputs above this file count
# and below this mean size to avoid carrying the small files problem over to the output.
_MANY_FILES = 1_000
_SMALL_FILE_BYTES = 1 << 20


@dataclass(frozen=True)
class Dump:
    """Parsed records and per-file metadata for a set of dump files."""

    # ``source_file`` and the requested columns, with one row per record in the accepted files.
    records: DataFrame
    # ``source_file``, ``has_bom``, ``has_crlf`` and ``missing_columns`` per file. Files missing a column were rejected.
    files: DataFrame

    def records_with_form(self) -> DataFrame:
        """Return the records joined with their file's ``has_bom`` and ``has_crlf`` flags."""
        return Lookup.of(self.files.select(SOURCE_FILE, *FORMAT_FLAGS)).join_to(
            self.records, [SOURCE_FILE]
        )


def write_dump(
    rows: DataFrame, output_dir: str, spellings: Mapping[str, str] | None = None
) -> None:
    """Write ``rows`` as gzip dump files to a new ``output_dir``. ``spellings`` maps column names to header names."""
    renamed = rows.withColumnsRenamed(dict(spellings or {}))
    renamed.write.options(**FORMAT, compression="gzip").csv(str(output_dir))


def read_dump(
    spark: SparkSession,
    source: Source,
    columns: Sequence[str] | None = None,
    spellings: Mapping[str, str] | None = None,
    keep_others: bool = False,
) -> Dump:
    """Read dump files with every column as a string.

    If ``columns`` is given, files missing any of them are rejected entirely, reported and logged.
    Otherwise, the union of all header columns is returned, with nulls where a file lacks a column.
    ``keep_others`` validates ``columns`` but also returns the rest, and replaces hyphens in names with
    underscores. ``spellings`` maps column names to header names. For duplicate header names, the first is used.
    """
    spellings = dict(spellings or {})
    needed = [spellings.get(name, name) for name in columns or []]
    uris = source if isinstance(source, list) else _list_file_uris(spark, source)
    file_system, root = resolve_arrow_file_system(uris[0]) if uris else (None, "")
    raw_headers = fetch_headers(
        spark, file_system, {uri: root + get_uri_path(uri) for uri in uris}
    )
    headers = check_headers(raw_headers, needed, underscores=keep_others)
    if headers.measured["n_refused"]:
        logger.warning(
            "refused %(n_refused)d of %(n_rows)d dump files, for example %(refusal)s",
            headers.measured,
        )

    leading_names = (
        [name.replace("-", "_") for name in needed] if keep_others else needed
    )
    names, fields = _select_fields(
        _read_positional_fields(source, file_system, headers),
        headers,
        leading_names,
        keep_others or not needed,
    )
    header_to_column = {header_name: name for name, header_name in spellings.items()}
    names = sanitize_column_names(
        (header_to_column.get(name, name) for name in names), reserved=[SOURCE_FILE]
    )
    records = fields.toDF(SOURCE_FILE, *names)
    if (
        len(uris) > _MANY_FILES
        and headers.measured["total_bytes"] < len(uris) * _SMALL_FILE_BYTES
    ):
        records = records.hint("rebalance")
    return Dump(
        records, headers.rows.select(SOURCE_FILE, *FORMAT_FLAGS, "missing_columns")
    )


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """Return ``source_file`` and ``modified_at`` for each non-empty file in ``source`` without reading its content."""
    return _scan(spark.read.format("binaryFile"), source).select(
        SOURCE_FILE, F.col("modificationTime").alias("modified_at")
    )


def _scan(reader: DataFrameReader, source: Source) -> DataFrame:
    paths = (
        [escape_glob(unquote(uri)) for uri in source]
        if isinstance(source, list)
        else str(source)
    )
    df = reader.option("recursiveFileLookup", "true").load(paths)
    return df.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))


def _list_file_uris(spark: SparkSession, source: str) -> list[str]:
    """Return Spark's file listing of ``source`` in ``source_file`` format. Unlike a scan, it includes empty files."""
    return [
        uri.replace(":///", ":/", 1)
        for uri in input_files(_scan(spark.read.format("text"), source))
    ]


def _read_positional_fields(
    source: Source, file_system: FileSystem | None, headers: Lookup
) -> DataFrame:
    """Read each record as ``source_file`` and fields ``_0``, ``_1``, etc., up to the width of the widest header."""
    spark = headers.rows.sparkSession
    stats = headers.measured
    task_bytes = int(
        spark.conf.get(LARGE_FILE_BYTES_SETTING, str(DEFAULT_LARGE_FILE_BYTES))
    )
    n_cores = spark.sparkContext.defaultParallelism
    size_threshold = max(task_bytes, 2 * stats["total_bytes"] // n_cores)
    fields = [f"_{pos} string" for pos in range(stats["width"] or 1)]
    is_large = F.col("file_bytes") > size_threshold
    has_large = stats["largest_bytes"] > size_threshold

    def scan_csv(files: Source, line_sep: str) -> DataFrame:
        # An extra, unselected column makes the parser pad and truncate records instead of raising on each one.
        reader = (
            spark.read.format("csv")
            .options(**FORMAT)
            .schema(", ".join([*fields, "spare string"]))
        )
        df = _scan(reader.option("lineSep", line_sep), files).drop("spare")
        return (
            df.where(F.col("_metadata.file_size") <= size_threshold)
            if has_large
            else df
        )

    if stats["n_crlf"]:
        source = _collect_uris(headers.rows.where(~F.col("has_crlf")))
    scanned_records = scan_csv(source, "\n")
    files_to_split = headers.rows.where(is_large)
    n_mixed = 0
    if (
        not isinstance(source, list)
        and len(input_files(scanned_records)) != stats["n_rows"]
    ):
        raise RuntimeError(
            f"files came or went in {source} after their headers were checked; run again"
        )
    if stats["n_crlf"]:
        crlf_files = headers.rows.where(F.col("has_crlf") & ~is_large)
        mixed_files = _find_mixed_line_endings(crlf_files)
        crlf_records = scan_csv(
            _collect_uris(mixed_files.join_to(crlf_files, [SOURCE_FILE], "anti")),
            "\r\n",
        )
        # The parser does not normalize line endings inside quoted fields.
        normalized_columns = {
            name: F.replace(name, F.lit("\r\n"), F.lit("\n"))
            for name in crlf_records.columns
            if name != SOURCE_FILE
        }
        scanned_records = scanned_records.unionByName(
            crlf_records.withColumns(normalized_columns)
        )
        if n_mixed := mixed_files.measured["n_rows"]:
            files_to_split = files_to_split.unionByName(
                mixed_files.join_to(crlf_files, [SOURCE_FILE], "semi")
            )
    if not has_large and not n_mixed:
        return scanned_records

    files_to_split = files_to_split.where("is_accepted")
    n_tasks = max(math.ceil(stats["total_bytes"] / task_bytes), n_cores)
    raw_records = read_raw_records(
        files_to_split.drop("names"), SOURCE_FILE, file_system, task_bytes, n_tasks
    )
    parsed = raw_records.withColumn(
        "record", F.from_csv("record", ", ".join(fields), {**FORMAT, "header": "false"})
    )
    return scanned_records.unionByName(parsed.select(SOURCE_FILE, "record.*"))


def _collect_uris(files: DataFrame) -> list[str]:
    return files.select(SOURCE_FILE).toArrow()[0].to_pylist()


def _find_mixed_line_endings(files: DataFrame) -> Lookup:
    """Find the CRLF ``files`` that also contain a bare LF. Spark's CSV reader would concatenate their records."""
    lines = _scan(
        files.sparkSession.read.format("text").option("lineSep", "\r\n"),
        _collect_uris(files),
    )
    return Lookup.of(
        lines.where(F.col("value").contains("\n")).select(SOURCE_FILE).distinct()
    )


def _select_fields(
    positional_df: DataFrame, headers: Lookup, needed: Sequence[str], keep_others: bool
) -> tuple[list[str], DataFrame]:
    """Return the output column names, and ``source_file`` plus the matching fields for each accepted record.

    Positions that map to no output column in any file are pruned, so the parser skips them.
    """
    stats = headers.measured
    if (
        stats["n_rows"]
        and not stats["n_refused"]
        and stats["least_names"] == stats["greatest_names"]
    ):
        common_header = stats["least_names"]
        output_names = list(
            dict.fromkeys([*needed, *common_header]) if keep_others else needed
        )
        return output_names, positional_df.selectExpr(
            SOURCE_FILE, *(f"_{common_header.index(name)}" for name in output_names)
        )

    accepted = headers.where(F.col("is_accepted"))
    positions_by_name = _get_column_positions(
        accepted.rows, [] if keep_others else needed
    )
    output_names, used_positions = list(
        dict.fromkeys([*needed, *positions_by_name])
    ), set().union(*positions_by_name.values())
    fields = ", ".join(
        f"_{pos}" if pos in used_positions else "NULL"
        for pos in range(max(used_positions, default=0) + 1)
    )
    positions = F.transform(
        F.lit(output_names),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    records = positional_df.selectExpr(
        SOURCE_FILE, f"cast(array({fields}) AS array<string>) AS fields"
    )
    layouts = accepted.select(SOURCE_FILE, positions.alias("positions"))
    # Dropping the names makes the lookup much narrower, so recompute its size if it was too large to broadcast.
    joined = (layouts if layouts.is_small else Lookup.of(layouts.rows)).join_to(
        records, [SOURCE_FILE]
    )
    return output_names, joined.selectExpr(
        SOURCE_FILE, *(f"get(fields, positions[{i}])" for i in range(len(output_names)))
    )


def _get_column_positions(
    headers: DataFrame, needed: Sequence[str]
) -> dict[str, list[int]]:
    """Map each ``needed`` column (all columns if empty) to its header positions, ordered by lowest position."""
    exploded = headers.select(F.posexplode("names").alias("place", "name"))
    if needed:
        exploded = exploded.where(F.col("name").isin(*needed))
    positions_df = exploded.groupBy("name").agg(
        F.sort_array(F.collect_set("place")).alias("places")
    )
    rows = positions_df.orderBy(F.col("places")[0], "name").take(_MAX_COLUMNS + 1)
    if len(rows) > _MAX_COLUMNS:
        raise ValueError(
            f"the headers name more than {_MAX_COLUMNS} columns; do some files lack a header?"
        )
    return {row.name: row.places for row in rows}

"""Parallel reads of dump files that are too large for a single task.

Spark's CSV reader cannot split a file with multi-line fields, because any newline may be inside a
quoted field. Here, each task scans from its split offset twice, assuming it is inside and then outside
quotes, and starts at the first record boundary both scans agree on. If there is none within the
lookahead window, the previous task reads that split too, so no record is truncated, lost or duplicated.

A compressed file, or a long byte range with no unambiguous boundary, must be read by a single task,
but its records are then rebalanced across partitions for parsing.
"""

import re
import sys
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
register_pickle_by_value(sys.modules[__name__])

# Matches a quoted field, from a quote at the start of a field to its closing quote or the end of the data.
_QUOTED_FIELD = re.compile(rb'"(?<![^\t\n]")(?:[^"]++|"")*+(?:"|\Z)')

_LOOK_AHEAD_BYTES = 1 << 20
_BLOCK_BYTES = 8 << 20


def read_raw_records(
    files_df: DataFrame, file_key: str, fs: FileSystem, split_bytes: int, n_tasks: int
) -> DataFrame:
    """Return each non-header ``record`` as raw text with quotes intact, along with its ``file_key``.

    ``files_df`` must have the string ``file_key`` column, the ``path`` in ``fs``, ``file_bytes``,
    ``is_compressed`` and the format flags.
    """

    def read_splits(splits_df: DataFrame, oversized: bool) -> DataFrame:
        def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for split in (row for batch in batches for row in batch.to_pylist()):
                blocks = _read_split_blocks(fs, split, split_bytes, oversized)
                for records in _parse_records(
                    blocks, split["offset"] == 0, split["has_crlf"]
                ):
                    yield pa.record_batch(
                        {
                            file_key: pa.repeat(split[file_key], len(records)),
                            "record": records,
                        }
                    )

        return splits_df.mapInArrow(read_batches, f"{file_key} string, record binary")

    last_offset = F.when(F.col("is_compressed"), 0).otherwise(F.col("file_bytes") - 1)
    splits_df = files_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), last_offset, F.lit(split_bytes)))
    )
    regular_df, oversized_df = (
        read_splits(splits_df.repartition(n_tasks), oversized)
        for oversized in (False, True)
    )
    return regular_df.unionByName(oversized_df.hint("rebalance")).withColumn(
        "record", F.col("record").cast("string")
    )


def find_record_ends(data: bytes) -> np.ndarray:
    """Return the offset just past each record-terminating newline. ``data`` must start at a record boundary."""
    newline_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))
    quote_boundaries = [
        offset for match in _QUOTED_FIELD.finditer(data) for offset in match.span()
    ]
    return (
        newline_offsets[
            np.searchsorted(quote_boundaries, newline_offsets, side="right") % 2 == 0
        ]
        + 1
    )


def _find_record_boundary(
    file: pa.NativeFile, offset: int, lookahead: int
) -> int | None:
    """Return the first unambiguous record boundary within ``lookahead`` bytes after ``offset``, or None."""
    partial_line, newline, lines = file.read_at(lookahead, offset).partition(b"\n")
    common_ends = np.intersect1d(
        find_record_ends(lines), find_record_ends(b'"' + lines) - 1
    )
    return (
        offset + len(partial_line + newline) + int(common_ends[0])
        if common_ends.size
        else None
    )


def _read_split_blocks(
    fs: FileSystem, split: dict, split_bytes: int, oversized: bool
) -> Iterator[bytes]:
    """Yield blocks of bytes from a split's first unambiguous record boundary to the start of the next split.

    ``oversized`` selects whether to read only oversized splits (including compressed files) or only regular ones.
    """
    offset = split["offset"]
    lookahead = min(_LOOK_AHEAD_BYTES, split_bytes)
    bom_bytes = len(BOM_UTF8) * split["has_bom"]
    if not split["is_compressed"]:
        with fs.open_input_file(split["path"]) as file:
            start = (
                _find_record_boundary(file, offset, lookahead) if offset else bom_bytes
            )
            if start is None:
                return
            next_offsets = range(offset + split_bytes, file.size(), split_bytes)
            end = next(
                filter(
                    None,
                    (
                        _find_record_boundary(file, pos, lookahead)
                        for pos in next_offsets
                    ),
                ),
                file.size(),
            )
            if (end - start > 2 * split_bytes) == oversized:
                yield from (
                    file.read_at(min(_BLOCK_BYTES, end - pos), pos)
                    for pos in range(start, end, _BLOCK_BYTES)
                )
    elif oversized:
        with fs.open_input_stream(split["path"], compression="detect") as stream:
            stream.read(bom_bytes)
            yield from iter(lambda: stream.read(_BLOCK_BYTES), b"")


def _parse_records(
    blocks: Iterator[bytes], has_header: bool, has_crlf: bool
) -> Iterator[pa.Array]:
    """Yield arrays of non-empty records from consecutive ``blocks``, dropping the header and line terminators."""
    buffer = b""
    line_sep = b"\r\n" if has_crlf else b"\n"
    for block in chain(blocks, [line_sep]):
        buffer += block
        offsets = np.append(0, find_record_ends(buffer)).astype(np.int32)
        lines = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(buffer)],
        )
        lines = pc.replace_substring(lines, line_sep, b"\n") if has_crlf else lines
        records = pc.binary_slice(lines, 0, -1).filter(
            pc.greater(pc.binary_length(lines), 1)
        )
        buffer = buffer[offsets[-1] :]
        if len(records):
            yield records[1:] if has_header else records
            has_header = False
    if buffer and not has_header:
        # An unterminated quoted field extends to the end of the file.
        yield pa.array([buffer.replace(line_sep, b"\n")[:-1]])

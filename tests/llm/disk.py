"""Helpers for measuring an operator's temporary disk usage."""

from collections.abc import Callable
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from larder.sources.scratch import get_shared_dir
from tests.support import settings

# Keep shuffle files after each write so they can be measured.
_NO_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"
}


def measure_peak_disk_usage(
    spark: SparkSession, run: Callable[[], DataFrame]
) -> tuple[DataFrame, int]:
    """Return the result of ``run`` and the peak combined bytes of its scratch tables and one write's shuffle files."""
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def list_scratch_files() -> set[Path]:
        return set(Path(get_shared_dir(spark)).rglob("*.parquet"))

    original_write = DataFrameWriter.parquet
    existing_scratch_files = list_scratch_files()
    sizes = []

    def write_and_measure(writer: DataFrameWriter, path: str) -> None:
        excluded_files = list_shuffle_files() | existing_scratch_files
        original_write(writer, path)
        sizes.append(
            sum(
                map(
                    _get_file_size,
                    (list_shuffle_files() | list_scratch_files()) - excluded_files,
                )
            )
        )

    with settings(spark, _NO_SHUFFLE_CLEANUP_SETTINGS), patch.object(
        DataFrameWriter, "parquet", write_and_measure
    ):
        return run(), max(sizes)


def _get_file_size(file: Path) -> int:
    try:
        return file.stat().st_size
    except FileNotFoundError:
        return 0

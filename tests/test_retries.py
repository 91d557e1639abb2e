"""Test task retries after a mid-task failure, such as executor loss."""

import pytest
from pyspark import TaskContext

from larder.layers.lakehouse import Lakehouse
from larder.operators.ordered import add_global_row_number
from larder.sources.archive import unpack_files
from larder.sources.tsv import read_dump
from tests.support import raw, make_raw_df, settings, collect_tuples


@pytest.fixture(autouse=True)
def small_batches(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        yield


def fail_first_attempt(df):
    """Wrap ``df`` so that each task's first attempt fails after emitting its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_retried_load_does_not_duplicate_or_double_count_rows(spark, tmp_path):
    lakehouse = Lakehouse(spark, tmp_path)
    lakehouse.refresh(
        fail_first_attempt(
            make_raw_df(spark, *(raw(str(n % 30), n) for n in range(40)))
        )
    )
    bronze_version = lakehouse.bronze.current()
    assert (
        bronze_version.n_rows,
        lakehouse.bronze.read().count(),
        lakehouse.bronze.mark(bronze_version),
    ) == (40, 40, 39)
    assert lakehouse.silver.read().count() == 30


def test_retried_unpack_writes_complete_files_without_duplicates(spark, tmp_path):
    archive_df = spark.range(40).selectExpr(
        "id AS file_id", "concat('a\\n', id) AS file_text"
    )
    unpack_files(fail_first_attempt(archive_df), tmp_path)
    assert collect_tuples(read_dump(spark, tmp_path).records.selectExpr("int(a)")) == [
        (n,) for n in range(40)
    ]


def test_global_row_numbers_have_no_gaps_or_duplicates_after_retry(spark):
    assert collect_tuples(
        add_global_row_number(fail_first_attempt(spark.range(40)), ["id"], "place")
    ) == [(n, n + 1) for n in range(40)]

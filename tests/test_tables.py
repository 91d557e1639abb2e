from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from larder.sources.scratch import materialize, get_shared_dir
from larder.sources.tables import (
    ConcurrentWriteError,
    NoSuchVersionError,
    VersionedTable,
)
from tests.support import make_df, collect_tuples


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, tmp_path / "a table")


@pytest.fixture
def numbers(spark):
    return lambda *values: make_df(spark, "n int", [(value,) for value in values])


def test_table_exists_only_after_publish(table, numbers):
    staged = table.stage(numbers(1), None, "create")
    assert not table.exists() and table.history().isEmpty()
    with pytest.raises(NoSuchVersionError):
        table.read()
    table.publish(staged)
    assert collect_tuples(table.read()) == [(1,)]


def test_all_versions_are_readable_and_recorded_in_history(table, numbers):
    table.append(numbers(1, 2))
    table.append(numbers(3))
    table.overwrite(table.read().selectExpr("int(sum(n)) AS n"), reason="summary")
    assert [collect_tuples(table.read(table.version(n))) for n in range(3)] == [
        [(1,), (2,)],
        [(1,), (2,), (3,)],
        [(6,)],
    ]
    history_df = table.history().select("*", "notes.reason")
    assert collect_tuples(
        history_df,
        "version_no",
        "operation_name",
        "n_inserted",
        "n_deleted",
        "n_rows",
        "reason",
    ) == [
        (0, "create", 2, 0, 2, None),
        (1, "append", 1, 0, 3, None),
        (2, "overwrite", 1, 3, 1, "summary"),
    ]


def test_restore_creates_new_version_without_copying_data(table, numbers):
    first_version = table.append(numbers(1, 2))
    table.overwrite(numbers(3))
    restored_version = table.restore(0)
    assert (
        restored_version.version_no,
        restored_version.n_inserted,
        restored_version.n_deleted,
    ) == (2, 2, 1)
    assert set(table.read().inputFiles()) == set(table.read(first_version).inputFiles())
    assert collect_tuples(table.read(table.version(1))) == [(3,)]


def test_append_preserves_existing_files_and_enforces_schema(table, numbers):
    table.append(numbers(1))
    original_files = set(table.read().inputFiles())
    table.append(numbers(2))
    assert original_files < set(table.read().inputFiles())
    with pytest.raises(ValueError, match="cannot append"):
        table.append(numbers(3).selectExpr("string(n) AS n"))


def test_failed_write_leaves_table_unchanged(spark, table, numbers):
    table.append(numbers(1))
    with pytest.raises(PySparkException):
        table.append(
            spark.range(0, 4, numPartitions=4).selectExpr(
                "if(id = 3, raise_error('lost'), int(id)) AS n"
            )
        )
    assert collect_tuples(table.read()) == [(1,)]
    assert table.append(numbers(2)).n_rows == 2


def test_rejects_concurrent_write_with_stale_base_version(table, numbers):
    base_version = table.append(numbers(1))
    stale_write = table.stage(numbers(2), base_version, "append", append=True)
    table.append(numbers(3))
    with pytest.raises(ConcurrentWriteError):
        table.publish(stale_write)
    assert collect_tuples(table.read()) == [(1,), (3,)]


def test_overwrite_preserves_adopted_external_files(table, numbers, tmp_path):
    numbers(1, 2).write.parquet(str(tmp_path / "old"))
    original_files = sorted((tmp_path / "old").iterdir())
    assert table.adopt(tmp_path / "old").n_rows == 2
    table.overwrite(numbers(3))
    assert sorted((tmp_path / "old").iterdir()) == original_files and collect_tuples(
        table.read(table.version(0))
    ) == [(1,), (2,)]


def test_materialize_writes_to_shared_checkpoint_dir(spark, numbers):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(numbers(1)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)

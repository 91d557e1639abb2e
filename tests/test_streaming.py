"""Test streaming queries with restarts, replayed micro-batches and late-arriving data."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from larder.layers.bronze import BronzeTable
from larder.layers.cleaning import get_latest_revisions, to_silver
from larder.layers.lakehouse import Lakehouse
from larder.schema import SILVER_SCHEMA
from larder.sources.files import Location
from larder.sources.scratch import materialize
from larder.sources.tables import VersionedTable
from larder.streaming import ingest, live, monitors
from larder.streaming.sinks import Batch, Progress, for_each_batch
from tests.support import (
    RAW_SCHEMA,
    make_dump_text,
    make_df,
    product,
    raw,
    make_raw_df,
    make_silver_df,
    collect_tuples,
)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def progress(tmp_path):
    return Progress(tmp_path / "checkpoint")


def deliver(df, landing_dir):
    df.coalesce(1).write.mode("append").parquet(str(landing_dir))


def run_until_crash(start_query, table, monkeypatch, *, after_publishing):
    """Run a streaming query that fails just before or just after it publishes to ``table``."""
    original_publish = table.publish

    def failing_publish(staged):
        if after_publishing:
            original_publish(staged)
        raise OSError("machine lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="machine lost"
    ):
        patch.setattr(table, "publish", failing_publish)
        start_query().awaitTermination()


def test_ingests_files_exactly_once_despite_crash_rejected_file_and_old_mtime(
    spark, tmp_path, landing, progress, monkeypatch
):
    bronze = BronzeTable(spark, tmp_path / "bronze")

    def start_query():
        return ingest.ingest_files_to_bronze(landing, bronze, progress)

    (landing / "first file.tsv").write_text(make_dump_text(raw("1", 50)))
    start_query().awaitTermination()
    (landing / "bad.tsv").write_text("code\n9\n")
    (landing / "old.tsv").write_text(make_dump_text(raw("2", 10)))
    os.utime(landing / "old.tsv", (86_400, 86_400))
    run_until_crash(start_query, bronze, monkeypatch, after_publishing=True)
    start_query().awaitTermination()
    assert collect_tuples(bronze.read(), "code") == [("1",), ("2",)]


@pytest.mark.parametrize("after_publishing", [False, True])
def test_grade_counts_update_exactly_once_on_batch_replay(
    spark, tmp_path, landing, progress, monkeypatch, after_publishing
):
    state = live.CountedRevisions(spark, tmp_path / "counted")
    counts = VersionedTable(spark, tmp_path / "counts")

    def start_query():
        return live.maintain_grade_counts(
            ingest.read_parquet_stream(spark, landing, RAW_SCHEMA),
            state,
            counts,
            progress,
        )

    deliver(
        make_raw_df(
            spark, raw("1", 5, nutriscore_grade="a"), raw("2", 5, nutriscore_grade="b")
        ),
        landing,
    )
    start_query().awaitTermination()
    newer = raw("1", 6, nutriscore_grade="b")
    late = raw("2", 4, nutriscore_grade="e")
    new_product = raw("3", 1)
    deliver(make_raw_df(spark, newer, late, new_product), landing)
    run_until_crash(start_query, counts, monkeypatch, after_publishing=after_publishing)
    state.restore(state.current().version_no)
    start_query().awaitTermination()
    assert collect_tuples(counts.read(), "nutriscore_grade", "n_products") == [
        (None, 1),
        ("b", 2),
    ]


@pytest.mark.parametrize("after_publishing", [False, True])
def test_streamed_silver_stores_one_row_per_code(
    spark, tmp_path, landing, progress, monkeypatch, after_publishing
):
    lakehouse = Lakehouse(spark, tmp_path / "lakehouse")

    def start_query():
        return live.maintain_silver(
            ingest.read_parquet_stream(spark, landing, RAW_SCHEMA),
            lakehouse.silver,
            progress,
        )

    deliver(make_raw_df(spark, *(raw(code, 5, "M") for code in "12345")), landing)
    start_query().awaitTermination()
    newer = raw("1", 6)
    late = raw("2", 4)
    duplicate = raw("3", 5, "M")
    tie_winner = raw("4", 5, "A")
    tie_loser = raw("5", 5)
    deliver(
        make_raw_df(
            spark,
            newer,
            late,
            duplicate,
            tie_winner,
            tie_loser,
            raw("6", 1),
            raw("6", 2),
        ),
        landing,
    )
    run_until_crash(
        start_query, lakehouse.silver, monkeypatch, after_publishing=after_publishing
    )
    start_query().awaitTermination()

    silver_table = VersionedTable(spark, lakehouse.silver.path)
    assert collect_tuples(silver_table.read()) == collect_tuples(
        to_silver(get_latest_revisions(spark.read.parquet(str(landing))))
    )
    assert collect_tuples(
        silver_table.history(), "n_rows", "n_inserted", "n_updated"
    ) == [(0, 0, 0), (5, 5, 0), (6, 1, 2)]
    lakehouse.publish_gold()
    assert collect_tuples(
        spark.sql("SELECT sum(n_products) FROM gold_grade_by_country")
    ) == [(6,)]


def test_scratch_tables_are_cleaned_up_after_batch(spark, landing, progress):
    scratch_files = []
    deliver(make_raw_df(spark, raw("1", 5)), landing)
    stream_df = ingest.read_parquet_stream(spark, landing, RAW_SCHEMA)
    for_each_batch(
        stream_df,
        progress,
        lambda batch_df, _: scratch_files.extend(materialize(batch_df).inputFiles()),
    ).awaitTermination()
    assert scratch_files and not any(
        Location(spark, file).exists() for file in scratch_files
    )


def test_state_upsert_keeps_one_row_per_key_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    state = live.CountedRevisions(spark, tmp_path / "state")
    state.create_if_absent(SILVER_SCHEMA)
    version = state.upsert(
        make_silver_df(spark, *(product(str(n), 0) for n in range(50))),
        Batch("stream", 0),
    )
    for n in range(1, 8):
        previous_folders = version.folders.keys()
        version = state.upsert(
            make_silver_df(spark, product(str(n), n), product("0", -n)),
            Batch("stream", n),
        )
        assert (
            len(previous_folders - version.folders.keys())
            <= 2
            < len(previous_folders)
            == len(version.folders)
        )
    assert (
        state.upsert(make_silver_df(spark), Batch("stream", 8)).folders
        == version.folders
    )
    assert dict(collect_tuples(state.read(), "code", "last_modified_t")) == {
        str(n): n * (n < 8) for n in range(50)
    }
    assert (
        VersionedTable(spark, state.path).read().count() == state.current().n_rows == 50
    )


def test_late_edit_merges_adjacent_sessions(spark, tmp_path, landing, progress):
    activity = monitors.EditActivity(spark, tmp_path / "activity")

    def ingest_and_collect_sessions(*timestamps):
        edits_df = make_df(
            spark,
            "last_modified_by string, last_modified_t string",
            [("ann", str(timestamp)) for timestamp in timestamps],
        )
        deliver(edits_df, landing)
        monitors.track_edits(
            ingest.read_parquet_stream(spark, landing, edits_df.schema),
            activity,
            progress,
        ).awaitTermination()
        return collect_tuples(activity.sessions(), "start_t", "end_t", "n_edits")

    assert ingest_and_collect_sessions(100, 1900, 1900, 3701) == [
        (100, 1900, 3),
        (3701, 3701, 1),
    ]
    assert ingest_and_collect_sessions(1901) == [(100, 3701, 5)]


def test_deduplicates_across_restarts_and_restores_session_config(
    spark, tmp_path, landing, progress
):
    for timestamp in ("5", "5.0"):
        deliver(
            make_raw_df(
                spark, raw("1", timestamp), raw("1", timestamp), raw(timestamp, 6)
            ),
            landing,
        )
        stream_df = ingest.read_parquet_stream(spark, landing, RAW_SCHEMA)
        ingest.deduplicate_revisions(
            stream_df, tmp_path / "out", progress
        ).awaitTermination()
    deduplicated_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_tuples(deduplicated_df, "code", "last_modified_t") == [
        ("1", 5),
        ("5", 6),
        ("5.0", 6),
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None

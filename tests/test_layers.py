import random

import pytest

from larder.layers import gold
from larder.layers.cleaning import (
    newest_revisions,
    get_latest_revisions,
    to_silver,
    get_valid_revisions,
)
from larder.layers.lakehouse import Lakehouse, run
from larder.layers.silver import AmbiguousMergeError, if_newer
from larder.operators.columns import MissingColumnsError
from larder.operators.skew import BROADCAST_BYTES_SETTING
from larder.schema import BRONZE_SCHEMA, SILVER_SCHEMA
from larder.sources.catalogue import bronze_products
from tests.support import (
    assert_same_table,
    make_dump_text,
    product,
    raw,
    make_raw_df,
    settings,
    make_silver_df,
    collect_tuples,
)


@pytest.fixture
def lakehouse(spark, tmp_path):
    return Lakehouse(spark, tmp_path / "lakehouse")


def revisions(table):
    return collect_tuples(table.read(), "code", "last_modified_t")


def test_initial_load_keeps_undated_rows_and_adds_ingest_timestamp(spark, lakehouse):
    lakehouse.bronze.load(
        make_raw_df(spark, raw("1", 50), raw("2", None)).selectExpr(
            "*", "1 AS unwanted"
        )
    )
    assert lakehouse.bronze.read().schema == BRONZE_SCHEMA
    assert revisions(lakehouse.bronze) == [("1", "50"), ("2", None)]


def test_incremental_load_appends_only_rows_strictly_above_numeric_watermark(
    spark, lakehouse
):
    lakehouse.bronze.load(make_raw_df(spark, raw("1", 999), raw("2", 2000)))
    dump_df = make_raw_df(
        spark,
        raw("1", 1500),
        raw("2", "2000.9"),
        raw("3", 10_000),
        raw("3", 10_000),
        raw("4", "soon"),
    )
    assert lakehouse.bronze.load(dump_df).n_inserted == 2
    assert lakehouse.bronze.load(dump_df).n_inserted == 0
    assert lakehouse.bronze.mark(lakehouse.bronze.current()) == 10_000


def test_load_without_watermark_appends_all_rows(spark, lakehouse):
    lakehouse.bronze.load(make_raw_df(spark, raw("1", "soon")))
    assert (
        lakehouse.bronze.load(make_raw_df(spark, raw("2", None), raw("3", 5))).n_rows
        == 3
    )


def test_watermark_is_recomputed_when_missing_from_commit_metadata(spark, lakehouse):
    lakehouse.bronze.load(make_raw_df(spark, raw("1", 5), raw("2", 9)))
    assert (
        lakehouse.bronze.mark(
            lakehouse.bronze.overwrite(lakehouse.bronze.read().where("code = '1'"))
        )
        == 5
    )


def test_load_rejects_dump_missing_required_column(spark, lakehouse):
    with pytest.raises(MissingColumnsError, match="salt_100g"):
        lakehouse.bronze.load(make_raw_df(spark, raw("1", 5)).drop("salt_100g"))
    assert not lakehouse.bronze.exists()


def test_backfill_inserts_late_revisions_idempotently(spark, lakehouse):
    lakehouse.bronze.load(make_raw_df(spark, raw("1", 50)))
    dump_df = make_raw_df(
        spark,
        raw("1", "50.0", "Respelled"),
        raw("1", 40),
        raw("2", 50),
        raw("3", 51),
        raw("n/a", 40),
    )
    assert [lakehouse.bronze.backfill(dump_df).n_inserted for _ in range(2)] == [2, 0]
    assert revisions(lakehouse.bronze) == [("1", "40"), ("1", "50"), ("2", "50")]


def test_compacted_bronze_supports_further_loads_and_compactions(spark, lakehouse):
    bronze = lakehouse.bronze
    bronze.load(make_raw_df(spark, raw("1", 5), raw("1", 5), raw("2", None)))
    assert bronze.compact().n_deleted == 1
    bronze.load(
        make_raw_df(
            spark, raw("1", 5), raw("3", 1_700_000_000), raw("3", 1_700_000_000)
        )
    )
    assert bronze.read().count() == 4
    bronze.compact()
    compacted_rows = collect_tuples(bronze.read(), "code", "n_copies", "modified_year")
    assert compacted_rows == [("1", 2, 1970), ("2", 1, None), ("3", 2, 2023)]
    assert all("modified_year=" in path for path in bronze.read().inputFiles())


def test_latest_revision_selection_skips_outliers_and_handles_ties(spark):
    revision_rows = [
        raw("1", 10, "Old"),
        raw("1", 20, "New"),
        raw("1", 30, fat_100g="101"),
    ]
    bronze_df = make_raw_df(spark, *revision_rows, raw("2", 5, "B"), raw("2", 5, "A"))
    assert collect_tuples(newest_revisions(bronze_df), "product_name") == [
        ("A",),
        ("B",),
        ("New",),
    ]
    assert collect_tuples(get_latest_revisions(bronze_df), "product_name") == [
        ("A",),
        ("New",),
    ]


def test_stored_silver_matches_schema_without_merge_columns(spark, lakehouse):
    for timestamp in (1, 2):
        lakehouse.refresh(
            make_raw_df(spark, raw("1", timestamp, ingredients_tags="en:oat,fr:sel"))
        )
        assert (
            lakehouse.silver.read().schema.simpleString()
            == SILVER_SCHEMA.simpleString()
        )
    assert collect_tuples(
        lakehouse.silver.read(), "last_modified_t", "ingredients_tags"
    ) == [(2, ["oat", "sel"])]


def test_upsert_rejects_duplicate_source_keys_only_when_matched(spark, lakehouse):
    lakehouse.silver.upsert(make_silver_df(spark, product("1")))
    with pytest.raises(AmbiguousMergeError):
        lakehouse.silver.upsert(make_silver_df(spark, product("1", 2), product("1", 3)))
    lakehouse.silver.upsert(make_silver_df(spark, product("2", 2), product("2", 3)))
    assert revisions(lakehouse.silver) == [("1", 1), ("2", 2), ("2", 3)]


def test_withdrawn_products_are_deleted_from_silver(spark, lakehouse):
    lakehouse.silver.upsert(
        make_silver_df(spark, product("1"), product("01"), product("01"))
    )
    lakehouse.silver.delete_withdrawn(
        make_raw_df(spark, raw("1", None, None), raw(None, 5))
    )
    assert (
        revisions(lakehouse.silver) == [("1", 1)]
        and lakehouse.silver.current().n_deleted == 2
    )


def test_quarantine_splits_bronze_into_rejected_and_valid_rows(spark, lakehouse):
    undated_rows = [
        raw("3", "?"),
        raw("4", None, salt_100g="NaN"),
        raw("5", "?", brands="B"),
    ]
    bronze_df = make_raw_df(
        spark, raw("1", 5), raw("na", 5), raw("2", 5, " "), *undated_rows
    )
    version = lakehouse.quarantine.sort_out(bronze_df)
    rejected_rows = collect_tuples(lakehouse.quarantine.rejected(), "code", "reason")
    assert rejected_rows == [
        ("2", "no_name"),
        ("3", "all_null"),
        ("4", "outlier"),
        ("5", "no_time"),
        ("na", "no_code"),
    ]
    assert collect_tuples(lakehouse.quarantine.valid(), "code", "last_modified_t") == [
        ("1", 5)
    ]
    assert (version.n_rows, version.notes["n_rejected"]) == (6, 5)


def test_quarantine_matches_silver_cleaning_and_stores_rejected_rows_separately(
    spark, lakehouse, data_dir
):
    bronze_df = bronze_products(spark, data_dir)
    quarantine = lakehouse.quarantine
    quarantine.sort_out(bronze_df)
    assert_same_table(
        quarantine.valid(), to_silver(get_valid_revisions(bronze_df)).toArrow()
    )
    split_dfs = (quarantine.rejected(), quarantine.valid())
    rejected_files, valid_files = (
        set(collect_tuples(df.selectExpr("input_file_name()"))) for df in split_dfs
    )
    assert rejected_files.isdisjoint(valid_files)


@pytest.mark.parametrize(
    ("rows", "sizes"), [([], (0, 0)), ([raw("1", 5)], (0, 1)), ([raw(None, 5)], (1, 0))]
)
def test_quarantine_allows_empty_rejected_or_valid_output(
    spark, lakehouse, rows, sizes
):
    lakehouse.quarantine.sort_out(make_raw_df(spark, *rows))
    assert (
        lakehouse.quarantine.rejected().count(),
        lakehouse.quarantine.valid().count(),
    ) == sizes


def test_restart_is_idempotent_even_without_watermark(spark, lakehouse):
    dump_df = make_raw_df(spark, raw("1", None))
    bronze, staged = next(lakehouse.refresh_steps(dump_df, "monday"))
    bronze.publish(staged)
    Lakehouse(spark, lakehouse.root).refresh(dump_df, "monday")
    assert lakehouse.bronze.read().count() == 1 and lakehouse.silver.exists()


def test_incremental_refresh_cleans_only_new_loads_and_matches_full_refresh(
    spark, lakehouse
):
    lakehouse.refresh(make_raw_df(spark, raw("1", 10), raw("2", 10), raw("3", 10)))
    lakehouse.bronze.load(
        make_raw_df(spark, raw("1", 20), raw("2", 20, fat_100g="101"))
    )
    lakehouse.refresh(make_raw_df(spark, raw("4", 30), raw("3", 15)))
    expected = [("1", 20), ("2", 10), ("3", 10), ("4", 30)]
    assert (
        revisions(lakehouse.silver) == expected
        and lakehouse.silver.current().n_updated == 1
    )
    assert (
        lakehouse.refresh_silver(full=True).n_updated == 4
        and revisions(lakehouse.silver) == expected
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [10_000, -1], ids=["keys broadcast", "too many keys"]
)
def test_small_load_into_skewed_silver_matches_full_refresh(
    spark, lakehouse, as_if_large, broadcast_bytes
):
    duplicates = [product("hot")] * 30 + [product("also hot")] * 30
    lakehouse.silver.upsert(
        make_silver_df(spark, *duplicates, *(product(str(n)) for n in range(30)))
    )
    lakehouse.refresh(make_raw_df(spark, raw("1", 10)))
    with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        lakehouse.refresh(
            make_raw_df(
                spark, raw("hot", 20), raw("2", 20), raw("3", 20, None), raw("new", 20)
            )
        )
    merge_version = lakehouse.silver.current()
    assert (
        merge_version.n_updated,
        merge_version.n_inserted,
        merge_version.n_rows,
    ) == (31, 1, 91)
    assert collect_tuples(lakehouse.silver.read(merge_version)) == collect_tuples(
        lakehouse.silver.read(lakehouse.refresh_silver(full=True))
    )


@pytest.mark.parametrize("write", ["load", "backfill"])
def test_single_key_load_rewrites_one_file_and_matches_full_refresh(
    spark, lakehouse, write
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        lakehouse.refresh(
            make_raw_df(
                spark, raw("latest", 50), *(raw(str(n), 10) for n in range(800))
            )
        )
    files_before = set(lakehouse.silver.read().inputFiles())
    getattr(lakehouse.bronze, write)(make_raw_df(spark, raw("7", 20), raw("7", 60)))
    version = lakehouse.refresh_silver()
    assert (
        len(files_before),
        len(files_before - set(lakehouse.silver.read().inputFiles())),
    ) == (8, 1)
    assert (
        version.n_inserted,
        version.n_updated,
        version.n_deleted,
        version.n_rows,
    ) == (0, 1, 0, 801)
    assert collect_tuples(lakehouse.silver.changes(version), "code") == [("7",)]
    assert collect_tuples(lakehouse.silver.read(version)) == collect_tuples(
        lakehouse.silver.read(lakehouse.refresh_silver(full=True))
    )


def test_repeated_inserts_do_not_accumulate_small_files(spark, lakehouse):
    silver = lakehouse.silver
    silver.upsert(
        make_silver_df(spark, *(product(str(n)) for n in range(500))).coalesce(1)
    )
    for n in range(6):
        silver.publish(silver.stage_patch(make_silver_df(spark, product(f"new {n}"))))
    assert silver.read().count() == 506 and len(silver.read().inputFiles()) <= 4


def test_backfilled_rows_do_not_overwrite_newer_revisions(spark, lakehouse):
    lakehouse.refresh(make_raw_df(spark, raw("1", 10)))
    lakehouse.bronze.backfill(make_raw_df(spark, raw("1", 5), raw("2", 5)))
    lakehouse.refresh_silver()
    assert revisions(lakehouse.silver) == [("1", 10), ("2", 5)]


def test_backfilled_row_overwrites_silver_row_not_sourced_from_bronze(spark, lakehouse):
    lakehouse.silver.upsert(make_silver_df(spark, product("2", 99), product("3", 99)))
    lakehouse.refresh(make_raw_df(spark, raw("1", 10)))
    lakehouse.bronze.backfill(make_raw_df(spark, raw("1", 5), raw("2", 5)))
    lakehouse.refresh_silver()
    assert revisions(lakehouse.silver) == [("1", 10), ("2", 5), ("3", 99)]


def test_silver_mirrors_bronze_after_compaction_but_not_after_rollback(
    spark, lakehouse
):
    for code in ("1", "2"):
        lakehouse.refresh(make_raw_df(spark, raw(code, code)))
    lakehouse.bronze.compact()
    assert lakehouse.refresh_silver().notes["mirrors_bronze"]
    lakehouse.bronze.restore(0)
    assert not lakehouse.refresh_silver().notes["mirrors_bronze"]


def test_silver_matches_full_recompute_after_mixed_bronze_writes(spark, lakehouse):
    rng, bronze = random.Random(4), lakehouse.bronze

    def make_revision(timestamp):
        fat = rng.choice(["1", "2", "101"])
        tags = rng.choice([None, "en:", "a,"])
        return raw(
            str(rng.randrange(40)), timestamp, fat_100g=fat, ingredients_tags=tags
        )

    def make_dump_df(n_rows, timestamps):
        return make_raw_df(
            spark, *map(make_revision, rng.choices(timestamps, k=n_rows))
        )

    writes = [
        lambda: bronze.load(make_dump_df(80, range(0, 10, 2))),
        lambda: bronze.load(make_dump_df(5, [10])),
        lambda: bronze.backfill(make_dump_df(60, range(11))),
        lambda: bronze.load(make_dump_df(9, [3])),
        bronze.compact,
        lambda: bronze.load(make_dump_df(40, [10, 20])),
        lambda: bronze.backfill(make_dump_df(60, range(21))),
    ]
    for write in writes:
        write()
        refreshed_df = lakehouse.silver.read(lakehouse.refresh_silver())
        assert collect_tuples(refreshed_df) == collect_tuples(
            to_silver(get_latest_revisions(bronze.read()))
        )


def test_millisecond_timestamp_is_quarantined_and_does_not_block_next_load(
    lakehouse, tmp_path
):
    (tmp_path / "monday.tsv").write_text(
        make_dump_text(raw("1", 1_700_000_000), raw("2", 1_700_000_000_000))
    )
    (tmp_path / "friday.tsv").write_text(make_dump_text(raw("3", 1_700_000_500)))
    for filename in ("monday.tsv", "friday.tsv"):
        lakehouse.run(tmp_path / filename, hold_future=True)
    assert collect_tuples(lakehouse.silver.read(), "code") == [("1",), ("3",)]
    assert collect_tuples(
        lakehouse.held_back.read(lakehouse.held_back.version(0)), "code"
    ) == [("2",)]


def test_restoring_bronze_rolls_back_watermark(spark, lakehouse):
    bronze = lakehouse.bronze
    for timestamp in (10, 10_000):
        bronze.load(make_raw_df(spark, raw("1", timestamp)))
    bronze.restore(0)
    bronze.load(make_raw_df(spark, raw("2", 10), raw("3", 11)))
    assert revisions(bronze) == [("1", "10"), ("3", "11")]


def test_rerunning_same_dump_skips_parsing_and_is_idempotent(
    spark, lakehouse, tmp_path
):
    (tmp_path / "dump.tsv").write_text(
        make_dump_text(raw("1", 5), raw("1", 6), raw("2", 7))
    )
    first_result, second_result = (
        collect_tuples(run(spark, tmp_path / "dump.tsv", lakehouse.root))
        for _ in range(2)
    )
    assert first_result == second_result and len(first_result) == 2
    assert lakehouse.bronze.current().n_rows == 3
    assert lakehouse.cache_of(tmp_path / "dump.tsv").records.current().version_no == 0
    assert lakehouse.silver.current().folders == lakehouse.silver.version(0).folders
    with pytest.raises(ValueError, match="did not record"):
        lakehouse.silver.changes(lakehouse.silver.current())


def test_publish_gold_overwrites_table_and_is_visible_to_other_sessions(
    spark, lakehouse
):
    spark.sql("CREATE DATABASE IF NOT EXISTS shop")
    for code in ("1", "2"):
        lakehouse.silver.upsert(
            make_silver_df(
                spark, product(code, countries_en="North", nutriscore_grade="a")
            )
        )
        lakehouse.publish_gold("shop")
    assert collect_tuples(spark.newSession().table("shop.gold_grade_by_country")) == [
        ("North", "a", 2)
    ]


def test_incremental_gold_matches_full_recompute_and_rejects_replayed_changes(
    spark, lakehouse
):
    silver = lakehouse.silver
    silver.upsert(
        make_silver_df(
            spark,
            product("1", 5, nutriscore_grade="a"),
            product("2", 5),
            product("3", 5),
        )
    )
    lakehouse.gold.rebuild(silver.read(), [gold.GRADE_BY_COUNTRY], silver_version=0)
    updates_df = make_silver_df(
        spark,
        product("1", 6, nutriscore_grade="b"),
        product("2", 4, countries_en="Old"),
        product("4"),
    )
    merge_version = silver.upsert(updates_df, if_newer, remember=gold.COUNTRY_AND_GRADE)
    lakehouse.gold.apply_changes(
        silver.changes(merge_version), merge_version.version_no
    )
    assert collect_tuples(lakehouse.gold.table(gold.GRADE_BY_COUNTRY).read()) == [
        (None, None, 3),
        (None, "b", 1),
    ]
    with pytest.raises(ValueError, match="rebuild"):
        lakehouse.gold.apply_changes(
            silver.changes(merge_version), merge_version.version_no
        )

"""Test rolling back a load after later loads have been committed."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from larder.cli import main
from larder.layers import gold
from larder.layers.cleaning import get_latest_revisions, to_silver
from larder.layers.lakehouse import Lakehouse
from tests.support import raw, make_raw_df, collect_tuples

FAULTY_DAY = date(2025, 3, 10)


@pytest.fixture
def lakehouse(spark, tmp_path):
    lakehouse = Lakehouse(spark, tmp_path)
    # The second load is deliberately corrupt: wrong grades, a nonexistent product and a timestamp in milliseconds.
    faulty_rows = [
        raw("reverts", 20, nutriscore_grade="e"),
        raw("goes", 20_000, brands="Ghost"),
        raw("copied", 20),
    ]
    loads = {
        datetime(2025, 3, 9, 23, 59, 59, tzinfo=UTC): [
            raw("reverts", 10, nutriscore_grade="a"),
            raw("untouched", 10),
        ],
        datetime(2025, 3, 10, tzinfo=UTC): [*faulty_rows, raw(None, 20)],
        datetime(2025, 3, 11, tzinfo=UTC): [raw("copied", 20), raw("later", 30)],
    }
    for ingested_at, rows in loads.items():
        lakehouse.bronze.append(
            make_raw_df(spark, *rows)
            .coalesce(1)
            .withColumn("ingest_at_t", F.lit(ingested_at))
        )
    lakehouse.refresh_silver()
    return lakehouse


def assert_matches_full_rebuild(lakehouse):
    assert collect_tuples(lakehouse.silver.read()) == collect_tuples(
        to_silver(get_latest_revisions(lakehouse.bronze.read()))
    )


def test_rollback_matches_full_rebuild_in_all_layers_and_is_idempotent(
    spark, lakehouse
):
    main(["gold", lakehouse.root, "--star"])
    original_files = set(lakehouse.bronze.read().inputFiles())
    main(["rollback", lakehouse.root, str(FAULTY_DAY)])

    assert len(original_files & set(lakehouse.bronze.read().inputFiles())) == 2
    assert lakehouse.bronze.mark(lakehouse.bronze.current()) == 30
    expected = [("copied", 20), ("later", 30), ("reverts", 10), ("untouched", 10)]
    assert (
        collect_tuples(lakehouse.silver.read(), "code", "last_modified_t") == expected
    )
    assert_matches_full_rebuild(lakehouse)
    assert (
        lakehouse.bronze.current().n_deleted,
        lakehouse.silver.current().n_deleted,
    ) == (4, 1)
    assert collect_tuples(spark.table(gold.GRADE_BY_COUNTRY)) == [
        (None, None, 3),
        (None, "a", 1),
    ]
    assert spark.table("gold_product_brand").isEmpty()

    tables = [
        lakehouse.bronze,
        lakehouse.silver,
        lakehouse.gold.table(gold.GRADE_BY_COUNTRY),
        lakehouse.star.links,
    ]
    versions = [table.current() for table in tables]
    lakehouse.roll_back(FAULTY_DAY)
    assert [table.current() for table in tables] == versions


@pytest.mark.parametrize("resumed_by", ["rollback", "next load"])
def test_resumes_rollback_interrupted_after_bronze(spark, lakehouse, resumed_by):
    lakehouse.bronze.retract(FAULTY_DAY)
    if resumed_by == "rollback":
        lakehouse.roll_back(FAULTY_DAY)
    else:
        lakehouse.refresh(make_raw_df(spark, raw("new", 40), raw("untouched", 40)))
    assert_matches_full_rebuild(lakehouse)


def test_rejects_rollback_of_load_deduplicated_by_compaction(lakehouse):
    lakehouse.bronze.compact()
    with pytest.raises(ValueError, match="compacted"):
        lakehouse.roll_back(FAULTY_DAY)
    lakehouse.roll_back(date(2025, 3, 9))
    assert collect_tuples(lakehouse.bronze.read().groupBy("modified_year").count()) == [
        (1970, 5)
    ]
    assert_matches_full_rebuild(lakehouse)

"""Test bronze tables with feeds that do not use the 17-column product schema."""

import pytest

from larder.layers.bronze import BronzeTable, filter_above_watermark
from larder.sources.scratch import materialize
from tests.support import make_df, get_physical_plan, collect_tuples


@pytest.mark.parametrize(("kind", "spell"), [("long", int), ("string", str)])
def test_custom_feed_creates_table_then_loads_incrementally_above_watermark(
    spark, tmp_path, kind, spell
):
    def make_batch_df(*timestamps):
        return make_df(
            spark,
            f"sku int, `seen.at` {kind}, price double",
            [(n, spell(n), 0.5) for n in timestamps],
        )

    bronze = BronzeTable(spark, tmp_path, ["sku", "seen.at", "price"], "seen.at")
    assert bronze.load(make_batch_df(90, 700)).n_rows == 2
    assert bronze.read().dtypes == [
        *make_batch_df().dtypes,
        ("ingest_at_t", "timestamp"),
    ]
    second_version = bronze.load(make_batch_df(80, 700, 701, 1_000))
    assert collect_tuples(
        bronze.read_marking_new(second_version).where("is_new"), "sku"
    ) == [(701,), (1_000,)]
    assert bronze.backfill(make_batch_df(80, 700), key="sku").n_inserted == 1
    assert bronze.compact().n_rows == 5


def test_rejects_unsupported_time_column_type(spark, tmp_path):
    with pytest.raises(ValueError, match="epoch seconds"):
        BronzeTable(spark, tmp_path, None, "day").load(
            spark.sql("SELECT current_date() AS day")
        )


def test_integer_watermark_filter_is_pushed_down(spark):
    assert "GreaterThan(id,5)" in get_physical_plan(
        filter_above_watermark(materialize(spark.range(9)), 5, "id")
    )


def test_schema_evolution_does_not_rewrite_existing_files(spark, tmp_path):
    bronze = BronzeTable(spark, tmp_path, columns=None, time_column="t")
    first_version = bronze.load(
        make_df(spark, "t long, a string, b string", [(1, "a1", "b1")])
    )
    bronze.load(
        make_df(
            spark,
            "c int, a string, t long, B string, ingest_at_t string",
            [(7, "a2", 2, "B2", "own")],
        )
    )
    assert collect_tuples(bronze.read(), "t", "a", "b", "c") == [
        (1, "a1", "b1", None),
        (2, "a2", None, 7),
    ]
    assert collect_tuples(bronze.read(), *bronze.read().columns[-2:]) == [
        (None, None),
        ("B2", "own"),
    ]
    assert set(bronze.read(first_version).inputFiles()) < set(
        bronze.read().inputFiles()
    )
    assert bronze.read(first_version).columns == ["t", "a", "b", "ingest_at_t"]


def test_rejects_type_widening_of_existing_column(spark, tmp_path):
    bronze = BronzeTable(spark, tmp_path, columns=None, time_column="t")
    bronze.load(make_df(spark, "t long, a int", [(1, 1)]))
    with pytest.raises(ValueError, match="cannot append"):
        bronze.load(make_df(spark, "t long, a double", [(2, 0.5)]))

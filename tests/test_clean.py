import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from larder.operators import clean
from larder.operators.columns import (
    MissingColumnsError,
    select_existing_columns,
    require_columns,
)
from larder.schema import GRADES, IDENTITY_COLUMNS
from tests.support import make_df, collect_tuples


def test_placeholders_become_null_in_string_columns_only(spark):
    df = make_df(
        spark,
        "id int, `the.brand` string",
        enumerate([None, "Unknown", " n/a", "", " Müller "]),
    )
    assert collect_tuples(clean.normalize_missing(df)) == [
        (0, None),
        (1, None),
        (2, None),
        (3, None),
        (4, " Müller "),
    ]


def test_placeholders_are_configurable(spark):
    df = make_df(spark, "brand string", [("-",), ("unknown",)])
    assert collect_tuples(clean.normalize_missing(df, words=["-"])) == [
        (None,),
        ("unknown",),
    ]


def test_drops_rows_missing_any_required_value(spark):
    identities = [("1", "Tea"), (None, "Jam"), ("3", None), ("", "Rye"), (" ", " ")]
    df = make_df(spark, "code string, product_name string", identities)
    assert collect_tuples(clean.drop_incomplete(df, IDENTITY_COLUMNS)) == [
        (" ", " "),
        ("1", "Tea"),
    ]


def test_select_existing_columns_skips_missing_and_require_columns_raises(spark):
    df = make_df(spark, "b int, a int, c int", [])
    assert select_existing_columns(df, ["a", "x", "b"]).columns == ["a", "b"]
    with pytest.raises(MissingColumnsError, match="x, y"):
        require_columns(df, ["a", "x", "y"])


def test_drops_identity_only_rows_without_leaking_helper_columns(spark):
    df = make_df(
        spark,
        "code string, product_name string, brands string",
        [("1", "Tea", "Acme"), ("2", "Jam", None)],
    )
    assert collect_tuples(clean.drop_empty_rows(df, ignore=IDENTITY_COLUMNS)) == [
        ("1", "Tea", "Acme")
    ]
    assert (
        clean.drop_empty_rows(df.drop("brands"), ignore=IDENTITY_COLUMNS).count() == 2
    )


@pytest.mark.parametrize("width", [2, 200, 400])
def test_keeps_rows_with_any_non_null_value_regardless_of_column_count(spark, width):
    df = make_df(
        spark,
        ", ".join(f"c{n} int" for n in range(width)),
        [{}, {f"c{width - 1}": 1}, {"c0": 1, "c1": 1}],
    )
    assert clean.drop_empty_rows(df).count() == 2


def test_drops_rows_with_any_outlier_but_keeps_nulls(spark):
    amounts = [
        (1, 900.0, 100.0),
        (2, 900.5, 1.0),
        (3, None, None),
        (4, 5.0, -0.1),
        (5, math.nan, 1.0),
        (6, 0.0, None),
    ]
    df = make_df(spark, "id int, `energy-kcal_100g` double, fat_100g double", amounts)
    valid_df = clean.drop_outliers(
        df, {"energy-kcal_100g": (0, 900), "fat_100g": (0, 100)}
    )
    assert collect_tuples(valid_df, "id") == [(1,), (3,), (6,)]


def test_cast_numbers_preserves_rows_and_column_order(spark):
    df = make_df(
        spark,
        "`saturated-fat` string, id int, t string",
        [("1.5", 1, "10.9"), ("lots", 2, "soon")],
    )
    assert collect_tuples(clean.cast_numbers(df, ["t"], ["saturated-fat"])) == [
        (None, 2, None),
        (1.5, 1, 10),
    ]


def test_cast_numbers_accepts_numeric_columns(spark):
    df = make_df(spark, "t bigint, fat double", [(1_700_000_000, 1e-7)])
    assert collect_tuples(clean.cast_numbers(df, ["t"], ["fat"])) == [
        (1_700_000_000, 1e-7)
    ]


def test_grades_are_lowercased_but_not_trimmed(spark):
    df = make_df(
        spark,
        "id int, grade string",
        enumerate(["b", "E", " a", "412", "Valdoria", None]),
    )
    assert [
        grade for _, grade in collect_tuples(clean.restrict_values(df, "grade", GRADES))
    ] == ["b", "e", *[None] * 4]


def test_split_tags_returns_arrays_and_preserves_nulls(spark):
    df = make_df(spark, "tags string", [("en:rye,en:salt",), (None,)])
    assert collect_tuples(clean.split_tags(df, "tags")) == [(None,), (["rye", "salt"],)]


def test_conform_to_schema_reorders_casts_and_optionally_enforces_not_null(spark):
    schema = StructType(
        [
            StructField("code", StringType(), nullable=False),
            StructField("fat", DoubleType()),
        ]
    )
    df = make_df(
        spark, "extra int, fat string, code int", [(0, "1.5", 7), (0, "lots", None)]
    )
    assert collect_tuples(clean.conform_to_schema(df, schema)) == [
        (None, None),
        ("7", 1.5),
    ]
    with pytest.raises(PySparkException, match="null in required column code"):
        clean.conform_to_schema(df, schema, enforce_required=True).collect()

"""Tests for scalar column expressions. The malformed values are synthetic test data."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from larder.functions import barcodes, names, numbers, quantities, tags, text, times
from tests.support import make_df, settings


def evaluate(spark, function, values, value_type="string"):
    df = make_df(spark, f"v {value_type}", [(value,) for value in values])
    return (
        df.select(function(F.col("v")).alias("result")).toArrow()["result"].to_pylist()
    )


def assert_cases(spark, function, cases, value_type="string"):
    assert dict(zip(cases, evaluate(spark, function, cases, value_type))) == cases


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_sql_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_is_missing_matches_only_null_empty_placeholders_and_ascii_spaces(spark):
    missing = [None, "", "   ", "unknown", " UnKnown ", "N/A", "na", " " * 50 + "NA"]
    present = [
        "none",
        "null",
        "n.a.",
        "-",
        "\t",
        " ",
        "unknown\t",
        "nah",
        "n a",
        "na\n",
    ]
    assert_cases(
        spark,
        text.is_missing,
        dict.fromkeys(missing, True) | dict.fromkeys(present, False),
    )


@pytest.mark.usefixtures("any_sql_mode")
def test_parse_long_truncates_fractions_and_returns_null_for_invalid_input(spark):
    valid = {
        "1000": 1000,
        "1000.9": 1000,
        "-1.9": -1,
        "+7": 7,
        "007": 7,
        "\t5 \r\n": 5,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = [
        None,
        "",
        ".5",
        "1e3",
        "1.5e3",
        "1.2.3",
        "1 0",
        "2021-06-14",
        str(2**63),
        "١٢",
        "5 ",
        "\x015",
    ]
    assert_cases(spark, numbers.parse_long, valid | dict.fromkeys(invalid))


@pytest.mark.usefixtures("any_sql_mode")
def test_parse_double_accepts_only_standard_float_notation(spark):
    valid = {"+3": 3.0, ".5": 0.5, "7.": 7.0, "1e3": 1000.0, " 2.5E-1\n": 0.25}
    valid |= {"12": 12.0, "1.5": 1.5, "INF": math.inf, "-infinity": -math.inf}
    invalid = [
        None,
        "",
        ".",
        "12,5",
        "<0.5",
        "3 g",
        "3f",
        "1d",
        "0x1p3",
        "-NaN",
        "1e",
        "e5",
        "1_0",
    ]
    invalid += ["1.2.3", "\x015"]
    assert_cases(spark, numbers.parse_double, valid | dict.fromkeys(invalid))
    assert all(map(math.isnan, evaluate(spark, numbers.parse_double, ["NaN", " nan "])))


def test_within_is_inclusive_and_accepts_null_but_not_nan(spark):
    values = [0.0, 100.0, None, -0.001, 100.001, math.nan, math.inf]
    assert (
        evaluate(spark, lambda v: numbers.within(v, 0, 100), values, "double")
        == [True] * 3 + [False] * 4
    )


def test_rounded_share_rounds_half_up_without_floating_point_error(spark):
    cases = {0: 0.0, 1: 0.01, 29: 0.15, 57: 0.29, 199: 1.0}
    assert_cases(spark, lambda v: numbers.rounded_share(v, F.lit(200)), cases, "bigint")
    assert_cases(
        spark, lambda v: numbers.rounded_share(F.lit(0), v), {0: None}, "bigint"
    )


def test_exact_ratio_and_product_preserve_precision_for_large_counts(spark):
    assert_cases(
        spark,
        lambda v: numbers.exact_ratio(v - 1, v) > numbers.exact_ratio(v - 2, v - 1),
        {10**12: True},
        "bigint",
    )
    assert_cases(
        spark,
        lambda v: numbers.exact_product(v, v),
        {10**12 + 1: (10**12 + 1) ** 2},
        "bigint",
    )


def test_parse_tags_trims_spaces_and_strips_one_language_prefix(spark):
    cases = {
        "en:oat,en:honey": ["oat", "honey"],
        " fr:miel , en: oat,,": ["miel", " oat", "", ""],
        "en:fr:oat,en:en:oat,EN:oat,en-gb:oat,abc:x": [
            "fr:oat",
            "en:oat",
            "EN:oat",
            "en-gb:oat",
            "abc:x",
        ],
        "": [""],
        None: None,
    }
    assert_cases(spark, tags.parse_tags, cases)


def test_list_parsing_matches_per_item_reference_implementation(spark):
    rng = random.Random(1)
    inputs = [
        "".join(rng.choices(["en:", "fr:", "e", ":", ",", " ", "é", "\t"], k=n % 12))
        for n in range(2000)
    ]
    item_lists = [[item.strip(" ") for item in value.split(",")] for value in inputs]
    assert evaluate(spark, tags.parse_tags, inputs) == [
        [re.sub("^[a-z][a-z]:", "", item) for item in items] for items in item_lists
    ]
    assert evaluate(spark, text.list_items, inputs) == [
        [item for item in items if item] for items in item_lists
    ]


def test_utc_functions_ignore_session_time_zone(spark):
    max_epoch = times.MAX_EPOCH_SECONDS
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        year_cases = {
            0: 1970,
            1704067199: 2023,
            1704067200: 2024,
            max_epoch: 9999,
            max_epoch + 1: None,
            -1: None,
        }
        assert_cases(spark, times.utc_year, year_cases, "bigint")
        text_cases = {
            1710003900: "2024-03-09 17:05:00",
            max_epoch: "9999-12-31 23:59:59",
            None: None,
        }
        assert_cases(spark, times.utc_text, text_cases, "bigint")


def test_match_choice_is_case_insensitive_and_requires_full_match(spark):
    cases = {
        "n/a": "n/a",
        "N/a": "n/a",
        "A.B": "a.b",
        "axb": None,
        "n/a\n": None,
        " a.b": None,
        None: None,
    }
    assert_cases(spark, lambda v: text.match_choice(v, ["n/a", "a.b"]), cases)


def test_columns_resolve_by_literal_name(spark):
    special_names = ["a.b", "c-d", "e`f", "g h", "select", "1"]
    df = spark.range(1).select(*map(F.lit, special_names)).toDF(*special_names)
    assert list(df.select(*names.columns(special_names)).first()) == special_names


def test_barcode_status_validates_length_and_check_digit(spark):
    cases = dict.fromkeys(
        ["20123451", "212345678909", "2123456789010", "02123456789010"], "valid"
    )
    cases |= {
        "2123456789011": "bad_check_digit",
        "2213456789010": "bad_check_digit",
        "123": "odd_length",
    }
    cases |= {
        "2123456789010 ": "not_digits",
        "١٢٣٤٥٦٧٠": "not_digits",
        "N/A": "missing",
        None: "missing",
    }
    cases |= dict.fromkeys(
        ["2000000000008", "02000000000008", "00000000"], "placeholder"
    ) | {"2000000000015": "valid"}
    assert_cases(spark, barcodes.barcode_status, cases)


@pytest.mark.usefixtures("any_sql_mode")
def test_parse_quantity_normalizes_units_and_returns_null_for_ambiguous_input(spark):
    valid = {
        "30g": 30,
        "1,5 L": 1500,
        "0.25 kg": 250,
        "6 x 33cl": 1980,
        "1 cup (240 ml)": 240,
        "500 mg": 0.5,
    }
    valid |= {
        "330 ml x 6": 1980,
        "2 * 100 g": 200,
        "1.5 x 100 g": 150,
        "box 500 g": 500,
        "2 slices 50 g": 50,
    }
    invalid = [
        None,
        "",
        "n/a",
        "12",
        "2 large",
        "8 oz",
        "1,000 g",
        "1/2 l",
        "-5 g",
        "1.2.3 g",
    ]
    invalid += [
        "1 500 ml",
        "1 000 g",
        "1\u202f500 ml",
        "1'000 g",
        "2 x 3 x 100 g",
        "2 x 330 ml x 6",
    ]
    assert_cases(spark, quantities.parse_quantity, valid | dict.fromkeys(invalid))

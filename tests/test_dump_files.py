"""Tests for reading and caching dump files. All file contents, including the malformed ones, are synthetic."""

import gzip
import os
import random
import time
from codecs import BOM_UTF8
from collections import Counter

import pytest

from larder.schema import HEADER_ALIASES, PRODUCT_COLUMNS
from larder.sources import tsv
from larder.sources.cache import DumpCache
from larder.sources.tsv import LARGE_FILE_BYTES_SETTING, read_dump, write_dump
from tests.odd_catalogue import encode_record
from tests.support import (
    make_dump_text,
    make_df,
    sort_rows,
    get_physical_plan,
    raw,
    count_rows_per_task,
    settings,
    collect_tuples,
)


def collect_file_names(df):
    return [path.rsplit("/", 1)[1] for (path,) in collect_tuples(df, "source_file")]


def random_records(seed, n_columns, n_rows):
    rng = random.Random(seed)
    tokens = [
        '"',
        '""',
        "\t",
        "\n",
        "\r",
        "\\",
        " ",
        "#",
        ",",
        "a",
        "é",
        "😀",
        "\\N",
        "null",
    ]
    fields = iter(lambda: "".join(rng.choices(tokens, k=rng.randrange(5))), None)
    return [
        tuple(next(fields) or None for _ in range(n_columns)) for _ in range(n_rows)
    ]


def write_file(path, content):
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def test_handles_quotes_ragged_rows_and_empty_lines(spark, tmp_path):
    (tmp_path / "a.tsv").write_text(
        'a\tb\n 007 \t"x\t""y""\n\nz"\n\nshort\n1\t2\tsurplus\n""\t\nin"side\tback\\'
    )
    df = read_dump(spark, tmp_path).records
    expected = [
        (" 007 ", 'x\t"y"\n\nz'),
        ("short", None),
        ("1", "2"),
        (None, None),
        ('in"side', "back\\"),
    ]
    assert collect_tuples(df, "a", "b") == sort_rows(expected)
    assert "Join" not in get_physical_plan(df)


def test_parses_arbitrary_text_losslessly(spark, tmp_path):
    records = random_records(1, 3, 3_000)
    (tmp_path / "a.tsv").write_bytes(
        "\n".join(map(encode_record, ["abc", *records])).encode()
    )
    assert collect_tuples(read_dump(spark, tmp_path).records, *"abc") == sort_rows(
        records
    )


def test_gzip_round_trip_preserves_arbitrary_text(spark, tmp_path):
    records = [*random_records(2, 3, 3_000), ("x" * 100_000, None, None)]
    df = make_df(spark, "`a.b` string, c string, energy_kcal_100g string", records)
    write_dump(df, tmp_path / "d", HEADER_ALIASES)
    assert gzip.decompress(next((tmp_path / "d").glob("*.gz")).read_bytes()).startswith(
        b"a.b\tc\tenergy-kcal_100g\n"
    )
    reloaded_df = read_dump(spark, tmp_path / "d", spellings=HEADER_ALIASES).records
    assert collect_tuples(reloaded_df, "a.b", "c", "energy_kcal_100g") == sort_rows(
        records
    )


def test_uses_per_file_headers_and_reports_rejected_files(spark, tmp_path, caplog):
    (tmp_path / "plain [1] é.tsv").write_text("a\tb\n1\t2\n")
    (tmp_path / "nested").mkdir()
    (tmp_path / "nested" / "turned.tsv.gz").write_bytes(
        gzip.compress(b'"b"\tc\ta\n4\t5\t3\n')
    )
    (tmp_path / "misnamed.tsv").write_text("a\tB\n8\t9\n")
    (tmp_path / "empty.tsv").touch()
    dump = read_dump(spark, tmp_path, ["a", "b"])
    assert collect_tuples(dump.records, "a", "b") == [("1", "2"), ("3", "4")]
    assert dump.files.count() == 4
    assert collect_file_names(dump.files.where("size(missing_columns) > 0")) == [
        "empty.tsv",
        "misnamed.tsv",
    ]
    assert "refused 2 of 4" in caplog.text


def test_merges_schemas_when_no_columns_are_specified(spark, tmp_path):
    (tmp_path / "1.tsv").write_text("a\tb\n1\t2\tsurplus\n")
    (tmp_path / "2.tsv").write_text("a\tb\tc\n3\t4\t5\n")
    assert collect_tuples(read_dump(spark, tmp_path).records.drop("source_file")) == [
        ("1", "2", None),
        ("3", "4", "5"),
    ]


def test_keeps_extra_columns_with_sanitized_names(spark, tmp_path):
    (tmp_path / "1.tsv").write_text("x-y\ta\tx_y\tA\t\tsource_file\n1\t2\t3\t4\t5\t6\n")
    (tmp_path / "2.tsv").write_text("a\tx_y\n7\t8\n")
    (tmp_path / "refused.tsv").write_text("z\n9\n")
    df = read_dump(spark, tmp_path, ["a"], keep_others=True).records.drop("source_file")
    assert (
        df.columns[:2] == ["a", "x_y"]
        and len({name.lower() for name in df.columns} - {""}) == 5
    )
    assert collect_tuples(df) == [
        ("2", "1", "4", "5", "6"),
        ("7", "8", None, None, None),
    ]


@pytest.mark.parametrize("name", ["a.tsv", "a.tsv.gz"])
def test_multi_megabyte_header_is_not_truncated(spark, tmp_path, name):
    columns = ["first", "x" * 1_500_000, 'two\n"lines"' * 100_000, "last"]
    write_file(tmp_path / name, f"{encode_record(columns)}\n1\t2\t3\t4\n".encode())
    assert read_dump(spark, tmp_path).records.columns == ["source_file", *columns]
    assert collect_tuples(
        read_dump(spark, tmp_path, ["last", "first"]).records, "last", "first"
    ) == [("4", "1")]


@pytest.mark.parametrize(
    "task_bytes", [1 << 30, 4_000], ids=["whole files", "shared among tasks"]
)
@pytest.mark.parametrize("suffix", ["tsv", "tsv.gz"])
def test_bom_and_crlf_do_not_affect_field_values(spark, tmp_path, suffix, task_bytes):
    records = [*random_records(4, 3, 1_500), ("x", "y", "ends in\r")]
    content = "\n".join(
        map(encode_record, [[], "abc", *records[:9], [], *records[9:]])
    ).encode()
    variants = [(False, False), (False, True), (True, False), (True, True)]
    for has_bom, has_crlf in variants:
        file_bytes = BOM_UTF8 * has_bom + content.replace(
            b"\n", b"\r" * has_crlf + b"\n"
        )
        write_file(tmp_path / f"{has_bom}-{has_crlf}.{suffix}", file_bytes)
    with settings(spark, {LARGE_FILE_BYTES_SETTING: task_bytes}):
        actual = collect_tuples(
            read_dump(spark, tmp_path, list("abc"))
            .records_with_form()
            .drop("source_file")
        )
    assert actual == sort_rows(
        (*record, *variant) for record in records for variant in variants
    )


def test_line_ending_is_detected_from_header_only(spark, tmp_path):
    (tmp_path / "unix.tsv").write_bytes(BOM_UTF8 + b'"a"\tb\n1\tx\r\n')
    (tmp_path / "mixed.tsv").write_bytes(b'a\t"b"\r\n2\tx\r\n3\ty\rz\n4\t"q\r\n"\r\n')
    (tmp_path / "two marks.tsv").write_bytes(2 * BOM_UTF8 + b"a\tb\n5\tx\n")
    expected = [("1", "x\r"), ("2", "x"), ("3", "y\rz"), ("4", "q\n")]
    assert (
        collect_tuples(read_dump(spark, tmp_path, ["a", "b"]).records, "a", "b")
        == expected
    )


def test_crlf_files_use_splitter_only_if_large_or_line_endings_are_mixed(
    spark, tmp_path
):
    small_content = (
        b'a\tb\r\n1\t"x\r\r\ny"\r\n\r\n2\tz\r\r\n3\t"q\r"\r\n4\t""\r\n5\r\n6\tend\r'
    )
    expected = [
        ("1", "x\r\ny"),
        ("2", "z\r"),
        ("3", "q\r"),
        ("4", None),
        ("5", None),
        ("6", "end\r"),
    ]
    (tmp_path / "small.tsv").write_bytes(small_content)
    df = read_dump(spark, tmp_path).records
    assert collect_tuples(df, "a", "b") == expected
    assert "MapInArrow" not in get_physical_plan(df)

    (tmp_path / "mixed [1] é.tsv").write_bytes(b"a\tb\r\n7\tlf\n7\tlf\r\n")
    (tmp_path / "large.tsv").write_bytes(b"a\tb\r\n" + b"8\tw\r\n" * 2_000)
    with settings(spark, {LARGE_FILE_BYTES_SETTING: 4_000}):
        df = read_dump(spark, tmp_path).records
    assert collect_tuples(df, "a", "b") == [
        *expected,
        *[("7", "lf")] * 2,
        *[("8", "w")] * 2_000,
    ]
    assert "MapInArrow" in get_physical_plan(df)


def test_detects_header_in_file_with_multiple_splits(spark, tmp_path):
    (tmp_path / "big.tsv").write_text(
        "b\ta\n" + "".join(f"{n}\tx\n" for n in range(2_000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2_000}):
        assert (
            read_dump(spark, tmp_path / "big.tsv", ["b"])
            .records.select("b")
            .distinct()
            .count()
            == 2_000
        )


@pytest.mark.parametrize("name", ["a.tsv", "a.tsv.gz"])
def test_parallel_parsing_of_large_file_preserves_records(spark, tmp_path, name):
    records = [
        *random_records(3, 3, 3_000),
        ("x\n" * 9_000, None, None),
        *[("\n", "\t", "\n")] * 900,
    ]
    content = "\n".join(
        map(encode_record, [[], "abc", *records[:9], [], *records[9:]])
    ).encode()
    write_file(tmp_path / name, content)
    (tmp_path / "small.tsv").write_text("c\tb\ta\n3\t2\t1")
    (tmp_path / "refused.tsv").write_text("a\n" * 9_000)
    with settings(
        spark,
        {
            LARGE_FILE_BYTES_SETTING: 4_000,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        parsed_df = read_dump(spark, tmp_path, list("abc")).records
        actual = parsed_df.selectExpr("*", "spark_partition_id() AS task").toArrow()
    assert collect_tuples(actual, *"abc") == sort_rows([*records, ("1", "2", "3")])
    assert max(Counter(collect_tuples(actual, "task")).values()) < len(records) / 2


def test_large_unsplittable_file_is_parsed_in_parallel(spark, tmp_path):
    (tmp_path / "a.tsv").write_text(
        "a\tb\n" + "".join(f"{n}\tno quotes\n" for n in range(3_000))
    )
    with settings(
        spark,
        {
            LARGE_FILE_BYTES_SETTING: 4_000,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        rows_per_task = count_rows_per_task(read_dump(spark, tmp_path).records)
    assert sum(rows_per_task) == 3_000 and max(rows_per_task) < 1_000


def test_large_and_small_files_pad_and_truncate_rows_identically(spark, tmp_path):
    (tmp_path / "a.tsv").write_text(
        "a\tb\n" + 'short\n1\t2\tsurplus\n""\n \n\t\n#x\tin"side\n"q"\t\n' * 20
    )
    expected = collect_tuples(read_dump(spark, tmp_path).records)
    with settings(spark, {LARGE_FILE_BYTES_SETTING: 100}):
        assert collect_tuples(read_dump(spark, tmp_path).records) == expected


def test_skips_shuffle_when_large_files_saturate_all_cores(spark, tmp_path):
    for n in range(8):
        (tmp_path / f"{n}.tsv.gz").write_bytes(gzip.compress(b"a\n1\n"))
    with settings(spark, {LARGE_FILE_BYTES_SETTING: 1}):
        assert "Exchange" not in get_physical_plan(read_dump(spark, tmp_path).records)


def test_raises_when_file_arrives_during_read(spark, tmp_path, monkeypatch):
    original_input_files = tsv.input_files

    def list_then_add_file(df):
        paths = original_input_files(df)
        (tmp_path / "late.tsv").write_text("b\n2\n")
        return paths

    (tmp_path / "early.tsv").write_text("a\n1\n")
    monkeypatch.setattr(tsv, "input_files", list_then_add_file)
    with pytest.raises(RuntimeError, match="run again"):
        read_dump(spark, tmp_path, ["a"])


def test_cache_compacts_small_files(spark, tmp_path):
    (tmp_path / "source").mkdir()
    for n in range(1_100):
        (tmp_path / "source" / f"{n}.tsv").write_text(make_dump_text(raw(str(n), n)))
    cache = DumpCache(spark, tmp_path / "cache")
    cache.refresh(tmp_path / "source")
    assert cache.read().count() == 1_100 and len(cache.read().inputFiles()) <= 8


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    (source_dir / "1.tsv").write_text(
        make_dump_text(raw("1", 10, energy_kcal_100g="5"))
    )
    (source_dir / "2.tsv").write_text(make_dump_text(raw("2", 10)))
    return source_dir


def test_cache_stores_product_columns_as_snappy_parquet(spark, tmp_path, source):
    cache = DumpCache(spark, tmp_path / "cache")
    cache.refresh(source)
    assert cache.read().columns == ["source_file", *PRODUCT_COLUMNS]
    assert collect_tuples(cache.read(), "code", "energy_kcal_100g") == [
        ("1", "5"),
        ("2", None),
    ]
    assert list((tmp_path / "cache" / "records").rglob("*.snappy.parquet"))


def test_cache_rereads_only_new_and_changed_files(spark, tmp_path, source):
    cache = DumpCache(spark, tmp_path / "cache")
    cache.refresh(source)
    cache.refresh(source)
    assert cache.records.current().version_no == 0

    (source / "2.tsv").write_text(make_dump_text(raw("2", 20)))
    (source / "3.tsv").write_text(make_dump_text(raw("3", 30)))
    os.utime(source / "3.tsv", (0, time.time() - 86_400))
    (source / "4.tsv").write_text("code\n4\n")
    cache.refresh(source)
    assert collect_file_names(cache.records.read_written(cache.records.current())) == [
        "2.tsv",
        "3.tsv",
    ]
    assert collect_tuples(cache.read(), "code", "last_modified_t") == [
        ("1", "10"),
        ("2", "20"),
        ("3", "30"),
    ]
    assert collect_file_names(cache.refused_files()) == ["4.tsv"]
    assert cache.records.current().n_rows == 3


def test_cache_retains_records_when_source_is_missing(spark, tmp_path, source):
    cache = DumpCache(spark, tmp_path / "cache")
    cache.refresh(source)
    cache.refresh(tmp_path / "gone")
    assert cache.read().count() == 2


def test_supports_multiline_header_and_special_characters_in_explicit_path(
    spark, tmp_path
):
    (tmp_path / "it's ${odd} [100%]*.tsv").write_text('\n"two\nlines"\ta\nx\t1\n')
    (tmp_path / "other.tsv").write_text("a\n2\n")
    selected_paths = [
        path
        for (path,) in collect_tuples(read_dump(spark, tmp_path).files, "source_file")
        if "odd" in path
    ]
    df = read_dump(spark, selected_paths).records
    assert (
        collect_tuples(df, "two\nlines", "a") == [("x", "1")]
        and len(df.inputFiles()) == 1
    )


def test_empty_directory_returns_no_records(spark, tmp_path):
    dump = read_dump(spark, tmp_path, ["a"])
    assert (
        dump.records.columns == ["source_file", "a"]
        and dump.records.isEmpty()
        and dump.files.isEmpty()
    )

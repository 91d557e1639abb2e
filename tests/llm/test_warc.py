import gzip
import hashlib
import zlib

import pytest
from pyspark.errors import PySparkException

from larder.llm import warc
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import make_df, sort_rows, collect_tuples

SCHEMA = "page_id long, url string, html string"
BODY = "<p>" + "é" * 80 + "</p>"
# Synthetic pages; one payload mimics a record boundary and one URL attempts header injection.
PAGES = [
    *((page_id, f"http://example.org/{page_id}", BODY) for page_id in range(100, 170)),
    (100, "http://example.org/100", BODY),
    (None, None, BODY),
    (20, None, "y" * 100),
    (21, "http://example.org/\r\nWARC-Type: revisit", "y" * 100),
    (22, "http://example.org/short", "y" * 99),
    (23, "http://example.org/short", "y" * 99),
    (24, "http://example.org/ü", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    *((page_id, "", html) for page_id, html in enumerate(EDGE_CASE_TEXTS)),
]


def archive(pages, output_dir, **options):
    warc.write_archives(
        warc.deduplicate(warc.build_html_captures(pages)), str(output_dir), **options
    )
    return warc.read_archives(pages.sparkSession, str(output_dir))


def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, as_if_large, tmp_path
):
    expected, first_page_by_payload = [], {}
    for page_id, _, html in sorted(PAGES, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        record_type = (
            "revisit"
            if payload in first_page_by_payload and len(payload) >= 100
            else "response"
        )
        original = (
            first_page_by_payload[payload] if record_type == "revisit" else page_id
        )
        first_page_by_payload.setdefault(payload, page_id)
        expected.append(
            (
                page_id,
                record_type,
                original,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
            )
        )

    records = archive(
        documents(spark, PAGES, SCHEMA), tmp_path / "out", records_per_archive=10
    )
    resolved = warc.resolve_revisits(records).toArrow().flatten()
    original = [
        f"original.{name}" for name in ("page_id", "payload_bytes", "payload_sha256")
    ]
    assert collect_tuples(resolved, "page_id", "record_type", *original) == sort_rows(
        expected
    )
    assert len(resolved["record_id"].unique()) == len(PAGES)
    for record_type, refers_to_id, original_record_id in collect_tuples(
        resolved, "record_type", "refers_to_id", "original.record_id"
    ):
        assert refers_to_id == (
            original_record_id if record_type == "revisit" else None
        )
    restored = collect_tuples(warc.restore_captures(records), "page_id", "payload")
    assert restored == sort_rows(
        (page_id, (html or "").encode()) for page_id, _, html in PAGES
    )


def test_each_record_is_a_gzip_member_and_revisits_omit_payload(spark, tmp_path):
    archive(make_df(spark, SCHEMA, PAGES[:3]), tmp_path / "out")
    remaining_bytes = b"".join(
        path.read_bytes() for path in (tmp_path / "out").glob("*.warc.gz")
    )
    records = []
    while remaining_bytes:
        decompressor = zlib.decompressobj(wbits=31)
        records.append(decompressor.decompress(remaining_bytes))
        remaining_bytes = decompressor.unused_data
    assert len(records) == 3 and all(
        r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records
    )
    assert all(
        (BODY.encode() in r) != (b"revisit/identical-payload-digest" in r)
        for r in records
    )
    assert sum(BODY.encode() in record for record in records) == 1


def test_record_larger_than_16_mib_round_trips(spark, tmp_path):
    pages = make_df(
        spark, SCHEMA, [(1, "a", "ab" * (9 << 20)), (2, "b", "next")]
    ).coalesce(1)
    assert collect_tuples(
        archive(pages, tmp_path / "out").selectExpr("page_id", "length(payload)")
    ) == [(1, 18 << 20), (2, 4)]


def test_merging_crawls_assigns_response_to_lowest_page_id(spark, tmp_path):
    archive(make_df(spark, SCHEMA, PAGES[5:8]), tmp_path / "crawls" / "first")
    archive(make_df(spark, SCHEMA, PAGES[:2]), tmp_path / "crawls" / "second")
    warc.merge_archives(spark, f"{tmp_path}/crawls/*", f"{tmp_path}/merged")
    merged = collect_tuples(
        warc.read_archives(spark, f"{tmp_path}/merged"), "page_id", "refers_to_url"
    )
    assert merged == [
        (100, None),
        *((page_id, "http://example.org/100") for page_id in (101, 105, 106, 107)),
    ]


def test_handles_third_party_records_orphan_revisits_and_truncated_archives(
    spark, tmp_path
):
    # A synthetic archive and a deliberately truncated copy of it.
    content = (
        b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Payload-Digest:\r\n sha1:ABC\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 11\r\n\r\nsoftware: x\r\n\r\n"
    )
    (tmp_path / "whole.warc").write_bytes(content)
    (tmp_path / "cut.warc").write_bytes(content[:-9])
    records = warc.read_archives(spark, f"{tmp_path}/whole.warc")
    assert collect_tuples(
        warc.resolve_revisits(records), "payload_digest", "original"
    ) == [("sha1:ABC", None)]
    with pytest.raises(PySparkException, match="no response holds"):
        warc.restore_captures(records).collect()
    with pytest.raises(PySparkException, match="cut.warc.*cut short"):
        warc.read_archives(spark, f"{tmp_path}/cut.warc").collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    assert warc.resolve_revisits(
        archive(make_df(spark, SCHEMA, []), tmp_path / "out")
    ).isEmpty()

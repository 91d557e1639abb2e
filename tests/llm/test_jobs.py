"""Tests for the built-in corpus jobs, run against the sample tables."""

import pytest

from larder.llm import jobs, jobs_sql
from larder.llm.__main__ import main
from tests.support import assert_same_table, run_sql


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.perplexity_filter, jobs_sql.BASE_RULES_SQL),
        (jobs.archive_pages, jobs_sql.ARCHIVE_PAGES_SQL),
        (jobs.benchmark_contamination, jobs_sql.BENCHMARK_CONTAMINATION_SQL),
        (jobs.near_duplicates, jobs_sql.NEAR_DUPLICATES_SQL),
    ],
    ids=["base rules", "archives", "contamination", "near duplicates"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    expected = run_sql(sample_dir, sql)
    assert_same_table(job(spark, sample_dir).select(*expected.column_names), expected)


def test_cli_writes_job_output_as_parquet(spark, sample_dir, tmp_path):
    main(["unigram_token_counts", sample_dir, str(tmp_path / "counts")])
    assert (
        spark.read.parquet(str(tmp_path / "counts")).count()
        == run_sql(sample_dir, "FROM documents").num_rows
    )

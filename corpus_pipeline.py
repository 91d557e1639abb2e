"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir``
contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. All stages but the last preserve
their input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import decontaminate, jaccard_join, jobs, substring_dedup
from larder.sources.catalogue import read_table
from larder.sources.scratch import materialize, temporary_scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Only the text is scored, and null text is treated as empty."""
    return docs.where(
        jobs.train_quality_model(spark, docs, sf_dir).score("text")
        >= jobs.QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates (five-word shingle Jaccard >= 0.8), keeping the smallest id per cluster."""
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur in an earlier document, drop documents left empty, and recompute ``n_chars``."""
    cleaned = substring_dedup.remove_duplicate_spans(docs)
    if "n_chars" not in cleaned.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars",
        F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item. Documents without text are kept."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 4,096-token sequence. A row without text contributes only its end token."""
    return jobs.build_packing_plan(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet and read back for the next stage."""
    *filter_stages, (_, last_stage) = PIPELINE_STAGES
    with temporary_scratch(spark) as persist_result:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(last_stage(spark, docs, sf_dir))

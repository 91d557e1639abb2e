"""Corpus jobs that run each operator with production settings. Every job takes ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``.
Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    chat,
    decontaminate,
    jaccard_join,
    packing,
    substring_dedup,
    token_counts,
    token_ids,
    warc,
)
from larder.llm.quality_classifier import QualityModel, fit_quality_model
from larder.llm.quality_rules import apply_quality_rules
from larder.llm.toxicity import fit_toxicity_model
from larder.sources.catalogue import read_table
from larder.sources.scratch import new_scratch_path, temporary_scratch

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7
SEQUENCE_LENGTH = 4096
EOD_TOKEN_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the length and repetition rules and its language's perplexity bands."""
    return apply_quality_rules(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. Held-out labels are excluded from training."""
    docs = _read_documents(spark, data_dir)
    scored = docs.select(
        "doc_id",
        train_quality_model(spark, docs, data_dir).score("text").alias("score"),
    )
    return _with_predictions(scored, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and supporting evidence. Held-out labels are excluded from training."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity_model(docs, _read_training_labels(spark, data_dir))
    scored = docs.select("doc_id", model.assess("text").alias("assessment"))
    return _with_predictions(
        scored.select("doc_id", "assessment.*"), TOXICITY_THRESHOLD
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 over four-word shingles."""
    return jaccard_join.find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages of 50 or more words that appear in an earlier document."""
    return substring_dedup.find_duplicate_spans(_read_documents(spark, data_dir))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC files, read them back, and return where each payload is stored."""
    archive_dir = new_scratch_path(spark, "archives")
    with temporary_scratch(spark):
        warc.write_archives(
            warc.deduplicate(
                warc.build_html_captures(read_table(spark, data_dir, "pages"))
            ),
            archive_dir,
        )
    return warc.resolve_revisits(warc.read_archives(spark, archive_dir)).select(
        "page_id",
        "original.payload_bytes",
        F.col("original.payload_sha256").alias("payload_digest"),
        "record_type",
        F.when(
            F.col("refers_to_id") == F.col("original.record_id"),
            F.col("original.page_id"),
        ).alias("refers_to"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using unigram segmentation."""
    vocabulary = token_counts.UnigramVocabulary.from_sentencepiece(
        _resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return token_counts.count_tokens(_read_documents(spark, data_dir), vocabulary)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word 10-gram overlap with the benchmark, plus a digest of the matched item ids."""
    contamination = decontaminate.find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant turn, with all earlier turns as context."""
    return chat.expand_replies(read_table(spark, data_dir, "conversations"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 4,096-token sequences and return the position of each document chunk."""
    return build_packing_plan(_read_documents(spark, data_dir), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each chunk's token ids with a checksum."""
    tokenizer_path = _resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = token_ids.tokenize(docs, tokenizer_path, EOD_TOKEN_ID, SEQUENCE_LENGTH)
    return packing.pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality model on ``docs`` using only the positive training labels."""
    return fit_quality_model(
        docs, _read_training_labels(spark, data_dir).where(F.col("quality") == 1)
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the test split, which covers a third of the ids. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~is_held_out())


def _with_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    extra_columns = scored.drop("doc_id", "score").columns
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_columns
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return str(Path(directory) / filename)

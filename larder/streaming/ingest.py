"""Streaming ingestion into the bronze layer."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from larder.functions.text import is_missing
from larder.layers.bronze import BronzeTable, modified_seconds, with_ingest_time
from larder.operators.columns import with_columns_no_inline
from larder.schema import BRONZE_SCHEMA, CODE, MODIFIED
from larder.session import unless_set
from larder.sources.cache import read_products
from larder.sources.tsv import SOURCE_FILE
from larder.streaming.sinks import Batch, Progress, for_each_batch

# By default, Spark ignores files over a week older than the newest one seen, even if they have just arrived.
_FILE_STREAM_OPTIONS = {
    "recursiveFileLookup": "true",
    "maxFileAge": "36500d",
    "maxFilesPerTrigger": "10000",
}

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# State grows with the data, so store it on disk rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files arriving in ``input_dir`` as a stream with the given ``schema``."""
    return (
        spark.readStream.schema(schema)
        .options(**_FILE_STREAM_OPTIONS)
        .parquet(str(input_dir))
    )


def ingest_files_to_bronze(
    source: str,
    bronze: BronzeTable,
    config: Progress,
    after_load: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Append each dump file that lands in ``source`` to ``bronze`` exactly once.

    No high-water mark is applied. The stream tracks new files and reads each batch with the regular
    dump reader, so every file is validated against its own header and rejected files are only logged.
    If the stream creates the table, it includes a ``source_file`` column. ``after_load`` runs after
    every batch, and is rerun if the stream stopped before it completed.
    """
    spark = bronze.spark
    bronze.create_if_absent(
        StructType([StructField(SOURCE_FILE, StringType()), *BRONZE_SCHEMA])
    )
    reader = spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
    file_stream = reader.options(**_FILE_STREAM_OPTIONS).load(str(source))

    def load_batch(files: DataFrame, batch: Batch) -> None:
        base = bronze.current()
        if not batch.is_in(base):
            records = read_products(
                spark, [row[SOURCE_FILE] for row in files.collect()]
            ).records
            aligned_df = (
                records
                if SOURCE_FILE in base.struct_type.fieldNames()
                else records.drop(SOURCE_FILE)
            )
            batch.publish(
                bronze, bronze.stage_append(with_ingest_time(aligned_df), base)
            )
        if after_load:
            after_load()

    return for_each_batch(
        file_stream.select(F.col("_metadata.file_path").alias(SOURCE_FILE)),
        config,
        load_batch,
    )


def deduplicate_revisions(
    raw: DataFrame, output_dir: str, config: Progress
) -> StreamingQuery:
    """Append one row per revision (a code and a parseable modification time) to the Parquet table in ``output_dir``.

    There is no watermark, so duplicates are dropped however late they arrive, at the cost of keeping
    state for every revision seen.
    """
    keys = [CODE, MODIFIED]

    # Streaming deduplication has no partial aggregation before its shuffle, so deduplicate within
    # each Arrow batch first. Otherwise a heavily duplicated revision would overload one task.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", pa.arange(0, batch.num_rows)
            )
            yield batch.take(
                indexed.group_by(keys)
                .aggregate([("row", "min")])["row_min"]
                .combine_chunks()
            )

    parsed = with_columns_no_inline(
        raw.where(~is_missing(F.col(CODE))), {MODIFIED: modified_seconds()}
    )
    revisions = (
        parsed.where(F.isnotnull(MODIFIED))
        .mapInArrow(deduplicate_batches, parsed.schema)
        .dropDuplicates(keys)
    )
    # A streaming query copies the session config when it starts.
    with unless_set(raw.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return config.writer(revisions).format("parquet").start(str(output_dir))

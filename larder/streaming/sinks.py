"""Exactly-once writes from micro-batches to versioned tables.

Spark may reprocess a batch after a restart. To stay idempotent, each write records its batch ID in
the version it publishes, and batches already committed to a table are skipped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from larder.functions.logic import any_of
from larder.sources.scratch import materialize, temporary_scratch
from larder.sources.tables import Version, VersionedTable

_BUCKET = "bucket"
# Part of the storage layout: changing it would map existing keys to the wrong partitions.
_N_BUCKETS = 32


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger interval for a streaming query."""

    checkpoint: str
    # Trigger interval, e.g. "5 minutes". If unset, the stream processes the available data and stops.
    interval: str | None = None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.option(
            "checkpointLocation", str(self.checkpoint)
        ).trigger(**trigger)


@dataclass(frozen=True)
class Batch:
    """Identifier of a micro-batch. The stream ID is stable across restarts from the same checkpoint."""

    stream_id: str
    batch_id: int

    def is_in(self, version: Version) -> bool:
        return version.stream_batches.get(self.stream_id, -1) >= self.batch_id

    def publish(self, table: VersionedTable, staged: Version) -> Version:
        """Publish ``staged`` with this batch recorded as committed."""
        return table.publish(
            replace(
                staged,
                stream_batches={**staged.stream_batches, self.stream_id: self.batch_id},
            )
        )


def for_each_batch(
    stream: DataFrame, config: Progress, handler: Callable[[DataFrame, Batch], object]
) -> StreamingQuery:
    """Start ``stream`` and call ``handler`` with each micro-batch's DataFrame and identifier.

    Scratch space used by ``handler`` is freed after each batch, so the stream can run indefinitely.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            handler(
                batch_df,
                Batch(
                    batch_df.sparkSession.sparkContext.getLocalProperty(
                        "sql.streaming.queryId"
                    ),
                    batch_id,
                ),
            )

    return config.writer(stream).foreachBatch(process_batch).start()


def add_counts(
    table: VersionedTable, increments: DataFrame, keys: Sequence[str], batch: Batch
) -> None:
    """Add ``increments`` to a table of counts per ``keys``. Rows whose counts all reach 0 are dropped."""
    base = table.current()
    if batch.is_in(base):
        return
    count_columns = [name for name in increments.columns if name not in keys]
    totals = (
        table.read(base)
        .unionByName(increments)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    batch.publish(
        table,
        table.stage(
            totals.where(any_of(F.col(name) != 0 for name in count_columns)),
            base,
            "update",
        ),
    )


def merge_batch(
    table: VersionedTable,
    batch_df: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    batch: Batch,
) -> Version:
    """Upsert ``batch_df`` into ``table``, using ``reduce_fn`` to combine existing and new rows into one per ``keys``.

    The table is hash-partitioned by key, and only the affected partitions are read and rewritten.
    Returns the version that merged the batch, even if it was committed before a restart.
    """
    base = table.current()
    if batch.is_in(base):
        while batch.is_in(previous := table.version(base.version_no - 1)):
            base = previous
        return base
    incoming = materialize(reduce_fn(batch_df))
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_N_BUCKETS))
    affected_buckets = {
        bucket_id for (bucket_id,) in incoming.select(bucket).distinct().collect()
    }
    unchanged_suffixes = tuple(
        f"/{_BUCKET}={bucket_id}"
        for bucket_id in range(_N_BUCKETS)
        if bucket_id not in affected_buckets
    )
    unchanged_partitions = {
        folder: n_rows
        for folder, n_rows in base.folders.items()
        if folder.endswith(unchanged_suffixes)
    }
    existing = table.read_folders(
        base, base.folders.keys() - unchanged_partitions.keys()
    ).drop(_BUCKET)
    merged = (
        reduce_fn(existing.unionByName(incoming))
        .withColumn(_BUCKET, bucket)
        .hint("rebalance", _BUCKET)
    )

    metrics = {
        f"{_BUCKET}={bucket_id}": F.count_if(F.col(_BUCKET) == bucket_id)
        for bucket_id in range(_N_BUCKETS)
    }
    metrics["n_inserted"] = F.count("*") - (
        base.n_rows - sum(unchanged_partitions.values())
    )
    staged = table.stage(
        merged,
        base,
        "upsert",
        kept=unchanged_partitions,
        partition_by=[_BUCKET],
        audit_columns=[_BUCKET],
        measures=metrics,
    )
    *_, output_dir = staged.folders
    new_partitions = {
        f"{output_dir}/{name}": n_rows
        for name, n_rows in staged.notes.items()
        if n_rows
    }
    return batch.publish(
        table, replace(staged, folders=unchanged_partitions | new_partitions, notes={})
    )

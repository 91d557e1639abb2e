"""Quarantine: raw rows that fail validation, stored with their rejection reasons so they can be repaired."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.layers.cleaning import validate_rows
from larder.session import unless_set
from larder.sources.tables import Version, VersionedTable

_PART = "part"
_REJECTED = "rejected"
_VALID = "valid"
# Allowing more concurrent writers than partitions lets a task write both at once instead of sorting its rows.
_CONCURRENT_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


class Quarantine(VersionedTable):
    """A table that stores rejected rows and valid revisions in separate partitions.

    A single write produces both partitions, so the raw rows are read and parsed once, and readers
    always see rejected rows and valid revisions from the same run.
    """

    def sort_out(self, raw: DataFrame) -> Version:
        """Validate ``raw`` and overwrite both partitions with the result."""
        partition_value = F.when(F.isnotnull(_REJECTED), _REJECTED).otherwise(_VALID)
        validated = validate_rows(raw).withColumn(_PART, partition_value)
        counts = {"n_rejected": F.count(_REJECTED)}
        with unless_set(self.spark, _CONCURRENT_WRITE_CONF):
            return self.publish(
                self.stage(
                    validated,
                    self.latest(),
                    "overwrite",
                    partition_by=[_PART],
                    measures=counts,
                )
            )

    def rejected(self, version: Version | None = None) -> DataFrame:
        """Return the rows that failed validation, with their original values and the rejection ``reason``."""
        return self._read_part(_REJECTED, version)

    def valid(self, version: Version | None = None) -> DataFrame:
        """Return the cleaned rows that passed validation, with the silver columns."""
        return self._read_part(_VALID, version)

    def _read_part(self, partition_value: str, version: Version | None) -> DataFrame:
        return (
            self.read(version)
            .where(F.col(_PART) == partition_value)
            .select(f"{partition_value}.*")
        )

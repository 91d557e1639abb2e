"""Incrementally update silver and gold from a stream of bronze rows. Each batch cleans only its own rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.layers.cleaning import (
    best_revision,
    get_ranking_columns,
    get_valid_revisions,
)
from larder.layers.gold import COUNTRY_AND_GRADE, grade_by_country
from larder.layers.silver import SilverTable, if_better
from larder.schema import CODE, SILVER_SCHEMA
from larder.sources.tables import Version, VersionedTable
from larder.streaming.sinks import (
    Batch,
    Progress,
    add_counts,
    for_each_batch,
    merge_batch,
)


def maintain_silver(
    raw: DataFrame, silver: SilverTable, config: Progress
) -> StreamingQuery:
    """Upsert the valid revisions from each batch of the stream ``raw`` into ``silver``.

    An existing row is replaced only by a higher-ranked revision, so late and duplicate rows are safe.
    A batch rewrites only the files that contain its codes.
    """

    def upsert_batch(revisions: DataFrame, batch: Batch) -> None:
        if not batch.is_in(silver.current()):
            batch.publish(
                silver, silver.stage_patch(best_revision(revisions), if_better)
            )

    silver.create_if_absent(SILVER_SCHEMA)
    return for_each_batch(get_valid_revisions(raw), config, upsert_batch)


class CountedRevisions(VersionedTable):
    """State table with the country, grade and ranking columns of each code's best revision so far."""

    def upsert(self, revisions: DataFrame, batch: Batch) -> Version:
        return merge_batch(self, revisions, [CODE], best_revision, batch)

    def moves(self, version: Version) -> DataFrame:
        """Return ``n_products`` deltas per code an upsert rewrote: -1 for its old country and grade, +1 for the new."""
        base = self.version(version.version_no - 1)
        before = best_revision(
            self.read_folders(base, base.folders.keys() - version.folders.keys())
        )
        after = self.read_folders(version, version.folders.keys() - base.folders.keys())
        retractions = before.select(*COUNTRY_AND_GRADE, F.lit(-1).alias("n_products"))
        return retractions.unionByName(
            after.select(*COUNTRY_AND_GRADE, F.lit(1).alias("n_products"))
        )


def maintain_grade_counts(
    raw: DataFrame,
    state_table: CountedRevisions,
    counts_table: VersionedTable,
    config: Progress,
) -> StreamingQuery:
    """Maintain product counts per country and grade in ``counts_table`` from the stream ``raw``.

    Codes in the partitions affected by a batch are subtracted from their old groups and added to
    their new ones; no others are recounted. If the stream stops between its two writes, the retried
    batch finds its upsert already committed to ``state_table`` and only updates the counts.
    """
    revisions = get_valid_revisions(raw).select(
        *get_ranking_columns(*COUNTRY_AND_GRADE)
    )
    state_table.create_if_absent(revisions.schema)
    counts_table.create_if_absent(grade_by_country(revisions).schema)

    def update_counts(batch_df: DataFrame, batch: Batch) -> None:
        add_counts(
            counts_table,
            state_table.moves(state_table.upsert(batch_df, batch)),
            COUNTRY_AND_GRADE,
            batch,
        )

    return for_each_batch(revisions, config, update_counts)

"""Silver: the current, typed state of every product."""

from collections.abc import Mapping, Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.layers.cleaning import best_revision, to_silver, with_tags_joined
from larder.operators.columns import require_columns
from larder.operators.merge import (
    ACTION_COLUMN,
    AMBIGUOUS_SOURCE_MESSAGE,
    INSERTED,
    KEPT,
    UPDATED,
    UpdateCondition,
    merge_rows,
)
from larder.operators.skew import Lookup, find_missing_keys, find_hot_keys
from larder.schema import CODE, MODIFIED, SILVER_COLUMNS, STATE_COLUMNS, TAGS
from larder.sources.tables import Version, VersionedTable


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows in an upsert match the same code in the target table."""


def if_newer(stored: Column, incoming: Column) -> Column:
    """Return an upsert condition that replaces a stored row only with a strictly newer revision."""
    return incoming[MODIFIED] > stored[MODIFIED]


def if_better(stored: Column, incoming: Column) -> Column:
    """Return an upsert condition that replaces a stored row only with one that ``best_revision`` ranks higher."""

    def build_sort_key(row: Column) -> Column:
        tiebreakers = (
            F.array_join(row[name], ",") if name == TAGS else row[name]
            for name in STATE_COLUMNS
        )
        return F.struct(F.bitwise_not(row[MODIFIED]), *tiebreakers)

    return build_sort_key(incoming) < build_sort_key(stored)


def build_rollback_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each code's row ``after`` a rollback and whether it was kept, reverted or deleted.

    Both silver snapshots must have one row per code.
    """
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(new.isNull(), "deleted")
        .when(old.eqNullSafe(new), "kept")
        .otherwise("reverted")
    )
    old_rows, new_rows = (
        with_tags_joined(df).select(CODE, F.struct("*")) for df in (before, after)
    )
    joined = old_rows.toDF(CODE, "old").join(new_rows.toDF(CODE, "new"), CODE, "left")
    return joined.select(
        CODE,
        *(new[name].alias(name) for name in (MODIFIED, *STATE_COLUMNS)),
        old[MODIFIED].alias("old_modified_t"),
        action.alias("rollback_action"),
    )


def build_change_feed(silver: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return codes whose latest row differs between ``silver`` and cleaned ``revisions``, with the changed columns."""

    def get_latest_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return best_revision(with_tags_joined(df)).select(
            CODE, F.struct("*").alias(alias)
        )

    old, new = F.col("old"), F.col("new")
    changed_columns = (
        F.when(~old[name].eqNullSafe(new[name]), name)
        for name in sorted([MODIFIED, *STATE_COLUMNS])
    )
    return (
        get_latest_as_struct(silver, "old")
        .join(get_latest_as_struct(revisions, "new"), CODE, "full")
        .select(
            CODE,
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_type"),
            old[MODIFIED].alias("old_modified_t"),
            new[MODIFIED].alias("new_modified_t"),
            F.when(
                old.isNotNull() & new.isNotNull(), F.concat_ws(",", *changed_columns)
            ).alias("changed_columns"),
        )
        .where(~F.col("changed_columns").eqNullSafe(""))
    )


class SilverTable(VersionedTable):
    """The cleaned layer. Its writes take cleaned revisions and conform them to the silver schema."""

    def upsert(
        self,
        revisions: DataFrame,
        replace_if: UpdateCondition | None = None,
        remember: Sequence[str] = (),
        is_unique: bool = False,
        **notes: Any,
    ) -> Version:
        """Create the table from ``revisions``, or merge them into it by code.

        By default a matched row is replaced even by an older one; :func:`if_newer` prevents that.
        ``remember`` lists the columns whose previous values :meth:`changes` should report. Set
        ``is_unique`` if the source has one row per code, to avoid an extra pass over it.
        """
        return self.publish(
            self.stage_upsert(revisions, replace_if, remember, is_unique, **notes)
        )

    def stage_upsert(
        self,
        revisions: DataFrame,
        replace_if: UpdateCondition | None = None,
        remember: Sequence[str] = (),
        is_unique: bool = False,
        **notes: Any,
    ) -> Version:
        """Stage an :meth:`upsert` without publishing it."""
        source, base = to_silver(revisions), self.latest()
        if base is None:
            return self.stage(source, None, "create", notes=notes)
        target = self.read(base)
        is_hot = find_hot_keys(target, [CODE], base.n_rows)
        merged = merge_rows(
            target,
            source,
            CODE,
            replace_if=replace_if,
            remember=remember,
            is_hot=is_hot,
            is_unique=is_unique,
        )
        return self._stage_merged(merged, base, {}, notes)

    def stage_patch(
        self,
        revisions: DataFrame,
        replace_if: UpdateCondition | None = None,
        **notes: Any,
    ) -> Version:
        """Like :meth:`stage_upsert`, but for a small batch of ``revisions`` with one row per code.

        Only files containing a matching code are fully read and rewritten. If the revisions are
        small enough to broadcast, no target rows are shuffled.
        """
        base = self.current()
        source = Lookup.of(to_silver(revisions))
        target, unchanged_files = self.split(base, source.select(CODE).matches_in)
        is_hot = (
            None
            if source.is_small
            else find_hot_keys(
                target, [CODE], base.n_rows - sum(unchanged_files.values())
            )
        )
        merged = merge_rows(
            target,
            source.rows,
            CODE,
            replace_if=replace_if,
            is_hot=is_hot,
            is_small=source.is_small,
            is_unique=True,
        )
        return self._stage_merged(merged, base, unchanged_files, notes)

    def stage_replace(
        self, codes: Lookup, revisions: DataFrame, **notes: Any
    ) -> Version:
        """Stage a version that replaces all rows matching ``codes`` with ``revisions`` (at most one per code)."""
        base = self.current()
        target, unchanged_files = self.split(base, codes.matches_in)
        old_rows = require_columns(
            codes.matches_in(target), SILVER_COLUMNS
        ).dropDuplicates([CODE])
        new_rows = merge_rows(
            old_rows, to_silver(revisions), CODE, is_unique=True
        ).where(F.col(ACTION_COLUMN) != KEPT)
        unmatched_rows = codes.join_to(target, [CODE], "anti").withColumn(
            ACTION_COLUMN, F.lit(KEPT)
        )
        return self._stage_merged(
            new_rows.unionByName(unmatched_rows), base, unchanged_files, notes
        )

    def stage_best(self, revisions: DataFrame, **notes: Any) -> Version:
        """Stage the latest row per code from the union of the table and ``revisions``.

        The table must have one row per code. This takes one shuffle and no join. Every existing
        row counts as matched.
        """
        base = self.current()
        latest_rows = best_revision(
            with_tags_joined(self.read(base)).unionByName(revisions)
        )
        counts = {
            "n_inserted": F.count("*") - base.n_rows,
            "n_updated": F.lit(base.n_rows),
        }
        return self.stage(
            to_silver(latest_rows), base, "merge", measures=counts, notes=notes
        )

    def changes(self, version: Version) -> DataFrame:
        """Return the rows a merge inserted or updated, with ``merge_action`` and any recorded ``previous`` values."""
        if (
            version.operation_name != "merge"
            or ACTION_COLUMN not in version.audit_columns
        ):
            raise ValueError(
                f"version {version.version_no} of {self.path} did not record the rows it changed"
            )
        return self.read_written(version).where(F.col(ACTION_COLUMN) != KEPT)

    def delete_withdrawn(self, dump: DataFrame) -> DataFrame:
        """Delete products missing from the full ``dump`` and return all pre-delete rows with an ``is_deleted`` flag."""
        base = self.current()
        target = self.read(base)
        missing_keys = find_missing_keys(target, dump, [CODE])
        remaining = require_columns(
            missing_keys.join_to(target, [CODE], "anti"), target.columns
        )
        version = self.publish(
            self.stage(remaining, base, "delete", measures={"n_inserted": F.lit(0)})
        )
        deleted = missing_keys.join_to(target, [CODE], "semi").withColumn(
            "is_deleted", F.lit(True)
        )
        return (
            self.read(version)
            .withColumn("is_deleted", F.lit(False))
            .unionByName(deleted)
        )

    def _stage_merged(
        self,
        merged: DataFrame,
        base: Version,
        unchanged_files: Mapping[str, int],
        notes: Mapping[str, Any],
    ) -> Version:
        audit_columns = [name for name in merged.columns if name not in SILVER_COLUMNS]
        counts = {
            f"n_{action}": F.count_if(F.col(ACTION_COLUMN) == action)
            for action in (INSERTED, UPDATED)
        }
        try:
            return self.stage(
                merged,
                base,
                "merge",
                kept=unchanged_files,
                audit_columns=audit_columns,
                measures=counts,
                notes=notes,
            )
        except (PySparkException, Py4JJavaError) as error:
            if AMBIGUOUS_SOURCE_MESSAGE in str(error):
                raise AmbiguousMergeError(
                    f"{AMBIGUOUS_SOURCE_MESSAGE}; reduce the source to one row per code"
                ) from error
            raise

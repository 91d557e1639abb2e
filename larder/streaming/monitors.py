"""Streaming jobs that monitor the catalogue's data quality and edit activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.numbers import parse_long
from larder.functions.text import is_missing
from larder.functions.times import SECONDS_PER_DAY, is_valid_epoch, utc_day
from larder.layers.cleaning import is_valid, cast_raw_columns
from larder.operators.columns import (
    with_columns_no_inline,
    union_all,
    filter_no_pushdown,
)
from larder.operators.ordered import (
    Lag,
    RunningSum,
    apply_window_functions,
    split_by_hot_keys,
)
from larder.operators.skew import find_hot_keys
from larder.schema import EDITOR, INGESTED, MODIFIED
from larder.sources.tables import Version, VersionedTable
from larder.streaming.sinks import (
    Batch,
    Progress,
    add_counts,
    for_each_batch,
    merge_batch,
)

# The weekly load interval plus a one-day grace period.
LATE_AFTER_SECONDS = 8 * SECONDS_PER_DAY

# Maximum gap between consecutive edits in the same session.
SESSION_GAP_SECONDS = 1_800


def monitor_quality(
    bronze: DataFrame, daily_counts: VersionedTable, config: Progress
) -> StreamingQuery:
    """Maintain total, valid, rejected and late row counts per UTC modification date in ``daily_counts``.

    Days are never finalized, so a row is counted however late it arrives.
    """
    modified_time = F.col(MODIFIED)
    is_late = F.col(INGESTED) > F.timestamp_seconds(modified_time + LATE_AFTER_SECONDS)
    flagged_df = filter_no_pushdown(
        cast_raw_columns(bronze), is_valid_epoch(modified_time)
    ).select(
        utc_day(modified_time).alias("modified_day"),
        is_valid().alias("is_valid"),
        is_late.alias("is_late"),
    )

    def update_counts(batch_df: DataFrame, batch: Batch) -> None:
        add_counts(
            daily_counts, _aggregate_daily_counts(batch_df), ["modified_day"], batch
        )

    daily_counts.create_if_absent(_aggregate_daily_counts(flagged_df).schema)
    return for_each_batch(flagged_df, config, update_counts)


def _aggregate_daily_counts(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.groupBy("modified_day").agg(
        F.count("*").alias("n_rows"),
        F.count_if("is_valid").alias("n_valid"),
        F.count_if(~F.col("is_valid")).alias("n_rejected"),
        F.count_if("is_late").alias("n_late"),
    )


class EditActivity(VersionedTable):
    """First edit time, last edit time and edit count per editor and slot (tumbling window).

    A slot is as long as the session gap, so its edits always belong to one session. Unlike sessions,
    slots can be aggregated incrementally across batches, and a late edit can still merge two sessions.
    """

    def upsert(self, edits: DataFrame, batch: Batch) -> Version:
        return merge_batch(self, edits, [EDITOR, "slot"], _aggregate_edit_spans, batch)

    def sessions(self) -> DataFrame:
        """Return one row per session, including open ones, with its editor, ``start_t``, ``end_t`` and ``n_edits``."""
        is_same_session = F.col("start_t") - F.col("last_edit") <= SESSION_GAP_SECONDS
        session_number = RunningSum(F.when(is_same_session, 0).otherwise(1))

        def sessionize(slots: DataFrame) -> DataFrame:
            lagged = apply_window_functions(
                slots, [EDITOR], ["slot"], last_edit=Lag(F.col("end_t"))
            )
            return _aggregate_edit_spans(
                apply_window_functions(
                    lagged, [EDITOR], ["slot"], session_no=session_number
                ),
                "session_no",
            )

        version = self.current()
        activity_df = self.read(version)
        splits = split_by_hot_keys(
            activity_df,
            [EDITOR],
            ["slot"],
            find_hot_keys(activity_df, [EDITOR], version.n_rows),
            _aggregate_edit_spans,
        )
        return union_all(map(sessionize, splits)).drop("session_no")


def _aggregate_edit_spans(edits: DataFrame, part: str = "slot") -> DataFrame:
    return edits.groupBy(EDITOR, part).agg(
        F.min("start_t").alias("start_t"),
        F.max("end_t").alias("end_t"),
        F.sum("n_edits").alias("n_edits"),
    )


def track_edits(
    raw: DataFrame, activity: EditActivity, config: Progress
) -> StreamingQuery:
    """Update ``activity`` with every row of the stream ``raw`` that has an editor and a valid timestamp."""
    modified_time = F.col(MODIFIED)
    with_editor = raw.where(~is_missing(F.col(EDITOR))).select(EDITOR, MODIFIED)
    edits = (
        with_columns_no_inline(with_editor, {MODIFIED: parse_long(modified_time)})
        .where(is_valid_epoch(modified_time))
        .select(
            EDITOR,
            F.floor(modified_time / SESSION_GAP_SECONDS).alias("slot"),
            modified_time.alias("start_t"),
            modified_time.alias("end_t"),
            F.lit(1).cast("long").alias("n_edits"),
        )
    )
    activity.create_if_absent(edits.schema)
    return for_each_batch(edits, config, activity.upsert)

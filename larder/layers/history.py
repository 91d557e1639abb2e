"""Product change history, rebuilt from all revisions in bronze.

Each code's revisions are processed in timestamp order. A placeholder code can account for a large
share of bronze, so hot keys are split into time blocks to limit skew (see ``larder.operators.ordered``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.tags import ingredient_set
from larder.layers.cleaning import (
    best_revision,
    get_ranking_columns,
    get_valid_revisions,
    with_tags_split,
)
from larder.operators.columns import union_all
from larder.operators.ordered import (
    BlockWindowFunction,
    Lead,
    Lag,
    RunningSum,
    apply_window_functions,
    split_by_hot_keys,
)
from larder.operators.skew import find_hot_keys
from larder.schema import CODE, GRADE, MODIFIED, STATE_COLUMNS, TAGS


def product_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table with one row per product state and its validity period.

    An unchanged revision extends the previous state's period. Periods have no overlaps or gaps.
    """
    state = F.struct(*STATE_COLUMNS)
    modified_time = F.col(MODIFIED)

    def build_validity_periods(timeline: DataFrame) -> DataFrame:
        changes = (
            _apply_timeline_window(timeline, before=Lag(state))
            .where(~state.eqNullSafe(F.col("before")))
            .drop("before")
        )
        return _apply_timeline_window(
            changes, valid_to_t=Lead(modified_time), version_no=RunningSum(F.lit(1))
        ).select(
            CODE,
            "version_no",
            modified_time.alias("valid_from_t"),
            "valid_to_t",
            F.isnull("valid_to_t").alias("is_current"),
            *STATE_COLUMNS,
        )

    return with_tags_split(
        union_all(map(build_validity_periods, _build_timelines(bronze, *STATE_COLUMNS)))
    )


def grade_transitions(bronze: DataFrame) -> DataFrame:
    """Count the transitions and distinct codes for each pair of grades in consecutive revisions."""

    def count_transitions_per_code(timeline: DataFrame) -> DataFrame:
        # The struct distinguishes a previous revision with a null grade from no previous revision.
        transitions = _apply_timeline_window(
            timeline, before=Lag(F.struct(GRADE))
        ).where(F.isnotnull("before"))
        grade_pair = [
            F.col("before")[GRADE].alias("from_grade"),
            F.col(GRADE).alias("to_grade"),
        ]
        return transitions.groupBy(CODE, *grade_pair).count()

    counts_per_code = union_all(
        map(count_transitions_per_code, _build_timelines(bronze, GRADE))
    )
    return counts_per_code.groupBy("from_grade", "to_grade").agg(
        F.sum("count").alias("n_steps"), F.count("*").alias("n_codes")
    )


def find_recipe_changes(bronze: DataFrame) -> DataFrame:
    """Return one row per ingredient added or removed by a revision, skipping revisions with no ingredients."""
    tags = F.col(TAGS)

    def find_tag_changes(timeline: DataFrame) -> DataFrame:
        with_ingredients = timeline.where(F.btrim(tags, F.lit(",")) != "")
        with_previous = _apply_timeline_window(
            with_ingredients,
            previous_modified_t=Lag(F.col(MODIFIED)),
            previous_tags=Lag(tags),
        )
        return with_previous.where(tags != F.col("previous_tags")).select(
            CODE,
            MODIFIED,
            "previous_modified_t",
            ingredient_set(F.split(tags, ",")).alias("later"),
            ingredient_set(F.split("previous_tags", ",")).alias("earlier"),
        )

    added = F.array_except("later", "earlier")
    removed = F.array_except("earlier", "later")
    changes_by_type = F.create_map(F.lit("added"), added, F.lit("removed"), removed)
    return (
        union_all(map(find_tag_changes, _build_timelines(bronze, TAGS)))
        .select("*", F.explode(changes_by_type).alias("change_type", "ingredients"))
        .select(
            CODE,
            MODIFIED,
            F.explode("ingredients").alias("ingredient"),
            "previous_modified_t",
            "change_type",
        )
    )


def _build_timelines(bronze: DataFrame, *columns: str) -> list[DataFrame]:
    """Return the valid revisions with ``columns``, deduplicated by code and timestamp.

    Hot keys, if any, are returned in a separate DataFrame from the other codes.
    """

    def clean_revisions(raw: DataFrame) -> DataFrame:
        return get_valid_revisions(raw).select(*get_ranking_columns(*columns))

    def deduplicate(df: DataFrame) -> DataFrame:
        return best_revision(df, [CODE, MODIFIED]).select(CODE, MODIFIED, *columns)

    return split_by_hot_keys(
        bronze,
        [CODE],
        [MODIFIED],
        find_hot_keys(bronze, [CODE]),
        deduplicate,
        clean_revisions,
    )


def _apply_timeline_window(
    timeline: DataFrame, **functions: BlockWindowFunction
) -> DataFrame:
    return apply_window_functions(timeline, [CODE], [MODIFIED], **functions)

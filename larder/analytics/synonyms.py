"""Match foreign-language ingredient tags to their synonyms in the main language.

No product lists its ingredients in two languages, so there is no parallel text to align. However, a
tag and its translation occur at similar rates, in the same food groups and at the same list
positions. A usage is a (food group, position) pair, where the food group may be missing. Each
main-language tag's rates per usage define a Poisson model, and a foreign tag is matched to the tag
whose model gives its counts the highest likelihood. Tag lists from all revisions are counted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.tags import tag_language, tag_name
from larder.functions.text import is_missing, null_if_missing
from larder.operators.columns import with_columns_no_inline
from larder.operators.dedupe import first_per_key
from larder.operators.skew import (
    GROUP_SIZE_COLUMN,
    Lookup,
    tiled_join,
    with_group_aggregates,
)
from larder.schema import CODE, FOOD_GROUP, NAME, TAGS
from larder.sources.scratch import materialize, temporary_scratch

# Ingredients are listed by weight, so early positions are the most informative. Later ones share a bucket.
_MAX_POSITION = 7

_TAG_KEY = ["tag_language", "ingredient"]


def learn_synonyms(
    raw_df: DataFrame,
    main_language: str = "en",
    min_uses: int = 5,
    min_confidence: float = 0.99,
) -> DataFrame:
    """Infer high-confidence translations for foreign tags with at least ``min_uses`` uses.

    Returns ``tag_language``, ``ingredient``, its ``main_ingredient``, ``n_uses`` (distinct product
    and usage pairs), ``evidence`` (log-likelihood ratio against a uniform-rate baseline) and
    ``confidence`` (the match's share of the likelihood among the baseline and all main tags that beat it).
    A main tag gets at most one synonym per language. Tags spelled the same as in the main language
    are excluded, since stripping the prefix already merges them.
    """
    with temporary_scratch(raw_df.sparkSession) as persist_result:
        usages_df = _count_usages(raw_df)
        is_main = F.col("tag_language") == main_language
        main_df = usages_df.where(is_main)
        foreign_df = usages_df.where(~is_main & (F.col("n_tag") >= min_uses))
        unmatched_df = materialize(
            foreign_df.join(
                main_df.select("ingredient").distinct(), "ingredient", "anti"
            )
        )

        evidence = F.col("evidence")
        max_evidence = F.col("best")
        tag_window = Window.partitionBy(*_TAG_KEY)
        matches_df = (
            _score_candidates(unmatched_df, main_df)
            .where(evidence > 0)
            .withColumn("best", F.max(evidence).over(tag_window))
            .withColumn(
                "confidence",
                1
                / (
                    F.exp(-max_evidence)
                    + F.sum(F.exp(evidence - max_evidence)).over(tag_window)
                ),
            )
            .where(F.col("confidence") >= min_confidence)
        )
        matches_df = first_per_key(
            matches_df, _TAG_KEY, [evidence.desc(), "main_ingredient"]
        ).drop("best")
        return persist_result(
            first_per_key(
                matches_df,
                ["tag_language", "main_ingredient"],
                [evidence.desc(), "ingredient"],
            )
        )


def _count_usages(raw_df: DataFrame) -> DataFrame:
    """Count distinct products (``n``) per language, tag and usage, with totals by tag, usage and language."""
    product = F.xxhash64(CODE, F.lower(F.trim(NAME))).alias("product")
    food_group = F.xxhash64(null_if_missing(F.col(FOOD_GROUP))).alias("food_group")
    tag_lists_df = (
        raw_df.where(~is_missing(F.col(TAGS)))
        .select(product, food_group, TAGS)
        .distinct()
    )
    tags_df = tag_lists_df.select(
        "product", "food_group", F.posexplode(F.split(TAGS, ",")).alias("place", "tag")
    )
    # Count each product once per tag and usage, regardless of how many revisions it has.
    counts_df = materialize(
        with_columns_no_inline(
            tags_df,
            {
                "tag_language": tag_language(F.col("tag")),
                "ingredient": tag_name(F.col("tag")),
            },
        )
        .where(F.isnotnull("tag_language") & (F.col("ingredient") != ""))
        .groupBy(
            *_TAG_KEY,
            F.xxhash64(
                "food_group", F.least(F.col("place") + 1, F.lit(_MAX_POSITION))
            ).alias("usage")
        )
        .agg(F.count_distinct("product").alias("n"))
    )
    totals_df = (
        counts_df.groupBy("tag_language", "usage")
        .agg(F.sum("n").alias("n_usage"))
        .withColumn(
            "n_language", F.sum("n_usage").over(Window.partitionBy("tag_language"))
        )
    )
    with_tag_totals_df = with_group_aggregates(
        counts_df, _TAG_KEY, F.sum("n").alias("n_tag")
    ).withColumn("tag", F.xxhash64(*_TAG_KEY))
    return materialize(
        Lookup.of(totals_df).join_to(with_tag_totals_df, ["tag_language", "usage"])
    )


def _score_candidates(foreign_df: DataFrame, main_df: DataFrame) -> DataFrame:
    """Compute ``evidence`` for each pair of foreign tag and ``main_ingredient`` that shares a usage.

    A model's rate is a ``base_rate`` for all usages plus an ``own_rate`` where the tag was observed. The
    more often the tag appeared in a new usage, the more weight the base rate gets (Witten-Bell smoothing).

    The base rate alone gives ``n_tag * (log(x) + 1 - x)``, where x is its ratio to the foreign tag's
    rate. That is never positive, and only shared usages add to it, so no other pair can beat the uniform baseline.
    """
    n, n_tag, n_usage, n_language, base_rate = map(
        F.col, ("n", "n_tag", "n_usage", "n_language", "base_rate")
    )
    unseen_mass = F.col(GROUP_SIZE_COLUMN) / (n_tag + F.col(GROUP_SIZE_COLUMN))
    models_df = main_df.select(
        F.col("ingredient").alias("main_ingredient"),
        "usage",
        ((1 - unseen_mass) * n / n_usage).alias("own_rate"),
        (unseen_mass * n_tag / n_language).alias("base_rate"),
    )
    usage_totals = Lookup.of(
        foreign_df.select("tag_language", "usage", "n_usage").distinct()
    )
    expected_counts_df = (
        usage_totals.join_to(models_df, ["usage"])
        .groupBy("tag_language", "main_ingredient")
        .agg(F.sum(n_usage * F.col("own_rate")).alias("n_expected"))
    )
    observed_df = foreign_df.select(*_TAG_KEY, "n_tag", "n_language", "usage", "n")
    gains_df = models_df.select(
        "main_ingredient",
        "base_rate",
        "usage",
        F.log1p(F.col("own_rate") / base_rate).alias("gain"),
    )
    pairs_df = (
        tiled_join(observed_df, gains_df, "usage")
        .groupBy(*_TAG_KEY, "n_tag", "n_language", "main_ingredient", "base_rate")
        .agg(F.sum(n * F.col("gain")).alias("where_shared"))
    )
    candidates_df = Lookup.of(expected_counts_df).join_to(
        pairs_df, ["tag_language", "main_ingredient"]
    )
    rate_ratio = base_rate * n_language / n_tag
    evidence = (
        n_tag * (F.log(rate_ratio) + 1 - rate_ratio)
        + F.col("where_shared")
        - F.col("n_expected")
    )
    return candidates_df.select(
        *_TAG_KEY,
        "main_ingredient",
        n_tag.alias("n_uses"),
        F.round(evidence, 6).alias("evidence")
    )

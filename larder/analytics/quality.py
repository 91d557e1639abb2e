"""Data quality reports on issues that the permissive reader and the cleaning rules mask, drop or miss."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.barcodes import barcode_status
from larder.functions.logic import count_true
from larder.functions.numbers import (
    exact_product,
    is_finite,
    parse_double,
    parse_long,
    total,
    within,
)
from larder.functions.records import (
    missing_header_names,
    header_names,
    split_fields,
    split_records,
)
from larder.functions.text import is_missing, match_choice
from larder.layers.cleaning import validation_rules, rejection_reason, cast_raw_columns
from larder.operators import clean
from larder.operators.columns import (
    with_columns_no_inline,
    require_columns,
    summarize_columns,
    unpivot_columns,
)
from larder.operators.profile import missing_counts
from larder.operators.quantiles import exact_quantiles, value_counts
from larder.schema import (
    CARBOHYDRATES,
    CODE,
    EDITOR,
    ENERGY,
    FAT,
    GRADE,
    GRADES,
    HEADER_ALIASES,
    INGESTED,
    KCAL_PER_GRAM,
    MODIFIED,
    NUTRIENT_BOUNDS,
    NUTRIENTS,
    PRODUCT_COLUMNS,
    PROTEINS,
    SALT,
    SATURATED_FAT,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    SUGARS,
)
from larder.sources.scratch import materialize_with_metrics

# Maximum difference between the stated energy and the energy computed from fat, carbohydrates and proteins.
ENERGY_TOLERANCE_KCAL = 50


def count_rows_by_stage(bronze: DataFrame) -> DataFrame:
    """Count input rows, output rows and distinct output codes for each cleaning stage in a single scan."""
    rules = validation_rules()
    filters = {
        "required": rules["no_code"] & rules["no_name"],
        "all_null": rules["all_null"],
        "outliers": rules["outlier"],
        "has_time": rules["no_time"],
    }
    n_filters = len(filters)
    n_passed = F.coalesce(
        *(F.when(~predicate, i) for i, predicate in enumerate(filters.values())),
        F.lit(n_filters),
    )
    validated = cast_raw_columns(require_columns(bronze, PRODUCT_COLUMNS)).select(
        CODE, MODIFIED, n_passed.alias("n_passed")
    )

    # count_cols[k] is the column that counts the rows remaining after stage k; stage 0 is the input.
    count_cols = [f"after_{stage}" for stage in range(n_filters + 2)]
    valid_at = F.when(F.col("n_passed") == n_filters, F.col(MODIFIED)).alias("valid_at")
    per_timestamp = validated.groupBy(CODE, valid_at).agg(
        *(
            F.count_if(F.col("n_passed") >= stage).alias(name)
            for stage, name in enumerate(count_cols[:-1])
        )
    )
    per_code = per_timestamp.groupBy(CODE).agg(
        *(F.sum(name).alias(name) for name in count_cols[:-1]),
        F.max_by(count_cols[-2], "valid_at").alias(count_cols[-1]),
    )
    stages = [
        F.struct(
            F.lit(stage),
            F.lit(name),
            total(before),
            total(after),
            F.count_if(F.col(after) > 0),
        )
        for stage, (name, before, after) in enumerate(
            zip([*filters, "newest"], count_cols, count_cols[1:]), start=1
        )
    ]
    return per_code.agg(F.array(*stages).alias("stages")).select(
        F.inline("stages").alias(
            "stage_no", "stage_name", "rows_in", "rows_out", "codes_out"
        )
    )


def audit_schema(dump: DataFrame) -> DataFrame:
    """Count a dump's missing and unparseable values for each silver column."""
    parsers = {
        MODIFIED: parse_long,
        GRADE: lambda text: match_choice(text, GRADES),
        **dict.fromkeys(NUTRIENTS, parse_double),
    }
    missing = {name: is_missing(F.col(name)) for name in SILVER_COLUMNS}

    def count_invalid(name: str) -> Column:
        is_invalid = (
            F.isnull(parsers[name](F.col(name))) & ~missing[name]
            if name in parsers
            else F.lit(False)
        )
        return F.count_if(is_invalid)

    counts = summarize_columns(
        require_columns(dump, SILVER_COLUMNS),
        SILVER_COLUMNS,
        is_required=lambda name: F.lit(not SILVER_SCHEMA[name].nullable),
        n_missing=lambda name: F.count_if(missing[name]),
        n_invalid=count_invalid,
    )
    n_violations = F.when(F.col("is_required"), F.col("n_missing")).otherwise(
        0
    ) + F.col("n_invalid")
    return counts.withColumns(
        {"n_violations": n_violations, "passes": n_violations == 0}
    )


def audit_files(files: DataFrame, file_key: str = "file_id") -> DataFrame:
    """Report missing header columns and short, long and multiline record counts per file (key and ``file_text``)."""
    with_records = with_columns_no_inline(
        files.select(file_key, "file_text"),
        {"records": split_records(F.col("file_text"))},
    )
    # Derive only numbers from the records, so each file's text is copied once rather than once per count.
    record_stats = {
        "names": header_names(F.get("records", 0)),
        "widths": F.transform("records", lambda record: F.size(split_fields(record))),
        "n_multiline": F.size(
            F.filter("records", lambda record, i: (i > 0) & record.contains("\n"))
        ),
    }
    missing_cols = missing_header_names(
        F.col("names"), [HEADER_ALIASES.get(name, name) for name in PRODUCT_COLUMNS]
    )
    n_columns = F.size("names")
    counts = {
        "n_records": F.greatest(F.size("widths") - 1, F.lit(0)),
        "n_short": F.size(F.filter("widths", lambda width: width < n_columns)),
        "n_long": F.size(F.filter("widths", lambda width: width > n_columns)),
        "n_multiline": F.col("n_multiline"),
    }
    return with_columns_no_inline(with_records, record_stats).select(
        file_key,
        n_columns.alias("n_columns"),
        F.array_join(missing_cols, ",").alias("missing_columns"),
        (F.size(missing_cols) == 0).alias("is_accepted"),
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def outlier_report(raw: DataFrame) -> DataFrame:
    """Count each nutrient's bound violations by type, and the rows where it is the only nutrient out of bounds."""
    typed = clean.cast_numbers(require_columns(raw, NUTRIENTS), doubles=NUTRIENTS)
    is_outlier = {
        name: ~within(F.col(name), low, high)
        for name, (low, high) in NUTRIENT_BOUNDS.items()
    }
    has_single_outlier = F.col("n_broken") == 1
    return summarize_columns(
        with_columns_no_inline(typed, {"n_broken": count_true(is_outlier.values())}),
        NUTRIENTS,
        upper_bound=lambda name: F.lit(NUTRIENT_BOUNDS[name][1]),
        n_values=F.count,
        n_below=lambda name: F.count_if(F.col(name) < NUTRIENT_BOUNDS[name][0]),
        n_above=lambda name: F.count_if(
            (F.col(name) > NUTRIENT_BOUNDS[name][1]) & ~F.isnan(name)
        ),
        n_nan=lambda name: F.count_if(F.isnan(name)),
        n_sole_cause=lambda name: F.count_if(has_single_outlier & is_outlier[name]),
    ).withColumnRenamed("col_name", "nutrient")


def compute_quantile_bounds(
    df: DataFrame, quantile: Fraction = Fraction(99, 100)
) -> clean.Bounds:
    """Derive bounds for ``drop_outliers`` from the data: 0 to the exact quantile of each nutrient's finite values."""
    values = unpivot_columns(df, NUTRIENTS, "nutrient", "amount").where(
        is_finite(F.col("amount"))
    )
    quantiles = exact_quantiles(
        value_counts(values, ["nutrient"], "amount"),
        ["nutrient"],
        "amount",
        {"high": quantile},
    )
    upper_bounds = {row.nutrient: row.high for row in quantiles.collect()}
    # The default is arbitrary: without finite values there are only nulls (always pass) and non-finite values (always fail).
    return {name: (0, upper_bounds.get(name, 0)) for name in NUTRIENTS}


def find_nutrient_violations(silver: DataFrame) -> DataFrame:
    """Return one row per product and violated nutrient consistency rule. A rule with a null input is not violated."""

    def exceeds(amount: Column, limit: int) -> Column:
        # Rounding absorbs floating-point noise. It is slow, so only amounts above the limit are rounded.
        return (amount > limit) & (F.round(amount, 6) > limit)

    expected_energy = sum(kcal * F.col(name) for name, kcal in KCAL_PER_GRAM.items())
    rules = {
        "sugars_over_carbohydrates": F.col(SUGARS) > F.col(CARBOHYDRATES),
        "saturated_over_fat": F.col(SATURATED_FAT) > F.col(FAT),
        "over_100g": exceeds(
            F.col(FAT) + F.col(CARBOHYDRATES) + F.col(PROTEINS) + F.col(SALT), 100
        ),
        "energy_mismatch": exceeds(
            F.abs(F.col(ENERGY) - expected_energy), ENERGY_TOLERANCE_KCAL
        ),
    }
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return silver.select(
        CODE, MODIFIED, F.explode(violations).alias("rule_name")
    ).where(F.isnotnull("rule_name"))


def find_bulk_edit_times(
    dump: DataFrame, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find modification timestamps shared by at least two rows and at least ``min_share`` of all timestamped rows."""
    timestamped = with_columns_no_inline(
        dump.select(CODE, MODIFIED), {"modified_t": parse_long(F.col(MODIFIED))}
    )
    timestamped = timestamped.where(F.isnotnull("modified_t"))
    per_second, metrics = materialize_with_metrics(
        timestamped.groupBy("modified_t").count(), n_dated=total("count")
    )
    # At most 1 / min_share timestamps qualify, so they can be broadcast, and only their codes are shuffled.
    bulk_timestamps = per_second.where(
        F.col("count") >= max(2, math.ceil(metrics["n_dated"] * min_share))
    )
    return (
        timestamped.join(F.broadcast(bulk_timestamps), "modified_t", "semi")
        .groupBy("modified_t")
        .agg(F.count("*").alias("n_rows"), F.count_distinct(CODE).alias("n_codes"))
        .withColumn("row_share", F.try_divide("n_rows", F.lit(metrics["n_dated"])))
    )


def audit_barcodes(raw: DataFrame) -> DataFrame:
    """Count rows and distinct codes per ``barcode_status``, with the smallest code as an example."""
    return (
        raw.groupBy(CODE)
        .count()
        .groupBy(barcode_status(F.col(CODE)).alias("barcode_status"))
        .agg(
            F.sum("count").alias("n_rows"),
            F.count(CODE).alias("n_codes"),
            F.min(CODE).alias("example_code"),
        )
    )


def count_rejections_by_editor(dump: DataFrame) -> DataFrame:
    """Count rows rejected by cleaning per last editor (null if unknown), in total and by reason."""
    reason, n_rows = F.col("reason"), F.count("*")
    typed = cast_raw_columns(require_columns(dump, [EDITOR, *PRODUCT_COLUMNS]))
    return (
        with_columns_no_inline(typed, {"reason": rejection_reason()})
        .groupBy(EDITOR)
        .agg(
            n_rows.alias("n_rows"),
            F.count(reason).alias("n_rejected"),
            (F.count(reason) / n_rows).alias("rejected_share"),
            *(
                F.count_if(reason == name).alias(f"n_{name}")
                for name in validation_rules()
            ),
        )
    )


def detect_null_drift(
    bronze: DataFrame, tolerance: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Compute the null rate per load and column, and flag changes from the previous load that exceed ``tolerance``."""
    load_window = Window.partitionBy("col_name").orderBy(INGESTED)
    n_rows = F.col("n_rows")
    n_missing = F.col("n_missing")
    prev_n_rows = F.lag(n_rows).over(load_window)
    prev_n_missing = F.lag(n_missing).over(load_window)
    # Cross-multiply to compare the two rates over a common denominator.
    difference = F.abs(
        exact_product(n_missing, prev_n_rows) - exact_product(prev_n_missing, n_rows)
    )
    has_drifted = (
        difference * tolerance.denominator
        > exact_product(n_rows, prev_n_rows) * tolerance.numerator
    )
    return missing_counts(bronze, PRODUCT_COLUMNS, by=[INGESTED]).withColumns(
        {
            "null_rate": n_missing / n_rows,
            "previous_rate": prev_n_missing / prev_n_rows,
            "has_drifted": F.coalesce(has_drifted, F.lit(False)),
        }
    )

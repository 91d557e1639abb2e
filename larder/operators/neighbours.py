"""Low-dimensional nearest-neighbour join using a k-d tree stored as DataFrames.

Candidates are partitioned, level by level, into cells of bounded size. Each query first searches its
own leaf cell, then only the cells whose bounding box is closer than that initial match.
Each task processes one cell and a bounded chunk of queries, regardless of a space's size or density.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from larder.operators.columns import union_all
from larder.operators.dedupe import first_per_key
from larder.operators.skew import Lookup
from larder.sources.scratch import materialize, materialize_with_metrics

# A cell ID is its path from the root, one digit per split, so the root's ID is the empty string.
_CELL_KEYS = ["space", "cell"]


@dataclass(frozen=True)
class _SpatialTree:
    # Per level, one row per cell: its bounding box (``low``, ``high``) and, if it was split, ``axis`` and ``cuts``.
    levels: list[Lookup]
    # The candidates, each with the ID of its leaf cell.
    leaves: DataFrame


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    n_dimensions: int,
    approx_factor: float = 1.0,
    cell_rows: int = 4_096,
    chunk_rows: int = 50_000,
) -> DataFrame:
    """Find each query's nearest candidate in the same ``space`` by Euclidean distance.

    Both inputs have ``space`` and ``point``, an array of finite doubles. ``queries`` has a unique
    ``query`` and ``candidates`` has a ``neighbour``; either may be a struct. Returns ``query``,
    ``neighbour`` and ``distance`` for every query whose space has candidates. The distance is at
    most ``approx_factor`` times the true minimum: 1 is exact, and larger values search fewer cells.
    """
    points = candidates.groupBy("space", "point").agg(
        F.min("neighbour").alias("neighbour")
    )
    tree = _build_tree(points, n_dimensions, cell_rows)
    matches = _find_nearest_in_cells(
        _assign_leaf_cells(queries, tree), tree, chunk_rows
    )
    if len(tree.levels) > 1:
        initial_matches = materialize(matches)
        other_matches = _find_nearest_in_cells(
            _find_candidate_cells(initial_matches, tree, approx_factor),
            tree,
            chunk_rows,
        )
        matches = first_per_key(
            initial_matches.unionByName(other_matches),
            ["query"],
            ["distance", "neighbour"],
        )
    return matches.select("query", "neighbour", "distance")


def _build_tree(points: DataFrame, n_dimensions: int, cell_rows: int) -> _SpatialTree:
    """Build a k-d tree of distinct points, splitting oversized cells at the quartiles of their widest dimension."""
    points = materialize(points.withColumn("cell", F.lit("")))
    levels, leaves = [], []
    while True:
        level = Lookup.of(
            _describe_cells(points, n_dimensions, cell_rows), n_split=F.count("cuts")
        )
        levels.append(level)
        if not level.measured["n_split"]:
            return _SpatialTree(levels, union_all([*leaves, points]))
        joined = level.join_to(points, _CELL_KEYS)
        leaves.append(joined.where(F.isnull("cuts")).select(*points.columns))
        points = materialize(
            joined.where(F.isnotnull("cuts"))
            .withColumn("cell", _child_cell_id())
            .select(*points.columns)
        )


def _child_cell_id() -> Column:
    """Return the child cell ID for ``point``: the parent ID followed by the number of splits at or below the point."""
    return F.concat(
        "cell",
        F.size(F.filter("cuts", lambda split: split <= F.get("point", "axis"))).cast(
            "string"
        ),
    )


def _describe_cells(points: DataFrame, n_dimensions: int, cell_rows: int) -> DataFrame:
    coordinates = [F.get("point", axis) for axis in range(n_dimensions)]
    cell_stats = points.groupBy(*_CELL_KEYS).agg(
        F.count("*").alias("n_points"),
        F.array(*map(F.min, coordinates)).alias("low"),
        F.array(*map(F.max, coordinates)).alias("high"),
        F.array(
            *(
                F.percentile_approx(values, [0.25, 0.5, 0.75], 100)
                for values in coordinates
            )
        ).alias("quartiles"),
    )
    widths = F.zip_with("low", "high", lambda low, high: high - low)
    axis_min = F.get("low", "axis")
    axis_max = F.get("high", "axis")
    # Splitting at the minimum separates no points, so use the midpoint if all quartiles equal the minimum.
    valid_splits = F.filter(F.get("quartiles", "axis"), lambda split: split > axis_min)
    midpoint = F.coalesce(F.nullif(axis_min / 2 + axis_max / 2, axis_min), axis_max)
    splits = F.when(F.size(valid_splits) > 0, valid_splits).otherwise(F.array(midpoint))
    return cell_stats.withColumn(
        "axis", F.array_position(widths, F.array_max(widths)).cast("int") - 1
    ).select(
        *_CELL_KEYS,
        "low",
        "high",
        "axis",
        F.when(F.col("n_points") > cell_rows, splits).alias("cuts"),
    )


def _assign_leaf_cells(queries: DataFrame, tree: _SpatialTree) -> DataFrame:
    """Assign each query to the leaf cell containing its point."""
    query_cells = queries.select("space", F.lit("").alias("cell"), "query", "point")
    next_cell = F.when(F.isnull("cuts"), F.col("cell")).otherwise(_child_cell_id())
    for level in tree.levels[:-1]:
        query_cells = (
            level.join_to(query_cells, _CELL_KEYS, "left")
            .withColumn("cell", next_cell)
            .select(*query_cells.columns)
        )
    return query_cells


def _find_candidate_cells(
    initial_matches: DataFrame, tree: _SpatialTree, approx_factor: float
) -> DataFrame:
    """Pair each query with every other leaf cell that could contain a neighbour ``approx_factor`` times closer."""

    def axis_distance(coordinate: Column, axis: Column) -> Column:
        return F.greatest(
            F.get("low", axis) - coordinate,
            coordinate - F.get("high", axis),
            F.lit(0.0),
        )

    squared_box_distance = F.aggregate(
        F.transform("point", axis_distance), F.lit(0.0), lambda acc, x: acc + x * x
    )
    query_cells = initial_matches.where(
        (F.col("cell") != "") & (F.col("distance") > 0)
    ).select(
        "space",
        F.lit("").alias("cell"),
        "query",
        "point",
        F.col("cell").alias("home"),
        F.pow(F.col("distance") / approx_factor, 2).alias("squared_reach"),
    )
    parent_id = F.left("cell", F.length("cell") - 1)
    for level in tree.levels[1:]:
        children = level.select(
            "space",
            parent_id.alias("cell"),
            F.col("cell").alias("child"),
            "low",
            "high",
        )
        query_cells = (
            children.join_to(query_cells, _CELL_KEYS, "left")
            .where(F.isnull("child") | (squared_box_distance < F.col("squared_reach")))
            .withColumn("cell", F.coalesce("child", "cell"))
            .select(*query_cells.columns)
        )
    return query_cells.where(F.col("cell") != F.col("home")).drop(
        "home", "squared_reach"
    )


def _find_nearest_in_cells(
    query_cells: DataFrame, tree: _SpatialTree, chunk_rows: int
) -> DataFrame:
    """For each query-cell pair, add the nearest ``neighbour`` in that cell and its ``distance``."""

    def search_cell(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        def to_matrix(table: pa.Table) -> np.ndarray:
            return (
                table["point"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(table.num_rows, -1)
            )

        nearest_idx = np.zeros(0, np.int64)
        distances = np.zeros(0)
        if query_table.num_rows and candidate_table.num_rows:
            query_points = to_matrix(query_table)
            candidate_points = to_matrix(candidate_table)
            centred = candidate_points - candidate_points.mean(axis=0)
            half_sq_norms = (centred**2).sum(axis=1) / 2
            batches = np.array_split(
                query_points - candidate_points.mean(axis=0),
                len(query_points) // 64 + 1,
            )
            nearest_idx = np.concatenate(
                [
                    (half_sq_norms - batch @ centred.T).argmin(axis=1)
                    for batch in batches
                ]
            )
            distances = np.linalg.norm(
                query_points - candidate_points[nearest_idx], axis=1
            )
        matched_queries = query_table.drop_columns("chunk").slice(0, len(nearest_idx))
        with_neighbour = matched_queries.append_column(
            "neighbour", candidate_table["neighbour"].take(nearest_idx)
        )
        return with_neighbour.append_column("distance", [distances])

    query_cells, metrics = materialize_with_metrics(query_cells)
    schema = StructType(
        [
            *query_cells.schema,
            tree.leaves.schema["neighbour"],
            StructField("distance", DoubleType()),
        ]
    )
    queries = query_cells.withColumn("chunk", F.lit(0))
    leaves = tree.leaves.withColumn("chunk", F.lit(0))
    if metrics["n_rows"] > chunk_rows:
        n_chunks = F.col("n_chunks")
        chunk_counts = Lookup.of(
            query_cells.groupBy(*_CELL_KEYS).agg(
                F.ceil(F.count("*") / chunk_rows).alias("n_chunks")
            )
        )
        chunk_id = F.pmod(F.xxhash64("query"), n_chunks)
        all_chunk_ids = F.explode(F.sequence(F.lit(0), n_chunks - 1))
        queries = chunk_counts.join_to(query_cells, _CELL_KEYS).select(
            *query_cells.columns, chunk_id.alias("chunk")
        )
        leaves = chunk_counts.join_to(tree.leaves, _CELL_KEYS).withColumn(
            "chunk", all_chunk_ids
        )
    return (
        queries.groupBy(*_CELL_KEYS, "chunk")
        .cogroup(leaves.groupBy(*_CELL_KEYS, "chunk"))
        .applyInArrow(search_cell, schema)
    )

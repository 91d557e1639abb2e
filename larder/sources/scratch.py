"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.session import unless_set
from larder.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_LOW_FOOTPRINT_SETTINGS = {
    # By default, Spark keeps a finished query's shuffle files until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python exists in several copies, all outside the Spark-managed heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_current_scratch_dir: ContextVar[str | None] = ContextVar(
    "scratch folder of the innermost block", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory.

    Data written there is deleted when the enclosing :func:`temporary_scratch` context exits, or
    on application exit if there is no such context.
    """
    scratch_dir = _current_scratch_dir.get() or _get_application_dir(
        spark.sparkContext, get_shared_dir(spark)
    )
    return f"{scratch_dir}/{prefix}-{uuid4().hex}"


@contextmanager
def temporary_scratch(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a context that deletes its scratch tables on exit and cleans up shuffle files after each query.

    Yields a function that works like :func:`materialize` for results that must outlive the context.
    """
    results_dir = new_scratch_path(spark, "results")
    scratch_location = Location(spark, new_scratch_path(spark, "block"))
    with scratch_location.temporary_folder() as scratch_dir, unless_set(
        spark, _LOW_FOOTPRINT_SETTINGS
    ):
        token = _current_scratch_dir.set(scratch_dir)
        try:
            yield lambda rows: _write_and_read_back(
                rows, f"{results_dir}/{uuid4().hex}"
            )
        finally:
            _current_scratch_dir.reset(token)


@cache
def _get_application_dir(context: SparkContext, shared: str) -> str:
    return Location(context, shared).make_temporary_child(f"larder-{uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    This truncates the lineage, keeps the rows stable for plans that reuse them, and gives the
    optimizer accurate size statistics. Recovering from executor loss only requires a re-read.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "rows"))


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, measures: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach ``n_rows`` and ``measures`` as observed metrics, computed by the next action without an extra scan."""
    observation = Observation()
    metric_exprs = (
        expr.alias(name) for name, expr in {"n_rows": F.count("*"), **measures}.items()
    )
    return rows.observe(observation, *metric_exprs), observation


def materialize_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and also return ``n_rows`` and the ``measures`` observed during the write."""
    rows, observation = observe_metrics(rows, measures)
    return materialize(rows), observation.get

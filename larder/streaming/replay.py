"""Replay stored data through a streaming job to backfill its tables or test restarts."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.session import FILE_LISTING_SETTINGS, unless_set
from larder.sources.archive import unpack_files
from larder.sources.files import Location
from larder.sources.scratch import new_scratch_path
from larder.streaming.ingest import read_parquet_stream
from larder.streaming.sinks import Progress

N_DELIVERIES = 3


def replay_table(
    df: DataFrame, start_query: Callable[[DataFrame, Progress], StreamingQuery]
) -> None:
    """Replay all rows of ``df``, unchanged and in random order, through the job started by ``start_query``.

    ``start_query`` is called once per delivery, so the job stops between deliveries and resumes
    from its checkpoint alone.
    """
    spark = df.sparkSession
    workspace = new_scratch_path(df.sparkSession, "replay")
    df.withColumn("delivery", _assign_delivery()).write.partitionBy("delivery").parquet(
        f"{workspace}/held"
    )
    for input_dir in _deliver(spark, workspace):
        start_query(
            read_parquet_stream(spark, input_dir, df.schema),
            Progress(f"{workspace}/checkpoint"),
        ).awaitTermination()


def replay_files(
    archive: DataFrame, start_query: Callable[[str, Progress], StreamingQuery]
) -> None:
    """Replay an archive of dump files like :func:`replay_table`, passing the input directory to ``start_query``."""
    spark = archive.sparkSession
    workspace = new_scratch_path(archive.sparkSession, "replay")
    unpack_files(archive, f"{workspace}/held", _assign_delivery())
    with unless_set(spark, FILE_LISTING_SETTINGS):
        for input_dir in _deliver(spark, workspace):
            start_query(
                input_dir, Progress(f"{workspace}/checkpoint")
            ).awaitTermination()


def _assign_delivery() -> Column:
    """Assign each row a random delivery number."""
    return F.floor(F.rand(seed=0) * N_DELIVERIES)


def _deliver(spark: SparkSession, workspace: str) -> Iterator[str]:
    """Move staged deliveries into the input directory, yielding its path after each, or once if there are none."""
    staging_dir = f"{workspace}/held"
    input_dir = f"{workspace}/watched"
    Location(spark, input_dir).make_folder()
    names = sorted(
        name
        for name in Location(spark, staging_dir).child_names()
        if not name.startswith(("_", "."))
    )
    for index, name in enumerate(names):
        Location(spark, f"{staging_dir}/{name}").move_to(
            Location(spark, f"{input_dir}/delivery-{index}")
        )
        yield input_dir
    if not names:
        yield input_dir

"""Ingest product dumps into the lakehouse, inspect its tables, and run the built-in jobs."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder import plans
from larder.analytics import explore
from larder.layers.bronze import modified_seconds
from larder.layers.lakehouse import Lakehouse
from larder.operators import profile
from larder.operators.columns import MissingColumnsError
from larder.schema import (
    BRANDS,
    BRONZE_SCHEMA,
    CATEGORICAL_COLUMNS,
    CATEGORIES,
    CODE,
    GRADE,
    HEADER_ALIASES,
)
from larder.session import get_session
from larder.sources.scratch import materialize
from larder.sources.tables import ConcurrentWriteError, NoSuchVersionError
from larder.sources.tsv import SOURCE_FILE, read_dump
from larder.streaming.ingest import ingest_files_to_bronze
from larder.streaming.sinks import Progress

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in :mod:`larder.plans` that take ``(spark, data_dir)``, keyed by name."""
    modules = [
        importlib.import_module(f"{plans.__name__}.{m.name}")
        for m in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the dump files in SOURCE into the cache, bronze and silver."""
    lakehouse = Lakehouse(spark, args.lakehouse)
    lakehouse.run(args.source, args.hold_future)
    cache = lakehouse.cache_of(args.source)
    _show_tables(
        args,
        {
            "Refused files": cache.refused_files(),
            "History": _get_commit_history(lakehouse),
        },
    )
    if cache.refused_files().count() == cache.entries.current().n_rows:
        sys.exit(f"larder: no file in {args.source} could be loaded")


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest each new file in the SOURCE directory into bronze and silver exactly once, including late revisions."""
    lakehouse = Lakehouse(spark, args.lakehouse)
    lakehouse.bronze.create_if_absent(BRONZE_SCHEMA)
    stream_config = Progress(lakehouse.folder_for("progress", args.source), args.every)
    ingest_files_to_bronze(
        args.source, lakehouse.bronze, stream_config, lakehouse.refresh_silver
    ).awaitTermination()
    _show_tables(args, {"History": _get_commit_history(lakehouse)})


def gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the gold tables from silver."""
    lakehouse = Lakehouse(spark, args.lakehouse)
    lakehouse.publish_gold(args.database)
    if args.star:
        lakehouse.publish_star(args.database)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the late-arriving revisions in SOURCE that the high-water mark skips, and refresh silver."""
    lakehouse = Lakehouse(spark, args.lakehouse)
    cache = lakehouse.cache_of(args.source)
    cache.refresh(args.source)
    lakehouse.bronze.backfill(cache.read())
    lakehouse.refresh_silver()
    _show_tables(args, {"History": _get_commit_history(lakehouse)})


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite bronze without exact duplicates, partitioned by year."""
    Lakehouse(spark, args.lakehouse).bronze.compact()


def restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore LAYER to VERSION by republishing that version, undoing later writes."""
    lakehouse = Lakehouse(spark, args.lakehouse)
    lakehouse.layers[args.layer].restore(args.version)
    _show_tables(args, {"History": _get_commit_history(lakehouse)})


def rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove the data ingested on DAY (UTC) from bronze, silver and gold, keeping all later loads."""
    lakehouse = Lakehouse(spark, args.lakehouse)
    lakehouse.roll_back(args.day, args.database)
    _show_tables(args, {"History": _get_commit_history(lakehouse)})


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows, schema, size and commit history of bronze and silver."""
    lakehouse = Lakehouse(spark, args.lakehouse)
    for name, table in lakehouse.layers.items():
        df = table.read()
        _show_tables(
            args,
            {
                f"Rows of {name}": df.limit(5),
                f"Columns of {name}": profile.describe_table(df),
            },
        )
    _show_tables(args, {"History": _get_commit_history(lakehouse)})


def explore_dump(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile all columns of the dump files in SOURCE. The files are parsed once."""
    dump_df = materialize(
        read_dump(spark, args.source, spellings=HEADER_ALIASES).records.drop(
            SOURCE_FILE
        )
    )
    cleaned_df = explore.clean_dump(dump_df)
    seconds = modified_seconds()
    reports = {
        "Summary": explore.report(dump_df),
        "Missing values": profile.null_rates(dump_df).orderBy(
            "null_rate", ascending=False
        ),
        "Nutrient quantiles": explore.compute_nutrient_quantiles(dump_df),
        "Missing fields per row": explore.row_nulls(dump_df).orderBy(
            "null_count", ascending=False
        ),
        "Most repeated codes": profile.top_duplicate_keys(
            cleaned_df, CODE, seconds, 10
        ),
        "Different values": profile.distinct_counts(cleaned_df, CATEGORICAL_COLUMNS),
        "Grades": profile.count_values(cleaned_df, [GRADE]).orderBy(
            "n_rows", ascending=False
        ),
        "Top values": profile.top_values(cleaned_df, [CATEGORIES, BRANDS], 10),
        "Years": profile.year_histogram(cleaned_df, seconds, "modified_year").orderBy(
            "modified_year"
        ),
        "Ingredient tags": explore.preview_ingredients(dump_df),
    }
    _show_tables(args, reports)


def job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in job on a directory containing the catalogue tables."""
    result_df = discover_jobs()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show_tables(args, {args.name: result_df})


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    if args.command == "jobs":
        for name, function in discover_jobs().items():
            print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")
        return
    try:
        args.action(get_session(master=args.master), args)
    except (ConcurrentWriteError, MissingColumnsError, NoSuchVersionError) as error:
        sys.exit(f"larder: {error}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="larder", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="the most rows printed per table"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in arguments:
            subparser.add_argument(argument, metavar=argument.upper())
        return subparser

    run_parser = add_command("run", run, "source", "lakehouse")
    run_parser.add_argument(
        "--hold-future",
        action="store_true",
        help="keep rows dated in the future out of bronze",
    )
    watch_parser = add_command("watch", watch, "source", "lakehouse")
    watch_parser.add_argument(
        "--every", help='keep running and look at this interval, such as "5 minutes"'
    )
    gold_parser = add_command("gold", gold, "lakehouse")
    gold_parser.add_argument(
        "--star", action="store_true", help="also publish products and their dimensions"
    )
    rollback_parser = add_command("rollback", rollback, "lakehouse")
    rollback_parser.add_argument(
        "day", metavar="DAY", type=date.fromisoformat, help="such as 2025-02-17"
    )
    for publish_parser in (gold_parser, rollback_parser):
        publish_parser.add_argument(
            "--database", help="catalog database in which to create views"
        )
    add_command("backfill", backfill, "source", "lakehouse")
    add_command("compact", compact, "lakehouse")
    restore_parser = add_command("restore", restore, "lakehouse")
    restore_parser.add_argument("layer", metavar="LAYER", choices=("bronze", "silver"))
    restore_parser.add_argument("version", metavar="VERSION", type=int)
    add_command("show", show, "lakehouse")
    add_command("explore", explore_dump, "source")
    job_parser = add_command("job", job)
    job_parser.add_argument("name", metavar="NAME", choices=discover_jobs())
    job_parser.add_argument("data_dir", metavar="DATA_DIR")
    job_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, rows are printed",
    )
    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    return parser


def _get_commit_history(lakehouse: Lakehouse) -> DataFrame:
    return lakehouse.history().drop("notes").orderBy("committed_at", ascending=False)


def _show_tables(args: argparse.Namespace, tables: dict[str, DataFrame]) -> None:
    for title, df in tables.items():
        print(title)
        df.show(args.rows, truncate=60)

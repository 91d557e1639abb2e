"""Run one ready-made corpus job and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from larder.llm import jobs
from larder.session import get_session

JOBS = (
    jobs.perplexity_filter,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.benchmark_contamination,
    jobs.unigram_token_counts,
    jobs.packed_sequences,
    jobs.chat_examples,
    jobs.archive_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m larder.llm", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        job_parser.add_argument(
            "data_dir", metavar="DATA_DIR", help="folder with the input tables"
        )
        job_parser.add_argument(
            "output", metavar="OUTPUT", help="new folder for the result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(get_session(master=args.master), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

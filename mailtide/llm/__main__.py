"""Command-line interface for the corpus jobs: ``python -m mailtide.llm <job> <data_dir>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from mailtide.llm import jobs
from mailtide.session import build_session

JOBS = (
    jobs.exact_copies,
    jobs.near_copies,
    jobs.repeated_passages,
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.document_licences,
    jobs.source_mixture,
    jobs.token_digests,
    jobs.formatted_conversations,
    jobs.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job, and write or show its result."""
    parser = argparse.ArgumentParser(
        prog="mailtide.llm", description="Run a corpus job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        job_parser.add_argument(
            "data_dir", help="folder that holds the tables, as <name>.parquet"
        )
        job_parser.add_argument(
            "--output", help="new folder for the result; else rows are shown"
        )
        job_parser.add_argument(
            "--master", help="Spark master, when not started by spark-submit"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)

    result_df = args.job(build_session(args.master), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()

"""Run a corpus job on a directory of tables and write the full result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from martworks.llm import jobs
from martworks.parameters import named_value
from martworks.scratch import scratch_space
from martworks.session import build_session

Job = Callable[[SparkSession, str], DataFrame]

JOBS = (
    jobs.url_verdicts,
    jobs.page_texts,
    jobs.document_languages,
    jobs.document_licenses,
    jobs.fingerprint_groups,
    jobs.near_duplicate_documents,
    jobs.source_mix,
    jobs.document_tokens,
    jobs.chat_windows,
    jobs.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None, only: Job | None = None) -> None:
    """Parse the command line and run the selected job in its own Spark session."""
    args = make_parser(only).parse_args(argv)
    with build_session(
        f"martworks {args.job.__name__}", settings=dict(args.conf)
    ) as spark:
        dispatch(spark, args)


def dispatch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job, write its result and clean up its intermediate data."""
    with scratch_space(spark):
        args.job(spark, args.sources).write.parquet(args.output)


def make_parser(only: Job | None = None) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job in ``JOBS``, or for the single job ``only``."""
    if only:
        return _add_job_options(argparse.ArgumentParser(description=only.__doc__), only)
    parser = argparse.ArgumentParser(prog="martworks.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        help_text = job.__doc__.replace("%", "%%")
        _add_job_options(
            commands.add_parser(job.__name__, help=help_text, description=job.__doc__),
            job,
        )
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Job
) -> argparse.ArgumentParser:
    parser.add_argument(
        "--sources", required=True, help="the folder with the Parquet tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--conf",
        action="append",
        type=named_value,
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.set_defaults(job=job, conf=[])
    return parser

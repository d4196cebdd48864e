"""The command line of the corpus jobs: each reads a folder of tables and writes its result as Parquet."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quoteloom.llm import queries
from quoteloom.session import session_builder
from quoteloom.sources.folders import Folder

Job = Callable[[SparkSession, str], DataFrame]

JOBS: tuple[Job, ...] = (
    queries.main_texts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.exact_copies,
    queries.near_copies,
    queries.benchmark_leaks,
    queries.mixed_shards,
    queries.byte_bpe_round_trip,
    queries.stored_token_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job in `JOBS` named by the first argument."""
    parser = argparse.ArgumentParser(
        prog="python -m quoteloom.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        _add_options(
            subparsers.add_parser(job.__name__, help=_summary(job).replace("%", "%%")),
            job,
        )
    _run(parser, argv)


def run_job(job: Job, argv: Sequence[str] | None = None) -> None:
    """Run any job, such as a pipeline, with the standard command-line options."""
    parser = argparse.ArgumentParser(description=_summary(job))
    _add_options(parser, job)
    _run(parser, argv)


def _summary(job: Job) -> str:
    return (job.__doc__ or "").partition("\n")[0]


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "--data", required=True, help="folder of the tables, each as <name>.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.set_defaults(job=job)


def _run(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    args = parser.parse_args(argv)
    spark = session_builder("quoteloom corpus").getOrCreate()
    # Fail fast: Spark also rejects an existing output folder, but only after the job has done most of its work.
    if Folder(spark, args.output).names():
        parser.error(f"{args.output} exists already")
    args.job(spark, args.data).write.parquet(args.output)

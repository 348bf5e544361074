"""Run a job on a folder of corpus tables, and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from drawhouse.llm import jobs
from drawhouse.session import build_session

Job = Callable[[SparkSession, str], DataFrame]

JOBS: Mapping[str, Job] = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
}


def main(
    job_registry: Mapping[str, Job] = JOBS, arguments: Sequence[str] | None = None
) -> None:
    """Parse the command line and run the selected job from ``job_registry``."""
    parser = ArgumentParser(description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in job_registry.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument("tables", help="folder or URI of the corpus tables")
        subparser.add_argument("output", help="new folder or URI for the result")
        subparser.set_defaults(job=job)
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    options.job(spark, options.tables).write.parquet(options.output)

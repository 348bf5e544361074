"""Registry of jobs and streams. A job is a public function in a package's ``jobs`` module."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from drawhouse.model.star import StarSource
from drawhouse.streaming import billing, customers, logins, plays, quality

PACKAGES = (
    "sources",
    "model",
    "plans",
    "quality",
    "reports",
    "identity",
    "learning",
    "streaming",
)

STREAMS = {
    stream.name: stream
    for stream in (
        logins.LOGIN_FACT,
        logins.HOURLY_COUNTS,
        logins.LOGIN_SESSIONS,
        customers.CUSTOMER_DIMENSION,
        billing.MONTHLY_BILLING,
        plays.PLAYS_WITHOUT_LOGIN,
        quality.FEED_QUALITY,
    )
}


@dataclass(frozen=True)
class Job:
    """A named function that takes a session and an input directory and returns a DataFrame."""

    package: str
    name: str
    run: Callable[[SparkSession, str], DataFrame]

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def needs_only_the_star(self) -> bool:
        """Whether the job accepts a ``Star``, such as a stored warehouse, in place of a path."""
        return StarSource in inspect.get_annotations(self.run).values()


def all_jobs() -> dict[str, Job]:
    """Return all jobs in the library, keyed by name."""
    jobs = {}
    for package in PACKAGES:
        module = import_module(f"drawhouse.{package}.jobs")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = Job(package, name, function)
    return jobs

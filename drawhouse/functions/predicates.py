"""Predicates for row validation."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, when


def all_present(columns: Iterable[str]) -> Column:
    """Return whether all columns are non-null, in a form that supports predicate pushdown."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def failure_reasons(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the failure conditions met; empty for a valid row."""
    return concat_ws(",", *(when(failed, name) for name, failed in conditions.items()))

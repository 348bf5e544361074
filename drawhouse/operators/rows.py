"""Helpers to union, filter and deduplicate DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on ``columns``, moving them to the end of the schema.

    Spark pushes a filter below a projection by inlining the column expressions, so a parsed column
    is parsed again for every predicate on it. Filters on a generator's output can't be pushed down,
    so they reuse the computed values. Filters on the other columns still reach the scan.
    """
    other_cols = [f"`{name}`" for name in df.columns if name not in columns]
    fields = ", ".join(f"`{name}`" for name in columns)
    return df.selectExpr(*other_cols, f"inline(array(struct({fields})))")


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by key, keeping the ``order_by`` columns of the row that sorts first, nulls last.

    Unlike ``dropDuplicates``, the result doesn't depend on input order. It uses an aggregation, so
    each task shuffles one row per key regardless of the number of duplicates. Additional
    ``aggregates`` are computed over all rows for the key.
    """
    sort_fields = ", ".join(f"`{name}` IS NULL, `{name}`" for name in order_by)
    deduplicated = df.groupBy(*key).agg(
        F.expr(f"min(struct({sort_fields})) AS _first"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return deduplicated.selectExpr(
        *key, *(f"_first.`{name}`" for name in order_by), *aggregates
    )

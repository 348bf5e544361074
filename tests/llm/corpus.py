"""Helpers for small test corpora. All texts, names and numbers are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, get_query_plan, collect_sorted_rows

# Names of the operators' intermediate and output columns, plus two names that need escaping.
CLASHING_COLUMNS = (
    "key",
    "row",
    "id",
    "content",
    "copy",
    "rate",
    "draw",
    "fingerprint",
    "suspect",
    "found",
    "clues",
    "repeats",
    "lot",
    "place",
    "_salt",
    "_carried_0",
    "a.b",
    "back`tick",
)


def random_text(rng: random.Random, num_words: int) -> str:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sho",
        "é",
        "va",
        "ni",
        "dor",
        "bel",
        "qu",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CLASHING_COLUMNS``, with its own name as a literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_clashing_columns_intact(result: DataFrame) -> None:
    rows = result.collect()
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def assert_runs_no_python(result: DataFrame) -> None:
    assert not any(
        marker in get_query_plan(result) for marker in ("Python", "Pandas", "InArrow")
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def assert_matches_sql(
    result: DataFrame, data_dir: str, table_name: str, query: str
) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        expected = result.sparkSession.createDataFrame(
            connection.sql(query).to_arrow_table()
        )
    assert result.dtypes == expected.dtypes
    assert collect_sorted_rows(result) == collect_sorted_rows(expected)

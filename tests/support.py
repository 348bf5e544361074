"""Helpers for building small input tables and comparing Spark results with DuckDB."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from io import StringIO
from pathlib import Path
from threading import Event, Thread

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from drawhouse.definitions import with_shared_relations
from drawhouse.sources.feeds import FEEDS, Feed

SCHEMAS = {
    **{
        feed.table: pa.schema(
            dict.fromkeys(feed.columns, pa.string()) | {"load_date": pa.date32()}
        )
        for feed in FEEDS
    },
    "feed_lines": pa.schema(
        {"file_path": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
    ),
    "feed_corrections": pa.schema(
        {"correction_id": pa.int64(), "feed": pa.string(), "corrected_on": pa.date32()}
        | dict.fromkeys(["original", "corrected"], pa.list_(pa.string()))
    ),
    "stored_websites": pa.schema({"id": pa.int64(), "name": pa.string()}),
    "stored_products": pa.schema(
        {"id": pa.int64(), "name": pa.string(), "type": pa.string()}
    ),
}

NOON = "2019-03-05 12:00:00"
NEXT_DAY = date(2019, 3, 6)


def epoch(text: str) -> int:
    return int(datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp())


def login(timestamp=NOON, **overrides) -> dict:
    row = {
        "timestamp": timestamp,
        "site": "north",
        "customernumber": "1",
        "load_date": NEXT_DAY,
    }
    return row | overrides


def registration(timestamp=NOON, **overrides) -> dict:
    # These personal details are synthetic test data.
    personal_details = {
        "customeremail": "ada@example.com",
        "dateofbirth": "1990-05-17 00:00:00.0000000",
        "familyname": "Quill",
        "givennames": "Ada",
        "primaryaddress_postalcode": "01234",
    }
    return login(timestamp) | personal_details | overrides


def ticket(ticketid="7", time=NOON, **overrides) -> dict:
    row = {
        "timestampunix": time and f"{epoch(time)}000",
        "site": "north",
        "customernumber": "1",
        "currency": "eur",
        "amountincents": "250",
        "feeamountincents": "25",
        "game": "PICK_6",
        "orderidentifier": "order-1",
        "ticketid": ticketid,
        "load_date": NEXT_DAY,
    }
    return row | overrides


def instant_play(
    ticketexternalid="P", aggregationkey="1", timestamp=NOON, **overrides
) -> dict:
    row = {
        "timestamp": timestamp,
        "sitetid": "north",
        "customernumber": "1",
        "currency": "eur",
        "gamename": "Wheel",
        "priceineur": "1.50",
        "feeineur": "0.1",
        "ticketexternalid": ticketexternalid,
        "aggregationkey": aggregationkey,
        "load_date": NEXT_DAY,
    }
    return row | overrides


def correction(
    number: int, feed: Feed, row: dict, day: date = NEXT_DAY, **overrides
) -> dict:
    """Build a manual correction record that overrides fields of a feed row."""
    original, corrected = (
        [r.get(name) for name in feed.columns] for r in (row, row | overrides)
    )
    row_versions = {"original": original, "corrected": corrected}
    return {
        "correction_id": number,
        "feed": feed.name,
        "corrected_on": day,
    } | row_versions


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table]), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a folder as Parquet; unspecified tables are written empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def ask(data_dir: str, query: str) -> pd.DataFrame:
    """Run a DuckDB query against the staged feeds, dimensions and facts."""
    return run_sql(data_dir, with_shared_relations(query)).to_pandas()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame via Arrow, so no Python workers are needed."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, times: int = 15, pause: float = 0.4
) -> Iterator[None]:
    """Simulate executor loss by repeatedly discarding all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def remove_map_outputs() -> None:
        for _ in range(times):
            if not stop_event.wait(pause):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = Thread(target=remove_map_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows exactly match DuckDB's, ignoring row order."""
    actual = _strip_timezones(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    expected = run_sql(data_dir, query)
    assert _column_types(actual) == _column_types(expected)
    extra = _row_multiset(actual) - _row_multiset(expected)
    missing = _row_multiset(expected) - _row_multiset(actual)
    assert (
        not extra and not missing
    ), f"surplus {list(extra)[:3]}, missing {list(missing)[:3]}"


def _strip_timezones(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type) for field in table.schema]


def _row_multiset(table: pa.Table) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in table.columns)))

"""Dry-run writes that exercise the warehouse's NOT NULL constraints with validation skipped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from drawhouse.functions.predicates import all_present
from drawhouse.model.staging import Staged
from drawhouse.model.warehouse import FACTS, Warehouse
from drawhouse.plans.tables import load_tables
from drawhouse.session import map_concurrently
from drawhouse.sources.feeds import LOGINS, REGISTRATIONS
from drawhouse.sources.scratch import Scratch
from drawhouse.sources.store import RequiredColumnError

_REPORT_SCHEMA = (
    "table_name string, attempt int, column_name string, offered_rows bigint, null_rows bigint,"
    " accepted boolean, stored_rows bigint"
)


def run_trial_writes(warehouse: Warehouse, staged: Staged) -> DataFrame:
    """Try writing all staged rows to a trial warehouse's facts and report on each required column.

    Attempt 1 appends the complete rows, attempt 2 appends all rows, and attempt 3 overwrites the
    table with all rows. Null counts come from the store's error on rejection. Nothing is published.
    """
    warehouse.reset()
    load_tables(warehouse, staged, ["websites", "products"])

    def attempt_writes(table_name: str) -> list[tuple]:
        required_cols = FACTS[table_name].not_null
        report = []
        with Scratch(warehouse.spark) as scratch:
            df = scratch.keep(_build_unvalidated_fact(warehouse, staged, table_name))
            complete_df = df.where(
                all_present(column for column in required_cols if column != "id")
            )
            attempts = [
                (warehouse.write, complete_df),
                (warehouse.write, df),
                (warehouse.overwrite, df),
            ]
            for attempt, (write, input_df) in enumerate(attempts, start=1):
                null_counts = {}
                try:
                    write(table_name, input_df)
                except RequiredColumnError as error:
                    null_counts = error.nulls
                input_count, stored_count = (
                    input_df.count(),
                    warehouse.table(table_name).count(),
                )
                report += [
                    (
                        table_name,
                        attempt,
                        column,
                        input_count,
                        null_counts.get(column, 0),
                        not null_counts,
                        stored_count,
                    )
                    for column in required_cols
                ]
        return report

    reports = map_concurrently(warehouse.spark, attempt_writes, FACTS)
    return warehouse.spark.createDataFrame(
        [row for report in reports for row in report], _REPORT_SCHEMA
    )


def _build_unvalidated_fact(
    warehouse: Warehouse, staged: Staged, table_name: str
) -> DataFrame:
    """Project all staged rows of a fact's feeds onto its schema. The store generates ``id``."""
    if table_name == "bookings":
        df = warehouse.products().find_ids(staged.purchases)
        df = df.withColumn(
            "hidden_claims",
            array().cast(FACTS[table_name].bookkeeping["hidden_claims"]),
        )
    else:
        feed = LOGINS if table_name == "logins" else REGISTRATIONS
        df = staged[feed].withColumnRenamed("site", "website")
    columns = (column for column in FACTS[table_name].stored_columns if column != "id")
    return warehouse.websites().find_ids(df).select(*columns)

"""Current-state tables that complement the dimensions, which keep the earliest row per key.

Both upserts order records by their own dates, so runs are idempotent and can be out of order.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_date, when

from drawhouse.model.dimensions import (
    CUSTOMER_DETAILS,
    customer_versions,
    ticket_versions,
)
from drawhouse.model.staging import Staged
from drawhouse.model.warehouse import CUSTOMERS, TICKETS
from drawhouse.operators.merge import upsert
from drawhouse.operators.rows import first_per_key
from drawhouse.sources.scratch import Scratch
from drawhouse.sources.store import Table, TableStore

LATEST_CUSTOMERS = Table(
    "latest_customers",
    {**CUSTOMERS.columns, "as_of": "bigint", "inserted_run": "int"},
    key=["id"],
    dated_by="as_of",
)
LATEST_TICKETS = Table(
    "latest_tickets",
    {**TICKETS.columns, "first_load": "date", "last_load": "date"},
    key=["id"],
    dated_by="first_load",
    bookkeeping={"winnings_load": "date"},
)


def upsert_customers(store: TableStore, staged: Staged, run: int) -> None:
    """Upsert each customer's latest valid details. Late-arriving older rows don't replace them."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        df = df.withColumn("staleness", -col("as_of"))
        order_by = ["staleness", *CUSTOMER_DETAILS]
        df = first_per_key(df, ["id"], order_by, inserted_run=F.min("inserted_run"))
        return df.withColumn("as_of", -col("staleness"))

    versions = customer_versions(staged).withColumnRenamed("timestamp", "as_of")
    _upsert(
        store,
        LATEST_CUSTOMERS,
        versions.withColumn("inserted_run", lit(run)),
        get_latest_records,
    )


def upsert_tickets(store: TableStore, staged: Staged) -> None:
    """Upsert corrected amounts and settled winnings. Null winnings never overwrite a value."""

    def get_latest_values(date_col: str, *value_cols: str) -> Column:
        sort_key = (-unix_date(date_col)).alias("staleness")
        return F.min(
            when(col(date_col).isNotNull(), struct(sort_key, date_col, *value_cols))
        )

    def get_latest_records(df: DataFrame) -> DataFrame:
        merged_df = df.groupBy("id").agg(
            F.min("first_load").alias("first_load"),
            get_latest_values("last_load", "amount", "fee").alias("price"),
            get_latest_values("winnings_load", "winnings").alias("prize"),
        )
        return merged_df.select("id", "first_load", "price.*", "prize.*").drop(
            "staleness"
        )

    load_date = col("load_date")
    versions = ticket_versions(staged).select(
        *TICKETS.columns,
        load_date.alias("first_load"),
        load_date.alias("last_load"),
        when(col("winnings").isNotNull(), load_date).alias("winnings_load"),
    )
    _upsert(store, LATEST_TICKETS, versions, get_latest_records)


def _upsert(
    store: TableStore,
    table: Table,
    df: DataFrame,
    resolve: Callable[[DataFrame], DataFrame],
) -> None:
    store.create(table)
    with Scratch(store.spark) as scratch:
        upsert(store, table.name, df, resolve, scratch)
    store.publish()

"""Monthly billing totals, updated incrementally from both purchase feeds.

A late-arriving row can supersede a ticket's already counted booking, even one in another month. The
stream therefore stores the bookings and applies each change to the totals as a signed delta. The
warehouse must contain a customer dimension, which must not change during the stream's lifetime.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from drawhouse.functions.calendar import utc_month, utc_year, year_month
from drawhouse.functions.money import MONEY, total
from drawhouse.model import facts
from drawhouse.model.staging import Staged
from drawhouse.model.star import StoredStar
from drawhouse.model.warehouse import Warehouse
from drawhouse.operators.merge import accumulate, merge
from drawhouse.sources.feeds import PURCHASE_FEEDS
from drawhouse.sources.store import Table
from drawhouse.streaming.runner import Batch, Stream

BILLED_BOOKINGS = Table(
    "billed_bookings",
    {
        "ticket_id": "string",
        "customernumber": "bigint",
        "website": "string",
        "timestamp": "bigint",
        "product": "string",
        "amount": MONEY,
        "currency": "string",
    },
    key=facts.BOOKING_KEY,
    dated_by="timestamp",
    bookkeeping=facts.BOOKING_LINEAGE_COLUMNS,
)
MONTHLY_TOTALS = Table(
    "monthly_billing",
    {
        "year": "int",
        "month": "int",
        "bookings": "bigint",
        "with_amount": "bigint",
        "total_bill": "decimal(28,2)",
    },
    key=["year", "month"],
)


def monthly_billing(warehouse: Warehouse) -> DataFrame:
    """Return monthly booking counts and billing for known customers, as of the latest batch."""
    total_bill = when(col("with_amount") > 0, col("total_bill")).alias("total_bill")
    monthly_totals = warehouse.table(MONTHLY_TOTALS.name).where("bookings > 0")
    return monthly_totals.select(year_month(), "bookings", total_bill)


def _select_claims(staged: Staged) -> DataFrame:
    return facts.booking_candidates(staged.purchases)


def _write_billing_batch(warehouse: Warehouse, batch: Batch) -> None:
    changes = merge(
        warehouse,
        BILLED_BOOKINGS.name,
        batch.rows.select("ticket_id"),
        lambda existing: facts.merge_booking_candidates(existing, batch.rows),
        batch.scratch,
    )
    sign = col("sign")
    customer_deltas = (
        changes.added.withColumn("sign", lit(1))
        .unionByName(changes.removed.withColumn("sign", lit(-1)))
        .where(col("timestamp") >= batch.rules.calendar_start)
        .groupBy("customernumber", utc_year(), utc_month())
        .agg(
            F.sum(sign).alias("bookings"),
            F.sum(sign * isnotnull("amount").cast("int")).alias("with_amount"),
            total(sign * col("amount")).alias("total_bill"),
        )
    )
    known_customer_deltas = StoredStar(warehouse).of_known_customers(customer_deltas)
    accumulate(
        warehouse, MONTHLY_TOTALS.name, known_customer_deltas.drop("customernumber")
    )


MONTHLY_BILLING = Stream(
    "monthly_billing",
    PURCHASE_FEEDS,
    [BILLED_BOOKINGS, MONTHLY_TOTALS],
    _select_claims,
    _write_billing_batch,
)

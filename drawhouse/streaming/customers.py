"""Streaming upserts of registrations into the customer dimension, independent of arrival order."""

from drawhouse.model import dimensions
from drawhouse.model.warehouse import CUSTOMERS, Warehouse
from drawhouse.operators.merge import upsert
from drawhouse.sources.feeds import REGISTRATIONS
from drawhouse.streaming.runner import Batch, Stream


def _write_customers_batch(warehouse: Warehouse, batch: Batch) -> None:
    upsert(warehouse, CUSTOMERS.name, batch.rows, dimensions.customers, batch.scratch)


CUSTOMER_DIMENSION = Stream(
    "customers",
    [REGISTRATIONS],
    [CUSTOMERS],
    dimensions.customer_versions,
    _write_customers_batch,
)

"""Slowly changing dimension (SCD Type 2) history of customer contact details."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from drawhouse.model.dimensions import CUSTOMER_DETAILS
from drawhouse.operators.rows import first_per_key
from drawhouse.operators.sequences import with_lag_and_lead
from drawhouse.sources.scratch import materialize

CONTACT_DETAILS = (
    "email",
    "address",
    "city",
    "federalstate",
    "postalcode",
    "sovereignstate",
    "street",
)


def contact_history(versions: DataFrame) -> DataFrame:
    """Return one row per validity interval of a customer's email and address.

    ``valid_to`` is exclusive, and null for the current version. Reverting to earlier details
    starts a new version like any other change.
    """
    deduplicated = first_per_key(versions, ["id", "timestamp"], list(CUSTOMER_DETAILS))
    contacts = deduplicated.select(
        "id", "timestamp", struct(*CONTACT_DETAILS).alias("contact")
    )
    changes = (
        with_lag_and_lead(materialize(contacts), ["id"], ["contact"])
        .where(~col("contact").eqNullSafe(col("previous.contact")))
        .select(*contacts.columns)
    )
    return with_lag_and_lead(materialize(changes), ["id"]).select(
        "id",
        col("place").cast("int").alias("version"),
        "contact.*",
        col("timestamp").alias("valid_from"),
        col("next.timestamp").alias("valid_to"),
    )

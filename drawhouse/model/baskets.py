"""Customer-product baskets, with products indexed for matrix operations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from drawhouse.operators.cooccurrence import count_cooccurrences
from drawhouse.operators.joins import Lookup
from drawhouse.operators.numbering import number_rows
from drawhouse.sources.scratch import materialize


class Baskets:
    """The products each customer purchased in the given bookings.

    Attributes:
        catalogue: One row per ``product`` with its number of ``buyers`` and its zero-based
            ``item`` index, assigned in name order.
        members: One row per ``customernumber`` and ``item`` with its number of ``bookings``.
    """

    def __init__(self, bookings: DataFrame):
        booking_counts = bookings.groupBy("customernumber", "product").agg(
            count("*").alias("bookings")
        )
        self._bought = materialize(booking_counts)
        buyer_counts = self._bought.groupBy("product").agg(count("*").alias("buyers"))
        self.catalogue = number_rows(buyer_counts, ["product"], name="item")
        indexed_df = Lookup(self.catalogue).join(
            self._bought, ["product"], "customernumber"
        )
        self.members = indexed_df.select("customernumber", "item", "bookings")

    def count_customers(self) -> int:
        """Count the distinct customers with at least one booking."""
        return self._bought.select("customernumber").distinct().count()

    def pairs(self) -> DataFrame:
        """Return co-purchased product pairs with ``buyers_both`` and their catalogue columns."""
        pairs = count_cooccurrences(self.members, "customernumber", "item")
        for side in "ab":
            suffixed_columns = [f"{name}_{side}" for name in self.catalogue.columns]
            pairs = pairs.join(self.catalogue.toDF(*suffixed_columns), f"item_{side}")
        return pairs.withColumnRenamed("together", "buyers_both")

"""The eight stored tables of the star schema."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from drawhouse.functions.calendar import EventDays
from drawhouse.functions.money import MONEY, total
from drawhouse.model.dimensions import CUSTOMER_DETAILS, CUSTOMER_REQUIRED_COLUMNS
from drawhouse.model.facts import BOOKING_LINEAGE_COLUMNS
from drawhouse.model.names import NameDimension
from drawhouse.operators.rows import union_by_name
from drawhouse.rules import Rules
from drawhouse.sources.scratch import create_temp_folder
from drawhouse.sources.store import Table, TableStore

CUSTOMERS = Table(
    "customers",
    {"id": "bigint", **dict.fromkeys(CUSTOMER_DETAILS, "string")},
    key=["id"],
    required=CUSTOMER_REQUIRED_COLUMNS,
    not_null=["id"],
    bookkeeping={"timestamp": "bigint"},
    dated_by="timestamp",
    compact=True,
)
WEBSITES = Table(
    "websites",
    {"id": "bigint", "name": "string"},
    key=["name"],
    required=["id", "name"],
    not_null=["id"],
)
TICKETS = Table(
    "tickets",
    {"id": "string", "amount": MONEY, "fee": MONEY, "winnings": MONEY},
    key=["id"],
    required=["id", "amount", "fee"],
    not_null=["id"],
    bookkeeping={"timestamp": "bigint"},
    dated_by="timestamp",
    compact=True,
)
PRODUCTS = Table(
    "products",
    {"id": "bigint", "name": "string", "type": "string"},
    key=["name"],
    required=["id", "name", "type"],
    not_null=["id"],
)

_TIME_COLUMNS = {
    "timestamp": "bigint",
    **dict.fromkeys(["hour", "day", "week", "month", "year"], "int"),
    "weekday": "string",
}
TIMES = Table(
    "times",
    _TIME_COLUMNS,
    key=["timestamp"],
    required=list(_TIME_COLUMNS),
    not_null=["timestamp"],
    dated_by="timestamp",
)

_EVENT_KEY = ["customernumber", "website_id", "timestamp"]
_EVENT_COLUMNS = dict.fromkeys(["id", *_EVENT_KEY], "bigint")
_EVENT_FOREIGN_KEYS = {
    "customernumber": "customers",
    "website_id": "websites",
    "timestamp": "times",
}


def _event_fact(name: str) -> Table:
    return Table(
        name,
        _EVENT_COLUMNS,
        key=_EVENT_KEY,
        required=list(_EVENT_COLUMNS),
        not_null=list(_EVENT_COLUMNS),
        refers_to=_EVENT_FOREIGN_KEYS,
        serial="id",
        dated_by="timestamp",
        compact=True,
    )


BOOKINGS = Table(
    "bookings",
    {
        **_EVENT_COLUMNS,
        "ticket_id": "string",
        "product_id": "bigint",
        "currency": "string",
        "amount": MONEY,
    },
    key=["ticket_id", *_EVENT_KEY],
    required=[*_EVENT_COLUMNS, "ticket_id", "product_id"],
    not_null=[*_EVENT_COLUMNS, "ticket_id", "product_id"],
    refers_to={**_EVENT_FOREIGN_KEYS, "ticket_id": "tickets", "product_id": "products"},
    bookkeeping=BOOKING_LINEAGE_COLUMNS,
    serial="id",
    dated_by="timestamp",
    compact=True,
)

DIMENSIONS = {
    table.name: table for table in (CUSTOMERS, WEBSITES, TICKETS, PRODUCTS, TIMES)
}
FACTS = {
    table.name: table
    for table in (_event_fact("registrations"), _event_fact("logins"), BOOKINGS)
}
TABLES = DIMENSIONS | FACTS


class Warehouse(TableStore):
    """A table store that holds the star schema under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._measured: dict[tuple[str, ...], NameDimension] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create a temporary warehouse with no tables that lasts until the application ends."""
        return cls(spark, create_temp_folder(spark, "warehouse"))

    def reset(self) -> None:
        """Drop the tables, facts first, and recreate them empty, dimensions first.

        Also clears the load history. Takes effect on ``publish``.
        """
        for name in reversed(TABLES):
            self.drop(name)
        for table in TABLES.values():
            self.create(table)
        for metadata_key in ("deliveries", "finished", "rules"):
            self.notes.pop(metadata_key, None)

    @property
    def rules(self) -> Rules:
        """The rules used to load the tables."""
        return Rules(**self.notes.get("rules", {}))

    def keep_to(self, rules: Rules) -> None:
        """Record the rules on the first load; raise ``ValueError`` if later rules differ."""
        stored_rules = Rules(**self.notes.setdefault("rules", asdict(rules)))
        if rules != stored_rules:
            raise ValueError(
                f"{self.root} was loaded by {stored_rules}; reload it to change them"
            )

    def websites(self) -> NameDimension:
        """Return the name/id lookup for the stored websites."""
        return self._names("website", "websites")

    def products(self) -> NameDimension:
        """Return the name/id lookup for the stored products."""
        return self._names("product", "products")

    def on_days(self, name: str, date_range: EventDays) -> DataFrame:
        """Read a fact or ``times`` for a date range, pruning monthly partitions outside it."""
        periods = set(filter(date_range.touches, self.folders(name).values()))
        return self.table(name, periods).where(date_range.condition())

    def register_views(self, date_range: EventDays = EventDays()) -> None:
        """Register the tables as temp views, with facts and ``times`` limited to a date range."""
        for name in self.names():
            df = (
                self.on_days(name, date_range)
                if name in (*FACTS, "times")
                else self.table(name)
            )
            df.createOrReplaceTempView(name)

    def named_fact(self, name: str, date_range: EventDays = EventDays()) -> DataFrame:
        """Read a fact table joined with its website names and, if applicable, product names."""
        df = self.websites().add_names(self.on_days(name, date_range))
        return self.products().add_names(df) if "product_id" in df.columns else df

    def totals(self) -> DataFrame:
        """Compute each table's control totals from the stored data."""
        return union_by_name(control_totals(name, self.table(name)) for name in TABLES)

    def describe(self) -> DataFrame:
        """Return one row per stored column: its position, type, key role and table row count."""
        return union_by_name(self._describe(name) for name in TABLES)

    def _names(self, column: str, dimension: str) -> NameDimension:
        """Return a cached lookup. Folders are immutable, so each set of them is sized only once."""
        cache_key = (dimension, *self.folders(dimension))
        if cache_key not in self._measured:
            self._measured[cache_key] = NameDimension(column, self.table(dimension))
        return self._measured[cache_key]

    def _describe(self, name: str) -> DataFrame:
        table = self.definition(name)
        df = self.table(name)
        column_structs = [
            struct(
                lit(column).alias("column_name"),
                lit(position).alias("position"),
                lit("money" if dtype == MONEY else dtype).alias("kind"),
                lit(column == table.primary_key).alias("is_key"),
                lit(table.refers_to.get(column)).cast("string").alias("refers_to"),
            )
            for position, (column, dtype) in enumerate(df.dtypes, start=1)
        ]
        count_df = df.agg(count("*").alias("row_count"))
        column_metadata = inline(array(*column_structs))
        return count_df.select(
            lit(name).alias("table_name"), column_metadata, "row_count"
        )


def control_totals(name: str, df: DataFrame) -> DataFrame:
    """Return one row with a table's row count and the sum of its ``amount`` column, if any."""
    amount_total = total("amount") if "amount" in df.columns else lit(None).cast(MONEY)
    return df.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        amount_total.alias("amount_total"),
    )

"""Denormalized extract of the stored facts for a date range, so consumers need no joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayname, lit, when

from drawhouse.functions.calendar import EventDays, utc_date, utc_hour
from drawhouse.model.star import StoredStar
from drawhouse.model.warehouse import FACTS, Warehouse
from drawhouse.operators.joins import Lookup, salted_join
from drawhouse.operators.merge import prefilter_by_keys
from drawhouse.operators.rows import union_by_name


def build_denormalized_extract(
    warehouse: Warehouse, date_range: EventDays = EventDays()
) -> DataFrame:
    """Return one row per fact in ``date_range``, left-joined to its dimension attributes.

    Only the fact partitions for those months are read. Customers and tickets cannot be pruned by
    date, so a large dimension is prefiltered by the facts' join keys before the join.
    """
    star = StoredStar(warehouse, date_range)
    facts = {
        name: star.fact(name).withColumn("fact_table", lit(name)) for name in FACTS
    }
    locations = star.customers().select(
        "customernumber", "sovereignstate", "federalstate"
    )
    locations = prefilter_by_keys(
        warehouse,
        "customers",
        locations,
        union_by_name(facts.values()).select("customernumber"),
    )

    bookings = Lookup(star.products()).join(
        facts["bookings"], ["product"], "ticket_id", "left"
    )
    tickets = star.tickets().select("ticket_id", "fee", "winnings")
    tickets = prefilter_by_keys(
        warehouse, "tickets", tickets, facts["bookings"].select("ticket_id")
    )
    facts["bookings"] = bookings.join(tickets, "ticket_id", "left")

    in_calendar = col("timestamp") >= star.rules.calendar_start
    return salted_join(
        union_by_name(facts.values()),
        locations,
        ["customernumber"],
        "timestamp",
        "left",
    ).select(
        *(
            "fact_table",
            "customernumber",
            "website",
            "timestamp",
            "sovereignstate",
            "federalstate",
        ),
        when(in_calendar, dayname(utc_date())).alias("weekday"),
        when(in_calendar, utc_hour()).alias("hour"),
        *("ticket_id", "currency", "amount", "product", "type", "fee", "winnings"),
    )

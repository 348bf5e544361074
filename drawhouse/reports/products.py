"""Product reports: sales, payouts, product affinity and discounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lower,
    when,
)

from drawhouse.functions.calendar import utc_month, utc_year
from drawhouse.functions.fields import with_discount
from drawhouse.functions.money import ratio, total
from drawhouse.functions.predicates import all_present
from drawhouse.model.baskets import Baskets
from drawhouse.model.star import Star


def items_by_type_and_month(star: Star) -> DataFrame:
    """Count bookings per product type and month of the year, across all years."""
    return (
        star.dated("bookings")
        .groupBy("product", utc_month())
        .count()
        .join(star.products(), "product")
        .groupBy("type", "month")
        .agg(F.sum("count").alias("items_sold"))
    )


def monthly_sales(star: Star) -> DataFrame:
    """Compute monthly sales per product, with monthly share and same-month prior-year billing."""
    monthly_totals = (
        star.dated("bookings")
        .groupBy("product", utc_year(), utc_month())
        .agg(
            count("*").alias("items_sold"),
            count_distinct("customernumber").alias("buyers"),
            total("amount").alias("total_bill"),
        )
    )
    all_products_total = F.sum("total_bill").over(Window.partitionBy("year", "month"))
    prior_year_window = (
        Window.partitionBy("product", "month").orderBy("year").rangeBetween(-1, -1)
    )
    return monthly_totals.join(star.products(), "product").select(
        "product",
        "year",
        "month",
        "type",
        "items_sold",
        "buyers",
        "total_bill",
        ratio(col("total_bill"), all_products_total).alias("month_share"),
        F.max("total_bill").over(prior_year_window).alias("bill_year_before"),
    )


def payouts(star: Star) -> DataFrame:
    """Compute stakes, fees, winnings and payout ratio on settled stakes per product and year."""
    bookings = star.dated("bookings").select("ticket_id", "product", utc_year())
    settled_stakes = F.sum(when(isnotnull("winnings"), col("amount")))
    return (
        bookings.join(star.tickets(), "ticket_id")
        .groupBy("product", "year")
        .agg(
            count("*").alias("bookings"),
            F.sum("amount").alias("stakes"),
            F.sum("fee").alias("fees"),
            count("winnings").alias("settled"),
            count_if(col("winnings") > 0).alias("wins"),
            total("winnings").alias("winnings"),
            ratio(F.sum("winnings"), settled_stakes).alias("payout_ratio"),
        )
    )


def affinity(star: Star) -> DataFrame:
    """Compute lift (observed / expected shared buyers) for product pairs with buyers in common."""
    baskets = Baskets(star.fact("bookings"))
    denominator = col("buyers_a").cast("double") * col("buyers_b")
    lift = col("buyers_both").cast("double") * baskets.count_customers() / denominator
    return baskets.pairs().select(
        "product_a",
        "product_b",
        "buyers_a",
        "buyers_b",
        "buyers_both",
        lift.alias("lift"),
    )


def discounts(lottery_purchases: DataFrame) -> DataFrame:
    """Aggregate discount cost by game and discount type from raw or staged lottery purchases.

    Duplicate deliveries of a ticket's discount are counted once. Unparseable discounts are grouped
    under a null type.
    """
    ticket_counts = (
        lottery_purchases.where(all_present(["ticketid", "game", "discount"]))
        .groupBy(lower("game").alias("product"), "discount")
        .agg(count_distinct("ticketid").alias("tickets"))
    )
    cents = col("discount_cents").cast("decimal(9,0)") * col("tickets")
    return (
        with_discount(ticket_counts)
        .groupBy("product", "discount_type")
        .agg(
            F.sum("tickets").alias("discounts"),
            (F.sum(cents) / 100).alias("discount_eur"),
        )
    )

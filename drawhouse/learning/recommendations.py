"""Game recommendations using item-based collaborative filtering on co-purchases."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    log1p,
    row_number,
    sequence,
)

from drawhouse.functions.calendar import midnight_epoch
from drawhouse.model.baskets import Baskets
from drawhouse.model.star import Star
from drawhouse.operators.joins import Lookup, shuffle_partitions
from drawhouse.operators.numbering import number_rows
from drawhouse.operators.rows import union_by_name
from drawhouse.sources.scratch import materialize

# Exponent of the popularity penalty: 0 disables it, 1 fully normalises by buyer count.
_POPULARITY_DISCOUNT = 0.35
# Small enough that best-seller rank only orders games with no co-purchase signal.
_BEST_SELLER_WEIGHT = 1e-9


def recommend(
    star: Star, cut_off: date, offers: int = 5, shelf_games: int = 256
) -> DataFrame:
    """Return the top unplayed games for each customer with a booking before the cut-off.

    Each game a customer has played adds to the scores of games that share buyers with it, weighted
    by how often it was played. Best sellers are included as a fallback to fill each list.

    Scores are aggregated per bucket (``shelf``) of ``shelf_games`` games to mitigate skew: an
    account that has played all of a large catalogue is spread over many tasks. The bucket size
    affects the query plan but not the result.
    """
    baskets = Baskets(
        star.dated("bookings").where(col("timestamp") < midnight_epoch(cut_off))
    )
    played = baskets.members.select(
        "customernumber",
        col("item").alias("voter"),
        log1p("bookings").alias("strength"),
    )
    ranks = explode(sequence(lit(-1), -col("count") - offers)).alias("voter")
    best_sellers = baskets.members.groupBy("customernumber").count()
    best_sellers = best_sellers.select(
        "customernumber", ranks, lit(1.0).alias("strength")
    )
    max_bucket = max(baskets.catalogue.count() - 1, 0) // shelf_games
    buckets = explode(sequence(lit(0), lit(max_bucket).cast("bigint")))
    # Partition by customer and bucket up front so the much larger join output is never shuffled.
    seed_items = played.unionByName(best_sellers).withColumn("shelf", buckets)
    seed_items = seed_items.repartition(
        shuffle_partitions(seed_items), "customernumber", "shelf"
    )
    weights = _build_item_weights(baskets).withColumn(
        "shelf", expr(f"item div {shelf_games}")
    )

    rank_window = Window.partitionBy("customernumber").orderBy(desc("score"), "item")
    top_items = (
        Lookup(materialize(weights))
        .join(seed_items, ["voter", "shelf"], spread_by="customernumber")
        .groupBy("customernumber", "shelf", "item")
        .agg(
            F.sum(col("strength") * col("weight")).alias("score"),
            F.max(col("voter") == col("item")).alias("is_played"),
        )
        .where(~col("is_played"))
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= offers)
    )
    enriched = Lookup(baskets.catalogue).join(
        top_items, ["item"], spread_by="customernumber"
    )
    return enriched.select("customernumber", "position", "product", "score")


def _build_item_weights(baskets: Baskets) -> DataFrame:
    """Build the item-to-item weights as ``(voter, item, weight)`` rows.

    Each source game (``voter``) has a weight for every co-purchased game, plus a zero-weight
    self-pair used to detect games already played. A ``voter`` of ``-n`` is the n-th best seller.
    """

    def get_pair_weights(source: str, target: str) -> DataFrame:
        confidence = col("buyers_both") / col(f"buyers_{source}")
        weight = confidence / F.pow(f"buyers_{target}", _POPULARITY_DISCOUNT)
        return pairs.select(f"item_{source}", f"item_{target}", weight)

    pairs = baskets.pairs()
    by_sales = number_rows(
        baskets.catalogue, [desc("buyers"), "item"], name="rank", start=1
    )
    weight_dfs = [
        get_pair_weights("a", "b"),
        get_pair_weights("b", "a"),
        baskets.catalogue.select("item", "item", lit(0.0)),
        by_sales.select(-col("rank"), "item", _BEST_SELLER_WEIGHT / col("rank")),
    ]
    return union_by_name(df.toDF("voter", "item", "weight") for df in weight_dfs)

"""K-means customer segmentation on login, booking and spend features."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, lit

from drawhouse.learning.scaling import standardised_logs
from drawhouse.model.dimensions import INSTANT_GAME, LOTTERY_GAME
from drawhouse.model.star import Star
from drawhouse.session import map_concurrently
from drawhouse.sources.scratch import materialize

HABITS = ("logins", "lottery_bookings", "instant_bookings", "total_bill")

# k-means|| finds better clusters, but only random initialisation is sure to yield enough of them.
_KMEANS_INITS = (("k-means||", 1), ("k-means||", 2), ("random", 3))


def build_customer_features(star: Star) -> DataFrame:
    """Return each known customer's login count, booking counts by game type and total billed."""
    logins = (
        star.dated("logins").groupBy("customernumber").agg(count("*").alias("logins"))
    )
    bookings = (
        star.typed_bookings()
        .groupBy("customernumber")
        .agg(
            count_if(col("type") == LOTTERY_GAME).alias("lottery_bookings"),
            count_if(col("type") == INSTANT_GAME).alias("instant_bookings"),
            F.sum("amount").alias("total_bill"),
        )
    )
    return (
        star.customers()
        .join(logins, "customernumber", "left")
        .join(bookings, "customernumber", "left")
        .select(
            "customernumber", *(coalesce(name, lit(0)).alias(name) for name in HABITS)
        )
    )


def segment_customers(star: Star, num_segments: int = 5) -> DataFrame:
    """Return each known customer's features and ``segment`` from the best of several k-means runs."""
    customers = materialize(build_customer_features(star))
    scaled = customers.withColumn("point", array(*standardised_logs(customers, HABITS)))
    points = scaled.groupBy("point").agg(count("*").cast("double").alias("customers"))
    points = materialize(points).withColumn("features", array_to_vector("point"))
    if points.isEmpty():
        return customers.withColumn("segment", lit(0))

    def fit(init: tuple[str, int]) -> KMeansModel:
        mode, seed = init
        kmeans = KMeans(k=num_segments, initMode=mode, seed=seed, maxIter=50, tol=2e-3)
        return kmeans.setWeightCol("customers").setPredictionCol("segment").fit(points)

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return (
            num_segments - sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        )

    best_model = min(
        map_concurrently(points.sparkSession, fit, _KMEANS_INITS), key=score_model
    )
    labelled = best_model.transform(
        scaled.withColumn("features", array_to_vector("point"))
    )
    return labelled.select(*customers.columns, "segment")

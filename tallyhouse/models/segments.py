"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    get,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tallyhouse.functions.money import total
from tallyhouse.operators.currency import with_naira
from tallyhouse.operators.facts import get_placed_orders
from tallyhouse.scratch import materialize
from tallyhouse.session import concurrently
from tallyhouse.sinks.tables import overwrite_table

MEASURES = ("recency_days", "orders", "spend_ngn")
# A single k-means initialisation can waste a whole cluster on an outlier such as the guest email.
STARTS = 3


def segment_customers(
    events: DataFrame, quotes: DataFrame, folder: str, segments: int = 5
) -> DataFrame:
    """Write and return each email's RFM measures and ``segment``, and write each segment's size and centroid.

    Measures are log-transformed and standardised, so that a few big spenders don't get a segment each.
    """
    customers = _compute_rfm_measures(events, quotes)
    log_measures = [log1p(name) for name in MEASURES]
    moments = customers.select(
        *(struct(avg(measure), stddev_pop(measure)) for measure in log_measures)
    ).first()
    z_scores = [
        (measure - mean) / stddev if stddev else lit(0.0)
        for measure, (mean, stddev) in zip(log_measures, moments)
    ]
    points = customers.withColumn("point", array(*z_scores))
    if any(stddev for _, stddev in moments):
        features = points.withColumn("features", array_to_vector("point"))
        assignments = (
            _fit_best_kmeans(features, segments).transform(features).drop("features")
        )
    else:
        assignments = points.withColumn("segment", lit(0))

    output_df = overwrite_table(assignments, f"{folder}/customer_segments")
    centroids = output_df.groupBy("segment").agg(
        count("*").alias("customers"),
        array(*(avg(get("point", axis)) for axis in range(len(MEASURES)))).alias(
            "centre"
        ),
        *(avg(name).alias(f"mean_{name}") for name in MEASURES),
    )
    overwrite_table(centroids, f"{folder}/segment_centres")
    return output_df.drop("point")


def _fit_best_kmeans(features: DataFrame, segments: int) -> KMeansModel:
    estimators = (
        KMeans(k=segments, seed=seed, tol=1e-2, predictionCol="segment")
        for seed in range(STARTS)
    )
    models = concurrently(
        features.sparkSession,
        *(partial(estimator.fit, features) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def _compute_rfm_measures(events: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute ``MEASURES`` per email. Recency is relative to the latest order overall, and spend excludes credits."""
    orders = get_placed_orders(events, "email", "full_amount", "currency").filter(
        "email IS NOT NULL"
    )
    customers = materialize(
        with_naira(orders, quotes)
        .groupBy("email")
        .agg(
            F.max("occurred_at").alias("last_order_at"),
            count("*").alias("orders"),
            total("naira", where=col("naira") > 0).alias("spend_ngn"),
        ),
        "customers",
    )
    recency = datediff(
        customers.select(F.max("last_order_at")).scalar(), "last_order_at"
    )
    return customers.select(
        "email", recency.alias("recency_days"), "orders", "spend_ngn"
    )

"""Predict the delivery time of new orders.

Delivery times are skewed, and region and vendor have multiplicative effects. A log-linear model captures
that and predicts the typical delivery time, which keeps the absolute error low.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    lower,
    percentile_approx,
)

from tallyhouse.analytics.fulfilment import first_deliveries
from tallyhouse.functions.vocabulary import is_legacy
from tallyhouse.models.training import (
    apply_model,
    fit_and_save,
    in_first_month,
    build_feature_tokens,
)
from tallyhouse.operators.facts import get_placed_orders
from tallyhouse.scratch import materialize
from tallyhouse.sinks.tables import overwrite_table, write_report


def predict_orders(events: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Train on live orders delivered before ``cutoff``, then write and return predictions for those placed since.

    The model is saved in ``folder``, with a report of its first-month MAE and that of a training median baseline.
    """
    orders = _orders_with_delivery_times(events)
    train_orders = orders.filter(col("delivered_at") < cutoff)
    new_orders = orders.filter(col("occurred_at") >= cutoff)
    # Least squares gives the same fit on group means weighted by group size as on the individual orders.
    examples = train_orders.groupBy("tokens").agg(
        avg(log1p("hours")).alias("label"), count("*").alias("orders")
    )
    estimator = LinearRegression(
        weightCol="orders", regParam=1e-4, standardization=False, maxIter=25, tol=1e-4
    )
    model = fit_and_save(estimator, examples, f"{folder}/model")

    scored = (
        apply_model(model, new_orders)
        if model
        else new_orders.withColumn("prediction", lit(0.0))
    )
    predicted_hours = greatest(expm1("prediction"), lit(0.0)).alias("predicted_hours")
    predictions = scored.select(
        "order_id", "occurred_at", col("hours").alias("actual_hours"), predicted_hours
    )
    output_df = overwrite_table(predictions, f"{folder}/delivery_hours")
    write_report(
        _compute_error_metrics(output_df.filter(in_first_month(cutoff)), train_orders),
        folder,
        "delivery_time",
    )
    return output_df.drop("occurred_at")


def _orders_with_delivery_times(events: DataFrame) -> DataFrame:
    placed_orders = materialize(
        get_placed_orders(events, "region").filter(~is_legacy()), "orders"
    )
    delivery_times = materialize(
        placed_orders.join(first_deliveries(events, placed_orders), "order_id", "left"),
        "waits",
    )
    return delivery_times.withColumn(
        "tokens", build_feature_tokens(region=lower("region"), vendor=lower("vendor"))
    )


def _compute_error_metrics(
    predictions: DataFrame, train_orders: DataFrame
) -> DataFrame:
    actual = col("actual_hours")
    return predictions.withColumn(
        "median", train_orders.select(percentile_approx("hours", 0.5)).scalar()
    ).agg(
        count(actual).alias("delivered_orders"),
        avg(F.abs(actual - col("predicted_hours"))).alias("model_error_hours"),
        avg(F.abs(actual - col("median"))).alias("median_error_hours"),
    )

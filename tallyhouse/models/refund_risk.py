"""Predict the refund risk of new orders with a logistic regression on basket and vendor features."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    lit,
    log2,
    lower,
)

from tallyhouse.analytics.products import distinct_skus
from tallyhouse.functions.times import duration
from tallyhouse.functions.vocabulary import has_kind, has_known_order, is_legacy
from tallyhouse.models.training import (
    apply_model,
    fit_and_save,
    in_first_month,
    build_feature_tokens,
)
from tallyhouse.operators.facts import get_placed_orders
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.normalize import timed
from tallyhouse.scratch import materialize
from tallyhouse.sinks.tables import overwrite_table, write_report

REFUND_WINDOW_DAYS = 21
# L2 regularisation strength: a product needs a few dozen orders before its own history outweighs the average.
PRIOR_PRECISION = 6.0


def score_orders(events: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Train on live orders placed before ``cutoff``, then write and return the ``risk`` of those placed since.

    The model is saved in ``folder``, with a report of its ROC AUC over the first scored month.
    """
    orders = _labelled_orders(events)
    train_orders = orders.filter(col("occurred_at") < cutoff)
    new_orders = orders.filter(col("occurred_at") >= cutoff)
    label = col("refunded").cast("double").alias("label")
    estimator = LogisticRegression(
        regParam=PRIOR_PRECISION / max(train_orders.count(), 1),
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    model = fit_and_save(
        estimator, train_orders.select("tokens", label), f"{folder}/model"
    )
    if model is None:
        scored = new_orders.withColumn("risk", lit(0.5))
    else:
        scored = apply_model(model, new_orders).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    output_df = overwrite_table(
        scored.select("order_id", "occurred_at", "refunded", "risk"),
        f"{folder}/refund_risk",
    )

    eval_orders = output_df.filter(in_first_month(cutoff))
    roc_auc = BinaryClassificationEvaluator(
        rawPredictionCol="risk", numBins=0
    ).evaluate(eval_orders.select("risk", label))
    counts = eval_orders.agg(
        count("*").alias("orders"), count_if("refunded").alias("refunded")
    )
    write_report(counts.withColumn("roc_area", lit(roc_auc)), folder, "refund_risk")
    return output_df.drop("occurred_at")


def _labelled_orders(events: DataFrame) -> DataFrame:
    """Return each live order's feature ``tokens`` and whether it was ``refunded`` within the refund window."""
    placed_orders = get_placed_orders(events, "currency", "items").filter(~is_legacy())
    orders = materialize(
        placed_orders.select(
            "order_id", "occurred_at", _order_tokens().alias("tokens")
        ),
        "orders",
    )
    refunds = timed(events.filter(has_kind("refund")), "order_id").filter(
        has_known_order()
    )
    placed_at = col("occurred_at")
    refunded_orders = (
        lookup_join(
            refunds.withColumnRenamed("occurred_at", "refunded_at"),
            orders,
            ["order_id"],
            "inner",
        )
        .filter(
            col("refunded_at").between(
                placed_at, placed_at + duration(days=REFUND_WINDOW_DAYS)
            )
        )
        .select("order_id", lit(True).alias("refunded"))
        .distinct()
    )
    return materialize(
        orders.join(refunded_orders, "order_id", "left").fillna(False), "labelled"
    )


def _order_tokens() -> Column:
    basket_value = aggregate(
        "items",
        lit(0.0),
        lambda acc, item: acc + coalesce(item["qty"] * item["price"], lit(0.0)),
    )
    feature_tokens = build_feature_tokens(
        vendor=lower("vendor"),
        currency=col("currency"),
        value=floor(log2(basket_value)),
    )
    return concat(feature_tokens, distinct_skus())

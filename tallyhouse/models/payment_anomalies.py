"""Detect anomalous payments per vendor with a histogram-based outlier score (Goldstein and Dengel, 2012)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    hour,
    lit,
    log,
    log2,
    lower,
    sign,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.times import hours_between
from tallyhouse.functions.vocabulary import has_kind
from tallyhouse.operators.currency import with_naira
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.normalize import resolve_events, with_timestamps
from tallyhouse.scratch import materialize


def score_payments(
    events: DataFrame, quotes: DataFrame, review_bits: float = 12.0
) -> DataFrame:
    """Score each payment event, in bits, by the rarity of its feature bins relative to its vendor's most frequent.

    ``score`` is the sum over features: 0 is a fully typical payment, and each bit halves the relative likelihood.
    ``main_reason`` names the highest-scoring feature, and ``needs_review`` flags scores of ``review_bits`` or more.
    """
    payments = materialize(_prepare_payments(events, quotes), "payments")
    features = _feature_bins()
    bins = {
        f"{feature}_bin": bin_expr.cast("string")
        for feature, bin_expr in features.items()
    }
    scored = payments.withColumns({"sender": lower("vendor"), **bins})

    max_bin_count = F.max(count("*")).over(Window.partitionBy("sender", "trait"))
    histograms = materialize(
        scored.unpivot("sender", list(bins), "trait", "bin")
        .groupBy("sender", "trait", "bin")
        .agg(log2(max_bin_count / count("*")).alias("bits")),
        "histograms",
    )
    for feature in features:
        histogram = histograms.filter(col("trait") == f"{feature}_bin").select(
            "sender", "bin", "bits"
        )
        scored = lookup_join(
            scored,
            histogram.toDF("sender", f"{feature}_bin", f"{feature}_score"),
            ["sender", f"{feature}_bin"],
        )

    feature_scores = {feature: col(f"{feature}_score") for feature in features}
    top_feature = greatest(
        *(
            struct(bits.alias("bits"), lit(feature).alias("trait"))
            for feature, bits in feature_scores.items()
        )
    )
    return (
        scored.select(
            *payments.columns,
            *feature_scores.values(),
            sum(feature_scores.values()).alias("score"),
        )
        .withColumn("main_reason", when(col("score") > 0, top_feature["trait"]))
        .withColumn("needs_review", col("score") >= review_bits)
    )


def _prepare_payments(events: DataFrame, quotes: DataFrame) -> DataFrame:
    resolved = resolve_events(
        events.filter(has_kind("payment")),
        "order_id",
        "full_amount",
        "currency",
        "method",
    )
    return with_timestamps(
        with_naira(resolved, quotes), arrived_at="ingested_at"
    ).select(
        "event_id",
        "order_id",
        "vendor",
        to_date(coalesce("arrived_at", "occurred_at")).alias("review_day"),
        col("occurred_at").alias("event_time"),
        col("naira").alias("amount_ngn"),
        "currency",
        "method",
        hours_between("occurred_at", "arrived_at").alias("lag_hours"),
    )


def _feature_bins() -> dict[str, Column]:
    """Return the binning expression for each feature. Nulls get their own bin."""
    amount = col("amount_ngn")
    lag = col("lag_hours")
    return {
        "amount": sign(amount) * ceil(log2(1 + F.abs(amount))),
        "currency": col("currency"),
        "method": lower("method"),
        "timing": hour("event_time"),
        "lateness": when(lag < 0, -1).otherwise(1)
        * (1 + floor(log(4.0, 1 + F.abs(lag)))),
    }

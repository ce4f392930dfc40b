"""Queries that train models on historical data. Training stops at a fixed cutoff so later data can be used for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    alias_suggestions,
    delivery_time,
    event_kinds,
    order_forecast,
    payment_anomalies,
    recommendations,
    refund_risk,
    segments,
)
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sources import live, tables

ORDER_MODELS_CUTOFF = date(2025, 3, 1)
RECOMMENDATIONS_CUTOFF = date(2025, 4, 1)
FORECAST_START = date(2024, 12, 1)


def refund_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each new order is refunded within three weeks."""
    return refund_risk.score_orders(
        tables.read_raw_events(spark, data_dir),
        ORDER_MODELS_CUTOFF,
        new_scratch_path(spark, "risk"),
    )


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the delivery time in hours for each new order."""
    scratch_path = new_scratch_path(spark, "delivery")
    return delivery_time.predict_orders(
        tables.read_raw_events(spark, data_dir), ORDER_MODELS_CUTOFF, scratch_path
    )


def daily_orders_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a two-week forecast of daily orders per vendor, alongside the actuals."""
    return order_forecast.forecast_orders(
        tables.orders(spark, data_dir), FORECAST_START
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    scratch_path = new_scratch_path(spark, "segments")
    return segments.segment_customers(
        tables.read_raw_events(spark, data_dir),
        tables.read_fx_quotes(spark, data_dir),
        scratch_path,
    )


def sku_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, excluding previous purchases."""
    scratch_path = new_scratch_path(spark, "recommendations")
    return recommendations.recommend(
        tables.read_raw_events(spark, data_dir), RECOMMENDATIONS_CUTOFF, scratch_path
    )


def event_kind_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the event kind from the payload for events with a missing or unrecognised type."""
    return event_kinds.recover_kinds(
        tables.read_raw_events(spark, data_dir), new_scratch_path(spark, "kinds")
    )


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each payment from its amount, currency, method, timing and lateness."""
    return payment_anomalies.score_payments(
        tables.read_raw_events(spark, data_dir), tables.read_fx_quotes(spark, data_dir)
    )


def drift_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown payload keys in stored or incoming events that are likely aliases of a known field."""
    columns = ("vendor", "event_type", "payload")
    live_events = materialize(
        live.event_lines(tables.live_lines(spark, data_dir), columns).select(*columns),
        "arrived",
    )
    return alias_suggestions.suggest_aliases(
        tables.read_raw_events(spark, data_dir).select(*columns).union(live_events)
    )

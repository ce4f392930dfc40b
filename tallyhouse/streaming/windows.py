"""Streaming aggregations per vendor and event-time window. State grows with time, not with event volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_trunc,
    hll_sketch_estimate,
    isnull,
    lower,
    to_date,
    window,
)

from tallyhouse.analytics.estimates import order_sketch
from tallyhouse.functions.money import round_to_cents, total
from tallyhouse.functions.vocabulary import has_kind, is_successful_payment
from tallyhouse.operators.currency import with_naira
from tallyhouse.operators.normalize import timed
from tallyhouse.scratch import materialize
from tallyhouse.streaming.job import AggregateJob


class PaymentWindows(AggregateJob):
    """Count payment attempts and failures in one-hour windows that slide every 15 minutes.

    ``alert`` is set when a window has at least ``alert_attempts`` attempts and at least ``alert_percent`` percent failed.
    """

    table_name = "payment_windows"
    key = ("window_start", "vendor")
    columns = "window_start TIMESTAMP, vendor STRING, attempts BIGINT, failures BIGINT, alert BOOLEAN"
    alert_attempts = 5
    alert_percent = 30

    def transform(self, stream: DataFrame) -> DataFrame:
        attempts = col("attempts")
        failures = col("failures")
        should_alert = (attempts >= self.alert_attempts) & (
            failures * 100 >= attempts * self.alert_percent
        )
        return (
            timed(stream.filter(has_kind("payment")), "full_status")
            .groupBy(window("occurred_at", "1 hour", "15 minutes"), "vendor")
            .agg(
                count("*").alias("attempts"),
                count_if(lower("full_status") == "failed").alias("failures"),
            )
            .select(
                col("window.start").alias("window_start"),
                "vendor",
                attempts,
                failures,
                should_alert.alias("alert"),
            )
        )


class HourlyTakings(AggregateJob):
    """Aggregate successful payments and refunds per hour and vendor, converted to naira at the rates in ``quotes``."""

    table_name = "hourly_takings"
    key = ("hour_start", "vendor")
    columns = """hour_start TIMESTAMP, vendor STRING, payments BIGINT, refunds BIGINT,
                 paid_ngn DOUBLE, refunded_ngn DOUBLE, unconverted BIGINT"""

    def __init__(self, spark: SparkSession, folder: str, quotes: DataFrame):
        super().__init__(spark, folder)
        self.quotes = materialize(quotes, "quotes")

    def transform(self, stream: DataFrame) -> DataFrame:
        is_paid = is_successful_payment()
        is_refund = has_kind("refund")
        transactions = timed(
            stream.filter(has_kind("payment", "refund")),
            "full_status",
            "full_amount",
            "currency",
        )
        return (
            with_naira(transactions.filter(is_paid | is_refund), self.quotes)
            .groupBy(date_trunc("hour", "occurred_at").alias("hour_start"), "vendor")
            .agg(
                count_if(is_paid).alias("payments"),
                count_if(is_refund).alias("refunds"),
                total("naira", where=is_paid).alias("paid_ngn"),
                total("naira", where=is_refund).alias("refunded_ngn"),
                count_if(isnull("naira")).alias("unconverted"),
            )
        )


class ApproxDailyOrders(AggregateJob):
    """Aggregate order events per day and vendor, estimating distinct orders with a fixed-size HyperLogLog sketch."""

    table_name = "daily_order_activity"
    key = ("day", "vendor")
    columns = (
        "day DATE, vendor STRING, events BIGINT, amount DOUBLE, approx_orders BIGINT"
    )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            timed(stream.filter(has_kind("order")), "order_id", "amount")
            .filter("order_id IS NOT NULL")
            .groupBy(to_date("occurred_at").alias("day"), "vendor")
            .agg(
                count("*").alias("events"),
                round_to_cents(total("amount")).alias("amount"),
                hll_sketch_estimate(order_sketch()).alias("approx_orders"),
            )
        )

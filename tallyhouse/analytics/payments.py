"""Payment analytics: methods, timing, currencies and refund reasons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hour,
    isnotnull,
    lit,
    lower,
    nullif,
    rank,
    weekday,
    when,
)

from tallyhouse.functions.money import round_to_cents, total
from tallyhouse.functions.text import trimmed
from tallyhouse.functions.times import duration, month_of, week_of
from tallyhouse.functions.vocabulary import (
    has_kind,
    has_known_order,
    is_creation,
    is_success,
)
from tallyhouse.operators.currency import with_naira
from tallyhouse.operators.normalize import timed
from tallyhouse.operators.running import (
    Lag,
    RowNumber,
    CumulativeSum,
    with_running_values,
)


def converted_amounts(events: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Convert timestamped order creation, payment and refund amounts to NGN and USD as of the event date."""
    monetary_events = timed(
        events.filter(is_creation() | has_kind("payment", "refund")),
        "full_amount",
        "currency",
    )
    amount = col("full_amount")
    currency = col("currency")
    amount_usd = when(currency == "USD", amount).when(
        currency == "NGN", amount / col("usdngn")
    )
    return with_naira(monetary_events, fx_rates).select(
        "event_id",
        "currency",
        amount.alias("amount"),
        "usdngn",
        "rate_date",
        col("naira").alias("amount_ngn"),
        amount_usd.alias("amount_usd"),
    )


def sessionize_payment_attempts(
    payments: DataFrame, session_gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each order's payment attempts by inactivity gap and report each session's first successful attempt."""
    attempts = payments.filter(has_known_order() & isnotnull("event_time"))
    is_same_session = col("event_time") <= col("tried_before") + duration(
        minutes=session_gap_minutes
    )
    sessionized = with_running_values(
        attempts.select(
            "order_id", "event_time", "event_id", is_success("status").alias("paid")
        ),
        ["order_id"],
        ["event_time", "event_id"],
        {"attempt_no": RowNumber(), "tried_before": Lag("event_time")},
        {"run_no": CumulativeSum(when(is_same_session, 0).otherwise(1))},
    )
    attempt_no = col("attempt_no")
    return sessionized.groupBy("order_id", "run_no").agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        count("*").alias("attempts"),
        (F.min(when(col("paid"), attempt_no)) - F.min(attempt_no) + 1).alias(
            "first_success"
        ),
    )


def method_success(events: DataFrame) -> DataFrame:
    """Compute each payment method's success rate and share of attempts per week and vendor."""
    attempts = col("attempts")
    return (
        timed(events.filter(has_kind("payment")), "method", "full_status")
        .groupBy(
            week_of("occurred_at").alias("week_start"),
            "vendor",
            lower("method").alias("method"),
        )
        .agg(
            count("*").alias("attempts"),
            count_if(is_success("full_status")).alias("successes"),
        )
        .withColumn("success_rate", col("successes") / attempts)
        .withColumn(
            "method_share",
            attempts / F.sum(attempts).over(Window.partitionBy("week_start", "vendor")),
        )
    )


def hour_profile(payments: DataFrame) -> DataFrame:
    """Aggregate payment attempts by vendor, ``weekday`` (Monday is 1) and UTC ``hour`` to show traffic patterns."""
    attempts = col("attempts")
    return (
        payments.filter("event_time IS NOT NULL")
        .groupBy(
            "vendor",
            (weekday("event_time") + 1).alias("weekday"),
            hour("event_time").alias("hour"),
        )
        .agg(
            count("*").alias("attempts"),
            count_if(is_success("status")).alias("successes"),
        )
        .withColumn("success_rate", col("successes") / attempts)
        .withColumn(
            "share_of_week",
            attempts / F.sum(attempts).over(Window.partitionBy("vendor")),
        )
    )


def refund_reasons(refunds: DataFrame) -> DataFrame:
    """Rank refund reasons by frequency per month and vendor, ignoring case and surrounding whitespace."""
    reason = coalesce(nullif(lower(trimmed("reason")), lit("")), lit("unknown"))
    month_vendor_window = Window.partitionBy("month", "vendor")
    return (
        refunds.withColumns({"month": month_of("event_time"), "reason": reason})
        .groupBy("month", "vendor", "reason")
        .agg(
            count("*").alias("refunds"),
            count_distinct(when(has_known_order(), col("order_id"))).alias("orders"),
            round_to_cents(total("amount")).alias("refunded"),
        )
        .withColumn(
            "share", col("refunds") / F.sum("refunds").over(month_vendor_window)
        )
        .withColumn(
            "reason_rank", rank().over(month_vendor_window.orderBy(desc("refunds")))
        )
    )

"""Reconcile payments and refunds against orders and detect discrepancies.

Payments can be heavily skewed towards a default order id, so this module avoids many-to-many joins
within an order. Rows are sorted into a timeline and processed with running aggregates instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from tallyhouse.functions.money import MONEY_TOLERANCE, round_to_cents, total
from tallyhouse.functions.times import duration, seconds_between
from tallyhouse.functions.vocabulary import (
    has_kind,
    has_known_order,
    is_success,
    is_successful_payment,
)
from tallyhouse.operators.joins import union_with_label, union_all
from tallyhouse.operators.normalize import sound
from tallyhouse.operators.running import (
    LastNonNull,
    Lag,
    RowNumber,
    CumulativeSum,
    with_running_values,
)

# Payments sort before refunds when timestamps tie.
_TIMELINE_SORT_KEYS = ("event_time", "kind", "event_id")


def order_states(
    orders: DataFrame, payments: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Return the ordered, paid and refunded amounts per known order id, with the first matching ``state``."""
    is_order = col("kind") == "order"
    is_refund = col("kind") == "refund"
    is_paid = is_success("status")
    paid = col("paid")
    order_amount = col("order_amount")
    state = (
        when(~col("ordered"), "no_order")
        .when((col("refunds") > 0) & (col("refunded") > paid), "over_refunded")
        .when(order_amount.isNull() | (order_amount <= 0), "unpriced")
        .when(col("payments") == 0, "unpaid")
        .when(order_amount - paid > MONEY_TOLERANCE, "underpaid")
        .when(paid - order_amount > MONEY_TOLERANCE, "overpaid")
        .otherwise("settled")
    )
    return (
        union_with_label(
            "kind", {"order": orders, "payment": payments, "refund": refunds}
        )
        .filter(has_known_order())
        .groupBy("order_id")
        .agg(
            bool_or(is_order).alias("ordered"),
            F.max(when(is_order, col("amount"))).alias("order_amount"),
            count_if(is_paid).alias("payments"),
            round_to_cents(total("amount", where=is_paid)).alias("paid"),
            count_if(is_refund).alias("refunds"),
            round_to_cents(total("amount", where=is_refund)).alias("refunded"),
        )
        .withColumn("state", state)
        .drop("ordered")
    )


def balance_ledger(payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Compute each order's running balance of successful payments minus refunds, flagging negative balances."""
    amount = col("amount")
    delta = when(col("kind") == "refund", 0 - amount).otherwise(amount)
    entries = (
        union_with_label(
            "kind",
            {"payment": payments.filter(is_success("status")), "refund": refunds},
        )
        .filter(_has_order_and_time() & amount.isNotNull())
        .select("order_id", *_TIMELINE_SORT_KEYS, delta.alias("delta"))
    )
    return (
        with_running_values(
            entries,
            ["order_id"],
            _TIMELINE_SORT_KEYS,
            {"entry_no": RowNumber(), "balance": CumulativeSum("delta")},
        )
        .withColumn("balance", round_to_cents("balance"))
        .withColumn("overdrawn", col("balance") < 0)
        .select(
            "order_id",
            "entry_no",
            "kind",
            "event_id",
            "event_time",
            "delta",
            "balance",
            "overdrawn",
        )
    )


def match_refunds(payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Match each refund to its order's latest successful payment at or before the refund time, or null if none."""
    successful = payments.filter(is_success("status") & _has_order_and_time())
    timeline = union_with_label(
        "kind", {"payment": successful, "refund": refunds}
    ).select("order_id", *_TIMELINE_SORT_KEYS, "amount")
    payment = when(col("kind") == "payment", struct("event_id", "event_time", "amount"))
    return (
        with_running_values(
            timeline,
            ["order_id"],
            _TIMELINE_SORT_KEYS,
            {"payment": LastNonNull(payment)},
        )
        .filter("kind = 'refund'")
        .select(
            col("event_id").alias("refund_id"),
            "order_id",
            col("payment.event_id").alias("payment_id"),
            seconds_between("payment.event_time", "event_time").alias("seconds_after"),
            (col("amount") > col("payment.amount")).alias("exceeds_payment"),
        )
    )


def duplicate_charges(payments: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Find successful payments made at most ``within_seconds`` after another with the same order and amount.

    Consecutive duplicates form a chain; ``original_id`` is the first payment in that chain.
    """
    charges = payments.filter(
        is_success("status") & _has_order_and_time() & (col("amount") > 0)
    )
    is_duplicate = col("event_time") <= col("charged_before") + duration(
        seconds=within_seconds
    )
    chained = with_running_values(
        charges.select("event_id", "order_id", "amount", "event_time"),
        ["order_id", "amount"],
        ["event_time", "event_id"],
        {"charged_before": Lag("event_time")},
        {
            "original_id": LastNonNull(
                when(is_duplicate, None).otherwise(col("event_id"))
            )
        },
    )
    gap = seconds_between("charged_before", "event_time")
    return chained.filter(is_duplicate).select(
        "event_id", "order_id", "amount", "original_id", gap.alias("gap_seconds")
    )


def reused_transactions(events: DataFrame) -> DataFrame:
    """Find transaction references shared by multiple successful payment events from the same vendor.

    With one order, the payment was probably resent under a new event id and is double-counted in the
    fact tables. With multiple ``orders``, a single transaction is reported as paying for all of them.
    """
    return (
        sound(
            events.filter(has_kind("payment")),
            "order_id",
            "full_status",
            "full_amount",
            "transaction_ref",
        )
        .filter(is_successful_payment() & isnotnull("transaction_ref"))
        .groupBy("vendor", "transaction_ref")
        .agg(
            count("*").alias("payments"),
            count_distinct(when(has_known_order(), col("order_id"))).alias("orders"),
            total("full_amount").alias("amount"),
            F.min("occurred_at").alias("first_paid_at"),
            F.max("occurred_at").alias("last_paid_at"),
        )
        .filter("payments > 1")
    )


def paid_without_order(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orphan payments: successful payments whose order id matches no known order."""
    return payments.filter(is_success("status")).join(
        orders.filter(has_known_order()), "order_id", "left_anti"
    )


def suggest_orphan_matches(
    orders: DataFrame, payments: DataFrame, lookback_hours: int = 24
) -> DataFrame:
    """Match each orphan payment to unpaid orders with the same vendor and amount in the lookback window.

    Returns the candidate count and suggests the latest candidate. Common amounts are hot keys on both
    sides, so the count is the difference in a running order count between the window bounds, avoiding a range join.
    """
    # On timestamp ties, orders sort after a range's start and before its end, making both bounds inclusive.
    start_step, order_step, end_step = 0, 1, 2
    successful_payments = payments.filter(is_success("status"))
    known_orders = orders.filter(has_known_order())
    is_matchable = isnotnull("event_time") & (col("amount") > 0)
    unpaid_orders = (
        known_orders.filter(is_matchable & isnotnull("vendor"))
        .join(
            successful_payments.select("order_id").distinct(), "order_id", "left_anti"
        )
        .groupBy("vendor", "amount", col("event_time").alias("moment"))
        .agg(
            lit(order_step).alias("step"),
            F.min("order_id").alias("id"),
            count("*").alias("orders"),
        )
    )
    range_start = col("event_time") - duration(hours=lookback_hours)
    bounds = explode(
        create_map(lit(start_step), range_start, lit(end_step), "event_time")
    ).alias("step", "moment")
    orphan_bounds = (
        paid_without_order(orders, payments)
        .filter(is_matchable)
        .select(
            "vendor",
            "amount",
            bounds,
            col("event_id").alias("id"),
            lit(0).alias("orders"),
        )
    )

    timeline = union_all(unpaid_orders, orphan_bounds)
    is_order = col("step") == order_step
    running_aggs = {
        "seen": CumulativeSum("orders"),
        "latest": LastNonNull(when(is_order, struct("id", "moment"))),
    }
    candidate_count = F.max("seen") - F.min("seen")
    return (
        with_running_values(
            timeline, ["vendor", "amount"], ["moment", "step", "id"], running_aggs
        )
        .filter(~is_order)
        .groupBy(col("id").alias("event_id"))
        .agg(
            candidate_count.alias("candidates"),
            when(candidate_count > 0, max_by("latest", "step")).alias("best"),
            F.max("moment").alias("paid_at"),
        )
        .select(
            "event_id",
            "candidates",
            col("best.id").alias("suggested_order_id"),
            seconds_between("best.moment", "paid_at").alias("gap_seconds"),
        )
    )


def _has_order_and_time() -> Column:
    return has_known_order() & isnotnull("event_time")

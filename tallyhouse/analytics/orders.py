"""Order analytics: current amounts, version history, lifecycle milestones and unpaid backlog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    nullifzero,
    sequence,
    size,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.money import MONEY_TOLERANCE, total
from tallyhouse.functions.times import week_of
from tallyhouse.functions.vocabulary import (
    has_kind,
    has_known_order,
    is_creation,
    is_delivery,
    is_successful_payment,
)
from tallyhouse.operators.facts import get_placed_orders
from tallyhouse.operators.normalize import compute_once, sound, timed
from tallyhouse.operators.running import (
    Lead,
    LastNonNull,
    RowNumber,
    with_running_values,
)
from tallyhouse.scratch import materialize

# Unpaid orders expire from the backlog after this many days.
BACKLOG_DAYS = 30


def order_changes(events: DataFrame, *fields: str) -> DataFrame:
    """Return timestamped order events for known orders, with ``amount`` and the given payload ``fields``."""
    return timed(
        events.filter(has_kind("order")), "order_id", "amount", *fields
    ).filter(has_known_order())


def forward_fill_amounts(events: DataFrame) -> DataFrame:
    """Return each order's first vendor and latest non-zero amount, so updates without an amount don't zero it.

    ``was_zeroed`` flags the orders whose revenue is recovered this way.
    """
    sort_key = struct("occurred_at", "event_id")
    return (
        order_changes(events, "currency")
        .groupBy("order_id")
        .agg(
            count("*").alias("events"),
            F.min("occurred_at").alias("first_time"),
            F.max("occurred_at").alias("last_time"),
            min_by("vendor", sort_key).alias("vendor"),
            max_by(
                struct("amount", "currency"), when(col("amount") != 0, sort_key)
            ).alias("stated"),
            max_by("amount", sort_key).alias("last_amount"),
        )
        .withColumn(
            "was_zeroed", isnotnull("stated") & col("last_amount").eqNullSafe(0)
        )
        .select(
            "order_id",
            "events",
            "first_time",
            "last_time",
            "vendor",
            "stated.*",
            "was_zeroed",
        )
    )


def build_order_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 order history with one version per event and forward-filled amounts."""
    changes = order_changes(events, "change").select(
        "order_id",
        "event_id",
        col("occurred_at").alias("valid_from"),
        "vendor",
        nullifzero("amount").alias("stated"),
        "change",
    )
    version_specs = {
        "version": RowNumber(),
        "valid_to": Lead("valid_from"),
        "amount": LastNonNull("stated"),
    }
    versions = with_running_values(
        changes, ["order_id"], ["valid_from", "event_id"], version_specs
    )
    return versions.select(
        "order_id",
        "version",
        "event_id",
        "valid_from",
        "valid_to",
        "vendor",
        "amount",
        "change",
    )


def order_lifecycle(events: DataFrame) -> DataFrame:
    """Return when each order was first created, paid, shipped, delivered and refunded, across all vendors.

    An order is ``out_of_sequence`` if it was paid before its creation, or shipped or refunded before its payment.
    """
    is_out_of_sequence = expr(
        "paid_at < created_at OR shipped_at < paid_at OR refunded_at < paid_at"
    )
    return (
        _with_milestone_fields(events)
        .groupBy("order_id")
        .agg(
            count("*").alias("events"),
            count_distinct("vendor").alias("vendors"),
            *_milestone_aggregates(),
        )
        .withColumn("out_of_sequence", is_out_of_sequence.eqNullSafe(True))
    )


def weekly_funnel(events: DataFrame) -> DataFrame:
    """Count placed, paid, shipped, delivered and refunded orders by placement week and vendor."""
    creation_sort_key = when(is_creation(), struct("occurred_at", "event_id"))
    return (
        _with_milestone_fields(events)
        .groupBy("order_id")
        .agg(
            min_by("vendor", creation_sort_key).alias("vendor"),
            *_milestone_aggregates(),
        )
        .filter("created_at IS NOT NULL")
        .groupBy(week_of("created_at").alias("week_start"), "vendor")
        .agg(
            count("*").alias("placed"),
            *(
                count(f"{step}_at").alias(step)
                for step in ("paid", "shipped", "delivered", "refunded")
            ),
            (count("paid_at") / count("*")).alias("paid_share"),
        )
    )


def first_payments(events: DataFrame) -> DataFrame:
    """Return the time of each known order's first successful payment as ``paid_at``."""
    return (
        timed(events.filter(has_kind("payment")), "order_id", "full_status")
        .filter(is_successful_payment() & has_known_order())
        .groupBy("order_id")
        .agg(F.min("occurred_at").alias("paid_at"))
    )


def unpaid_backlog(events: DataFrame) -> DataFrame:
    """Count unpaid orders at the end of each day by vendor and age bucket, up to the latest order date.

    Orders with the same placement and payment dates are aggregated before being exploded into daily rows.
    """
    max_unpaid_age = least(datediff("paid_at", "occurred_at") - 1, lit(BACKLOG_DAYS))
    cohorts = materialize(
        get_placed_orders(events)
        .join(first_payments(events), "order_id", "left")
        .groupBy(
            to_date("occurred_at").alias("placed_on"),
            "vendor",
            max_unpaid_age.alias("oldest_age"),
        )
        .agg(count("*").alias("orders")),
        "cohorts",
    )
    ages = sequence(lit(0), least("oldest_age", datediff("last_day", "placed_on")))
    age = col("age")
    return (
        cohorts.filter("oldest_age >= 0")
        .withColumn("last_day", cohorts.select(F.max("placed_on")).scalar())
        .withColumn("age", explode(ages))
        .groupBy(date_add("placed_on", age).alias("day"), "vendor")
        .agg(
            F.sum("orders").alias("open_orders"),
            total("orders", where=age <= 1).alias("age_0_1"),
            total("orders", where=age.between(2, 7)).alias("age_2_7"),
            total("orders", where=age >= 8).alias("age_8_30"),
        )
    )


def total_mismatches(events: DataFrame) -> DataFrame:
    """Find NGN creation events whose total can't be reconciled with their line items; ``problem`` gives the reason."""
    item_count = size("items")
    items_total = aggregate(
        "items", lit(0.0), lambda acc, item: acc + item["qty"] * item["price"]
    )
    amount_diff = col("amount") - col("items_total")
    mismatch_reason = (
        when(col("item_count") == 0, "no_items")
        .when(isnull("items_total"), "bad_item")
        .when(isnull("amount") | (col("amount") == 0), "no_amount")
        .when(amount_diff > MONEY_TOLERANCE, "above_items")
        .when(amount_diff < -MONEY_TOLERANCE, "below_items")
    )
    creations = sound(
        events.filter(is_creation()), "order_id", "amount", "currency", "items"
    ).filter("currency = 'NGN'")
    return (
        compute_once(
            creations,
            item_count=item_count,
            items_total=when(item_count > 0, items_total),
        )
        .select(
            "event_id",
            "order_id",
            "amount",
            "item_count",
            "items_total",
            mismatch_reason.alias("problem"),
        )
        .filter("problem IS NOT NULL")
    )


def _with_milestone_fields(events: DataFrame) -> DataFrame:
    return timed(events, "order_id", "full_status", "stage").filter(has_known_order())


def _milestone_aggregates() -> list[Column]:
    """Return aggregate expressions for the time an order first reached each milestone."""
    conditions = {
        "created_at": is_creation(),
        "paid_at": is_successful_payment(),
        "shipped_at": has_kind("shipment"),
        "delivered_at": is_delivery(),
        "refunded_at": has_kind("refund"),
    }
    return [
        F.min(when(condition, col("occurred_at"))).alias(name)
        for name, condition in conditions.items()
    ]

"""Fulfilment analytics: shipment stage transitions, delivery times and carrier performance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    struct,
    when,
)

from tallyhouse.analytics.orders import first_payments
from tallyhouse.functions.times import hours_between
from tallyhouse.functions.vocabulary import (
    has_kind,
    has_known_order,
    is_delivery,
    stage_name,
    stage_number,
)
from tallyhouse.operators.facts import get_placed_orders
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.normalize import timed
from tallyhouse.operators.percentiles import cumulative_distribution, percentile
from tallyhouse.operators.running import Lag, with_running_values
from tallyhouse.scratch import materialize


def shipment_updates(events: DataFrame, *fields: str) -> DataFrame:
    """Return timestamped shipment events for known orders, with ``stage`` and the given payload ``fields``."""
    return timed(
        events.filter(has_kind("shipment")), "order_id", "stage", *fields
    ).filter(has_known_order())


def stage_updates(events: DataFrame) -> DataFrame:
    """Return shipment updates in one of the four recognized stages, with the stage number in ``stage_no``."""
    return (
        shipment_updates(events)
        .select(
            "order_id",
            "event_id",
            "occurred_at",
            "vendor",
            stage_number("stage").alias("stage_no"),
        )
        .filter("stage_no > 0")
    )


def stage_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between each order's consecutive stages per vendor, with mean duration and direction."""
    updates = stage_updates(events)
    lag_specs = {"before": Lag(struct("stage_no", "occurred_at"))}
    from_no = col("from_no")
    to_no = col("stage_no")
    return (
        with_running_values(
            updates, ["order_id"], ["occurred_at", "stage_no", "event_id"], lag_specs
        )
        .filter("before IS NOT NULL")
        .groupBy("vendor", col("before.stage_no").alias("from_no"), "stage_no")
        .agg(
            count("*").alias("moves"),
            count_distinct("order_id").alias("orders"),
            avg(hours_between("before.occurred_at", "occurred_at")).alias("mean_hours"),
        )
        .select(
            "vendor",
            stage_name(from_no).alias("from_stage"),
            stage_name(to_no).alias("to_stage"),
            "moves",
            "orders",
            "mean_hours",
            (to_no < from_no).alias("is_backward"),
        )
    )


def first_deliveries(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ``delivered_at`` and elapsed ``hours`` for each order's first delivery at or after its placement."""
    deliveries = (
        shipment_updates(events)
        .filter(is_delivery())
        .withColumnRenamed("occurred_at", "delivered_at")
    )
    return (
        lookup_join(
            deliveries, orders.select("order_id", "occurred_at"), ["order_id"], "inner"
        )
        .filter("delivered_at >= occurred_at")
        .groupBy("order_id")
        .agg(
            F.min("delivered_at").alias("delivered_at"),
            F.min(hours_between("occurred_at", "delivered_at")).alias("hours"),
        )
    )


def delivery_times_by_region(events: DataFrame) -> DataFrame:
    """Compute paid and delivered order counts and exact delivery time percentiles per region and vendor."""
    group_cols = ["region", "vendor"]
    placed_orders = materialize(get_placed_orders(events, "region"), "orders")
    outcomes = materialize(
        placed_orders.join(first_payments(events), "order_id", "left")
        .join(first_deliveries(events, placed_orders), "order_id", "left")
        .select(*group_cols, isnotnull("paid_at").alias("is_paid"), "hours"),
        "outcomes",
    )
    counts = outcomes.groupBy(*group_cols).agg(
        count("*").alias("orders"),
        count_if("is_paid").alias("paid_orders"),
        count("hours").alias("delivered_orders"),
    )
    return lookup_join(counts, _hours_percentiles(outcomes, group_cols), group_cols)


def carrier_performance(events: DataFrame) -> DataFrame:
    """Compute delivered parcel counts and exact percentiles of transit hours per carrier.

    A parcel is a (carrier, order) pair. Transit time runs from that carrier's first update to its first
    reported delivery. Updates with a null carrier are grouped into a separate row.
    """
    delivered_at = F.min(when(is_delivery(), col("occurred_at")))
    parcels = materialize(
        shipment_updates(events, "carrier")
        .groupBy("carrier", "order_id")
        .agg(hours_between(F.min("occurred_at"), delivered_at).alias("hours"))
        .drop("order_id"),
        "parcels",
    )
    counts = parcels.groupBy("carrier").agg(
        count("*").alias("parcels"),
        count("hours").alias("delivered"),
        (count("hours") / count("*")).alias("delivered_share"),
    )
    return lookup_join(counts, _hours_percentiles(parcels, ["carrier"]), ["carrier"])


def _hours_percentiles(df: DataFrame, group_cols: list[str]) -> DataFrame:
    return (
        cumulative_distribution(df.filter("hours IS NOT NULL"), group_cols, "hours")
        .groupBy(*group_cols)
        .agg(
            percentile("hours", 50).alias("p50_hours"),
            percentile("hours", 90).alias("p90_hours"),
        )
    )

"""Streaming jobs that maintain one row per order from raw events, regardless of arrival order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tallyhouse.analytics.fulfilment import stage_updates
from tallyhouse.functions.times import duration
from tallyhouse.functions.vocabulary import (
    DELIVERED,
    has_kind,
    has_known_order,
    is_creation,
    is_successful_payment,
    stage_name,
)
from tallyhouse.operators.facts import (
    order_event_rank,
    rejected_events,
    resolve_for_facts,
    filter_events_for_facts,
)
from tallyhouse.operators.normalize import is_valid_event, timed
from tallyhouse.operators.picking import last_per_key
from tallyhouse.schemas import FACT_ORDERS, REJECTED_EVENT_SCHEMA
from tallyhouse.scratch import staged
from tallyhouse.session import concurrently
from tallyhouse.sinks.batch_table import BatchTable
from tallyhouse.sinks.tables import quarantine_path
from tallyhouse.streaming.job import AggregateJob


class CurrentOrders(AggregateJob):
    """Maintain the current state of each order, using the same rule as the batch load.

    Invalid events go through the aggregation under their own grouping keys, so the source is read and parsed once.
    """

    table_name = "orders_current"
    key = ("order_id",)
    columns = "order_id STRING, event_id STRING, event_time TIMESTAMP, amount DOUBLE, vendor STRING"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = BatchTable(
            spark, quarantine_path(folder, "order_stream"), REJECTED_EVENT_SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        resolved = resolve_for_facts(
            filter_events_for_facts(stream, FACT_ORDERS), FACT_ORDERS
        )
        keyed = resolved.withColumn(
            "rejected_id", when(~is_valid_event(), col("event_id"))
        )
        return last_per_key(
            keyed, ["order_id", "problem", "rejected_id"], [order_event_rank()]
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, "orders") as updates:
            valid_orders = updates.filter(is_valid_event()).withColumn(
                "event_time", col("occurred_at")
            )
            concurrently(
                self.spark,
                partial(self.table.upsert, valid_orders, batch_id),
                partial(self.quarantine.write, rejected_events(updates), batch_id),
            )


class OrderPaymentMatch(AggregateJob):
    """Match each order's creation to its first successful payment, and check whether it was paid within a day.

    Either event may arrive first. A single aggregation replaces a join, which would multiply rows for a hot key.
    """

    table_name = "payment_outcomes"
    key = ("order_id",)
    columns = "order_id STRING, created_at TIMESTAMP, paid_at TIMESTAMP, payment_id STRING, outcome STRING"
    due_hours = 24

    def transform(self, stream: DataFrame) -> DataFrame:
        created_at = col("created_at")
        paid_at = col("paid_at")
        outcome = (
            when(created_at.isNull(), "no_order")
            .when(paid_at.isNull(), "unpaid")
            .when(paid_at < created_at, "paid_early")
            .when(
                paid_at <= created_at + duration(hours=self.due_hours), "paid_in_time"
            )
            .otherwise("paid_late")
        )
        payment = struct(
            col("occurred_at").alias("paid_at"), col("event_id").alias("payment_id")
        )
        return (
            timed(
                stream.filter(is_creation() | has_kind("payment")),
                "order_id",
                "full_status",
            )
            .filter(has_known_order() & (is_creation() | is_successful_payment()))
            .groupBy("order_id")
            .agg(
                F.min(when(is_creation(), col("occurred_at"))).alias("created_at"),
                F.min(when(~is_creation(), payment)).alias("payment"),
            )
            .select("order_id", "created_at", "payment.*")
            .withColumn("outcome", outcome)
        )


class ShipmentTracker(AggregateJob):
    """Track the furthest stage each shipment has reached, and whether it has stalled before delivery."""

    table_name = "shipments"
    key = ("order_id",)
    columns = "order_id STRING, updates BIGINT, stage STRING, reached_at TIMESTAMP, last_seen_at TIMESTAMP"
    quiet_hours = 72

    def transform(self, stream: DataFrame) -> DataFrame:
        furthest_stage_reached_at = F.min(struct(-col("stage_no"), "occurred_at"))[
            "occurred_at"
        ]
        return (
            stage_updates(stream)
            .groupBy("order_id")
            .agg(
                count("*").alias("updates"),
                stage_name(F.max("stage_no")).alias("stage"),
                furthest_stage_reached_at.alias("reached_at"),
                F.max("occurred_at").alias("last_seen_at"),
            )
        )

    @classmethod
    def current_rows(cls, spark: SparkSession, folder: str) -> DataFrame:
        """Compute ``stalled`` at read time, because it depends on the latest event time across *all* shipments."""
        shipments = super().current_rows(spark, folder)
        inactivity_cutoff = shipments.select(F.max("last_seen_at")).scalar() - duration(
            hours=cls.quiet_hours
        )
        return shipments.withColumn(
            "stalled",
            (col("stage") != DELIVERED) & (col("last_seen_at") < inactivity_cutoff),
        )

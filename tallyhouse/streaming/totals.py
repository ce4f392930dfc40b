"""Exact running totals with retractions, which a single streaming aggregation can't express."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count_if,
    current_timestamp,
    explode,
    isnull,
    least,
    lit,
    max_by,
    nvl2,
    struct,
    to_date,
    when,
)

from tallyhouse.analytics.health import METRICS, unpivot_metrics
from tallyhouse.analytics.revenue import order_daily
from tallyhouse.functions.money import total
from tallyhouse.functions.vocabulary import has_kind
from tallyhouse.operators.facts import order_event_rank, filter_events_for_facts
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.normalize import sound
from tallyhouse.operators.picking import last_per_key
from tallyhouse.schemas import CORE_FACTS, FACT_ORDERS, ORDER_DAILY_BY_DAY, ORDER_MOVES
from tallyhouse.scratch import staged
from tallyhouse.sinks.batch_table import BatchTable
from tallyhouse.sinks.day_table import DayTable, collect_distinct_days, is_in_days
from tallyhouse.streaming.job import StreamJob


class OrderDaily(StreamJob):
    """Maintain exact order counts and revenue per day and vendor, even when an update moves an order to another day.

    The state store holds each order's current event and ``home_day``, the order's day when it was first seen. Each
    change is logged to the partitions for the order's new day, previous day and ``home_day``. A batch can therefore
    look up previous state from just the ``home_day`` partitions, and recompute each affected day from its own partition.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.daily = DayTable.inside(spark, folder, ORDER_DAILY_BY_DAY)
        self.log = DayTable.inside(spark, folder, ORDER_MOVES)

    def transform(self, stream: DataFrame) -> DataFrame:
        event = struct("event_id", "event_time", "day", "amount", "vendor")
        return (
            sound(filter_events_for_facts(stream, FACT_ORDERS), "order_id", "amount")
            .withColumns(
                {"day": to_date("occurred_at"), "batch_time": current_timestamp()}
            )
            .groupBy("order_id")
            .agg(
                max_by(event, order_event_rank()).alias("current"),
                F.min(struct("batch_time", "day"))["day"].alias("home_day"),
            )
            .select("order_id", "home_day", "current.*")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, "orders") as orders, staged(
            self._moves(orders, batch_id), "moves"
        ) as changes:
            affected_days = collect_distinct_days(changes, explode("days"))
            log_entries = changes.withColumn(
                "filed_under", explode(array_union("days", array("home_day")))
            )
            # A retried batch appends duplicate log entries, which is harmless: only one per order is counted.
            self.log.append(log_entries.select(*ORDER_MOVES.names))
        current_orders = last_per_key(
            self.log.read(affected_days), ["order_id"], ["batch"]
        ).filter(is_in_days("day", affected_days))
        self.daily.replace_days(
            order_daily(current_orders.withColumn("event_time", col("day"))),
            affected_days,
        )

    def read(self) -> DataFrame:
        return self.daily.read()

    def _moves(self, orders: DataFrame, batch_id: int) -> DataFrame:
        """Return the ``orders`` whose current event changed in this batch, with their new and previous ``days``."""
        history = self.log.read(collect_distinct_days(orders, "home_day")).filter(
            col("batch") < batch_id
        )
        state = struct(order_event_rank().alias("rank"), "day")
        previous_state = history.groupBy("order_id").agg(
            max_by(state, "batch").alias("before")
        )
        return (
            lookup_join(orders, previous_state, ["order_id"])
            .filter(isnull("before") | (order_event_rank() > col("before.rank")))
            .withColumn("days", array("day", nvl2("before", "before.day", "day")))
            .withColumn("batch", lit(batch_id).cast("long"))
        )


class QualityReport(StreamJob):
    """Update the four health metrics after every batch. A payment is no longer orphaned once its order arrives.

    The state store holds cumulative and per-batch event counts for each order id. Their difference is the count
    before the batch, so metric deltas can be computed from just the ids in that batch.
    """

    output_mode = "update"
    kinds = ("order", "payment", "refund")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.metrics = BatchTable(
            spark,
            f"{folder}/running_metrics",
            ", ".join(f"{name} BIGINT" for name in METRICS),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            sound(filter_events_for_facts(stream, *CORE_FACTS), "order_id")
            .withColumn("batch_time", explode(array(lit(None), current_timestamp())))
            .groupBy("order_id", "batch_time")
            .agg(*(count_if(has_kind(kind)).alias(kind) for kind in self.kinds))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_total = isnull("batch_time")
        current_counts = [total(kind, where=is_total) for kind in self.kinds]
        previous_counts = [
            count - total(kind, where=~is_total)
            for kind, count in zip(self.kinds, current_counts)
        ]
        deltas = (
            (new - old).alias(name)
            for name, new, old in zip(
                METRICS,
                _metric_contributions(*current_counts),
                _metric_contributions(*previous_counts),
            )
        )
        previous_metrics = self.metrics.read_batches([batch_id - 1] if batch_id else [])
        self.metrics.write(
            _sum_metrics(
                union_all(batch_df.groupBy("order_id").agg(*deltas), previous_metrics)
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return unpivot_metrics(_sum_metrics(self.metrics.read_latest()))


def _metric_contributions(
    order_event_count: Column, payment_count: Column, refund_count: Column
) -> list[Column]:
    """Return one order id's contribution to each metric, given its event counts."""
    orphan_count = when(
        isnull("order_id") | (order_event_count == 0), payment_count
    ).otherwise(0)
    return [least(order_event_count, lit(1)), payment_count, refund_count, orphan_count]


def _sum_metrics(df: DataFrame) -> DataFrame:
    return df.agg(*(total(name).alias(name) for name in METRICS))

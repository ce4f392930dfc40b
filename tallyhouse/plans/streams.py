"""Queries that replay a table through a streaming job in several micro-batches and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import raw_store
from tallyhouse.operators.facts import money_columns
from tallyhouse.operators.normalize import with_payload_fields
from tallyhouse.schemas import ENVELOPE_COLUMNS
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources import tables
from tallyhouse.streaming.ingest import DriftAlerts, EventDedup, LiveIngest, MoneyFacts
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.orders import (
    CurrentOrders,
    OrderPaymentMatch,
    ShipmentTracker,
)
from tallyhouse.streaming.replay import replay_events, replay_lines
from tallyhouse.streaming.totals import OrderDaily, QualityReport
from tallyhouse.streaming.windows import (
    ApproxDailyOrders,
    HourlyTakings,
    PaymentWindows,
)


def stream_live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live files into the raw store and return its events with their delivery counts."""
    store_path = new_scratch_path(spark, "store")
    raw_store.seed(tables.read_raw_events(spark, data_dir), store_path)
    events = with_payload_fields(
        _replay_live_lines(LiveIngest(spark, store_path), data_dir),
        "order_id",
        "amount",
    )
    return events.select(*ENVELOPE_COLUMNS, "order_id", "amount", "deliveries")


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate live events and drop those that arrive more than eight days late."""
    return _replay_live_lines(
        EventDedup(spark, new_scratch_path(spark, "dedup")), data_dir
    ).drop("payload")


def stream_money_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new payments and refunds from the live files, each appended exactly once."""
    job = MoneyFacts(
        spark, new_scratch_path(spark, "money"), tables.read_raw_events(spark, data_dir)
    )
    return _replay_live_lines(job, data_dir).select("fact", *money_columns())


def stream_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payload keys in the live files that are absent from the raw store for that vendor and event type."""
    return _replay_live_lines(
        DriftAlerts(
            spark,
            new_scratch_path(spark, "drift"),
            tables.read_raw_events(spark, data_dir),
        ),
        data_dir,
    )


def stream_orders_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current state of each order, handling late and out-of-order events."""
    return _replay_raw_events(
        CurrentOrders(spark, new_scratch_path(spark, "orders")), data_dir
    )


def stream_order_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact daily revenue per vendor as updates move orders between days."""
    return _replay_raw_events(
        OrderDaily(spark, new_scratch_path(spark, "daily")), data_dir
    )


def stream_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four quality metrics incrementally."""
    return _replay_raw_events(
        QualityReport(spark, new_scratch_path(spark, "quality")), data_dir
    ).drop("position")


def stream_payment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment failures per vendor over sliding one-hour windows, with alerts."""
    return _replay_raw_events(
        PaymentWindows(spark, new_scratch_path(spark, "windows")), data_dir
    )


def stream_order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each order to its first payment and report whether that payment came within a day."""
    return _replay_raw_events(
        OrderPaymentMatch(spark, new_scratch_path(spark, "outcomes")), data_dir
    )


def stream_fx_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly payment and refund totals per vendor in naira."""
    return _replay_raw_events(
        HourlyTakings(
            spark,
            new_scratch_path(spark, "takings"),
            tables.read_fx_quotes(spark, data_dir),
        ),
        data_dir,
    )


def stream_shipment_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's furthest shipment stage and flag stalled shipments."""
    return _replay_raw_events(
        ShipmentTracker(spark, new_scratch_path(spark, "tracking")), data_dir
    )


def stream_approx_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily counts of created or updated orders without keeping every order id in state."""
    return _replay_raw_events(
        ApproxDailyOrders(spark, new_scratch_path(spark, "activity")), data_dir
    )


def _replay_raw_events(job: StreamJob, data_dir: str) -> DataFrame:
    return replay_events(job, tables.table_path(data_dir, "events_raw"))


def _replay_live_lines(job: StreamJob, data_dir: str) -> DataFrame:
    return replay_lines(job, tables.table_path(data_dir, "live_lines"))

"""Queries that build, merge and repair the warehouse tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.health import daily_activity
from tallyhouse.jobs import daily_sync, incremental, raw_store, warehouse
from tallyhouse.jobs.full_run import run_all_phases
from tallyhouse.operators.facts import build_fact, money_columns
from tallyhouse.operators.joins import union_with_label
from tallyhouse.plans.loads import RUN_TIMESTAMP
from tallyhouse.schemas import (
    CORE_FACTS,
    FACT_ORDERS,
    FACT_PAYMENTS,
    FACT_REFUNDS,
    FACT_SHIPMENTS,
    FACTS,
    MONEY_FACTS,
)
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.session import concurrently
from tallyhouse.sources import live, tables


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each order without writing the fact table."""
    return build_fact(tables.read_raw_events(spark, data_dir), FACT_ORDERS)


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment event without writing the fact table."""
    return build_fact(tables.read_raw_events(spark, data_dir), FACT_PAYMENTS)


def fact_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per refund event without writing the fact table."""
    return build_fact(tables.read_raw_events(spark, data_dir), FACT_REFUNDS)


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the order, payment and refund facts from the raw store and return their rows."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    warehouse.load_facts(tables.read_raw_events(spark, data_dir), warehouse_dir)
    facts_by_name = {
        fact.name: df
        for fact, df in zip(CORE_FACTS, warehouse.read_facts(spark, warehouse_dir))
    }
    return union_with_label("fact", facts_by_name).select(
        "fact",
        "event_id",
        "order_id",
        "event_time",
        "amount",
        "status",
        "reason",
        "vendor",
    )


def fact_shipments_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the shipment fact from all vendors' shipment events and return it."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    return warehouse.load_fact(
        tables.read_raw_events(spark, data_dir), warehouse_dir, FACT_SHIPMENTS
    ).read()


def warehouse_schema_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the four fact tables, migrate existing rows, rerun setup and return the table schemas."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    warehouse.create_facts(spark, warehouse_dir)
    existing = zip(tables.facts(spark, data_dir), CORE_FACTS)
    concurrently(
        spark,
        *(
            partial(warehouse.adopt_fact, df, warehouse_dir, fact)
            for df, fact in existing
        )
    )
    warehouse.create_facts(spark, warehouse_dir)
    return warehouse.describe_facts(spark, warehouse_dir).drop("description")


def order_daily_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return order counts and gross revenue per day and vendor."""
    return warehouse.build_order_daily(
        tables.orders(spark, data_dir), new_scratch_path(spark, "warehouse")
    )


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all pipeline phases and return orders, revenue, payments, refunds and orphans per day and vendor."""
    raw_store_dir = new_scratch_path(spark, "store")
    warehouse_dir = new_scratch_path(spark, "warehouse")
    raw_store.seed(tables.read_raw_events(spark, data_dir), raw_store_dir)
    run_all_phases(
        tables.legacy_exports(spark, data_dir),
        tables.live_lines(spark, data_dir),
        raw_store_dir,
        warehouse_dir,
        RUN_TIMESTAMP,
    )
    return daily_activity(*warehouse.read_facts(spark, warehouse_dir)).drop("orders")


def daily_warehouse_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three daily syncs of the live files and return every row of the four facts with its change status."""
    raw_store_dir = new_scratch_path(spark, "store")
    warehouse_dir = new_scratch_path(spark, "warehouse")
    events = tables.read_raw_events(spark, data_dir)
    concurrently(
        spark,
        partial(raw_store.seed, events, raw_store_dir),
        partial(warehouse.load_facts, events, warehouse_dir, FACTS),
    )
    initial_snapshot = materialize(
        daily_sync.snapshot_facts(spark, warehouse_dir), "facts"
    )
    for batch in live.split_into_loads(tables.live_lines(spark, data_dir), 3):
        daily_sync.sync(batch, raw_store_dir, warehouse_dir)
    return daily_sync.diff_snapshots(
        initial_snapshot, daily_sync.snapshot_facts(spark, warehouse_dir)
    )


def orders_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new order events into the existing order table and return the result."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    incremental.init_order_table(tables.orders(spark, data_dir), warehouse_dir)
    return incremental.merge_orders(
        tables.read_raw_events(spark, data_dir), warehouse_dir
    )


def money_facts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected events into the existing payment and refund facts and return the result."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    existing = zip(
        (tables.payments(spark, data_dir), tables.refunds(spark, data_dir)), MONEY_FACTS
    )
    concurrently(
        spark,
        *(
            partial(warehouse.adopt_fact, df, warehouse_dir, fact)
            for df, fact in existing
        )
    )
    merged = zip(
        MONEY_FACTS,
        incremental.merge_money(tables.read_raw_events(spark, data_dir), warehouse_dir),
    )
    return union_with_label("fact", {fact.name: df for fact, df in merged}).select(
        "fact", *money_columns(), "action"
    )


def order_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily aggregate of existing orders, then recompute the days changed by order events."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    orders = tables.orders(spark, data_dir)
    incremental.init_order_daily(orders, warehouse_dir)
    return incremental.refresh_order_daily(
        tables.read_raw_events(spark, data_dir), orders, warehouse_dir
    )


def payments_alias_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's amount and status before and after backfilling the renamed vendor keys."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    events = tables.read_raw_events(spark, data_dir)
    warehouse.load_fact(events, warehouse_dir, FACT_PAYMENTS)
    return incremental.backfill_payments(events, warehouse_dir)

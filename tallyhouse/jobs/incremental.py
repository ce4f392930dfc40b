"""Incremental warehouse updates that rewrite only the affected day partitions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, equal_null, isnull, lit, to_date, when

from tallyhouse.analytics.revenue import order_daily
from tallyhouse.functions.fields import RENAMED_AMOUNT_KEYS, RENAMED_STATUS_KEYS
from tallyhouse.jobs.added_keys import add_payment_keys, payment_fields
from tallyhouse.operators.facts import (
    select_fact_rows,
    rejected_events,
    resolve_for_facts,
    filter_events_for_facts,
    drop_valid_payloads,
)
from tallyhouse.operators.normalize import is_valid_event, resolve_events, sound
from tallyhouse.operators.picking import last_per_key
from tallyhouse.schemas import (
    FACT_ORDERS,
    FACT_PAYMENTS,
    FACT_SHIPMENTS,
    MONEY_FACTS,
    ORDER_DAILY_BY_DAY,
    TableSpec,
)
from tallyhouse.scratch import materialize, staged
from tallyhouse.session import concurrently
from tallyhouse.sinks.day_table import DayTable, collect_distinct_days, is_in_days
from tallyhouse.sinks.tables import write_quarantine


def init_order_table(orders: DataFrame, warehouse: str) -> None:
    """Seed the order fact from existing ``orders``. Rows with a null id can't be merged and are quarantined."""
    spark = orders.sparkSession
    table = DayTable.inside(spark, warehouse, FACT_ORDERS)
    concurrently(
        spark,
        lambda: table.insert_missing(orders.filter("order_id IS NOT NULL"), "order_id"),
        lambda: write_quarantine(
            orders.filter("order_id IS NULL"), warehouse, "orders_without_id"
        ),
    )


def merge_orders(events: DataFrame, warehouse: str) -> DataFrame:
    """Merge order events into the order fact and return it with the ``action`` taken on each row.

    An event overwrites the stored row unless that row is newer. If ``order_daily_by_day`` exists, it is
    refreshed first, while the order fact still records the original partition of each updated order.
    """
    spark = events.sparkSession
    orders_table = DayTable.inside(spark, warehouse, FACT_ORDERS)
    daily_table = DayTable.inside(spark, warehouse, ORDER_DAILY_BY_DAY)
    with staged(_resolve_order_events(events), "order-events") as resolved:
        changes, _ = concurrently(
            spark,
            lambda: _order_changes(resolved, orders_table.read()),
            lambda: write_quarantine(
                rejected_events(resolved), warehouse, "order_events"
            ),
        )
    days = _affected_days(changes)
    if daily_table.exists():
        _refresh_days(daily_table, orders_table.read(days), changes, days)
    orders_table.upsert(changes.select(*FACT_ORDERS.names), "order_id", days)
    return _with_action(orders_table, changes, "order_id")


def init_order_daily(orders: DataFrame, warehouse: str) -> None:
    """Build ``order_daily_by_day``, the daily aggregate partitioned by day for incremental refreshes."""
    table = DayTable.inside(orders.sparkSession, warehouse, ORDER_DAILY_BY_DAY)
    table.overwrite(order_daily(orders.filter("order_id IS NOT NULL")))


def refresh_order_daily(
    events: DataFrame, orders: DataFrame, warehouse: str
) -> DataFrame:
    """Update the daily aggregate of ``orders`` from order events; ``refreshed`` flags the recomputed days."""
    daily_table = DayTable.inside(events.sparkSession, warehouse, ORDER_DAILY_BY_DAY)
    changes = _order_changes(_resolve_order_events(events), orders)
    days = _affected_days(changes)
    partition_orders = (
        orders.withColumn("day", FACT_ORDERS.day())
        .filter(is_in_days("day", days))
        .drop("day")
    )
    _refresh_days(daily_table, partition_orders, changes, days)
    return daily_table.read().withColumn("refreshed", is_in_days("order_date", days))


def merge_money(events: DataFrame, warehouse: str) -> list[DataFrame]:
    """Upsert payment and refund events by id and return both facts with the ``action`` taken on each row.

    A new version of an event is a correction, so it replaces the entire stored row.
    """
    return _merge_by_event(events, warehouse, MONEY_FACTS, quarantine="money_events")


def merge_shipments(events: DataFrame, warehouse: str) -> DataFrame:
    """Upsert shipment events into the shipment fact, with the same semantics as :func:`merge_money`."""
    return _merge_by_event(
        events, warehouse, [FACT_SHIPMENTS], quarantine="shipment_events"
    )[0]


def backfill_payments(
    events: DataFrame,
    warehouse: str,
    amount_keys: Sequence[str] = RENAMED_AMOUNT_KEYS,
    status_keys: Sequence[str] = RENAMED_STATUS_KEYS,
) -> DataFrame:
    """Backfill payments whose amount or status was sent under an unrecognized payload key.

    The added keys are fallbacks, so values under the default keys take precedence. The keys are saved in
    the warehouse for later merges and rebuilds. Returns the old and new values of every stored payment
    with a matching event; unmatched payments are left unchanged.
    """
    table = DayTable.inside(events.sparkSession, warehouse, FACT_PAYMENTS)
    fields = add_payment_keys(
        events.sparkSession, warehouse, amount=amount_keys, status=status_keys
    )
    reparsed = sound(filter_events_for_facts(events, FACT_PAYMENTS), **fields)
    is_unchanged = equal_null("amount", "old_amount") & equal_null(
        "status", "old_status"
    )
    audit = materialize(
        table.read_with_day()
        .withColumnsRenamed({"amount": "old_amount", "status": "old_status"})
        .join(reparsed.select("event_id", "amount", "status"), "event_id")
        .withColumn("changed", ~is_unchanged),
        "backfill",
    )
    days = collect_distinct_days(audit.filter("changed"), "event_date")
    table.upsert(audit.filter("changed").select(*FACT_PAYMENTS.names), "event_id", days)
    columns = (
        "event_id",
        "event_date",
        "old_amount",
        "old_status",
        "amount",
        "status",
        "changed",
    )
    return audit.select(*columns, is_in_days("event_date", days).alias("day_rewritten"))


def _merge_by_event(
    events: DataFrame, warehouse: str, facts: Sequence[TableSpec], quarantine: str
) -> list[DataFrame]:
    fields = payment_fields(events.sparkSession, warehouse)
    with staged(
        resolve_for_facts(
            filter_events_for_facts(events, *facts), *facts, payment_fields=fields
        ),
        "resolved",
    ) as resolved:
        *merged, _ = concurrently(
            events.sparkSession,
            *(partial(_merge_fact, resolved, warehouse, fact) for fact in facts),
            lambda: write_quarantine(rejected_events(resolved), warehouse, quarantine),
        )
    return merged


def _merge_fact(resolved: DataFrame, warehouse: str, fact: TableSpec) -> DataFrame:
    table = DayTable.inside(resolved.sparkSession, warehouse, fact)
    changes = materialize(
        _join_stored_rows(
            select_fact_rows(resolved, fact), table.read(), "event_id", "replaced"
        ),
        "changes",
    )
    table.upsert(changes.select(*fact.names), "event_id", _affected_days(changes))
    return _with_action(table, changes, "event_id")


def _resolve_order_events(events: DataFrame) -> DataFrame:
    """Resolve order events, marking those with a null ``order_id`` as invalid."""
    resolved = resolve_events(
        filter_events_for_facts(events, FACT_ORDERS), "order_id", "amount"
    )
    problem = coalesce("problem", when(isnull("order_id"), "null_order_id"))
    return drop_valid_payloads(resolved.withColumn("problem", problem))


def _order_changes(resolved: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest event per order, unless the stored row is newer. A null timestamp counts as latest."""
    event_time = col("event_time")
    valid_events = resolved.filter(is_valid_event()).withColumn(
        "event_time", col("occurred_at")
    )
    candidates = valid_events.select("event_id", *FACT_ORDERS.names)
    latest = last_per_key(
        candidates, ["order_id"], [event_time.isNull(), event_time, "event_id"]
    )
    should_upsert = (
        (col("action") == "inserted")
        | event_time.isNull()
        | (event_time >= col("stored_time"))
    )
    return materialize(
        _join_stored_rows(latest, existing, "order_id", "updated").filter(
            should_upsert
        ),
        "order-changes",
    )


def _join_stored_rows(
    incoming: DataFrame, existing: DataFrame, key: str, matched_action: str
) -> DataFrame:
    """Left join existing rows on ``key`` to add their ``stored_time`` and the merge ``action``."""
    matches = existing.select(
        key, col("event_time").alias("stored_time"), lit(matched_action).alias("action")
    )
    return incoming.join(matches, key, "left").fillna({"action": "inserted"})


def _affected_days(changes: DataFrame) -> list[str]:
    timestamps = changes.select("event_time").union(
        changes.filter("action != 'inserted'").select("stored_time")
    )
    return collect_distinct_days(timestamps, to_date("event_time"))


def _refresh_days(
    daily_table: DayTable,
    partition_orders: DataFrame,
    changes: DataFrame,
    days: Sequence[str],
) -> None:
    unchanged = partition_orders.filter("order_id IS NOT NULL").join(
        changes, "order_id", "left_anti"
    )
    daily_table.replace_days(
        order_daily(unchanged.unionByName(changes.select(*FACT_ORDERS.names))), days
    )


def _with_action(table: DayTable, changes: DataFrame, key: str) -> DataFrame:
    return (
        table.read()
        .join(changes.select(key, "action"), key, "left")
        .fillna({"action": "kept"})
    )

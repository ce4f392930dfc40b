"""Check warehouse table builds and merges against a plain Python reference."""

from datetime import datetime

from tallyhouse.plans import facts
from tests.helpers import assert_rows_equal
from tests.plain import (
    compute_daily_totals,
    group_by,
    get_latest_order_events,
    sum_or_none,
)


def expected_order_rows(data):
    return [
        (e.order_id, e.time, e.amount, e.vendor)
        for e in get_latest_order_events(data.events).values()
    ]


def expected_payment_rows(data):
    return [
        (e.event_id, e.order_id, e.time, e.amount, e.status, e.vendor)
        for e in data.sound("payment")
    ]


def expected_refund_rows(data):
    return [
        (e.event_id, e.order_id, e.time, e.amount, e.reason, e.vendor)
        for e in data.sound("refund")
    ]


def merge_orders(data):
    """Return ``(latest record, stored row)`` per order ID. The sort is stable, so later records win ties."""
    stored_by_id = {row.order_id: row for row in data.orders}
    records = [*data.orders, *sorted(data.sound("order"), key=lambda e: e.event_id)]
    latest_by_id = {
        record.order_id: record
        for record in sorted(records, key=lambda record: record.time or datetime.max)
    }
    return [
        (latest, stored_by_id.get(order_id))
        for order_id, latest in latest_by_id.items()
        if order_id is not None
    ]


def test_individual_fact_tables(run, data):
    assert_rows_equal(run(facts.fact_orders), expected_order_rows(data))
    assert_rows_equal(run(facts.fact_payments), expected_payment_rows(data))
    assert_rows_equal(run(facts.fact_refunds), expected_refund_rows(data))


def test_warehouse_load(run, data):
    expected = [
        *(
            ("fact_orders", None, *row[:3], None, None, row[3])
            for row in expected_order_rows(data)
        ),
        *(
            ("fact_payments", *row[:5], None, row[5])
            for row in expected_payment_rows(data)
        ),
        *(
            ("fact_refunds", *row[:4], None, *row[4:])
            for row in expected_refund_rows(data)
        ),
    ]
    assert_rows_equal(run(facts.warehouse_load), expected)


def test_fact_shipments_load(run, data):
    expected = [
        (e.event_id, e.order_id, e.time, e.carrier, e.stage)
        for e in data.sound("shipment")
    ]
    assert_rows_equal(run(facts.fact_shipments_load), expected)


def test_warehouse_schema_setup(run, data):
    common_columns = "event_id order_id event_time amount"
    table_specs = {
        "fact_orders": (
            "order_id event_time amount vendor",
            {"vendor": 1, "order_id": 2},
            data.orders,
        ),
        "fact_payments": (
            f"{common_columns} status vendor",
            {"status": 1, "vendor": 2},
            data.payments,
        ),
        "fact_refunds": (
            f"{common_columns} reason vendor",
            {"reason": 1, "vendor": 2},
            data.refunds,
        ),
        "fact_shipments": ("event_id order_id event_time carrier status", {}, []),
    }
    column_types = {"event_time": "timestamp", "amount": "double"}
    expected = [
        (
            table,
            column,
            position,
            column_types.get(column, "string"),
            clustering.get(column),
            len(rows),
        )
        for table, (columns, clustering, rows) in table_specs.items()
        for position, column in enumerate(columns.split(), 1)
    ]
    assert_rows_equal(run(facts.warehouse_schema_setup), expected)


def test_end_to_end_run(run, data):
    events = data.apply_lines(
        data.stored() | data.legacy_envelopes("2025-06-01T00:00:00+00:00")
    )
    latest_orders = get_latest_order_events(events)
    rows = [("order", e) for e in latest_orders.values()]
    rows += [
        (kind, e)
        for e in events
        if e.sound
        for kind in ("payment", "refund")
        if kind in e.kinds
    ]
    expected = []
    for key, group in group_by(rows, lambda row: (row[1].day, row[1].vendor)).items():
        orders, payments, refunds = (
            [e for kind, e in group if kind == target_kind]
            for target_kind in ("order", "payment", "refund")
        )
        order_count = sum(e.order_id is not None for e in orders)
        orphan_payment_count = sum(
            e.order_id is None or e.order_id not in latest_orders for e in payments
        )
        expected.append(
            (
                *key,
                order_count,
                sum_or_none(e.amount for e in orders),
                len(payments),
                len(refunds),
                orphan_payment_count,
            )
        )
    assert_rows_equal(run(facts.end_to_end_run), expected)


def test_orders_incremental_merge(run, data):
    expected = [
        (
            new.order_id,
            new.time,
            new.amount,
            new.vendor,
            "kept" if new is old else "updated" if old else "inserted",
        )
        for new, old in merge_orders(data)
    ]
    assert_rows_equal(run(facts.orders_incremental_merge), expected)


def test_order_daily_refresh(run, data):
    merged = merge_orders(data)
    refreshed_days = {
        row.day for new, old in merged if new is not old for row in (new, old) if row
    }
    expected = [
        (*row, row[0] in refreshed_days)
        for row in compute_daily_totals(new for new, _ in merged)
    ]
    assert_rows_equal(run(facts.order_daily_refresh), expected)


def test_money_facts_merge(run, data):
    expected = []
    for kind, detail_field, stored_rows in (
        ("payment", "status", data.payments),
        ("refund", "reason", data.refunds),
    ):
        merged = {row.event_id: (row, "kept") for row in stored_rows}
        merged |= {
            e.event_id: (e, "replaced" if e.event_id in merged else "inserted")
            for e in data.sound(kind)
        }
        expected += [
            (
                f"fact_{kind}s",
                row.event_id,
                row.order_id,
                row.time,
                row.amount,
                getattr(row, detail_field),
                row.vendor,
                action,
            )
            for row, action in merged.values()
        ]
    assert_rows_equal(run(facts.money_facts_merge), expected)


def test_payments_alias_backfill(run, data):
    changed_payments = {
        e
        for e in data.sound("payment")
        if (e.amount, e.status) != (e.full_amount, e.full_status)
    }
    affected_days = {e.day for e in changed_payments}
    expected = [
        (
            e.event_id,
            e.day,
            e.amount,
            e.status,
            e.full_amount,
            e.full_status,
            e in changed_payments,
            e.day in affected_days,
        )
        for e in data.sound("payment")
    ]
    assert_rows_equal(run(facts.payments_alias_backfill), expected)

"""Check revenue and payment metrics computed from raw events against a brute-force reference."""

from collections import Counter
from datetime import datetime, timedelta

from tallyhouse.plans import finance
from tests.helpers import assert_rows_equal, collect_rows
from tests.plain import (
    compute_daily_totals,
    group_by,
    known,
    get_latest_order_events,
    truncate_to_month,
    total,
)


def test_daily_revenue_report(run, data):
    def sort_key(row):
        day, vendor = row[:2]
        return -day.toordinal() if day else 0, vendor is None, vendor or ""

    expected = sorted(
        compute_daily_totals(get_latest_order_events(data.events).values()),
        key=sort_key,
    )
    rows = collect_rows(run(finance.daily_revenue_report))
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    assert_rows_equal(
        rows, [(position, *row) for position, row in enumerate(expected, 1)]
    )


def test_daily_revenue_ngn(run, data):
    expected = []
    for (day, vendor), orders in group_by(
        data.placed, lambda o: (o.day, o.vendor)
    ).items():
        amounts_ngn = [data.naira(o) for o in orders]
        converted_usd_count = sum(
            o.currency == "USD" and amount is not None
            for o, amount in zip(orders, amounts_ngn)
        )
        stale_rate_count = 0 if data.rate_on(day)[0] == day else converted_usd_count
        expected.append(
            (
                day,
                vendor,
                len(orders),
                total(amounts_ngn),
                amounts_ngn.count(None),
                stale_rate_count,
            )
        )
    assert_rows_equal(run(finance.daily_revenue_ngn), expected)


def test_revenue_restatement(run, data):
    successful_payments = [
        e
        for e in data.timed("payment")
        if e.successful and e.arrived and data.naira(e) is not None
    ]
    expected = []
    for key, group in group_by(
        successful_payments, lambda e: (e.day, e.vendor)
    ).items():
        delay_amount_pairs = [
            ((e.arrived.date() - e.day).days, data.naira(e)) for e in group
        ]
        cumulative_totals = (
            total(amount for delay, amount in delay_amount_pairs if delay <= max_delay)
            for max_delay in (0, 1, 7, float("inf"))
        )
        expected.append(
            (
                *key,
                len(group),
                sum(delay > 0 for delay, _ in delay_amount_pairs),
                *cumulative_totals,
            )
        )
    assert_rows_equal(run(finance.revenue_restatement), expected)


def test_orders_as_known_weekly(run, data):
    events = [
        e
        for timeline in data.timelines("order").values()
        for e in timeline
        if e.arrived
    ]
    expected = []
    for cutoff in (datetime(2025, 1, 6) + timedelta(weeks=n) for n in range(18)):
        latest_orders = {e.order_id: e for e in events if e.arrived < cutoff}
        for vendor, group in group_by(
            latest_orders.values(), lambda e: e.vendor
        ).items():
            expected.append(
                (
                    cutoff.date(),
                    vendor,
                    len(group),
                    round(total(e.amount for e in group), 2),
                )
            )
    assert_rows_equal(run(finance.orders_as_known_weekly), expected)


def test_fx_normalized_amounts(run, data):
    expected = []
    for e in data.timed():
        if e.creation or {"payment", "refund"} & set(e.kinds):
            rate_date, rate = data.rate_on(e.day)
            divisor = {"USD": 1, "NGN": rate}.get(e.currency)
            amount_usd = (
                e.full_amount / divisor
                if divisor and e.full_amount is not None
                else None
            )
            expected.append(
                (
                    e.event_id,
                    e.currency,
                    e.full_amount,
                    rate,
                    rate_date,
                    data.naira(e),
                    amount_usd,
                )
            )
    assert_rows_equal(run(finance.fx_normalized_amounts), expected)


def test_payment_method_success(run, data):
    def get_group_key(e):
        return (
            e.day - timedelta(days=e.day.weekday()),
            e.vendor,
            e.method and e.method.lower(),
        )

    weekly_attempts = Counter(get_group_key(e)[:2] for e in data.timed("payment"))
    expected = []
    for group_key, group in group_by(data.timed("payment"), get_group_key).items():
        attempts = len(group)
        successes = sum(e.successful for e in group)
        expected.append(
            (
                *group_key,
                attempts,
                successes,
                successes / attempts,
                attempts / weekly_attempts[group_key[:2]],
            )
        )
    assert_rows_equal(run(finance.payment_method_success), expected)


def test_fx_settlement_gains(run, data):
    timelines, settlements = data.timelines(), []
    for order in data.placed:
        payment_date = next(
            (e.day for e in timelines[order.order_id] if e.successful), None
        )
        rate = payment_date and data.rate_on(payment_date)[1]
        if order.currency == "USD" and rate and data.naira(order) is not None:
            amounts = order.full_amount, data.naira(order), order.full_amount * rate
            settlements.append(
                (
                    truncate_to_month(order.time),
                    order.vendor,
                    *amounts,
                    amounts[2] - amounts[1],
                )
            )
    expected = [
        (*key, len(group), *map(total, zip(*(row[2:] for row in group))))
        for key, group in group_by(settlements, lambda row: row[:2]).items()
    ]
    assert_rows_equal(run(finance.fx_settlement_gains), expected)


def test_reused_transaction_refs(run, data):
    payments_with_ref = (
        e for e in data.sound("payment") if e.successful and e.transaction_ref
    )
    expected = []
    for key, group in group_by(
        payments_with_ref, lambda e: (e.vendor, e.transaction_ref)
    ).items():
        if len(group) > 1:
            order_ids = {e.order_id for e in group if known(e.order_id)}
            event_times = [e.time for e in group if e.time]
            time_range = min(event_times, default=None), max(event_times, default=None)
            expected.append(
                (
                    *key,
                    len(group),
                    len(order_ids),
                    total(e.full_amount for e in group),
                    *time_range,
                )
            )
    assert_rows_equal(run(finance.reused_transaction_refs), expected)

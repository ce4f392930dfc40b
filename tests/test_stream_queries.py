"""Compare each stream's final result with a brute-force computation over the full table."""

from collections import Counter, defaultdict
from datetime import timedelta

from tallyhouse.plans import streams
from tests.helpers import (
    assert_close_counts,
    assert_rows_equal,
    collect_rows,
    normalize_event_rows,
)
from tests.plain import (
    STAGES,
    compute_daily_totals,
    group_by,
    get_latest_order_events,
    total,
)


def deduplicate_events(events):
    return [group[0] for group in group_by(events, lambda e: e.event_id).values()]


def test_stream_live_ingest(run, data):
    delivery_counts = Counter(line.event.event_id for line in data.event_lines)
    upserted_events = data.apply_lines(data.stored())
    expected = [
        (*e.envelope.values(), e.order_id, e.amount, delivery_counts[e.event_id])
        for e in upserted_events
    ]
    assert_rows_equal(
        normalize_event_rows(collect_rows(run(streams.stream_live_ingest))),
        normalize_event_rows(expected),
    )


def test_stream_event_dedup(run, data):
    events = (line.event for line in data.event_lines)
    unique_events = deduplicate_events(
        e
        for e in events
        if e.time and e.arrived and e.arrived - e.time <= timedelta(days=8)
    )
    expected = [
        (e.event_id, e.event_type, e.time, e.vendor, e.arrived) for e in unique_events
    ]
    assert_rows_equal(run(streams.stream_event_dedup), expected)


def test_stream_money_facts(run, data):
    stored_events = data.stored()
    expected = [
        (f"fact_{kind}s", e.event_id, e.order_id, e.time, e.amount, label, e.vendor)
        for e in deduplicate_events(
            line.event for line in data.event_lines if line.event.sound
        )
        for kind, label in (("payment", e.status), ("refund", e.reason))
        if kind in e.kinds and e.event_id not in stored_events
    ]
    assert_rows_equal(run(streams.stream_money_facts), expected)


def test_stream_drift_alerts(run, data):
    known_keys = {
        (e.vendor, e.event_type, key) for e in data.events for key in e.body or ()
    }
    occurrences = defaultdict(list)
    for line in data.event_lines:
        for key in line.event.body or ():
            occurrences[line.event.vendor, line.event.event_type, key].append(
                (line.file_path, line.line_no)
            )
    expected = [
        (*key, *lines[0], len(lines))
        for key, lines in occurrences.items()
        if key not in known_keys
    ]
    assert_rows_equal(run(streams.stream_drift_alerts), expected)


def test_stream_orders_current(run, data):
    expected = [
        (e.order_id, e.event_id, e.time, e.amount, e.vendor)
        for e in get_latest_order_events(data.events).values()
    ]
    assert_rows_equal(run(streams.stream_orders_current), expected)


def test_stream_order_daily(run, data):
    assert_rows_equal(
        run(streams.stream_order_daily),
        compute_daily_totals(get_latest_order_events(data.events).values()),
    )


def test_stream_quality_report(run, data):
    orders = get_latest_order_events(data.events)
    payments = data.sound("payment")
    expected = {
        "Total Clean Orders": len(orders),
        "Total Payments Recorded": len(payments),
        "Total Refunds Processed": len(data.sound("refund")),
        "Orphaned Payments (No matching order)": sum(
            e.order_id is None or e.order_id not in orders for e in payments
        ),
    }
    assert_rows_equal(run(streams.stream_quality_report), expected.items())


def test_stream_payment_windows(run, data):
    failure_flags = defaultdict(list)
    for e in data.timed("payment"):
        latest_window_start = e.time.replace(
            minute=e.time.minute // 15 * 15, second=0, microsecond=0
        )
        for offset in range(4):
            failure_flags[
                latest_window_start - timedelta(minutes=15 * offset), e.vendor
            ].append((e.full_status or "").lower() == "failed")
    expected = [
        (*key, len(f), sum(f), len(f) >= 5 and 10 * sum(f) >= 3 * len(f))
        for key, f in failure_flags.items()
    ]
    assert_rows_equal(run(streams.stream_payment_windows), expected)


def test_stream_order_payment_match(run, data):
    expected = []
    for order_id, events in data.timelines().items():
        created_at = next((e.time for e in events if e.creation), None)
        paid_at, payment_id = next(
            ((e.time, e.event_id) for e in events if e.successful), (None, None)
        )
        if created_at and paid_at:
            due_at = created_at + timedelta(days=1)
            outcome = (
                "paid_early"
                if paid_at < created_at
                else "paid_late" if paid_at > due_at else "paid_in_time"
            )
            expected.append((order_id, created_at, paid_at, payment_id, outcome))
        elif created_at or paid_at:
            expected.append(
                (
                    order_id,
                    created_at,
                    paid_at,
                    payment_id,
                    "unpaid" if created_at else "no_order",
                )
            )
    assert_rows_equal(run(streams.stream_order_payment_match), expected)


def test_stream_fx_takings(run, data):
    transactions = [e for e in data.timed() if e.successful or "refund" in e.kinds]
    expected = []
    for key, group in group_by(
        transactions,
        lambda e: (e.time.replace(minute=0, second=0, microsecond=0), e.vendor),
    ).items():
        payments = [data.naira(e) for e in group if e.successful]
        refunds = [data.naira(e) for e in group if "refund" in e.kinds]
        unconverted_count = sum(data.naira(e) is None for e in group)
        expected.append(
            (
                *key,
                len(payments),
                len(refunds),
                total(payments),
                total(refunds),
                unconverted_count,
            )
        )
    assert_rows_equal(run(streams.stream_fx_takings), expected)


def test_stream_shipment_tracker(run, data):
    shipments = list(
        filter(
            None,
            (
                [e for e in events if e.known_stage]
                for events in data.timelines().values()
            ),
        )
    )
    max_event_time = max((events[-1].time for events in shipments), default=None)
    expected = []
    for events in shipments:
        furthest = max(events, key=lambda e: STAGES.index(e.stage.upper()))
        latest = events[-1]
        is_stalled = not furthest.delivery and max_event_time - latest.time > timedelta(
            hours=72
        )
        expected.append(
            (
                latest.order_id,
                len(events),
                furthest.stage.upper(),
                furthest.time,
                latest.time,
                is_stalled,
            )
        )
    assert_rows_equal(run(streams.stream_shipment_tracker), expected)


def test_stream_approx_daily_orders(run, data):
    groups = group_by(
        (e for e in data.timed("order") if e.order_id is not None),
        lambda e: (e.day, e.vendor),
    )
    rows = collect_rows(run(streams.stream_approx_daily_orders))
    expected = [
        (*key, len(group), round(total(e.amount for e in group), 2))
        for key, group in groups.items()
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert_close_counts(
        [(row[4], len({e.order_id for e in groups[row[:2]]})) for row in rows]
    )

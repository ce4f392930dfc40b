"""Sketch estimates stay within their error bounds of the exact results."""

from collections import Counter, defaultdict
from itertools import combinations

from tallyhouse.plans import sketches
from tests.helpers import assert_close_counts, assert_rows_equal, collect_rows
from tests.plain import group_by, known, truncate_to_month


def test_approx_distinct_orders(run, data):
    order_ids = defaultdict(list)
    for e in data.timed():
        if known(e.order_id):
            for period in (str(e.day), str(e.day)[:7], "all"):
                order_ids[period, e.vendor].append(e.order_id)
    rows = collect_rows(run(sketches.approx_distinct_orders))
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*key, len(group)) for key, group in order_ids.items()],
    )
    assert_close_counts([(row[3], len(set(order_ids[row[:2]]))) for row in rows])


def test_approx_payment_quantiles(run, data):
    payments = (
        e for e in data.timed("payment") if e.successful and data.naira(e) is not None
    )
    groups = group_by(payments, lambda e: (truncate_to_month(e.time), e.vendor))
    amounts = {key: [data.naira(e) for e in group] for key, group in groups.items()}
    rows = collect_rows(run(sketches.approx_payment_quantiles))
    expected = [
        (*key, percent, len(group))
        for key, group in amounts.items()
        for percent in (25, 50, 75, 95, 99)
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    for month, vendor, percent, size, value in rows:
        group = amounts[month, vendor]
        assert value in group
        assert 100 * sum(amount <= value for amount in group) >= (percent - 0.5) * size
        assert 100 * sum(amount < value for amount in group) <= (percent + 0.5) * size


def test_approx_redelivery_screen(run, data):
    stored = data.stored()
    rows = collect_rows(run(sketches.approx_redelivery_screen))
    assert_rows_equal(
        [row[:2] for row in rows],
        Counter(line.event.event_id for line in data.event_lines).items(),
    )
    assert all(maybe_stored for event_id, _, maybe_stored in rows if event_id in stored)
    false_positive_flags = [
        maybe_stored for event_id, _, maybe_stored in rows if event_id not in stored
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_approx_vendor_buyer_overlap(run, data):
    buyers = defaultdict(set)
    for e in data.sound("order"):
        if e.creation and e.email and e.vendor is not None:
            buyers[e.vendor].add(e.email)
    rows = collect_rows(run(sketches.approx_vendor_buyer_overlap))
    assert_rows_equal([row[:2] for row in rows], combinations(sorted(buyers), 2))
    for left, right, overlap_size, union_size in rows:
        tolerance = max(2, 0.05 * len(buyers[left] | buyers[right]))
        assert abs(union_size - len(buyers[left] | buyers[right])) <= tolerance
        assert (
            abs(overlap_size - len(buyers[left] & buyers[right])) <= tolerance
            and 0 <= overlap_size <= union_size
        )

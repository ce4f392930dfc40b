"""Check order, shipment, product and customer queries against brute-force reference implementations."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np

from tallyhouse.plans import commerce
from tests.helpers import assert_rows_equal
from tests.plain import (
    STAGES,
    date_range,
    group_by,
    known,
    truncate_to_month,
    percentile,
    total,
)

HOUR = timedelta(hours=1)


def test_orders_carry_amount(run, data):
    expected = []
    for order_id, events in data.timelines("order").items():
        first = events[0]
        last = events[-1]
        priced = [e for e in events if e.amount]
        amount_fields = (
            (priced[-1].amount, priced[-1].currency, last.amount == 0)
            if priced
            else (None, None, False)
        )
        expected.append(
            (order_id, len(events), first.time, last.time, first.vendor, *amount_fields)
        )
    assert_rows_equal(run(commerce.orders_carry_amount), expected)


def test_order_history_versions(run, data):
    expected = []
    for order_id, events in data.timelines("order").items():
        amount = None
        for version, (e, next_event) in enumerate(pairwise([*events, None]), 1):
            amount = e.amount or amount
            expected.append(
                (
                    order_id,
                    version,
                    e.event_id,
                    e.time,
                    next_event and next_event.time,
                    e.vendor,
                    amount,
                    e.change,
                )
            )
    assert_rows_equal(run(commerce.order_history_versions), expected)


def test_order_lifecycle(run, data):
    expected = []
    for order_id, events in data.timelines().items():
        milestone_flags = [
            (
                e.creation,
                e.successful,
                "shipment" in e.kinds,
                e.delivery,
                "refund" in e.kinds,
            )
            for e in events
        ]
        times = [
            next((e.time for e, flag in zip(events, column) if flag), None)
            for column in zip(*milestone_flags)
        ]
        created_at, paid_at, shipped_at, _, refunded_at = times
        out_of_order = any(
            a and b and b < a
            for a, b in (
                (created_at, paid_at),
                (paid_at, shipped_at),
                (paid_at, refunded_at),
            )
        )
        expected.append(
            (
                order_id,
                len(events),
                len({e.vendor for e in events} - {None}),
                *times,
                out_of_order,
            )
        )
    assert_rows_equal(run(commerce.order_lifecycle), expected)


def test_unpaid_order_backlog(run, data):
    timelines = data.timelines()
    last_day = max((o.day for o in data.placed), default=None)
    ages = defaultdict(list)
    for order in data.placed:
        for day in date_range(order.day, min(order.day + timedelta(days=30), last_day)):
            if not any(
                e.successful and e.day <= day for e in timelines[order.order_id]
            ):
                ages[day, order.vendor].append((day - order.day).days)
    expected = [
        (
            *key,
            len(group),
            *(
                sum(low <= age <= high for age in group)
                for low, high in ((0, 1), (2, 7), (8, 30))
            ),
        )
        for key, group in ages.items()
    ]
    assert_rows_equal(run(commerce.unpaid_order_backlog), expected)


def test_shipment_transitions(run, data):
    transitions = defaultdict(list)
    for order_id, events in data.timelines("shipment").items():
        updates = sorted(
            (e for e in events if e.known_stage),
            key=lambda e: (e.time, STAGES.index(e.stage.upper())),
        )
        for prev, curr in pairwise(updates):
            transitions[curr.vendor, prev.stage.upper(), curr.stage.upper()].append(
                (order_id, (curr.time - prev.time) / HOUR)
            )
    expected = []
    for (vendor, source, target), group in transitions.items():
        order_ids, hours = zip(*group)
        is_backward = STAGES.index(target) < STAGES.index(source)
        expected.append(
            (
                vendor,
                source,
                target,
                len(group),
                len(set(order_ids)),
                total(hours) / len(hours),
                is_backward,
            )
        )
    assert_rows_equal(run(commerce.shipment_transitions), expected)


def test_delivery_times_by_region(run, data):
    timelines, expected = data.timelines(), []
    for key, orders in group_by(data.placed, lambda o: (o.region, o.vendor)).items():
        paid_count = sum(
            any(e.successful for e in timelines[o.order_id]) for o in orders
        )
        durations_per_order = (
            [
                (e.time - o.time) / HOUR
                for e in timelines[o.order_id]
                if e.delivery and e.time >= o.time
            ]
            for o in orders
        )
        hours = [min(durations) for durations in durations_per_order if durations]
        expected.append(
            (
                *key,
                len(orders),
                paid_count,
                len(hours),
                percentile(hours, 50),
                percentile(hours, 90),
            )
        )
    assert_rows_equal(run(commerce.delivery_times_by_region), expected)


def test_line_items_flatten(run, data):
    def compute_line_total(item):
        return None if None in (item.qty, item.price) else item.qty * item.price

    expected = []
    for e in data.events:
        if e.sound and (e.creation or "refund" in e.kinds):
            kind = "order" if e.creation else "refund"
            expected += [
                (
                    e.event_id,
                    position,
                    kind,
                    e.order_id,
                    item.sku,
                    item.qty,
                    item.price,
                    compute_line_total(item),
                )
                for position, item in enumerate(e.items, 1)
            ] or [(e.event_id, 0, kind, e.order_id, None, None, None, None)]
    assert_rows_equal(run(commerce.line_items_flatten), expected)


def test_top_skus_by_region(run, data):
    expected = []
    for key, orders in group_by(
        data.placed, lambda o: (truncate_to_month(o.time), o.region)
    ).items():
        complete_lines = (
            (o, i) for o in orders for i in o.items if None not in vars(i).values()
        )
        lines_by_sku = group_by(complete_lines, lambda pair: pair[1].sku)
        sku_metrics = [
            (
                sku,
                total(i.qty for _, i in lines),
                round(total(i.qty * i.price for _, i in lines), 2),
                len(dict(lines)),
            )
            for sku, lines in lines_by_sku.items()
        ]
        top_skus = sorted(sku_metrics, key=lambda row: (-row[2], row[0]))[:10]
        expected += [(*key, rank, *row) for rank, row in enumerate(top_skus, 1)]
    assert_rows_equal(run(commerce.top_skus_by_region), expected)


def test_sku_refund_rates(run, data):
    refunds_by_order = group_by(data.sound("refund"), lambda e: e.order_id)
    flags = defaultdict(list)
    for order in data.placed:
        refunds = refunds_by_order.get(order.order_id, [])
        for sku in order.skus:
            item_refunded = any(sku in r.skus for r in refunds)
            order_refunded = any(not r.items for r in refunds)
            flags[sku].append(
                (True, item_refunded, order_refunded, item_refunded or order_refunded)
            )
    counts = {sku: list(map(sum, zip(*rows))) for sku, rows in flags.items()}
    assert_rows_equal(
        run(commerce.sku_refund_rates),
        [(sku, *n, n[3] / n[0]) for sku, n in counts.items()],
    )


def test_frequent_sku_sets(run, data):
    baskets = [o for o in data.placed if o.skus]
    orders_by_sku = defaultdict(set)
    for order in baskets:
        for sku in order.skus:
            orders_by_sku[sku].add(order)
    min_support_count = max(5, len(baskets) / 500)
    num_baskets = len(baskets)
    itemsets = [
        ((sku,), orders)
        for sku, orders in orders_by_sku.items()
        if len(orders) >= min_support_count
    ]
    for skus, orders in itemsets:
        candidates = (
            ((*skus, sku), orders & orders_by_sku[sku])
            for sku in orders_by_sku
            if sku > skus[-1]
        )
        itemsets += [
            candidate
            for candidate in candidates
            if len(candidate[1]) >= min_support_count
        ]
    expected = [
        (
            ",".join(skus),
            len(skus),
            n,
            n / num_baskets,
            n
            / num_baskets
            / math.prod(len(orders_by_sku[sku]) / num_baskets for sku in skus),
        )
        for skus, n in (
            (skus, len(orders)) for skus, orders in itemsets if len(skus) > 1
        )
    ]
    assert_rows_equal(run(commerce.frequent_sku_sets), expected)


def test_sku_copurchase_rank(run, data):
    sku_to_index = {
        sku: i for i, sku in enumerate(set().union(*(o.skus for o in data.placed)))
    }
    num_skus = len(sku_to_index)
    weights = np.zeros((num_skus, num_skus))
    for order in data.placed:
        indices = [sku_to_index[sku] for sku in order.skus]
        weights[np.ix_(indices, indices)] += 1
    np.fill_diagonal(weights, 0)
    out_weights = np.where(weights.any(axis=0), weights, 1)
    scores = np.linalg.solve(
        np.eye(num_skus) - 0.85 * out_weights / out_weights.sum(axis=0),
        np.full(num_skus, 0.15) / num_skus,
    )
    expected = [
        (sku, int(np.count_nonzero(weights[i])), float(scores[i]))
        for sku, i in sku_to_index.items()
    ]
    assert_rows_equal(run(commerce.sku_copurchase_rank), expected)


def test_customer_dimension(run, data):
    expected = []
    for email, orders in group_by(
        (o for o in data.placed if o.email), lambda o: o.email
    ).items():
        region_counts, times = Counter(
            o.region for o in orders if o.region is not None
        ), [o.time for o in orders]
        top_region = min(
            region_counts,
            key=lambda region: (-region_counts[region], region),
            default=None,
        )
        vendors = {o.vendor for o in orders} - {None}
        spend = total(map(data.naira, orders))
        expected.append(
            (
                email,
                len(orders),
                min(times),
                max(times),
                len(vendors),
                top_region,
                spend,
            )
        )
    assert_rows_equal(run(commerce.customer_dimension), expected)


def test_customer_cohort_retention(run, data):
    cohort_activity = defaultdict(list)
    for email, orders in group_by(
        (o for o in data.placed if o.email), lambda o: o.email
    ).items():
        cohort = truncate_to_month(min(o.time for o in orders))
        for o in orders:
            cohort_activity[
                cohort, 12 * (o.time.year - cohort.year) + o.time.month - cohort.month
            ].append(email)
    cohort_sizes = {
        cohort: len(set(emails))
        for (cohort, months), emails in cohort_activity.items()
        if months == 0
    }
    expected = [
        (
            *key,
            len(set(emails)),
            len(emails),
            cohort_sizes[key[0]],
            len(set(emails)) / cohort_sizes[key[0]],
        )
        for key, emails in cohort_activity.items()
    ]
    assert_rows_equal(run(commerce.customer_cohort_retention), expected)


def test_customer_identity_groups(run, data):
    creation_events = (
        e for e in data.sound("order") if e.creation and known(e.order_id)
    )
    edges = [
        e for e in creation_events if e.email not in (None, "guest@checkout.example")
    ]
    by_email = group_by(edges, lambda e: e.email)
    by_order = group_by(edges, lambda e: e.order_id)
    expected = {}
    for root_email in sorted(by_email):
        if root_email not in expected:
            emails, visited_orders = [root_email], set()
            for email in emails:
                for order_id in {e.order_id for e in by_email[email]} - visited_orders:
                    visited_orders.add(order_id)
                    emails += {e.email for e in by_order[order_id]} - set(emails)
            expected |= {
                email: (email, root_email, len(emails), len(visited_orders))
                for email in emails
            }
    assert_rows_equal(run(commerce.customer_identity_groups), expected.values())


def test_order_funnel_weekly(run, data):
    steps = (
        lambda e: e.successful,
        lambda e: "shipment" in e.kinds,
        lambda e: e.delivery,
        lambda e: "refund" in e.kinds,
    )
    timelines, expected = data.timelines(), []
    for key, orders in group_by(
        data.placed, lambda o: (o.day - timedelta(days=o.day.weekday()), o.vendor)
    ).items():
        step_counts = [
            sum(any(map(step, timelines[o.order_id])) for o in orders) for step in steps
        ]
        expected.append((*key, len(orders), *step_counts, step_counts[0] / len(orders)))
    assert_rows_equal(run(commerce.order_funnel_weekly), expected)


def test_carrier_performance(run, data):
    durations_by_carrier = defaultdict(list)
    expected = []
    for updates in data.timelines("shipment").values():
        for carrier, events in group_by(updates, lambda e: e.carrier).items():
            durations_by_carrier[carrier].append(
                next(
                    ((e.time - events[0].time) / HOUR for e in events if e.delivery),
                    None,
                )
            )
    for carrier, durations in durations_by_carrier.items():
        hours = [value for value in durations if value is not None]
        metrics = len(durations), len(hours), len(hours) / len(durations)
        expected.append(
            (carrier, *metrics, percentile(hours, 50), percentile(hours, 90))
        )
    assert_rows_equal(run(commerce.carrier_performance), expected)

"""Data quality queries on feeds and raw events match brute-force reference implementations."""

import hashlib
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

from tallyhouse.plans import quality
from tests.helpers import assert_rows_equal, normalize_payload, collect_rows
from tests.plain import (
    ENVELOPE_FIELDS,
    to_canonical_json,
    get_nested_value,
    group_by,
    format_iso_timestamp,
    known,
    get_latest_order_events,
    percentile,
    parse_timestamp,
    text,
)


def feed(event):
    return event.vendor, event.event_type


def test_duplicate_profile(run, data):
    stored_ids, expected = set(data.stored()), []
    for key, lines in group_by(data.event_lines, lambda line: feed(line.event)).items():
        n = len(lines)
        ids = {line.event.event_id for line in lines}
        texts = {line.line_text for line in lines}
        expected.append(
            (
                *key,
                n,
                len(ids),
                n - len(ids),
                n - len(texts),
                len(ids & stored_ids),
                (n - len(ids)) / n,
            )
        )
    assert_rows_equal(run(quality.duplicate_profile), expected)


def test_upsert_change_audit(run, data):
    stored = data.stored()
    counts = Counter(line.event.event_id for line in data.event_lines)
    expected = []
    for event in data.apply_lines(data.stored()):
        if event.event_id in counts:
            old, new = (
                envelope | {"payload": normalize_payload(envelope["payload"])}
                for envelope in (
                    stored.get(event.event_id, event.envelope),
                    event.envelope,
                )
            )
            changed_fields = [
                name for name in ENVELOPE_FIELDS if old[name] != new[name]
            ]
            action = (
                "updated"
                if changed_fields
                else "unchanged" if event.event_id in stored else "inserted"
            )
            expected.append(
                (
                    event.event_id,
                    counts[event.event_id],
                    action,
                    ",".join(changed_fields),
                )
            )
    assert_rows_equal(run(quality.upsert_change_audit), expected)


def test_lateness_profile(run, data):
    expected = []
    for key, group in group_by(
        (e for e in data.events if e.time and e.arrived), feed
    ).items():
        lags = [
            int(
                (
                    e.arrived.replace(microsecond=0) - e.time.replace(microsecond=0)
                ).total_seconds()
            )
            for e in group
        ]
        early_count = sum(lag < 0 for lag in lags)
        late_count = sum(lag > 86_400 for lag in lags)
        lag_stats = percentile(lags, 50), percentile(lags, 95), max(lags)
        expected.append(
            (
                *key,
                len(lags),
                early_count,
                late_count,
                late_count / len(lags),
                *lag_stats,
            )
        )
    assert_rows_equal(run(quality.lateness_profile), expected)


def test_lateness_cutoff_loss(run, data):
    events = [
        e
        for e in data.events
        if e.time and e.arrived and e.vendor != "historical_legacy"
    ]
    max_event_time, lags = None, []
    for _, batch in sorted(group_by(events, lambda e: e.arrived).items()):
        lags += [
            (max_event_time - e.time, "payment" in e.kinds)
            for e in batch
            if max_event_time
        ]
        max_event_time = max(filter(None, [max_event_time, *(e.time for e in batch)]))
    expected = []
    for hours in (1, 3, 24, 72, 168, 192, 720):
        dropped = [
            is_payment for lag, is_payment in lags if lag > timedelta(hours=hours)
        ]
        expected.append(
            (
                hours,
                len(events),
                len(dropped),
                sum(dropped),
                len(dropped) / len(events) if events else None,
            )
        )
    assert_rows_equal(run(quality.lateness_cutoff_loss), expected)


def test_vendor_feed_gaps(run, data):
    expected = []
    for vendor in ("vendor_a", "vendor_b", "vendor_c"):
        arrival_times = sorted(
            e.arrived for e in data.events if e.vendor == vendor and e.arrived
        )
        for start, end in pairwise(arrival_times):
            if end - start > timedelta(hours=2):
                burst_size = sum(
                    end <= time < end + timedelta(minutes=15) for time in arrival_times
                )
                expected.append(
                    (
                        vendor,
                        start,
                        end,
                        (end - start) // timedelta(seconds=1),
                        burst_size,
                    )
                )
    assert_rows_equal(run(quality.vendor_feed_gaps), expected)


def test_payload_key_profile(run, data):
    expected = []
    for key, group in group_by((e for e in data.events if e.is_object), feed).items():
        for name, pairs in group_by(
            (pair for e in group for pair in e.body.items()), lambda pair: pair[0]
        ).items():
            expected.append(
                (
                    *key,
                    name,
                    len(pairs),
                    sum(value is None for _, value in pairs),
                    len(pairs) / len(group),
                )
            )
    assert_rows_equal(run(quality.payload_key_profile), expected)


def test_schema_drift_timeline(run, data):
    def get_path_types(path, value):
        if isinstance(value, dict):
            return {(path, "object")}.union(
                *(
                    get_path_types(f"{path}.{key}", child)
                    for key, child in value.items()
                )
            )
        if isinstance(value, list):
            return {(path, "array")}.union(
                *(get_path_types(f"{path}[]", child) for child in value)
            )
        return {
            (
                path,
                {str: "string", bool: "boolean", type(None): "null"}.get(
                    type(value), "number"
                ),
            )
        }

    expected = []
    for key, group in group_by(data.timed(), feed).items():
        start, days_by_path_type = min(e.day for e in group), defaultdict(list)
        for e in group:
            for path_type in set().union(
                *(get_path_types(*member) for member in e.body.items())
            ):
                days_by_path_type[path_type].append(e.day)
        expected += [
            (
                *key,
                *path_type,
                len(days),
                min(days),
                max(days),
                (min(days) - start).days > 30,
            )
            for path_type, days in days_by_path_type.items()
        ]
    assert_rows_equal(run(quality.schema_drift_timeline), expected)


def test_unresolved_field_profile(run, data):
    flags = defaultdict(list)
    for e in data.events:
        for kind in e.kinds:
            label = {"payment": e.status, "refund": e.reason, "shipment": e.stage}.get(
                kind
            )
            envelope_flags = (
                True,
                e.event_time is None,
                e.event_time is not None and not e.time,
                not e.is_object,
            )
            payload_flags = (
                not known(e.order_id),
                e.amount == 0,
                e.amount is None,
                label == "UNKNOWN",
            )
            flags[e.vendor, kind].append(
                (*envelope_flags, *(e.is_object and flag for flag in payload_flags))
            )
    assert_rows_equal(
        run(quality.unresolved_field_profile),
        [(*key, *map(sum, zip(*rows))) for key, rows in flags.items()],
    )


def test_raw_to_fact_accounting(run, data):
    latest_orders = get_latest_order_events(data.events)
    expected = []
    for e in data.events:
        kinds = [kind for kind in e.kinds if kind != "shipment"]
        if not kinds:
            expected.append((e.event_id, "none", "unrouted", None))
        for kind in kinds:
            if e.sound and kind == "order" and latest_orders[e.order_id] is not e:
                expected.append(
                    (
                        e.event_id,
                        "fact_orders",
                        "superseded",
                        latest_orders[e.order_id].event_id,
                    )
                )
            else:
                expected.append(
                    (
                        e.event_id,
                        f"fact_{kind}s",
                        "loaded" if e.sound else "quarantined",
                        None,
                    )
                )
    assert_rows_equal(run(quality.raw_to_fact_accounting), expected)


def test_composite_event_ids(run, data):
    def build_dedup_key(e):
        return f"{e.vendor}|{e.event_type}|{e.order_id}|{format_iso_timestamp(e.time)}|{to_canonical_json(e.body)}"

    events_by_key = group_by(
        (e for e in data.timed() if e.vendor != "historical_legacy"), build_dedup_key
    )
    expected = [
        (
            e.event_id,
            hashlib.sha1(key.encode()).hexdigest()[:12],
            len(group),
            min(event.event_id for event in group),
        )
        for key, group in events_by_key.items()
        for e in group
    ]
    assert_rows_equal(run(quality.composite_event_ids), expected)


def test_payload_time_repair(run, data):
    keys = """created_at paid_at paidAt refundedAt created refunded_at updatedAt updated_at updateTime update_time
              time timestamp ts order.ts""".split()
    expected = []
    for e in data.events:
        if e.is_object:
            candidates = (
                (parse_timestamp(text(get_nested_value(e.body, key))), key)
                for key in keys
            )
            payload_time, key = next(
                (candidate for candidate in candidates if candidate[0]), (None, None)
            )
            repaired = bool(payload_time) and (
                not e.time
                or e.vendor == "historical_legacy"
                and e.event_time == e.ingested_at
            )
            expected.append(
                (
                    e.event_id,
                    e.time,
                    payload_time,
                    key,
                    repaired,
                    payload_time if repaired else e.time,
                )
            )
    assert_rows_equal(run(quality.payload_time_repair), expected)


def test_hot_order_ids(run, data):
    counts = Counter(e.order_id for e in data.events if e.order_id is not None)
    rows = collect_rows(run(quality.hot_order_ids))
    assert {
        order_id for order_id, n in counts.items() if n >= 0.004 * counts.total()
    } <= {row[0] for row in rows}
    for order_id, event_count, total_count in rows:
        assert (
            event_count == counts[order_id] >= 0.002 * total_count
            and total_count == counts.total()
        )


def test_order_total_check(run, data):
    expected = []
    for e in data.events:
        if e.sound and e.creation and e.currency == "NGN":
            has_valid_items = e.items and all(
                item.qty is not None and item.price is not None for item in e.items
            )
            items_total = (
                sum(item.qty * item.price for item in e.items)
                if has_valid_items
                else None
            )
            if not has_valid_items:
                problem = "bad_item" if e.items else "no_items"
            elif not e.amount:
                problem = "no_amount"
            elif abs(e.amount - items_total) > 0.005:
                problem = "above_items" if e.amount > items_total else "below_items"
            else:
                continue
            expected.append(
                (e.event_id, e.order_id, e.amount, len(e.items), items_total, problem)
            )
    assert_rows_equal(run(quality.order_total_check), expected)


def test_outdated_money_facts(run, data):
    expected = []
    for kind, label, rows in (
        ("payment", "status", data.payments),
        ("refund", "reason", data.refunds),
    ):
        columns = {
            "order_id": "order_id",
            "event_time": "time",
            "amount": "amount",
            label: label,
            "vendor": "vendor",
        }
        stored = {row.event_id: row for row in rows}
        for new, old in (
            (e, stored[e.event_id]) for e in data.sound(kind) if e.event_id in stored
        ):
            if changed_columns := [
                name
                for name, attr in columns.items()
                if getattr(old, attr) != getattr(new, attr)
            ]:
                difference = (new.amount or 0) - (old.amount or 0)
                expected.append(
                    (
                        f"fact_{kind}s",
                        new.event_id,
                        ",".join(changed_columns),
                        difference,
                    )
                )
    assert_rows_equal(run(quality.outdated_money_facts), expected)

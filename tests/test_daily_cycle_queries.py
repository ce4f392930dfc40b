"""Check the daily sync, auxiliary raw store tables and parcel dimension against a plain Python reference."""

from tallyhouse.plans import commerce, facts, loads
from tests.helpers import assert_rows_equal, normalize_payload, collect_rows
from tests.plain import (
    ENVELOPE_FIELDS,
    STAGES,
    Event,
    to_canonical_json,
    group_by,
    known,
    get_latest_order_events,
    load_json,
)


def build_expected_rows(events):
    rows = {
        ("fact_orders", order_id): (order_id, e.time, e.amount, None, None, e.vendor)
        for order_id, e in get_latest_order_events(events).items()
    }
    for e in (e for e in events if e.sound):
        values_by_kind = {
            "payment": (e.amount, e.status, None, e.vendor),
            "refund": (e.amount, e.reason, None, e.vendor),
            "shipment": (None, e.stage, e.carrier, None),
        }
        rows |= {
            (f"fact_{kind}s", e.event_id): (e.order_id, e.time, *values_by_kind[kind])
            for kind in values_by_kind
            if kind in e.kinds
        }
    return rows


def test_daily_warehouse_sync(run, data):
    before = build_expected_rows(data.events)
    after = build_expected_rows(data.apply_lines(data.stored()))
    expected = [
        (*key, *row, "deleted") for key, row in before.items() if key not in after
    ]
    for key, row in after.items():
        expected.append(
            (
                *key,
                *row,
                (
                    "inserted"
                    if key not in before
                    else "kept" if before[key] == row else "updated"
                ),
            )
        )
    assert_rows_equal(run(facts.daily_warehouse_sync), expected)


def test_live_extra_fields(run, data):
    latest_fields = {
        (line.event.event_id, name): (
            to_canonical_json(value),
            line.file_path,
            line.line_no,
        )
        for line in data.event_lines
        for name, value in load_json(line.line_text).items()
        if name not in ENVELOPE_FIELDS
    }
    assert latest_fields
    assert_rows_equal(
        run(loads.live_extra_fields),
        [(*key, *row) for key, row in latest_fields.items()],
    )


def test_raw_event_revisions(run, data):
    def get_tracked_values(envelope):
        return [
            normalize_payload(value) if name == "payload" else value
            for name, value in envelope.items()
        ][1:]

    store = data.stored()
    history = {
        e.event_id: [(None, None, *get_tracked_values(e.envelope), e.amount)]
        for e in data.events
    }
    for line in data.event_lines:
        old = store.get(line.event.event_id)
        new = store[line.event.event_id] = (
            old or dict.fromkeys(ENVELOPE_FIELDS)
        ) | line.sent
        if not old or get_tracked_values(old) != get_tracked_values(new):
            revision = (
                line.file_path,
                line.line_no,
                *get_tracked_values(new),
                Event(**new).amount,
            )
            history.setdefault(line.event.event_id, []).append(revision)
    expected = [
        (event_id, revision_no, *row)
        for event_id, rows in history.items()
        for revision_no, row in enumerate(rows, 1)
    ]
    assert_rows_equal(
        [
            (*row[:7], normalize_payload(row[7]), *row[8:])
            for row in collect_rows(run(loads.raw_event_revisions))
        ],
        expected,
    )


def test_parcel_dimension(run, data):
    valid_order_ids = set(
        filter(known, (row.order_id for row in (*data.orders, *data.sound("order"))))
    ) - {"ORD-240101-00000000"}
    expected = []
    for tracking_number, events in group_by(
        (e for e in data.sound("shipment") if e.tracking), lambda e: e.tracking
    ).items():
        order_ids = {e.order_id for e in events} & valid_order_ids
        event_times = [e.time for e in events if e.time]
        stage = max(
            (e.stage.upper() for e in events if e.known_stage),
            key=STAGES.index,
            default=None,
        )
        counts = (
            len(order_ids),
            len(events),
            sum(e.order_id not in valid_order_ids for e in events),
        )
        order_id = min(order_ids) if len(order_ids) == 1 else None
        expected.append(
            (
                tracking_number,
                order_id,
                *counts,
                stage,
                min(event_times, default=None),
                max(event_times, default=None),
            )
        )
    assert_rows_equal(run(commerce.parcel_dimension), expected)

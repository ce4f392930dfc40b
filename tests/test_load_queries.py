"""Check raw store loads against a plain Python reference."""

from collections import Counter

from tallyhouse.plans import loads
from tests.helpers import assert_rows_equal, collect_rows, normalize_event_rows
from tests.plain import (
    INVALID_JSON,
    truncate_to_day,
    group_by,
    format_iso_timestamp,
    trim,
)

INGESTED_AT = "2025-06-01T00:00:00+00:00"


def test_historical_bootstrap(run, data):
    store = data.stored() | data.legacy_envelopes(INGESTED_AT)
    expected = normalize_event_rows(
        tuple(envelope.values()) for envelope in store.values()
    )
    assert_rows_equal(
        normalize_event_rows(collect_rows(run(loads.historical_bootstrap))), expected
    )


def test_legacy_events(run, data):
    expected = normalize_event_rows(
        tuple(envelope.values())
        for envelope in data.legacy_envelopes(INGESTED_AT).values()
    )
    assert_rows_equal(
        normalize_event_rows(collect_rows(run(loads.legacy_events))), expected
    )


def test_export_record_counts(run, data):
    expected = []
    for path, kind, content in data.exports:
        valid_flags = (
            [isinstance(element, dict) for element in content]
            if isinstance(content, list)
            else [False]
        )
        expected.append(
            (path, f"historical_{kind}", sum(valid_flags), valid_flags.count(False))
        )
    assert_rows_equal(run(loads.export_record_counts), expected)


def test_live_ingest(run, data):
    expected = [
        (*e.envelope.values(), e.order_id, e.amount)
        for e in data.apply_lines(data.stored())
    ]
    assert_rows_equal(
        normalize_event_rows(collect_rows(run(loads.live_ingest))),
        normalize_event_rows(expected),
    )


def test_live_file_ledger(run, data):
    seen_ids, expected = set(data.stored()), []
    for path, lines in group_by(data.lines, lambda line: line.file_path).items():
        counts = Counter()
        for line in lines:
            if line.event:
                counts["repeated" if line.event.event_id in seen_ids else "new"] += 1
                seen_ids.add(line.event.event_id)
            else:
                counts["blank" if line.verdict == "blank" else "rejected"] += 1
        expected.append(
            (
                path,
                len(lines),
                counts["blank"],
                counts["rejected"],
                counts["new"],
                counts["repeated"],
            )
        )
    assert_rows_equal(run(loads.live_file_ledger), expected)


def test_ingest_quarantine(run, data):
    expected = [
        ("live_lines", line.file_path, line.line_no, line.verdict)
        for line in data.lines
        if line.verdict not in ("event", "blank")
    ]
    for path, _, content in data.exports:
        if isinstance(content, list):
            non_object_positions = (
                position
                for position, element in enumerate(content, 1)
                if not isinstance(element, dict)
            )
            expected += [
                ("legacy_exports", path, position, "not_object")
                for position in non_object_positions
            ]
        else:
            expected.append(
                (
                    "legacy_exports",
                    path,
                    0,
                    "bad_json" if content is INVALID_JSON else "not_array",
                )
            )
    for line in data.table("fx_lines"):
        text = line["line_text"]
        if trim(text) and text != "date,USDNGN" and not data.quote(text):
            expected.append(
                ("fx_lines", line["file_path"], line["line_no"], "bad_rate")
            )
    assert_rows_equal(run(loads.ingest_quarantine), expected)


def test_events_normalized(run, data):
    expected = [
        (e.event_id, e.vendor, e.time, e.arrived, ",".join(e.kinds))
        + (e.order_id, e.amount, e.currency, e.method, e.email)
        + (None if e.sound else "bad_time" if e.is_object else "bad_payload",)
        for e in data.events
    ]
    assert_rows_equal(run(loads.events_normalized), expected)


def test_raw_events_jsonl_export(run, data):
    expected = [
        (
            e.event_id,
            str(truncate_to_day(e.arrived) or "undated"),
            e.event_type,
            format_iso_timestamp(e.time) if e.time else e.event_time,
            e.vendor,
            format_iso_timestamp(e.arrived) if e.arrived else e.ingested_at,
            e.order_id,
            e.amount,
        )
        for e in data.events
        if e.is_object
    ]
    assert_rows_equal(run(loads.raw_events_jsonl_export), expected)


def test_raw_store_compaction(run, data):
    expected = []
    for key, group in group_by(
        data.events, lambda e: (truncate_to_day(e.arrived), e.event_type)
    ).items():
        event_ids = [e.event_id for e in group]
        expected.append(
            (
                *key,
                len(event_ids),
                sum(len((e.payload or "").encode()) for e in group),
                min(event_ids),
                max(event_ids),
            )
        )
    assert_rows_equal(run(loads.raw_store_compaction), expected)

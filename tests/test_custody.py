"""Test parcel custody on handwritten handover reports, and on the sample dataset against a Python reference."""

from datetime import UTC, datetime
from itertools import groupby

import pytest

from tallyhouse.analytics.custody import build_custody_legs, resolve_shipment_carriers
from tallyhouse.plans import commerce
from tallyhouse.schemas import HANDOVERS_SCHEMA
from tests.helpers import assert_rows_equal, event, create_events_df
from tests.plain import ReferenceDataset, group_by, trim

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (datetime(2025, 3, day) for day in (3, 4, 5, 6))
# Synthetic carriers and handover reports with deliberate data quality issues.
REPORTS = [
    ("T1", "Ant", MONDAY),
    ("T1", "Ant", MONDAY),
    (" t1\t", " ANT ", TUESDAY),
    ("T1", "Cricket", WEDNESDAY),
    ("T1", "Bee", WEDNESDAY),
    ("T1", "Ant", THURSDAY),
    ("T1", "Bee", None),
    ("T2", " ", MONDAY),
    ("no-label", "Ant", MONDAY),
    (None, "Ant", MONDAY),
]


@pytest.fixture
def handovers(spark):
    rows = [
        (n, tracking, carrier, ts and ts.replace(tzinfo=UTC))
        for n, (tracking, carrier, ts) in enumerate(REPORTS)
    ]
    return spark.createDataFrame(rows, HANDOVERS_SCHEMA)


def test_new_custody_leg_starts_only_on_carrier_change(handovers):
    expected_legs = [
        (1, "ANT", MONDAY, WEDNESDAY),
        (2, "BEE", WEDNESDAY, THURSDAY),
        (3, "ANT", THURSDAY, None),
    ]
    assert_rows_equal(
        build_custody_legs(handovers), [("T1", *leg) for leg in expected_legs]
    )


def test_carrier_resolves_from_payload_or_handover_as_of_event_time(spark, handovers):
    events = create_events_df(
        spark,
        event("early", "shipment_updated", "2025-03-02 23:59:59", tracking="T1"),
        event("at once", "shipment_updated", "2025-03-05", tracking_code="t1"),
        event(
            "named", "historical_shipment", "2025-03-05", tracking="T1", carrier="Moth"
        ),
        event("no number", "shipment_updated", "2025-03-05"),
        event("untimed", "shipment_updated", None, tracking="T1"),
    )
    expected = [("at once", "BEE", "handover"), ("named", "MOTH", "payload")]
    expected += [("early", None, None), ("no number", None, None)]
    assert_rows_equal(
        resolve_shipment_carriers(events, handovers).select(
            "event_id", "carrier", "known_from"
        ),
        expected,
    )


def test_custody_queries_match_reference(spark, data_root):
    def normalize(text):
        return trim(text or "").upper() or None

    data = ReferenceDataset(data_root / "sf0.01")
    rows = [
        (normalize(r["tracking"]), r["handed_at"], normalize(r["carrier"]))
        for r in data.table("carrier_handovers")
    ]
    valid_rows = (
        (row[0], row[1].replace(tzinfo=None), row[2])
        for row in rows
        if all(row) and row[0] != "NO-LABEL"
    )
    reports = group_by(
        sorted(map(min, group_by(valid_rows, lambda row: row[:2]).values())),
        lambda row: row[0],
    )

    expected_legs = []
    for tracking, parcel_reports in reports.items():
        _, starts, carriers = zip(
            *(next(group) for _, group in groupby(parcel_reports, lambda row: row[2]))
        )
        expected_legs += [
            (tracking, leg, *row)
            for leg, row in enumerate(zip(carriers, starts, (*starts[1:], None)), 1)
        ]
    assert_rows_equal(commerce.parcel_custody_legs(spark, data.path), expected_legs)

    expected_carriers = []
    for e in data.timed("shipment"):
        candidates = [
            (carrier, "handover")
            for _, ts, carrier in reports.get(normalize(e.tracking), ())
            if ts <= e.time
        ]
        resolved = (
            (normalize(e.carrier), "payload")
            if normalize(e.carrier)
            else candidates[-1] if candidates else (None, None)
        )
        expected_carriers.append(
            (e.event_id, normalize(e.tracking), e.time, e.stage, *resolved)
        )
    assert_rows_equal(commerce.shipment_carriers(spark, data.path), expected_carriers)

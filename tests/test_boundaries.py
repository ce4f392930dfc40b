"""Boundary tests for the financial and data quality rules, with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.analytics import health, raw_events, reconciliation, revenue
from tallyhouse.analytics import payments as payment_reports
from tallyhouse.operators.normalize import resolve_events
from tallyhouse.schemas import FACT_ORDERS, FACT_PAYMENTS, FACT_REFUNDS
from tests.helpers import (
    assert_rows_equal,
    event,
    create_events_df,
    get_final_plan,
    settings,
)

MONDAY = datetime(2024, 1, 1)


def timestamp_at(**offset):
    return MONDAY + timedelta(**offset)


def make_order_row(order_id, time=MONDAY, amount=10.0, vendor="v"):
    return order_id, time, amount, vendor


def make_transaction_row(
    event_id, order_id="A", time=MONDAY, amount=10.0, label="SUCCESS", vendor="v"
):
    return event_id, order_id, time, amount, label, vendor


@pytest.fixture
def facts(spark):
    def create_fact_df(rows, table):
        records = [dict(zip(table.names, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(table.schema))
        )

    def build_facts(orders=(), payments=(), refunds=()):
        return (
            create_fact_df(orders, FACT_ORDERS),
            create_fact_df(payments, FACT_PAYMENTS),
            create_fact_df(refunds, FACT_REFUNDS),
        )

    return build_facts


def test_duplicate_charge_window_includes_ten_minute_boundary(facts):
    times = {
        "1": MONDAY,
        "2": timestamp_at(seconds=600),
        "3": timestamp_at(seconds=1200),
        "4": timestamp_at(seconds=1800, microseconds=1),
    }
    _, payments, _ = facts(
        payments=[make_transaction_row(n, time=time) for n, time in times.items()]
        + [make_transaction_row("5", amount=9.0)]
    )
    assert_rows_equal(
        reconciliation.duplicate_charges(payments),
        [("2", "A", 10.0, "1", 600), ("3", "A", 10.0, "1", 600)],
    )


def test_payment_session_splits_only_when_gap_exceeds_thirty_minutes(facts):
    times = [MONDAY, timestamp_at(minutes=30), timestamp_at(minutes=60, microseconds=1)]
    _, payments, _ = facts(
        payments=[
            make_transaction_row(str(n), time=time, label="FAILED")
            for n, time in enumerate(times)
        ]
    )
    assert_rows_equal(
        payment_reports.sessionize_payment_attempts(payments).select("attempts"),
        [(2,), (1,)],
    )


def test_orphan_match_lookback_includes_24_hour_boundary(facts):
    order_times = {
        "early": timestamp_at(hours=-24, microseconds=-1),
        "edge": timestamp_at(hours=-24),
        "same": MONDAY,
        "late": timestamp_at(seconds=1),
    }
    orphans = [
        make_transaction_row("p", "?"),
        make_transaction_row("q", "?", amount=1.0),
    ]
    orders, payments, _ = facts(
        [make_order_row(*pair) for pair in order_times.items()], orphans
    )
    assert_rows_equal(
        reconciliation.suggest_orphan_matches(orders, payments),
        [("p", 2, "same", 0), ("q", 0, None, None)],
    )


def test_order_is_settled_within_half_cent_tolerance(facts):
    orders = [
        make_order_row("A", amount=10.004),
        make_order_row("B", amount=10.006),
        make_order_row("C", amount=9.994),
        make_order_row("D", amount=0.0),
    ]
    payments = [make_transaction_row(order_id, order_id) for order_id in "ABCDX"]
    states = reconciliation.order_states(
        *facts(
            [*orders, make_order_row("E"), make_order_row("F")],
            payments,
            [make_transaction_row("r", "F")],
        )
    )
    expected = [
        "settled",
        "underpaid",
        "overpaid",
        "unpriced",
        "unpaid",
        "over_refunded",
        "no_order",
    ]
    assert_rows_equal(states.select("order_id", "state"), zip("ABCDEFX", expected))


def test_payment_sorts_before_refund_with_same_timestamp(facts):
    refunds = [
        make_transaction_row("a"),
        make_transaction_row("b", time=timestamp_at(seconds=90), amount=10.01),
        make_transaction_row("c", "B"),
    ]
    _, payments, refunds = facts(
        (),
        [
            make_transaction_row("p"),
            make_transaction_row("q", "B", timestamp_at(microseconds=1)),
        ],
        refunds,
    )
    ledger = reconciliation.balance_ledger(payments, refunds).select(
        "event_id", "entry_no", "balance", "overdrawn"
    )
    entries = [("p", 1, 10.0, False), ("a", 2, 0.0, False), ("b", 3, -10.01, True)]
    assert_rows_equal(ledger, [*entries, ("c", 1, -10.0, True), ("q", 2, 0.0, False)])
    matches = [
        ("a", "A", "p", 0, False),
        ("b", "A", "p", 90, True),
        ("c", "B", None, None, None),
    ]
    assert_rows_equal(reconciliation.match_refunds(payments, refunds), matches)


def test_placeholder_id_joins_in_orphan_report_but_is_classified_as_orphan(facts):
    payments = [
        make_transaction_row(str(n), order_id)
        for n, order_id in enumerate(["A", None, "UNKNOWN", " a", "B"])
    ]
    tables = facts(
        [make_order_row("A"), make_order_row("UNKNOWN"), make_order_row(None)], payments
    )
    assert_rows_equal(
        health.orphaned_payments(*tables[:2]).select("event_id"), ["1", "3", "4"]
    )
    causes = [
        ("1", "null_id", None),
        ("2", "placeholder", None),
        ("3", "near_match", "A"),
        ("4", "no_order", None),
    ]
    assert_rows_equal(
        health.orphan_money_events(*tables).select(
            "event_id", "cause", "suggested_order_id"
        ),
        causes,
    )


def test_orphaned_payments_uses_skew_join_for_hot_key(spark):
    orders = spark.range(2000).selectExpr("string(id) AS order_id")
    payments = spark.range(30_000).selectExpr(
        "IF(id % 2 = 0, '0', string(id)) AS order_id", "sha1(string(id)) AS ref"
    )
    size_keys = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    conf = {f"spark.sql.adaptive.{key}": "20k" for key in size_keys} | {
        "spark.sql.autoBroadcastJoinThreshold": "-1"
    }
    with settings(spark, conf):
        assert "skew=true" in get_final_plan(health.orphaned_payments(orders, payments))


def test_anomaly_requires_eight_weeks_of_history_and_more_than_five_rows(facts):
    days = [0] * 9 + [56] * 5 + [57] * 6
    tables = facts(
        [
            make_order_row(str(n), timestamp_at(days=day, hours=23, minutes=59))
            for n, day in enumerate(days)
        ]
    )
    anomalies = health.daily_anomaly_flags(*tables).where("is_anomaly")
    assert_rows_equal(anomalies, [("orders", date(2024, 2, 27), 6, 0.0, 0.0, True)])
    coverage = health.calendar_coverage(*tables).where(
        "date_id BETWEEN '2024-01-01' AND '2024-01-02'"
    )
    assert_rows_equal(coverage.select("day", "orders"), [(1, 9), (2, 0)])


def test_daily_and_hourly_buckets_split_at_week_boundary(facts):
    sunday = timestamp_at(microseconds=-1)
    _, payments, refunds = facts(
        (),
        [
            make_transaction_row("p", time=sunday),
            make_transaction_row("q", label="FAILED"),
        ],
        [make_transaction_row("r", amount=4.0)],
    )
    expected = [
        (date(2023, 12, 31), "v", 1, 0, 10.0, 0.0, 10.0, 0.0),
        (date(2024, 1, 1), "v", 0, 1, 0.0, 4.0, -4.0, None),
    ]
    assert_rows_equal(revenue.daily_net_revenue(payments, refunds), expected)
    assert_rows_equal(
        payment_reports.hour_profile(payments),
        [("v", 7, 23, 1, 1, 1.0, 0.5), ("v", 1, 0, 1, 0, 0.0, 0.5)],
    )


def test_revenue_trend_uses_7_day_window_and_52_week_lag(facts):
    orders, _, _ = facts(
        [
            make_order_row("A", timestamp_at(days=25)),
            make_order_row("B", timestamp_at(days=25 + 364), 0.0),
            make_order_row("C", None, 4.0, None),
        ]
    )
    trend = revenue.calendar_trend(orders).where(
        "day IN ('2024-02-01', '2024-02-02', '2025-01-24')"
    )
    expected = [(10.0, 0.0, None), (0.0, 0.0, None), (0.0, 0.0, 10.0)]
    assert_rows_equal(
        trend.select("revenue_7d", "revenue_mtd", "revenue_year_ago"), expected
    )
    totals = [
        ("all", True, None, 3, 14.0, 7.0),
        ("all", False, None, 1, 4.0, 4.0),
        ("all", False, "v", 2, 10.0, 10.0),
    ]
    assert_rows_equal(revenue.revenue_rollup(orders).where("period = 'all'"), totals)


def test_refund_reasons_are_normalized_and_ties_share_rank(facts):
    reasons = [" Damaged", "damaged", None, " ", "late"]
    _, _, refunds = facts(
        refunds=[
            make_transaction_row(str(n), label=reason)
            for n, reason in enumerate(reasons)
        ]
    )
    ranked = payment_reports.refund_reasons(refunds).select(
        "reason", "orders", "share", "reason_rank"
    )
    assert_rows_equal(
        ranked, [("damaged", 1, 0.4, 1), ("unknown", 1, 0.4, 1), ("late", 1, 0.2, 3)]
    )


def test_audit_sample_selects_smallest_hashes_per_feed(spark):
    # The SHA-256 hashes of "a", "b" and "c" start with ca, 3e and 2e, respectively.
    events = create_events_df(
        spark,
        *(event(event_id, "ping", None) for event_id in "abc"),
        event("d", None, None),
    )
    sample = raw_events.audit_sample(events, per_feed=2).select(
        "event_id", "position", "weight"
    )
    assert_rows_equal(sample, [("c", 1, 1.5), ("b", 2, 1.5), ("d", 1, 1.0)])


def test_parses_large_utc_offsets_and_skips_infinite_amounts(spark):
    times = {
        "2025-01-02T00:00:00+19:00": timestamp_at(days=366, hours=5),
        "2024-12-31 23:30-23:59": datetime(2025, 1, 1, 23, 29),
    }
    rows = [
        (*event(text, None, text)[:4], '{"totalAmount": -1e999, "amount": 5}', None)
        for text in times
    ]
    resolved = resolve_events(create_events_df(spark, *rows), "amount")
    assert_rows_equal(
        resolved.select("occurred_at", "amount"), [(t, 5.0) for t in times.values()]
    )

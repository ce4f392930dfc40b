"""Models are evaluated on held-out dates and still return predictions for malformed or missing input."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tallyhouse.functions.fields import FIELDS, Code, Text
from tallyhouse.models import (
    alias_suggestions,
    delivery_time,
    event_kinds,
    recommendations,
    refund_risk,
    segments,
)
from tallyhouse.models.payment_anomalies import score_payments
from tallyhouse.plans import predictions
from tallyhouse.sources import tables
from tests.helpers import (
    assert_rows_equal,
    event,
    create_events_df,
    read_report,
    collect_rows,
)
from tests.plain import EVENT_KINDS, ReferenceDataset, group_by, total

MARCH = datetime(2025, 3, 1)
APRIL = datetime(2025, 4, 1)


@pytest.fixture(scope="module")
def large(data_root):
    return ReferenceDataset(data_root / "sf0.1")


@pytest.fixture(scope="module", params=["odd", "large"])
def either(request, data, large):
    return large if request.param == "large" else data


def get_live_orders(data):
    timelines = data.timelines()
    return [
        (o, timelines[o.order_id])
        for o in data.placed
        if o.vendor != "historical_legacy"
    ]


def test_refund_risk(spark, either, large, tmp_path):
    refunded = {
        o: any(
            "refund" in e.kinds and o.time <= e.time <= o.time + timedelta(days=21)
            for e in events
        )
        for o, events in get_live_orders(either)
        if o.time >= MARCH
    }
    rows = collect_rows(
        refund_risk.score_orders(
            tables.read_raw_events(spark, either.path), MARCH.date(), str(tmp_path)
        )
    )
    assert_rows_equal(
        [row[:2] for row in rows],
        [(o.order_id, label) for o, label in refunded.items()],
    )
    risk = {order_id: value for order_id, _, value in rows}
    assert all(0 <= value <= 1 for value in risk.values())
    if either is large:
        holdout = pd.DataFrame(
            [
                (risk[o.order_id], label)
                for o, label in refunded.items()
                if o.time < APRIL
            ]
        )
        auc = (holdout[0].rank()[holdout[1]].mean() - (holdout[1].sum() + 1) / 2) / (
            ~holdout[1]
        ).sum()
        assert auc >= 0.6
        assert read_report(tmp_path, "refund_risk")[0]["roc_area"] == pytest.approx(auc)


def test_delivery_time(spark, either, large, tmp_path):
    delivered_at = {
        o: next((e.time for e in events if e.delivery and e.time >= o.time), None)
        for o, events in get_live_orders(either)
    }
    hours = {
        o: time and (time - o.time) / timedelta(hours=1)
        for o, time in delivered_at.items()
    }
    rows = collect_rows(
        delivery_time.predict_orders(
            tables.read_raw_events(spark, either.path), MARCH.date(), str(tmp_path)
        )
    )
    assert_rows_equal(
        [row[:2] for row in rows],
        [(o.order_id, duration) for o, duration in hours.items() if o.time >= MARCH],
    )
    predicted = {order_id: value for order_id, _, value in rows}
    assert all(0 <= value < math.inf for value in predicted.values())
    if either is large:
        median = statistics.median(
            hours[o] for o, time in delivered_at.items() if time and time < MARCH
        )
        holdout = [
            o for o, time in delivered_at.items() if time and MARCH <= o.time < APRIL
        ]
        mae = statistics.mean(abs(predicted[o.order_id] - hours[o]) for o in holdout)
        assert mae <= 0.8 * statistics.mean(abs(median - hours[o]) for o in holdout)
        assert read_report(tmp_path, "delivery_time")[0][
            "model_error_hours"
        ] == pytest.approx(mae)


def test_daily_orders_forecast(spark, either, large):
    start = date(2024, 12, 1)
    counts = Counter(
        (o.vendor, o.day) for o in either.orders if o.vendor is not None and o.day
    )
    recent_counts = Counter(
        vendor for vendor, day in counts.elements() if 0 < (start - day).days <= 28
    )
    days = [start + timedelta(days=n) for n in range(14)]
    rows = collect_rows(predictions.daily_orders_forecast(spark, either.path))
    expected = [
        (vendor, day, counts[vendor, day], n / 28)
        for vendor, n in recent_counts.items()
        for day in days
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert all(0 <= row[4] < math.inf for row in rows)
    if either is large:
        assert sum(abs(row[4] - row[2]) for row in rows) <= 0.9 * sum(
            abs(row[3] - row[2]) for row in rows
        )


def test_customer_segments(spark, either, large, tmp_path):
    orders_by_email = group_by((o for o in either.placed if o.email), lambda o: o.email)
    last_order_dates = {
        email: max(o.day for o in orders) for email, orders in orders_by_email.items()
    }
    as_of = max(last_order_dates.values(), default=None)
    expected = [
        (
            email,
            (as_of - last_order_dates[email]).days,
            len(orders),
            total(max(either.naira(o) or 0, 0) for o in orders),
        )
        for email, orders in orders_by_email.items()
    ]
    inputs = tables.read_raw_events(spark, either.path), tables.read_fx_quotes(
        spark, either.path
    )
    rows = collect_rows(segments.segment_customers(*inputs, str(tmp_path)))
    assert_rows_equal([row[:4] for row in rows], expected)
    sizes = Counter(row[4] for row in rows)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "segment_centres")).select(
            "segment", "customers"
        ),
        sizes.items(),
    )
    if either is large:
        features = pd.DataFrame(np.log1p([row[1:4] for row in rows]))
        features = (features - features.mean()) / features.std()
        residuals = features - features.groupby([row[4] for row in rows]).transform(
            "mean"
        )
        assert (
            set(sizes) == set(range(5))
            and (residuals**2).sum().sum() <= 0.45 * (features**2).sum().sum()
        )


def test_recommendations(spark, either, large, tmp_path):
    train_skus = defaultdict(set)
    holdout_skus = defaultdict(set)
    for o in either.placed:
        if o.email and o.skus:
            (train_skus if o.time < APRIL else holdout_skus)[o.email] |= o.skus
    buyer_counts = Counter(sku for skus in train_skus.values() for sku in skus)
    rows = collect_rows(
        recommendations.recommend(
            tables.read_raw_events(spark, either.path), APRIL.date(), str(tmp_path)
        )
    )
    recs = group_by(sorted(rows), lambda row: row[0])
    assert set(recs) <= set(train_skus)
    for email, skus in train_skus.items():
        ranks, rec_skus = [row[1] for row in recs.get(email, ())], {
            row[2] for row in recs.get(email, ())
        }
        assert ranks == list(
            range(1, 1 + min(10, len(buyer_counts) - len(skus)))
        ) and len(rec_skus) == len(ranks)
        assert all(sku in buyer_counts and sku not in skus for sku in rec_skus)
    if either is large:
        ranked_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
        repeat_buyers = set(holdout_skus) & set(train_skus)
        best_sellers = {
            email: [sku for sku in ranked_skus if sku not in train_skus[email]][:10]
            for email in repeat_buyers
        }
        baseline_hits = sum(
            not holdout_skus[email].isdisjoint(skus)
            for email, skus in best_sellers.items()
        )
        hits = sum(
            any(row[2] in holdout_skus[email] for row in recs[email])
            for email in repeat_buyers
        )
        assert hits >= 1.15 * baseline_hits
        assert read_report(tmp_path, "recommendations") == [
            {"model_hits": hits, "best_sellers_hits": baseline_hits}
        ]


def test_recommendations_are_limited_to_unpurchased_skus(spark, tmp_path):
    purchases = {"all@odd.example": "ABC", "one@odd.example": "A"}
    orders = [
        event(
            email,
            "order_created",
            "2025-01-01",
            order_id=email,
            email=email,
            items=[{"sku": sku} for sku in skus],
        )
        for email, skus in purchases.items()
    ]
    recs_df = recommendations.recommend(
        create_events_df(spark, *orders), APRIL.date(), str(tmp_path)
    )
    assert_rows_equal(
        recs_df, [("one@odd.example", 1, "B"), ("one@odd.example", 2, "C")]
    )


def test_event_kind_recovery(spark, either, large, tmp_path):
    to_predict = [
        e
        for e in either.events
        if e.is_object
        and (not e.kinds or len(e.kinds) == 1 and e.event_id[-1] in "012")
    ]
    rows = collect_rows(
        event_kinds.recover_kinds(
            tables.read_raw_events(spark, either.path), str(tmp_path)
        )
    )
    assert_rows_equal(
        [row[:2] for row in rows],
        [(e.event_id, e.kinds[0] if e.kinds else None) for e in to_predict],
    )
    assert all(
        kind in EVENT_KINDS and 0 <= confidence <= 1 for _, _, kind, confidence in rows
    )
    if either is large:
        accuracy = statistics.mean(
            actual == predicted for _, actual, predicted, _ in rows if actual
        )
        assert accuracy >= 0.97 and read_report(tmp_path, "event_kinds")[0][
            "accuracy"
        ] == pytest.approx(accuracy)


@pytest.mark.parametrize("past_orders", [0, 1])
def test_models_handle_insufficient_training_data(spark, tmp_path, past_orders):
    history = [
        event(
            "p9", "order_created", "2025-01-01", order_id="old", email="a@odd.example"
        ),
        event(
            "d9", "shipment_updated", "2025-01-02", order_id="old", status="DELIVERED"
        ),
    ]
    new_order = event(
        "n0",
        "order_created",
        "2025-05-01",
        vendor=None,
        order_id="new",
        email="a@odd.example",
    )
    events_df = create_events_df(spark, new_order, *history * past_orders)
    output_dir = str(tmp_path)
    assert_rows_equal(
        refund_risk.score_orders(events_df, MARCH.date(), output_dir),
        [("new", False, 0.0 if past_orders else 0.5)],
    )
    assert_rows_equal(
        delivery_time.predict_orders(events_df, MARCH.date(), output_dir),
        [("new", None, 24.0 * past_orders)],
    )
    assert_rows_equal(
        event_kinds.recover_kinds(events_df, output_dir).drop("confidence"),
        [("n0", "order", "order")],
    )
    empty_quotes_df = spark.createDataFrame([], "rate_date DATE, usdngn DOUBLE")
    assert_rows_equal(
        segments.segment_customers(events_df, empty_quotes_df, output_dir),
        [("a@odd.example", 0, 1 + past_orders, 0.0, 0)],
    )


def test_every_payment_gets_an_anomaly_score(run, data):
    scores = dict(
        collect_rows(
            run(predictions.payment_anomaly_scores).select("event_id", "score")
        )
    )
    assert set(scores) == {e.event_id for e in data.events if "payment" in e.kinds}
    assert all(0 <= score < math.inf for score in scores.values())


def test_injected_anomalies_are_flagged_with_expected_reason(spark):
    def make_payment(
        event_id,
        event_time="2025-03-01T12:00:00Z",
        ingested_at="2025-03-01T12:30:00Z",
        **overrides,
    ):
        fields = {"amount": 5000, "currency": "NGN", "method": "card"} | overrides
        return event(
            event_id, "payment_succeeded", event_time, ingested_at=ingested_at, **fields
        )

    anomalies = [
        make_payment("amount", amount=9_000_000),
        make_payment("currency", amount=5, currency="USD"),
        make_payment("method", method="voucher"),
        make_payment(
            "timing",
            event_time="2025-03-01T03:00:00Z",
            ingested_at="2025-03-01T03:30:00Z",
        ),
        make_payment("lateness", ingested_at="2025-03-20T12:00:00Z"),
    ]
    normal_payments = [make_payment(f"a{n}", amount=4500 + n) for n in range(200)]
    normal_payments += [
        make_payment(f"b{n}", vendor="vendor_b", amount=9_000_000, method="voucher")
        for n in range(50)
    ]
    quotes_df = spark.createDataFrame(
        [(date(2025, 1, 1), 1000.0)], "rate_date DATE, usdngn DOUBLE"
    )
    scored_df = score_payments(
        create_events_df(spark, *anomalies, *normal_payments), quotes_df, review_bits=5
    )
    assert_rows_equal(
        scored_df.where("needs_review").select("event_id", "main_reason"),
        [(row[0], row[0]) for row in anomalies],
    )


def test_alias_suggestions_match_renamed_keys_exactly(spark, data_root):
    data = ReferenceDataset(data_root / "sf0.01")
    aliases = {"amount_paid": "amount", "payment_state": "status"}
    expected = {
        (e.vendor.lower(), "payment", key, field)
        for e in data.sound("payment")
        for key, field in aliases.items()
        if e.vendor and key in e.body
    }
    assert {row[0] for row in expected} == {"vendor_b", "vendor_c", "historical_legacy"}
    suggestions_df = predictions.drift_alias_suggestions(spark, data.path)
    assert_rows_equal(
        suggestions_df.where("vendor IS NOT NULL").select(
            "vendor", "kind", "payload_key", "field"
        ),
        expected,
    )


def test_alias_suggestions_recover_removed_aliases(spark, data_root):
    reduced_fields = FIELDS | {
        "currency": Code(("currencyCode", "ccy")),
        "reason": Text(("refund_reason",)),
    }
    events_df = tables.read_raw_events(spark, str(data_root / "sf0.01")).where(
        "vendor = 'vendor_b'"
    )
    suggestions_df = alias_suggestions.suggest_aliases(
        events_df, reduced_fields
    ).select("kind", "payload_key", "field")
    expected = [
        ("order", "currency", "currency"),
        ("payment", "amount_paid", "amount"),
        ("refund", "reason", "reason"),
    ]
    assert_rows_equal(suggestions_df, expected)


def test_alias_suggestions_include_nested_item_keys(spark, data_root):
    events_df = tables.read_raw_events(spark, str(data_root / "sf0.01")).where(
        "vendor = 'vendor_c'"
    )
    suggestions_df = alias_suggestions.suggest_aliases(
        events_df, FIELDS | {"sku": Text(("sku",))}
    ).where("kind = 'item'")
    assert_rows_equal(
        suggestions_df.select("payload_key", "field"), [("productSku", "sku")]
    )

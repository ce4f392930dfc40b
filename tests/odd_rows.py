"""Edge-case rows to append to the smallest tables. All data, including the malformed text, is synthetic.

Values are drawn from small pools, so ties, skewed keys and exact boundary values are common.
"""

import json
import random
from datetime import UTC, datetime, timedelta

START = datetime(2025, 2, 24)
HOT_ORDER_ID = "ODD-HOT"

# Offsets at, and one microsecond either side of, the time thresholds used by the jobs.
OFFSETS = [
    threshold + timedelta(microseconds=delta_us)
    for threshold in (
        timedelta(),
        timedelta(minutes=10),
        timedelta(minutes=15),
        timedelta(minutes=30),
        timedelta(hours=1),
        timedelta(hours=2),
        timedelta(hours=24),
        timedelta(hours=72),
        timedelta(days=8),
        timedelta(days=21),
    )
    for delta_us in (0, 0, 0, 1, -1)
]

PAYLOADS = [
    None,
    "",
    "null",
    "7",
    "[]",
    "{}",
    " {\r\n\t} ",
    '"{\\"order_id\\": \\"quoted\\"}"',
    '{"order_id": "cut',
    '{"order_id": "trailing"} x',
    '{"order_id": "twice"}{"order_id": "twice"}',
    '{"order_id": "listed"}, 5',
    '{"order_id": "closed"}]',
    '{"order_id": "comma",}',
    "{'order_id': 'single'}",
    '{"order_id": "raw\ttab"}',
    '{"order_id": "x", "note": "bad \\q escape"}',
    '{"amount": NaN}',
    '{"amount": 01}',
    '﻿{"order_id": "marked"}',
    '{"order_id": "a", "orderRef": "b"}',
    '{"order_id": null, "orderRef": "b"}',
    '{"order_id": "first", "order_id": "last", "amount": 1, "amount": null, "amt": 2}',
    '{"order_id": "first", "order_id": null}',
    '{"order\\u005fid": "escaped", "Amount": 5}',
    '{"order": {}}',
    '{"order": null}',
    '{"order": {"id": 12, "ts": 1740355200}}',
    '{"order": {"id": {"id": "deep"}}}',
    '{"order": "{\\"id\\": \\"text\\"}"}',
    '{"order": ["listed"]}',
    '{"order": 12.0}',
    '{"order": 0}',
    '{"order": false}',
    '{"order": "12.0", "status": "false", "reason": "[]", "method": "null", "ccy": "0"}',
    '{"order": 123456789012345678901234, "status": 7, "reason": true, "method": 1.5, "ccy": {"a": 1}}',
    '{"order_id": 1234567890123456789012345678901234567890, "status": 1000000000000000000.0}',
    '{"order_id": 1000000000000000000.0, "reason": -1234567890123456789012345678901234567890}',
    '{"order_id": "", "amount_paid": 9, "payment_state": "Success"}',
    '{"totalAmount": 0, "amount": 5}',
    '{"totalAmount": "0", "amount": 5}',
    '{"totalAmount": "", "amountPaid": false, "amount": [], "refundAmount": { }, "amt": -0.0, "total": 7.25}',
    '{"totalAmount": 0e0, "amountPaid": -2}',
    '{"amount": true, "amt": 3}',
    '{"amount": [0], "amt": 3}',
    '{"amount": 1.5e3, "currency": "usd"}',
    '{"amount": 25000000.50, "currency": "NGN"}',
    '{"amount": "1e3"}',
    '{"amount": " 5"}',
    '{"amount": "5\\n"}',
    '{"amount": "-007.50"}',
    '{"amount": ".5"}',
    '{"amount": "Infinity"}',
    '{"amount": "٥"}',
    '{"email": " \\t", "buyerEmail": ""}',
    '{"customer": "text", "buyer": {"email": "\\tÉMILE@Odd.Example\\r\\n"}, "geo": {"region": 4}}',
    '{"items": {"sku": "A"}, "line_items": [{"sku": "B"}]}',
    '{"items": "[{\\"sku\\": \\"A\\"}]"}',
    '{"items": [], "line_items": [null, 3, "x", [], {}, {"sku": 0, "productSku": 9, "qty": "2", "amount": 1.5}]}',
    '{"a.b": 1, "a": {"b": [[{"c": null}], [2, "3"]]}, "": {"": []}}',
    '{"notes": "line\\nbreak   \U0001f4e6 \\ud83d\\udce6 \x7f", "fee": 7.00, "tiny": 0.00001, "huge": 1E16}',
    '{"huge": 10000000000000000.0, "tiny": 1e-5, "fee": 7.0, "notes": "line\\nbreak \\u2028 📦 📦 \\u007f"}',
    '{"created_at": "soon", "paid_at": 17, "time": "2025-02-24 10:11+01:00", "ts": 1740355200}',
    '{"timestamp": 1740355200.0, "ts": "1740355201"}',
]

TIMES = [
    None,
    "",
    "2025",
    "2025-02-30",
    "0000-01-01",
    " 2025-02-24",
    "2025-02-24\n",
    "2025-2-24",
    "2025-02-24Z",
    "2025-02-24T24:00:00",
    "2025-02-24T10:11:60",
    "2025-02-24t10:11:12z",
    "2025-02-24T10:11:12.1234567Z",
    "2025-02-24T10:11:12+0100",
    "2025/02/24 10:11",
    "17403552000",
    "٢٠٢٥-02-24",
    "2025-02-24",
    "2025-02-24 10:11",
    "2025-02-24T10:11Z",
    "2025-02-24T00:11+01:00",
    "2025-02-24T23:50:00.5-00:30",
    "2025/02/24 10:11:12",
    "1740355200",
    "999999999",
    "2025-06-30T12:00:00Z",
]

TYPES = [
    *["order_created", "payment_succeeded", "shipment_updated"] * 4,
    *["order_updated", "refund_issued"] * 2,
    "ORDER_CREATED",
    "historical_order",
    "order_payment_failed",
    "Payment_Refunded",
    "ping",
    "",
    None,
]
VENDORS = [
    "vendor_a",
    "vendor_a",
    "vendor_b",
    "VENDOR_A",
    "historical_legacy",
    "",
    None,
]
ORDER_IDS = [
    *[HOT_ORDER_ID] * 20,
    *(f"ODD-{n}" for n in range(36)),
    " odd-1\t",
    "UNKNOWN",
    "unknown",
    "",
    " ",
    None,
]
AMOUNTS = [100, 100, 100, 250.5, 0.1, 0.2, 0, -40, None]
STATUSES = ["SUCCESS", "SUCCESS", "success", "FAILED", "Failed", " SUCCESS", None]
STAGES = ["CREATED", "picked_up", "IN_TRANSIT", "DELIVERED", "Delivered", "LOST"]


def generate_edge_case_tables():
    rng = random.Random(7)
    events = _generate_events(rng)
    return {
        "events_raw": events,
        "live_lines": _generate_live_lines(rng, events),
        "legacy_exports": _generate_exports(),
        "fx_lines": _generate_fx_lines(),
        **_generate_facts(rng),
    }


def _format_timestamp_randomly(rng, ts):
    variants = [
        f"{ts.isoformat()}Z",
        f"{(ts + timedelta(hours=1)).isoformat()}+01:00",
        str(ts),
    ]
    if not ts.microsecond:
        variants += [
            f"{ts:%Y/%m/%d %H:%M:%S}",
            str(int(ts.replace(tzinfo=UTC).timestamp())),
        ]
    return rng.choice(variants)


def _generate_event(rng, event_id):
    ts = START + rng.choice(OFFSETS) + rng.choice([timedelta(), timedelta(days=8)])
    payload = {
        "orderRef": rng.choice(ORDER_IDS),
        rng.choice(["amount", "amount", "amount_paid"]): rng.choice(AMOUNTS),
        "ccy": rng.choice(["NGN", "NGN", "usd", "GHS", None]),
        rng.choice(["payment_status", "payment_state"]): rng.choice(STATUSES),
        "shipment_status": rng.choice(STAGES),
        "email": rng.choice(
            [
                *(f"Buyer{n}@odd.example" for n in range(90)),
                "guest@checkout.example",
                None,
            ]
        ),
        "region": rng.choice(["North", "north", "Ürban", None]),
        "items": [
            {
                "sku": rng.choice(["A", "B", "C", "a", "Ω", None]),
                "qty": rng.choice([1, 1, 1, 2, None]),
                "price": 50,
            }
            for _ in range(rng.randrange(5))
        ],
    }
    return {
        "event_id": event_id,
        "event_type": rng.choice(TYPES),
        "event_time": (
            rng.choice(TIMES)
            if rng.random() < 0.1
            else _format_timestamp_randomly(rng, ts)
        ),
        "vendor": rng.choice(VENDORS),
        "payload": json.dumps(payload, ensure_ascii=rng.random() < 0.5),
        "ingested_at": (
            rng.choice(TIMES)
            if rng.random() < 0.1
            else _format_timestamp_randomly(rng, ts + rng.choice(OFFSETS))
        ),
    }


def _generate_events(rng):
    fixed_fields = {"event_time": "2025-02-24T09:00:00Z", "vendor": "vendor_a"}
    overrides = [
        *({} for _ in range(700)),
        *({"event_time": text, "event_type": "order_payment"} for text in TIMES),
        *(
            fixed_fields | {"payload": payload, "event_type": event_type}
            for payload in PAYLOADS
            for event_type in ("order_created", "payment_refund_shipment")
        ),
    ]
    return [
        _generate_event(rng, f"odd{rng.getrandbits(36):09x}") | override
        for override in overrides
    ]


def _to_json_line(event):
    members = [
        f'"{key}": {value or "null" if key == "payload" else json.dumps(value)}'
        for key, value in event.items()
    ]
    return "{" + ", ".join(members) + "}"


def _generate_live_lines(rng, raw_events):
    ids = [
        *["new-hot"] * 30,
        *(f"new-{n}" for n in range(60)),
        *(event["event_id"] for event in raw_events[:20]),
        "",
    ]
    partial_events = (
        {
            key: value
            for key, value in _generate_event(rng, rng.choice(ids)).items()
            if key == "event_id" or rng.random() < 0.85
        }
        for _ in range(300)
    )
    edge_case_events = raw_events[-2 * len(PAYLOADS) :]
    reformatted = (
        event | {"payload": (event["payload"] or "").replace(": ", ":")}
        for event in edge_case_events
    )
    lines = [
        *map(_to_json_line, partial_events),
        *(_to_json_line(event).replace("\r\n", " ") for event in reformatted),
        *(
            "",
            " \t",
            "\x0c",
            "null",
            "12",
            '"text"',
            "[{}]",
            "{}",
            '{"event_id": 5}',
            '{"event_id": null}',
        ),
        '{"event_id": "trailing"} {}',
        '{"event_id": "typed", "event_type": 5, "event_time": 1740355200, "vendor": 1.5, "ingested_at": true}',
        '{"event_id": 1, "event_id": "twice", "payload": {"amt": 1}, "payload": {"order": 12.0, "amt": 2.0}}',
        '{"event_id": "undone", "payload": {"amt": 1}, "payload": null, "vendor": "x", "vendor": {}}',
        *(
            _to_json_line(_generate_event(rng, f"quoted-{n}") | {"payload": text})
            for n, text in enumerate(('"{}"', r'"\u007B}"'))
        ),
        *(
            _to_json_line(_generate_event(rng, f"typed-{n}") | {"vendor": value})
            for n, value in enumerate((7, 7.0, True, [], {}))
        ),
        _to_json_line(_generate_event(rng, 12)),
        '{"event_id": "drifted", "vendor": null, "payload": {"brand_new": null, "brand_new": 1}}',
    ]
    paths = [
        "live_events/2025-04-01/odd.jsonl",
        "live_events/2025-05-10/a b/Ö.jsonl",
        "odd.jsonl",
        "odd.JSONL",
    ]
    return [
        {
            "file_path": rng.choice(paths[:3] if line_no > 300 else paths),
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, 1)
    ]


def _generate_exports():
    def is_non_null_json(text):
        try:
            return json.loads(text, parse_constant=int) is not None
        except (TypeError, ValueError):
            return False

    files = {
        "odd/refunds_all.json": "[\n"
        + ",\r\n".join(filter(is_non_null_json, PAYLOADS))
        + ", null, true]",
        "odd/shipments_again.json": '[{"order":{}}, {"paidAt": 5}, {"created_at": "", "paid_at": {"a": 1}}]',
        "payments_again.json": '[{"paidAt": 5}, {"paidAt": 5.0}]',
        "odd/orders_.json": " [ ] ",
        "odd/orders_x/skipped.json": "[{}]",
        "odd/Orders_skipped.json": "[{}]",
        "odd/back_orders_skipped.json": "[{}]",
    }
    invalid = [
        "",
        " ",
        "null",
        "3",
        '"[]"',
        "{}",
        "[{}",
        "[{}]]",
        "[{}] x",
        "[{}],[{}]",
        "[{},]",
        "[NaN]",
        "[{'a': 1}]",
    ]
    files |= {f"odd/orders_{index}.json": text for index, text in enumerate(invalid)}
    return [{"file_path": path, "file_text": text} for path, text in files.items()]


def _generate_fx_lines():
    lines = [
        *(
            "date,USDNGN",
            "date,usdngn",
            " ",
            "2025-02-24,9000.5",
            "2025-02-24,1",
            "2023-01-30,0007",
            "2027-03-01,5",
        ),
        *(
            "2025-02-30,5",
            "2025-01-30,0.0",
            "2025-01-30,-5",
            "2025-01-30,5.",
            "2025-01-30,5e2",
            "2025-01-30,5,",
        ),
        *("2025-01-30,5\r", " 2025-01-30,5", '"2025-01-30",5', "0000-01-30,5"),
    ]
    return [
        {"file_path": "rates/odd.csv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]


def _generate_facts(rng):
    def make_fact_row(order_id):
        ts = (
            datetime(2024, 11, 4, tzinfo=UTC)
            + rng.choice(OFFSETS)
            + rng.choice(OFFSETS[:20])
        )
        return {
            "order_id": order_id,
            "event_time": rng.choice([*[ts] * 15, None]),
            "amount": rng.choice([*AMOUNTS, *AMOUNTS, float("nan"), float("inf")]),
            "vendor": rng.choice(VENDORS),
        }

    def make_transaction_row(column, values):
        order_id = rng.choice([*ORDER_IDS, *["NOWHERE"] * 10])
        return {
            "event_id": f"odd{rng.getrandbits(36):09x}",
            **make_fact_row(order_id),
            column: rng.choice(values),
        }

    orders = [
        make_fact_row(order_id)
        for order_id in (
            HOT_ORDER_ID,
            "UNKNOWN",
            "",
            None,
            *(f"ODD-{n}" for n in range(1, 300)),
        )
    ]
    for order in orders[10:30]:
        order["event_time"] = (
            START + timedelta(days=8) + rng.choice(OFFSETS[-10:])
        ).replace(tzinfo=UTC)
    return {
        "wh_orders": orders,
        "wh_payments": [make_transaction_row("status", STATUSES) for _ in range(900)],
        "wh_refunds": [
            make_transaction_row(
                "reason", ["Damaged", " damaged\t", "", "UNKNOWN", None]
            )
            for _ in range(200)
        ],
    }

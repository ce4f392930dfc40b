"""Pure-Python reference implementation of the event parsing rules, used to verify Spark results."""

import hashlib
import json
import math
import re
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

INVALID_JSON = object()
ENVELOPE_FIELDS = (
    "event_id",
    "event_type",
    "event_time",
    "vendor",
    "payload",
    "ingested_at",
)
EVENT_KINDS = ("order", "payment", "refund", "shipment")
EXPORT_ORDER = ("order", "payment", "shipment", "refund")
STAGES = ("CREATED", "PICKED_UP", "IN_TRANSIT", "DELIVERED")
AMOUNT_KEYS = "totalAmount amountPaid amount refundAmount amt total"
EPOCH = datetime(1970, 1, 1)


def load_json(source):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(source, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID_JSON


def to_canonical_json(value):
    return json.dumps(value, sort_keys=True)


def parse_timestamp(source):
    if source is None or not source.isascii():
        return None
    if re.fullmatch(r"\d{9,10}", source):
        return EPOCH + timedelta(seconds=int(source))
    if re.fullmatch(r"\d{4}/\d\d/\d\d \d\d:\d\d:\d\d", source):
        source = source.replace("/", "-")
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d:[0-5]\d)?)?",
        source,
    ):
        return None
    try:
        ts = datetime.fromisoformat(source)
    except ValueError:
        return None
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def format_iso_timestamp(ts):
    return ts.strftime("%Y-%m-%dT%H:%M:%SZ")


def trim(source):
    return source.strip(" \t\r\n")


def get_nested_value(record, path):
    for key in path.split("."):
        record = record.get(key) if isinstance(record, dict) else None
    return record


def get_first_truthy_value(record, keys, default=None):
    values = (get_nested_value(record, key) for key in keys.split())
    return next(
        (value for value in values if value and value not in (math.inf, -math.inf)),
        default,
    )


def text(value):
    return str(value) if type(value) in (str, int) else None


def number(value):
    is_numeric = (
        type(value) in (int, float)
        or type(value) is str
        and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value)
    )
    return float(value) if is_numeric and math.isfinite(float(value)) else None


def known(order_id):
    return order_id not in (None, "", "UNKNOWN")


def truncate_to_day(ts):
    return ts and ts.date()


def truncate_to_month(ts):
    return ts and date(ts.year, ts.month, 1)


def date_range(start_date, end_date):
    return [
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def total(values):
    return math.fsum(value for value in values if value is not None)


def sum_or_none(values):
    non_null_values = [value for value in values if value is not None]
    return math.fsum(non_null_values) if non_null_values else None


def percentile(values, percent):
    return sorted(values)[-(-len(values) * percent // 100) - 1] if values else None


class Event:
    """An event envelope with its parsed payload and derived fields."""

    def __init__(self, **envelope):
        self.__dict__.update(dict.fromkeys(ENVELOPE_FIELDS) | envelope)
        parsed_payload = load_json(self.payload)
        self.body = parsed_payload if isinstance(parsed_payload, dict) else None
        self.is_object = self.body is not None
        self.time, self.arrived = parse_timestamp(self.event_time), parse_timestamp(
            self.ingested_at
        )
        self.day = truncate_to_day(self.time)
        self.sound = self.is_object and (
            self.event_time is None or self.time is not None
        )
        self.timed = self.is_object and self.time is not None
        normalized_type = (self.event_type or "").lower()
        self.kinds = [kind for kind in EVENT_KINDS if kind in normalized_type]
        self.creation = normalized_type in ("order_created", "historical_order")

        self.order_id = self._order_id() if self.is_object else None
        self.amount = self._field(number, AMOUNT_KEYS, 0)
        self.full_amount = self._field(number, f"{AMOUNT_KEYS} amount_paid", 0)
        self.status = self._field(text, "payment_status status state", "UNKNOWN")
        self.full_status = self._field(
            text, "payment_status status state payment_state", "UNKNOWN"
        )
        self.reason = self._field(text, "reason refund_reason", "UNKNOWN")
        self.stage = self._field(text, "shipment_status status state", "UNKNOWN")
        self.carrier = self._field(text, "carrier")
        self.tracking = self._field(text, "tracking tracking_code")
        self.change = self._field(text, "change change_type")
        self.method = self._field(text, "method channel paymentMethod")
        self.transaction_ref = self._field(text, "txRef transaction_id txn txnId")
        self.region = self._field(text, "region geo.region state")
        self.currency = (
            self._field(text, "currency currencyCode ccy") or ""
        ).upper() or None
        self.email = (
            trim(
                self._field(text, "customer.email buyer.email buyerEmail email") or ""
            ).lower()
            or None
        )
        raw_items = get_first_truthy_value(
            self.body, "items line_items refunded_items items_refunded"
        )
        self.items = [
            SimpleNamespace(
                sku=text(get_first_truthy_value(raw_item, "sku productSku")),
                qty=number(get_first_truthy_value(raw_item, "qty quantity")),
                price=number(
                    get_first_truthy_value(raw_item, "price unit_price amount")
                ),
            )
            for raw_item in (raw_items if isinstance(raw_items, list) else [])
        ]
        self.skus = {item.sku for item in self.items} - {None}
        self.successful = (
            "payment" in self.kinds and (self.full_status or "").lower() == "success"
        )
        self.known_stage = (
            "shipment" in self.kinds and (self.stage or "").upper() in STAGES
        )
        self.delivery = self.known_stage and self.stage.upper() == "DELIVERED"

    def _field(self, convert, keys, default=None):
        return (
            convert(get_first_truthy_value(self.body, keys, default))
            if self.is_object
            else None
        )

    def _order_id(self):
        key = next(
            (key for key in ("order_id", "orderRef", "order") if key in self.body), None
        )
        value = self.body.get(key, "UNKNOWN")
        return text(
            get_nested_value(value, "id")
            if key == "order" and isinstance(value, dict)
            else value
        )

    @property
    def envelope(self):
        return {name: getattr(self, name) for name in ENVELOPE_FIELDS}


def read_line(line):
    """Parse a live line and classify it in ``verdict``; for events, also set ``sent`` (fields present) and ``event``."""
    value = load_json(line["line_text"])
    parsed = SimpleNamespace(**line, verdict="event", sent=None, event=None)
    if not trim(parsed.line_text):
        parsed.verdict = "blank"
    elif value is INVALID_JSON:
        parsed.verdict = "bad_json"
    elif not isinstance(value, dict):
        parsed.verdict = "not_object"
    elif not isinstance(value.get("event_id"), str):
        parsed.verdict = "no_event_id"
    else:
        parsed.sent = {
            name: text(value[name]) for name in ENVELOPE_FIELDS if name in value
        }
        if value.get("payload") is not None:
            parsed.sent["payload"] = json.dumps(value["payload"])
        parsed.event = Event(**parsed.sent)
    return parsed


def get_latest_order_events(events):
    """Return the latest valid order event for each order ID."""
    events_by_order = group_by(
        (e for e in events if e.sound and "order" in e.kinds), lambda e: e.order_id
    )
    return {
        order_id: max(
            group, key=lambda e: (e.event_time is None, e.event_time or "", e.event_id)
        )
        for order_id, group in events_by_order.items()
    }


def compute_daily_totals(orders):
    """Aggregate current orders into ``(day, vendor, non-null order ID count, revenue)`` rows."""
    return [
        (
            *key,
            sum(o.order_id is not None for o in group),
            sum_or_none(o.amount for o in group),
        )
        for key, group in group_by(orders, lambda o: (o.day, o.vendor)).items()
    ]


class ReferenceDataset:
    """The Parquet tables in a data directory, read without Spark."""

    def __init__(self, path):
        self.path = str(path)

    def table(self, name):
        return pq.read_table(f"{self.path}/{name}.parquet").to_pylist()

    @cached_property
    def events(self):
        return [Event(**row) for row in self.table("events_raw")]

    def sound(self, kind):
        return [e for e in self.events if e.sound and kind in e.kinds]

    def timed(self, kind=None):
        return [e for e in self.events if e.timed and (kind is None or kind in e.kinds)]

    def timelines(self, kind=None):
        """Group timestamped events by known order ID, sorted by event time and then event ID."""
        events = sorted(
            (e for e in self.timed(kind) if known(e.order_id)),
            key=lambda e: (e.time, e.event_id),
        )
        return group_by(events, lambda e: e.order_id)

    @cached_property
    def placed(self):
        """The earliest creation event for each known order ID."""
        first_creations = (
            next((e for e in events if e.creation), None)
            for events in self.timelines().values()
        )
        return [e for e in first_creations if e]

    @cached_property
    def lines(self):
        rows = sorted(
            self.table("live_lines"), key=lambda row: (row["file_path"], row["line_no"])
        )
        return [read_line(row) for row in rows if row["file_path"].endswith(".jsonl")]

    @cached_property
    def event_lines(self):
        return [line for line in self.lines if line.event]

    @cached_property
    def exports(self):
        """A ``(path, kind, parsed JSON)`` tuple for each legacy export file."""
        parsed_exports = []
        for row in self.table("legacy_exports"):
            file_name = row["file_path"].rpartition("/")[2]
            for kind in EVENT_KINDS:
                if file_name.startswith(f"{kind}s_") and file_name.endswith(".json"):
                    parsed_exports.append(
                        (row["file_path"], kind, load_json(row["file_text"]))
                    )
        return parsed_exports

    @staticmethod
    def quote(line_text):
        match = re.fullmatch(
            r"([0-9]{4}-[0-9]{2}-[0-9]{2}),([0-9]+(?:\.[0-9]+)?)", line_text
        )
        is_valid = match and parse_timestamp(match[1]) and float(match[2]) > 0
        return (parse_timestamp(match[1]).date(), float(match[2])) if is_valid else None

    @cached_property
    def quotes(self):
        return sorted(
            filter(
                None, (self.quote(row["line_text"]) for row in self.table("fx_lines"))
            )
        )

    def rate_on(self, day):
        """Return the date and rate of the latest FX quote as of ``day``."""
        return next(
            (quote for quote in reversed(self.quotes) if quote[0] <= day), (None, None)
        )

    def naira(self, event):
        fx_rate = {"NGN": 1, "USD": self.rate_on(event.day)[1]}.get(event.currency)
        return (
            None
            if fx_rate is None or event.full_amount is None
            else event.full_amount * fx_rate
        )

    def _fact(self, name):
        rows = [SimpleNamespace(**row) for row in self.table(name)]
        for row in rows:
            row.time = row.event_time and row.event_time.replace(tzinfo=None)
            row.day, row.amount = truncate_to_day(row.time), number(row.amount)
            row.successful = (getattr(row, "status", None) or "").lower() == "success"
        return rows

    @cached_property
    def orders(self):
        return self._fact("wh_orders")

    @cached_property
    def payments(self):
        return self._fact("wh_payments")

    @cached_property
    def refunds(self):
        return self._fact("wh_refunds")

    def stored(self):
        """Return a mutable copy of the raw store as envelopes keyed by event ID."""
        return {e.event_id: e.envelope for e in self.events}

    def legacy_envelopes(self, run_ts):
        envelopes = {}
        for _, kind, records in sorted(
            self.exports, key=lambda export: EXPORT_ORDER.index(export[1])
        ):
            for record in records if isinstance(records, list) else ():
                if isinstance(record, dict):
                    event_id = hashlib.sha256(
                        to_canonical_json(record).encode()
                    ).hexdigest()
                    event_time = text(
                        get_first_truthy_value(
                            record, "created_at paid_at paidAt refundedAt", run_ts
                        )
                    )
                    values = (
                        event_id,
                        f"historical_{kind}",
                        event_time,
                        "historical_legacy",
                        json.dumps(record),
                        run_ts,
                    )
                    envelopes[event_id] = dict(zip(ENVELOPE_FIELDS, values))
        return envelopes

    def apply_lines(self, store):
        for line in self.event_lines:
            store.setdefault(
                line.event.event_id, dict.fromkeys(ENVELOPE_FIELDS)
            ).update(line.sent)
        return [Event(**envelope) for envelope in store.values()]

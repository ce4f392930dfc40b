"""Mappings from vendor-specific payload keys to business fields.

Extraction has two steps so that each is evaluated once per row: ``choose`` selects a variant from the
field's candidate keys, and ``convert`` casts it. When a vendor renames a key, add the new key here.
"""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from tallyhouse.functions import json_values
from tallyhouse.functions.text import WHITE_SPACE, sql_string
from tallyhouse.functions.times import parse_timestamp_sql
from tallyhouse.functions.vocabulary import UNKNOWN


@dataclass(frozen=True)
class Field(ABC):
    """A payload field that resolves to the first non-empty value among ``keys``. Nested keys use dot notation.

    ``default`` applies when every key is missing or empty; a selected value of the wrong type yields null.
    With ``by_presence``, the first key that exists is selected even if its value is empty.
    """

    keys: tuple[str, ...]
    default: str | float | None = None
    by_presence: bool = False

    def __post_init__(self):
        for key in self.keys:
            if not re.fullmatch(r"[\w -]+(\.[\w -]+)*", key):
                raise ValueError(f"unsupported payload key: {key!r}")

    @property
    def top_level_keys(self) -> list[str]:
        return [key.partition(".")[0] for key in self.keys]

    def extended(self, *keys: str) -> Self:
        """Return a copy of this field with ``keys`` appended as fallbacks."""
        return replace(self, keys=self.keys + keys)

    def choose(self, members: str) -> str:
        """Return SQL that selects the field's variant from the struct of top-level values, or null if none matches."""
        return f"coalesce({', '.join(self._unless_skipped(_value_at(members, key)) for key in self.keys)})"

    def convert(self, variant: str) -> str:
        """Return SQL that casts the result of :meth:`choose`, using the default if nothing was selected."""
        if self.default is None:
            return self.typed(variant)
        default = (
            sql_string(self.default)
            if isinstance(self.default, str)
            else f"double({self.default})"
        )
        return f"IF({variant} IS NULL, {default}, {self.typed(variant)})"

    @abstractmethod
    def typed(self, variant: str) -> str:
        """Return SQL that casts the selected variant to the field's type."""

    def _unless_skipped(self, value: str) -> str:
        return value if self.by_presence else json_values.null_if_empty(value)


def _value_at(members: str, key: str) -> str:
    root_key, *nested_keys = key.split(".")
    return reduce(json_values.member, nested_keys, f"{members}.`{root_key}`")


class Text(Field):
    """A string field that accepts JSON strings and integers."""

    def typed(self, variant: str) -> str:
        return json_values.as_text(variant)


class Number(Field):
    """A numeric field that accepts JSON numbers and numeric strings."""

    def typed(self, variant: str) -> str:
        return json_values.as_number(variant)

    def _unless_skipped(self, value: str) -> str:
        return (
            value if self.by_presence else json_values.null_if_empty_or_infinite(value)
        )


class Code(Field):
    """A case-insensitive string field, normalized to uppercase."""

    def typed(self, variant: str) -> str:
        return f"upper({json_values.as_text(variant)})"


class Email(Field):
    """An email field, trimmed and lowercased. Blank values become null."""

    def typed(self, variant: str) -> str:
        return f"nullif(lower(btrim({json_values.as_text(variant)}, {sql_string(WHITE_SPACE)})), '')"


class Items(Field):
    """An array of ``ITEM_FIELDS`` structs. Non-array values yield an empty array."""

    def typed(self, variant: str) -> str:
        keys = [key for field in ITEM_FIELDS.values() for key in field.top_level_keys]
        elements = f"try_cast({variant} AS ARRAY<{json_values.members_type(keys)}>)"
        raw_fields = ", ".join(
            f"'{name}', {field.choose('item')}" for name, field in ITEM_FIELDS.items()
        )
        typed_fields = ", ".join(
            f"'{name}', {field.convert(f'item.{name}')}"
            for name, field in ITEM_FIELDS.items()
        )
        raw_items = f"transform({elements}, item -> named_struct({raw_fields}))"
        return f"coalesce(transform({raw_items}, item -> named_struct({typed_fields})), array())"

    def _unless_skipped(self, value: str) -> str:
        # Check the size first, because serializing the whole array just to test for emptiness is slow.
        length = f"size(try_cast({value} AS ARRAY<BOOLEAN>))"
        return f"IF({length} > 0, {value}, {json_values.null_if_empty(value)})"


class Elements(Items):
    """An array of elements serialized as JSON strings, regardless of their schema. Non-array values yield null."""

    def typed(self, variant: str) -> str:
        return f"transform(try_cast({variant} AS ARRAY<VARIANT>), element -> to_json(element))"


class FirstTime(Field):
    """A ``struct(key, time)`` for the first key with a parseable timestamp, or null if there is none."""

    def choose(self, members: str) -> str:
        pairs = ", ".join(
            f"struct('{key}' AS key, {_value_at(members, key)} AS value)"
            for key in self.keys
        )
        return f"filter(array({pairs}), found -> found.value IS NOT NULL)"

    def typed(self, variant: str) -> str:
        texts = f"transform({variant}, found -> struct(found.key AS key, {json_values.as_text('found.value')} AS text))"
        parsed = f"transform({texts}, found -> struct(found.key AS key, {parse_timestamp_sql('found.text')} AS time))"
        return f"get(filter({parsed}, found -> found.time IS NOT NULL), 0)"


# Vendor key names for each field, in order of precedence.
AMOUNT = Number(
    ("totalAmount", "amountPaid", "amount", "refundAmount", "amt", "total"), default=0.0
)
STATUS = Text(("payment_status", "status", "state"), default=UNKNOWN)

# Renamed keys that the fact tables don't read until they are backfilled.
RENAMED_AMOUNT_KEYS = ("amount_paid",)
RENAMED_STATUS_KEYS = ("payment_state",)

FIELDS: dict[str, Field] = {
    "order_id": Text(
        ("order_id", "orderRef", "order.id", "order"), default=UNKNOWN, by_presence=True
    ),
    "amount": AMOUNT,
    "full_amount": AMOUNT.extended(*RENAMED_AMOUNT_KEYS),
    "status": STATUS,
    "full_status": STATUS.extended(*RENAMED_STATUS_KEYS),
    "reason": Text(("reason", "refund_reason"), default=UNKNOWN),
    "stage": Text(("shipment_status", "status", "state"), default=UNKNOWN),
    "carrier": Text(("carrier",)),
    "tracking": Text(("tracking", "tracking_code")),
    "change": Text(("change", "change_type")),
    "currency": Code(("currency", "currencyCode", "ccy")),
    "method": Text(("method", "channel", "paymentMethod")),
    "transaction_ref": Text(("txRef", "transaction_id", "txn", "txnId")),
    "email": Email(("customer.email", "buyer.email", "buyerEmail", "email")),
    "region": Text(("region", "geo.region", "state")),
    "items": Items(("items", "line_items", "refunded_items", "items_refunded")),
    "own_time": FirstTime(
        (
            "created_at",
            "paid_at",
            "paidAt",
            "refundedAt",
            "created",
            "refunded_at",
            "updatedAt",
            "updated_at",
            "updateTime",
            "update_time",
            "time",
            "timestamp",
            "ts",
            "order.ts",
        )
    ),
}

ITEM_FIELDS: dict[str, Field] = {
    "sku": Text(("sku", "productSku")),
    "qty": Number(("qty", "quantity")),
    "price": Number(("price", "unit_price", "amount")),
}

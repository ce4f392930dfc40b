"""Transformations from resolved events to the order, payment, refund and shipment fact tables."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from tallyhouse.functions.fields import Field
from tallyhouse.functions.vocabulary import has_kind, has_known_order, is_creation
from tallyhouse.operators.normalize import is_valid_event, resolve_events, timed
from tallyhouse.operators.picking import first_per_key, last_per_key
from tallyhouse.schemas import (
    ENVELOPE_COLUMNS,
    FACT_ORDERS,
    FACT_PAYMENTS,
    FACT_REFUNDS,
    FACT_SHIPMENTS,
    TableSpec,
)


class FactRoute(NamedTuple):
    """A fact table's source event kind and its mapping from column names to payload fields."""

    kind: str
    fields: dict[str, str]


FACT_ROUTES = {
    FACT_ORDERS.name: FactRoute("order", {"order_id": "order_id", "amount": "amount"}),
    FACT_PAYMENTS.name: FactRoute(
        "payment", {"order_id": "order_id", "amount": "amount", "status": "status"}
    ),
    FACT_REFUNDS.name: FactRoute(
        "refund", {"order_id": "order_id", "amount": "amount", "reason": "reason"}
    ),
    FACT_SHIPMENTS.name: FactRoute(
        "shipment", {"order_id": "order_id", "carrier": "carrier", "status": "stage"}
    ),
}


def filter_events_for_facts(events: DataFrame, *facts: TableSpec) -> DataFrame:
    """Return the events routed to at least one of ``facts``."""
    return events.filter(has_kind(*(FACT_ROUTES[fact.name].kind for fact in facts)))


def resolve_for_facts(
    events: DataFrame,
    *facts: TableSpec,
    payment_fields: Mapping[str, Field] | None = None,
) -> DataFrame:
    """Resolve the fields required by ``facts`` in one pass. Only invalid events keep their payload, for quarantine.

    ``payment_fields`` override the default fields for the payment fact only, so they get separate, prefixed columns.
    """
    fields = dict.fromkeys(
        field for fact in facts for field in FACT_ROUTES[fact.name].fields.values()
    )
    payment_overrides = {
        f"{FACT_PAYMENTS.name}_{name}": field
        for name, field in (payment_fields or {}).items()
    }
    return drop_valid_payloads(resolve_events(events, *fields, **payment_overrides))


def drop_valid_payloads(resolved: DataFrame) -> DataFrame:
    """Null out the quarantine-only columns of valid events, which account for most of their size."""
    return resolved.withColumns(
        {
            name: when(~is_valid_event(), col(name))
            for name in ("payload", "ingested_at")
        }
    )


def select_fact_rows(resolved: DataFrame, fact: TableSpec) -> DataFrame:
    """Select the fact's declared columns, with one row per valid event, or per order id for the order fact."""
    fact_events = (
        current_order_events(resolved)
        if fact == FACT_ORDERS
        else filter_events_for_facts(resolved, fact).filter(is_valid_event())
    )
    source_cols = FACT_ROUTES[fact.name].fields | {"event_time": "occurred_at"}
    source_cols |= {
        name: override_col
        for name in fact.names
        if (override_col := f"{fact.name}_{name}") in resolved.columns
    }
    return fact_events.select(
        *(source_cols.get(name, name) for name in fact.names)
    ).toDF(*fact.names)


def build_fact(events: DataFrame, fact: TableSpec) -> DataFrame:
    """Build a single fact table directly from raw events."""
    return select_fact_rows(
        resolve_for_facts(filter_events_for_facts(events, fact), fact), fact
    )


def money_columns() -> list[Column | str]:
    """Return the columns for listing payments and refunds together, with the status or reason as ``label``."""
    return [
        "event_id",
        "order_id",
        "event_time",
        "amount",
        coalesce("status", "reason").alias("label"),
        "vendor",
    ]


def rejected_events(resolved: DataFrame) -> DataFrame:
    """Return the envelope columns and rejection reason of each invalid event, for quarantine."""
    return resolved.filter(~is_valid_event()).select(
        *ENVELOPE_COLUMNS, col("problem").alias("reason")
    )


def order_event_rank() -> Column:
    """Return the sort key that ranks an order's current event highest.

    Events are compared by their *raw* time string, and a null time ranks highest. Published revenue
    figures depend on this rule, so mixed time formats are deliberately not normalized.
    """
    return struct(isnull("event_time"), "event_time", "event_id")


def current_order_events(resolved: DataFrame) -> DataFrame:
    """Return the current valid order event per order id. Null and UNKNOWN are each treated as a single id."""
    candidates = filter_events_for_facts(resolved, FACT_ORDERS).filter(is_valid_event())
    projected = candidates.select(
        "order_id", "event_id", "event_time", "occurred_at", "amount", "vendor"
    )
    return last_per_key(projected, ["order_id"], [order_event_rank()])


def get_placed_orders(events: DataFrame, *fields: str) -> DataFrame:
    """Return ``order_id``, ``occurred_at``, ``vendor`` and payload ``fields`` of each known order as first created.

    Updates and later creation events are ignored.
    """
    creation_events = timed(events.filter(is_creation()), "order_id", *fields).filter(
        has_known_order()
    )
    projected = creation_events.select(
        "order_id", "occurred_at", "event_id", "vendor", *fields
    )
    return first_per_key(projected, ["order_id"], ["occurred_at", "event_id"]).drop(
        "event_id"
    )

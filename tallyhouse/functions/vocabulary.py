"""Constants and predicates for event types, order IDs, statuses and shipment stages.

The predicates use the standard event column names and never evaluate to null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    element_at,
    equal_null,
    expr,
    lit,
    lower,
    upper,
    when,
)

KINDS = ("order", "payment", "refund", "shipment")
CREATION_TYPES = ("order_created", "historical_order")
# Shipment stages, in lifecycle order.
STAGES = ("CREATED", "PICKED_UP", "IN_TRANSIT", "DELIVERED")
DELIVERED = STAGES[-1]
LIVE_VENDORS = ("vendor_a", "vendor_b", "vendor_c")
LEGACY_VENDOR = "historical_legacy"
UNKNOWN = "UNKNOWN"
# Placeholder that upstream systems send when the order ID is missing.
DEFAULT_ORDER_ID = "ORD-240101-00000000"


def has_kind(*kinds: str) -> Column:
    """Check whether ``event_type`` contains any of ``kinds``, ignoring case. An event may match several or none."""
    condition = " OR ".join(f"event_type ILIKE '%{kind}%'" for kind in kinds)
    return expr(f"event_type IS NOT NULL AND ({condition})")


def matching_kinds(*kinds: str) -> Column:
    """Return an array of the ``kinds`` that the event matches."""
    return array_remove(
        array(*(when(has_kind(kind), kind).otherwise("") for kind in kinds)), ""
    )


def is_creation() -> Column:
    """Check whether the event creates an order rather than updating one."""
    return lower("event_type").isin(*CREATION_TYPES).eqNullSafe(True)


def is_legacy() -> Column:
    """Check whether the event came from the legacy system's exports."""
    return equal_null("vendor", lit(LEGACY_VENDOR))


def has_known_order() -> Column:
    """Check that ``order_id`` is not null, empty or the ``UNKNOWN`` placeholder."""
    return expr(f"order_id IS NOT NULL AND order_id NOT IN ('', '{UNKNOWN}')")


def is_success(status: Column | str) -> Column:
    """Check whether a payment ``status`` is ``success``, ignoring case."""
    return lower(status).eqNullSafe("success")


def is_successful_payment() -> Column:
    """Check whether the event is a payment with a successful ``full_status``. Event type alone is not sufficient."""
    return has_kind("payment") & is_success("full_status")


def is_delivery() -> Column:
    """Check whether the event is a shipment update whose ``stage`` is ``DELIVERED``."""
    return has_kind("shipment") & upper("stage").eqNullSafe(DELIVERED)


def stage_number(stage: Column | str) -> Column:
    """Return the 1-based position of ``stage`` in ``STAGES``, 0 if it is unrecognized, or null if it is null."""
    return array_position(lit(list(STAGES)), upper(stage)).cast("int")


def stage_name(position: Column) -> Column:
    """Return the stage name at a 1-based ``position``. Inverse of :func:`stage_number`."""
    return element_at(lit(list(STAGES)), position)

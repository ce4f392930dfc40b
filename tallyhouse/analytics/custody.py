"""Parcel chain of custody, derived from carrier handover reports because live payloads omit the carrier.

Tracking numbers and carrier names are trimmed and uppercased, both for comparison and in the output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnotnull,
    lit,
    max_by,
    nullif,
    upper,
    when,
)

from tallyhouse.functions.text import trimmed
from tallyhouse.functions.vocabulary import has_kind
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.normalize import timed
from tallyhouse.operators.running import (
    Lead,
    LastNonNull,
    Lag,
    CumulativeSum,
    with_running_values,
)

# Placeholder that carriers report for an unreadable tracking number.
NO_LABEL = "NO-LABEL"


def get_valid_handovers(handovers: DataFrame) -> DataFrame:
    """Deduplicate handovers by ``tracking`` and ``handed_at``, keeping the ``carrier`` that sorts first.

    Reports without a usable tracking number, carrier or timestamp cannot establish custody and are dropped.
    """
    return (
        handovers.select(
            _normalize_code("tracking"), _normalize_code("carrier"), "handed_at"
        )
        .filter(col("tracking") != NO_LABEL)
        .dropna()
        .groupBy("tracking", "handed_at")
        .agg(F.min("carrier").alias("carrier"))
    )


def build_custody_legs(handovers: DataFrame) -> DataFrame:
    """Return each parcel's custody intervals, numbered by ``leg``. The last leg has a null ``passed_on_at``.

    Consecutive reports from the same carrier form one leg; a return to an earlier carrier starts a new leg.
    """
    offset_specs = {"before": Lag("carrier"), "next_at": Lead("handed_at")}
    leg_specs = {"leg": CumulativeSum((~equal_null("before", "carrier")).cast("long"))}
    return (
        with_running_values(
            get_valid_handovers(handovers),
            ["tracking"],
            ["handed_at"],
            offset_specs,
            leg_specs,
        )
        .groupBy("tracking", "leg", "carrier")
        .agg(
            F.min("handed_at").alias("taken_at"),
            max_by("next_at", "handed_at").alias("passed_on_at"),
        )
    )


def resolve_shipment_carriers(events: DataFrame, handovers: DataFrame) -> DataFrame:
    """Resolve each timestamped shipment event's ``carrier`` from its payload, or else by an as-of handover lookup.

    ``known_from`` is ``payload``, ``handover``, or null if unresolved. Events and handovers are unioned and
    forward-filled instead of joined, which avoids a row explosion on hot tracking numbers.
    """
    shipments = timed(
        events.filter(has_kind("shipment")), "tracking", "stage", "carrier"
    ).select(
        "event_id",
        _normalize_code("tracking"),
        "occurred_at",
        "stage",
        _normalize_code("carrier").alias("named"),
    )
    reports = get_valid_handovers(handovers).withColumnRenamed(
        "handed_at", "occurred_at"
    )
    # Handover reports have a null event id, so they sort before events with the same timestamp.
    timeline = with_running_values(
        union_all(shipments, reports),
        ["tracking"],
        ["occurred_at", "event_id"],
        {"reported": LastNonNull("carrier")},
    )
    return timeline.filter("event_id IS NOT NULL").select(
        "event_id",
        "tracking",
        col("occurred_at").alias("event_time"),
        "stage",
        coalesce("named", "reported").alias("carrier"),
        when(isnotnull("named"), "payload")
        .when(isnotnull("reported"), "handover")
        .alias("known_from"),
    )


def _normalize_code(col_name: str) -> Column:
    return nullif(upper(trimmed(col_name)), lit("")).alias(col_name)

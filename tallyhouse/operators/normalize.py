"""Normalization of raw events into typed columns, across vendor-specific keys and time formats.

An event is *valid* if its payload is a JSON object and its event time is parseable or null. :func:`sound`
returns all valid events, and :func:`timed` returns only those that have a timestamp.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, isnull, map_keys

from tallyhouse.functions import json_values
from tallyhouse.functions.fields import FIELDS, Field
from tallyhouse.functions.times import parse_timestamp


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive ``columns`` so that downstream filters don't recompute them.

    Predicate pushdown inlines a projection's expressions into the filter, which would parse the same
    JSON once per reference. Filters on a generator's output can't be pushed below it, so the columns
    are passed through a generator. Filters on other columns are still pushed down to the scan.
    """
    if not columns:
        return df
    names = ", ".join(columns)
    return df.withColumns(columns).selectExpr(
        f"* EXCEPT ({names})", f"inline(array(struct({names})))"
    )


def with_json_members(df: DataFrame, json_col: str, keys: Iterable[str]) -> DataFrame:
    """Add ``_members``, a struct of the variant values of ``keys``; null unless ``json_col`` is a JSON object."""
    parsed = df.withColumn("_members", expr(json_values.parse_guarded(json_col)))
    return parsed.withColumn(
        "_members", expr(json_values.members("_members", json_col, keys))
    )


def with_payload_fields(
    df: DataFrame, *field_names: str, **custom_fields: Field
) -> DataFrame:
    """Add ``is_object``, the named payload fields from ``FIELDS``, and any ``custom_fields``.

    The ``payload`` column is parsed once and only the required keys are read. All fields are null
    unless the payload is a JSON object.
    """
    fields = {name: FIELDS[name] for name in field_names} | custom_fields
    keys = [key for field in fields.values() for key in field.top_level_keys]
    raw_exprs = {name: expr(field.choose("_members")) for name, field in fields.items()}
    typed_exprs = {
        name: expr(f"IF(is_object, {field.convert(name)}, NULL)")
        for name, field in fields.items()
    }
    # Codegen emits a separate method for each step. A combined method can be too large for the JVM to compile.
    preprocessed = compute_once(
        df, _exact=expr(json_values.with_exact_integers("payload"))
    )
    extracted = compute_once(
        with_json_members(preprocessed, "_exact", keys),
        is_object=isnotnull("_members"),
        **raw_exprs,
    )
    return compute_once(extracted.drop("_exact", "_members"), **typed_exprs)


def with_payload_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose payload is a JSON object, and add its distinct top-level ``keys``."""
    # Only the keys are needed, so read the values as a type that fails fast on a mismatch.
    return (
        with_payload_entries(df, "STRUCT<_: INT>")
        .withColumn("keys", map_keys("entries"))
        .drop("entries")
    )


def with_payload_entries(df: DataFrame, value_type: str = "VARIANT") -> DataFrame:
    """Keep rows whose payload is a JSON object, and add ``entries``, a map of its top-level keys and values."""
    parsed = df.withColumn("entries", expr(json_values.parse_guarded("payload")))
    entries = expr(json_values.entries("entries", "payload", value_type))
    return compute_once(parsed, entries=entries).filter("entries IS NOT NULL")


def with_timestamps(df: DataFrame, **source_cols: str) -> DataFrame:
    """Add timestamps parsed from string columns, e.g. ``with_timestamps(events, arrived_at="ingested_at")``."""
    return compute_once(
        df,
        **{
            name: parse_timestamp(source_col)
            for name, source_col in source_cols.items()
        },
    )


def resolve_events(
    events: DataFrame, *field_names: str, **custom_fields: Field
) -> DataFrame:
    """Add ``occurred_at``, the requested payload fields, and a ``problem`` code that is null for valid events."""
    validation_error = expr(
        """CASE WHEN NOT is_object THEN 'bad_payload'
                WHEN event_time IS NOT NULL AND occurred_at IS NULL THEN 'bad_time' END"""
    )
    return with_payload_fields(
        with_timestamps(events, occurred_at="event_time"), *field_names, **custom_fields
    ).withColumn("problem", validation_error)


def is_valid_event() -> Column:
    """Return a predicate matching resolved events that passed validation."""
    return isnull("problem")


def sound(events: DataFrame, *field_names: str, **custom_fields: Field) -> DataFrame:
    """Resolve events and return only the valid ones."""
    return resolve_events(events, *field_names, **custom_fields).filter(
        is_valid_event()
    )


def timed(events: DataFrame, *field_names: str, **custom_fields: Field) -> DataFrame:
    """Return valid events that have a timestamp, with ``occurred_at`` and the requested payload fields."""
    timestamped = with_timestamps(events, occurred_at="event_time").filter(
        "occurred_at IS NOT NULL"
    )
    return with_payload_fields(timestamped, *field_names, **custom_fields).filter(
        "is_object"
    )

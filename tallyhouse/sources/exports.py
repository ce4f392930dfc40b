"""Parse the legacy system's export files, each a single JSON array of records, into events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    element_at,
    exists,
    expr,
    get,
    inline,
    isnull,
    lit,
    regexp_extract,
    struct,
    to_json,
    transform,
    when,
)

from tallyhouse.functions import json_values
from tallyhouse.functions.content_ids import canonical_json, record_id
from tallyhouse.functions.fields import Text
from tallyhouse.functions.vocabulary import LEGACY_VENDOR
from tallyhouse.operators.normalize import with_payload_fields
from tallyhouse.session import task_slots
from tallyhouse.sources import json_arrays

# Maps file name prefix to event type. A record that appears in several exports takes the type listed last.
EXPORT_TYPES = {
    "orders": "historical_order",
    "payments": "historical_payment",
    "shipments": "historical_shipment",
    "refunds": "historical_refund",
}

# The keys that may hold a legacy record's event time, in order of precedence.
RECORD_TIME_KEYS = ("created_at", "paid_at", "paidAt", "refundedAt")

_FILE_NAME_PATTERN = r"(?:^|/)([a-z]+)_[^/]*\.json\z"


def filter_export_files(files: DataFrame) -> DataFrame:
    """Filter to export files and add ``export_no``, the 1-based index of their type in ``EXPORT_TYPES``."""
    export_no = array_position(
        lit(list(EXPORT_TYPES)), regexp_extract("file_path", _FILE_NAME_PATTERN, 1)
    )
    return files.withColumn("export_no", export_no.cast("int")).filter("export_no > 0")


def split_exports(files: DataFrame) -> DataFrame:
    """Explode exports into elements with a 1-based ``position``. A non-array file yields one row at position 0.

    ``reason`` is null for a valid record, otherwise ``bad_json``, ``not_array`` or ``not_object``. A file may be
    passed as several chunks, one per row, if ``elements_before`` gives each chunk's element offset.
    """

    def classify_element(text: Column, index: Column) -> Column:
        value = get(get("variants", 0), index)
        is_record = (
            ~col("may_have_strays")
            | value.try_cast(json_values.members_type(())).isNotNull()
        )
        position = _element_offset(files) + index + 1
        record = _element_struct(position, lit(None), text)
        rejected = _element_struct(position, lit("not_object"), to_json(value))
        return when(is_record, record).otherwise(rejected)

    # Parse element by element, since a whole file may exceed the variant size limit.
    # Parsing as strings preserves number formatting but unquotes string elements. Only files that may contain
    # non-objects are therefore reparsed as variants, which distinguish an object from a string containing one.
    lacks_brace = exists(
        get("texts", 0), lambda text: text.isNull() | ~text.startswith("{")
    )
    has_quoted_brace = col("file_text").contains('"{') | col("file_text").contains(
        r'"\u007'
    )
    is_array = json_arrays.is_array("texts", "file_text")
    is_json = expr(
        json_values.is_json(json_values.parse_guarded("file_text"), "file_text")
    )
    rejected_file = _element_struct(
        lit(0), when(is_json, "not_array").otherwise("bad_json"), col("file_text")
    )
    elements = when(is_array, transform(get("texts", 0), classify_element)).otherwise(
        array(rejected_file)
    )
    return (
        filter_export_files(files)
        .withColumn("texts", json_arrays.parse_with_checksum("file_text"))
        .withColumn("may_have_strays", lacks_brace | has_quoted_brace)
        .withColumn(
            "variants",
            when(
                col("may_have_strays"),
                json_arrays.parse_with_checksum("file_text", "VARIANT"),
            ),
        )
        .select("file_path", "export_no", inline(elements))
    )


def get_rejected_records(elements: DataFrame) -> DataFrame:
    """Return quarantine rows for invalid files and non-object elements."""
    return elements.filter("reason IS NOT NULL").select(
        "file_path", "position", "reason", "text"
    )


def count_records_per_file(files: DataFrame, elements: DataFrame) -> DataFrame:
    """Count the valid ``records`` and ``rejected`` rows per export file, including empty exports."""
    counts = elements.groupBy("file_path").agg(
        count_if(isnull("reason")).alias("records"), count("reason").alias("rejected")
    )
    first_chunks = filter_export_files(files).filter(_element_offset(files) == 0)
    export_files = first_chunks.select("file_path", _event_type().alias("event_type"))
    return export_files.join(counts, "file_path", "left").fillna(0)


def records_to_events(elements: DataFrame, run_timestamp: str) -> DataFrame:
    """Deduplicate records and convert them to events with content-based ids.

    The event time defaults to ``run_timestamp`` for records without a timestamp.
    """
    records = (
        elements.filter("reason IS NULL")
        # Repartition to avoid skew: one file may hold a large share of all records.
        .repartition(task_slots(elements.sparkSession), "file_path", "position")
        .select(canonical_json("text").alias("payload"), "export_no")
        .groupBy("payload")
        .agg(F.max("export_no").alias("export_no"))
    )
    return with_payload_fields(
        records, event_time=Text(RECORD_TIME_KEYS, default=run_timestamp)
    ).select(
        record_id("payload").alias("event_id"),
        _event_type().alias("event_type"),
        "event_time",
        lit(LEGACY_VENDOR).alias("vendor"),
        "payload",
        lit(run_timestamp).alias("ingested_at"),
    )


def _element_offset(files: DataFrame) -> Column:
    return col("elements_before") if "elements_before" in files.columns else lit(0)


def _element_struct(position: Column, reason: Column, text: Column) -> Column:
    return struct(
        position.cast("long").alias("position"),
        reason.cast("string").alias("reason"),
        text.alias("text"),
    )


def _event_type() -> Column:
    return element_at(lit(list(EXPORT_TYPES.values())), col("export_no"))

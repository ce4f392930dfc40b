"""The raw store: events as received, one row per id, partitioned by ingest date.

A store is a directory containing the ``events_raw`` table, plus the quarantine and reports written by its loads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, count_if, lit, octet_length

from tallyhouse import filesystem
from tallyhouse.functions.money import total
from tallyhouse.functions.vocabulary import KINDS, matching_kinds
from tallyhouse.operators.normalize import (
    resolve_events,
    with_payload_fields,
    with_timestamps,
)
from tallyhouse.schemas import ENVELOPE_COLUMNS, RAW_EVENTS
from tallyhouse.sinks.day_table import DayTable, day_partition_value
from tallyhouse.sinks.jsonl import read_jsonl, write_jsonl
from tallyhouse.sinks.tables import overwrite_quarantine, overwrite_table, write_report

SMALL_FILE_BYTES = 8 * 2**20


def events_table(spark: SparkSession, store: str) -> DayTable:
    """Return the raw events table in the ``store`` directory."""
    return DayTable.inside(spark, store, RAW_EVENTS)


def seed(events: DataFrame, store: str) -> DayTable:
    """Seed a store with existing ``events``. Once seeding has completed, further calls are no-ops."""
    spark = events.sparkSession
    marker_path = f"{store}/_seeded"
    table = events_table(spark, store)
    if not filesystem.exists(spark, marker_path):
        table.insert_missing(events, "event_id")
        filesystem.write_text(spark, marker_path)
    return table


def compact(table: DayTable, small_file_bytes: int = SMALL_FILE_BYTES) -> list[str]:
    """Compact the day partitions that have multiple small files and return their partition values.

    The old files are removed only after the row count of the compacted copy has been verified.
    """
    table.finish_pending()
    fragmented_partitions = (
        table.read_with_day()
        .groupBy(table.spec.day_column, "_metadata.file_path", "_metadata.file_size")
        .count()
        .groupBy(day_partition_value(col(table.spec.day_column)).alias("day"))
        .agg(
            count_if(col("file_size") < small_file_bytes).alias("small_files"),
            F.sum("count").alias("rows"),
        )
        .filter("small_files > 1")
        .collect()
    )
    days = sorted(row.day for row in fragmented_partitions)
    table.replace_days(
        table.read(days),
        days,
        expected_rows=sum(row.rows for row in fragmented_partitions),
    )
    return days


def manifest(table: DayTable) -> DataFrame:
    """Compute control totals per ingest date and event type, for reconciling copies of the store."""
    return (
        table.read_with_day()
        .groupBy("ingest_date", "event_type")
        .agg(
            count("*").alias("events"),
            total(octet_length("payload")).alias("payload_bytes"),
            F.min("event_id").alias("min_event_id"),
            F.max("event_id").alias("max_event_id"),
        )
    )


def export_jsonl(events: DataFrame, output_dir: str) -> DataFrame:
    """Export events to ``<output_dir>/events`` for audit or replay, and read the exported rows back.

    Events whose payload isn't a JSON object are written to the export's quarantine.
    """
    parsed = with_payload_fields(events)
    rejected = parsed.filter("NOT is_object").select(
        *ENVELOPE_COLUMNS, lit("bad_payload").alias("reason")
    )
    overwrite_quarantine(rejected, output_dir, "events")
    write_jsonl(parsed.filter("is_object"), f"{output_dir}/events")
    return read_jsonl(events.sparkSession, f"{output_dir}/events")


def write_normalized(events: DataFrame, output_dir: str) -> DataFrame:
    """Write one typed row per event so downstream jobs can skip JSON parsing, and report counts per ``problem``."""
    fields = ("order_id", "amount", "currency", "method", "email")
    normalized = resolve_events(
        with_timestamps(events, arrived_at="ingested_at"), *fields
    ).select(
        "event_id",
        "vendor",
        col("occurred_at").alias("event_time"),
        col("arrived_at").alias("ingested_at"),
        array_join(matching_kinds(*KINDS), ",").alias("kinds"),
        *fields,
        "problem",
    )
    written = overwrite_table(normalized, f"{output_dir}/events_normalized")
    write_report(
        written.groupBy("problem").agg(count("*").alias("events")),
        output_dir,
        "events_per_problem",
    )
    return written

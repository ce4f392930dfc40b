"""Ingestion of legacy exports, live event files and exchange rates. All loads are idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct, when

from tallyhouse.jobs.raw_store import events_table
from tallyhouse.operators.currency import build_rate_calendar
from tallyhouse.operators.joins import join_old_and_new, union_with_label
from tallyhouse.operators.picking import last_per_key
from tallyhouse.operators.screening import split_off_new
from tallyhouse.schemas import (
    ENVELOPE_COLUMNS,
    ENVELOPE_VALUE_COLUMNS,
    EXTRA_FIELDS,
    READ_ORDER_COLUMNS,
)
from tallyhouse.scratch import staged
from tallyhouse.session import concurrently
from tallyhouse.sinks.day_table import DayTable
from tallyhouse.sinks.tables import (
    overwrite_quarantine,
    overwrite_table,
    write_quarantine,
    write_report,
)
from tallyhouse.sources import exports, live, rates


def load_exports(files: DataFrame, store: str, run_stamp: str) -> DataFrame:
    """Upsert records from legacy export ``files`` into the store and report record counts per file.

    Reruns are idempotent because ids are derived from content and ``run_stamp`` is supplied by the caller.
    """
    spark = files.sparkSession
    with staged(exports.split_exports(files), "export-pieces") as records:
        record_counts = exports.count_records_per_file(files, records)
        _, _, report = concurrently(
            spark,
            lambda: upsert_events(exports.records_to_events(records, run_stamp), store),
            lambda: write_quarantine(
                exports.get_rejected_records(records), store, "legacy_exports"
            ),
            lambda: write_report(record_counts, store, "records_per_export"),
        )
    return report


def upsert_events(events: DataFrame, store: str) -> None:
    """Upsert complete events into the store by ``event_id``. Expects one row per id."""
    table = events_table(events.sparkSession, store)
    with staged(events, "events") as incoming, split_off_new(
        incoming, table.read(), "event_id"
    ) as (upserts, inserts):
        table.merge(upserts, upserts.select("event_id"), inserts)


def load_live(lines: DataFrame, store: str) -> DataFrame:
    """Apply event lines from live files to the store in read order and report line counts per file."""
    with staged(
        live.drop_redundant_line_text(live.parse_lines(lines)), "lines"
    ) as parsed:
        _, report = concurrently(
            lines.sparkSession,
            lambda: store_lines(parsed, store),
            lambda: write_report(
                live.count_lines_per_file(parsed), store, "lines_per_file"
            ),
        )
    return report


def store_lines(parsed: DataFrame, store: str) -> None:
    """Upsert the envelopes and extra fields of event lines, and quarantine the rejected lines."""
    concurrently(
        parsed.sparkSession,
        lambda: apply_lines(parsed, store),
        lambda: write_quarantine(live.get_rejected_lines(parsed), store, "live_lines"),
    )


def apply_lines(parsed: DataFrame, store: str) -> None:
    """Upsert envelopes and extra fields. ``parsed`` is scanned more than once, so it should be materialized."""
    concurrently(
        parsed.sparkSession,
        lambda: upsert_lines(parsed, events_table(parsed.sparkSession, store)),
        lambda: keep_extra_fields(parsed, store),
    )


def upsert_lines(parsed: DataFrame, table: DayTable) -> None:
    """Upsert event envelopes. Only lines with duplicate or existing ids are aggregated into patches."""
    with split_off_new(
        parsed.filter(live.is_event_line()), table.read(), "event_id"
    ) as (upserts, inserts):
        with staged(live.build_patches(upserts), "patches") as patches:
            apply_patches(patches, table, inserts)


def apply_patches(patches: DataFrame, table: DayTable, inserts: DataFrame) -> None:
    """Apply ``patches`` as partial updates. Omitted fields keep their value, or are null for a new id.

    New ids are appended and unchanged duplicates are dropped, so only partitions with an update are rewritten.
    ``inserts`` holds additional lines or patches whose ids are unique and not yet stored; these skip the join.
    """
    existing = table.rows_with(patches.select("event_id")).select(
        "event_id", struct(*ENVELOPE_COLUMNS).alias("old")
    )
    patched_fields = (
        when(col(f"has_{name}"), col(name)).otherwise(col(f"old.{name}")).alias(name)
        for name in ENVELOPE_VALUE_COLUMNS
    )
    changes = patches.join(existing, "event_id", "left").withColumn(
        "new", struct("event_id", *patched_fields)
    )
    table.apply_changes(
        changes,
        ["event_id"],
        inserts.select("event_id", *live.initial_envelope_values()),
    )


def keep_extra_fields(parsed: DataFrame, store: str) -> None:
    """Upsert non-envelope fields into the store's side table, keeping the last value in read order."""
    table = DayTable.inside(parsed.sparkSession, store, EXTRA_FIELDS)
    keys = ["event_id", "field_name"]
    with staged(live.extract_extra_fields(parsed), "extra-fields") as incoming:
        if not incoming.isEmpty():
            existing = table.rows_with(incoming.select(*keys))
            table.apply_changes(
                join_old_and_new(
                    existing,
                    last_per_key(
                        existing.unionByName(incoming), keys, READ_ORDER_COLUMNS
                    ),
                    keys,
                ),
                keys,
            )


def load_rates(lines: DataFrame, warehouse: str) -> DataFrame:
    """Write ``dim_fx_rate`` with the effective rate for each calendar day, and quarantine invalid lines."""
    calendar, _ = concurrently(
        lines.sparkSession,
        lambda: overwrite_table(
            build_rate_calendar(rates.quotes(lines)), f"{warehouse}/dim_fx_rate"
        ),
        lambda: write_quarantine(rates.rejected_lines(lines), warehouse, "fx_lines"),
    )
    return calendar


def validate_inputs(
    live_lines: DataFrame, export_files: DataFrame, fx_lines: DataFrame, output_dir: str
) -> DataFrame:
    """Validate inputs as a dry run: write the records that a load would reject and report their counts."""
    rejected_by_source = {
        "live_lines": live.get_rejected_lines(live.parse_lines(live_lines, ())),
        "legacy_exports": exports.get_rejected_records(
            exports.split_exports(export_files)
        ),
        "fx_lines": rates.rejected_lines(fx_lines),
    }
    quarantined = overwrite_quarantine(
        union_with_label("source", rejected_by_source), output_dir, "inputs"
    )
    write_report(
        quarantined.groupBy("source", "reason").agg(count("*").alias("pieces")),
        output_dir,
        "rejected_inputs",
    )
    return quarantined

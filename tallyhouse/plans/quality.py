"""Data quality queries for the feeds, the raw store and the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import drift, feeds, health, orders, raw_events
from tallyhouse.operators.joins import union_with_label
from tallyhouse.schemas import FACT_PAYMENTS, FACT_REFUNDS
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sinks.tables import overwrite_table, write_report
from tallyhouse.sources import tables


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily quality report of orders, payments, refunds and orphaned payments."""
    return health.quality_report(*tables.facts(spark, data_dir))


def orphaned_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments with no matching order, as counted in the last row of the quality report."""
    return health.orphaned_payments(
        tables.orders(spark, data_dir), tables.payments(spark, data_dir)
    )


def orphan_money_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments and refunds with no valid order, with the reason each is orphaned."""
    return health.orphan_money_events(*tables.facts(spark, data_dir))


def outdated_money_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment and refund rows whose raw event has since been corrected, and show what a merge would change."""
    events = tables.read_raw_events(spark, data_dir)
    stale_by_table = {
        FACT_PAYMENTS.name: health.find_stale_rows(
            tables.payments(spark, data_dir), events, FACT_PAYMENTS
        ),
        FACT_REFUNDS.name: health.find_stale_rows(
            tables.refunds(spark, data_dir), events, FACT_REFUNDS
        ),
    }
    return union_with_label("fact", stale_by_table)


def daily_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a quality metric deviates sharply from its recent baseline."""
    return health.daily_anomaly_flags(*tables.facts(spark, data_dir))


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with each day's quality metrics."""
    return health.calendar_coverage(*tables.facts(spark, data_dir))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each vendor delivers duplicate events."""
    return feeds.duplicate_profile(
        tables.live_lines(spark, data_dir), tables.read_raw_events(spark, data_dir)
    )


def upsert_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inserts and updates that a live load would apply to the raw store."""
    return feeds.upsert_change_audit(
        tables.live_lines(spark, data_dir), tables.read_raw_events(spark, data_dir)
    )


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event arrival delay per vendor and event type."""
    return feeds.lateness_profile(tables.read_raw_events(spark, data_dir))


def lateness_cutoff_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that a stream would drop under each candidate watermark delay."""
    return feeds.watermark_loss_profile(tables.read_raw_events(spark, data_dir))


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vendor feed outages and the burst of events that followed each."""
    return feeds.feed_gaps(tables.read_raw_events(spark, data_dir))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile top-level payload keys per vendor and event type."""
    return drift.payload_key_profile(tables.read_raw_events(spark, data_dir))


def schema_drift_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each nested payload path and value type was first and last seen."""
    return drift.drift_timeline(tables.read_raw_events(spark, data_dir))


def unresolved_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields for which normalization fails or falls back to a default."""
    return raw_events.unresolved_field_profile(tables.read_raw_events(spark, data_dir))


def raw_to_fact_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw event's warehouse load outcome and write a report of control totals."""
    scratch_path = new_scratch_path(spark, "accounting")
    outcomes = overwrite_table(
        raw_events.event_load_outcomes(tables.read_raw_events(spark, data_dir)),
        f"{scratch_path}/event_fates",
    )
    write_report(
        outcomes.groupBy("fact", "fate").count(), scratch_path, "control_totals"
    )
    return outcomes


def composite_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content-based id for each live event and find its duplicates under other event ids."""
    return raw_events.find_content_duplicates(tables.read_raw_events(spark, data_dir))


def payload_time_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each event's timestamp, falling back to the payload when the envelope timestamp is unusable."""
    return raw_events.repair_event_times(tables.read_raw_events(spark, data_dir))


def hot_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: order ids that account for a disproportionate share of all events."""
    return raw_events.hot_order_ids(tables.read_raw_events(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of raw events, stratified by vendor and event type."""
    return raw_events.audit_sample(tables.read_raw_events(spark, data_dir))


def order_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find naira orders whose stated total doesn't match their line items."""
    return orders.total_mismatches(tables.read_raw_events(spark, data_dir))

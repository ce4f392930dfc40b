"""Queries that load files and events into the raw store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.vocabulary import LIVE_VENDORS
from tallyhouse.jobs import ingest, raw_store
from tallyhouse.jobs.ledger import FileLedger
from tallyhouse.jobs.revisions import RevisionHistory
from tallyhouse.operators.normalize import with_payload_fields
from tallyhouse.schemas import EXTRA_FIELDS
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sinks.day_table import DayTable
from tallyhouse.sources import exports, live, tables

# Fixed so that query results are reproducible across runs.
RUN_TIMESTAMP = "2025-06-01T00:00:00+00:00"


def historical_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every legacy record as an event with a content-based id and return the raw store."""
    store_path = new_scratch_path(spark, "store")
    events_table = raw_store.seed(tables.read_raw_events(spark, data_dir), store_path)
    ingest.load_exports(
        tables.legacy_exports(spark, data_dir), store_path, RUN_TIMESTAMP
    )
    return events_table.read()


def legacy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the legacy exports into events without loading them."""
    return exports.records_to_events(
        exports.split_exports(tables.legacy_exports(spark, data_dir)), RUN_TIMESTAMP
    )


def export_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and rejected fragments in each legacy export."""
    files = tables.legacy_exports(spark, data_dir)
    return exports.count_records_per_file(files, exports.split_exports(files))


def live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live files field by field and return the raw store with order id and amount."""
    store_path = new_scratch_path(spark, "store")
    events_table = raw_store.seed(tables.read_raw_events(spark, data_dir), store_path)
    ingest.load_live(tables.live_lines(spark, data_dir), store_path)
    return with_payload_fields(events_table.read(), "order_id", "amount").drop(
        "is_object"
    )


def live_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file ledger after two incremental loads: one without the latest live file, then one with it."""
    store_path = new_scratch_path(spark, "store")
    lines = tables.live_lines(spark, data_dir)
    raw_store.seed(tables.read_raw_events(spark, data_dir), store_path)
    ledger = FileLedger(spark, store_path)
    latest_file = lines.filter(live.is_live_file()).agg(F.max("file_path")).first()[0]
    ledger.load_new_files(lines.filter(col("file_path") < latest_file))
    ledger.load_new_files(lines)
    return ledger.read()


def live_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the side table of top-level fields outside the envelope schema after two live loads."""
    store_path = new_scratch_path(spark, "store")
    for lines in live.split_into_loads(tables.live_lines(spark, data_dir), 2):
        ingest.load_live(lines, store_path)
    return DayTable.inside(spark, store_path, EXTRA_FIELDS).read().drop("ingested_at")


def raw_event_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision of each raw event, with its amount, after two live loads."""
    history = RevisionHistory(spark, new_scratch_path(spark, "store"))
    history.start(tables.read_raw_events(spark, data_dir))
    for lines in live.split_into_loads(tables.live_lines(spark, data_dir), 2):
        history.load(lines)
    return with_payload_fields(history.read(), "amount").drop("is_object")


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every input file, record and line that fails validation, with its rejection reason."""
    rejected = ingest.validate_inputs(
        tables.live_lines(spark, data_dir),
        tables.legacy_exports(spark, data_dir),
        tables.fx_lines(spark, data_dir),
        new_scratch_path(spark, "validation"),
    )
    return rejected.drop("text")


def fx_calendar_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the validated rate files and return the effective exchange rate for each calendar day."""
    return ingest.load_rates(
        tables.fx_lines(spark, data_dir), new_scratch_path(spark, "warehouse")
    )


def events_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all raw events into one typed table, resolving vendor-specific keys and timestamp formats."""
    return raw_store.write_normalized(
        tables.read_raw_events(spark, data_dir), new_scratch_path(spark, "normalized")
    )


def raw_events_jsonl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw store to daily JSON Lines directories and read it back."""
    exported = raw_store.export_jsonl(
        tables.read_raw_events(spark, data_dir), new_scratch_path(spark, "export")
    )
    return with_payload_fields(exported, "order_id", "amount").select(
        "event_id",
        "folder",
        "event_type",
        "event_time",
        "vendor",
        "ingested_at",
        "order_id",
        "amount",
    )


def raw_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each vendor's feed to a new raw store, compact it and return its manifest."""
    events = tables.read_raw_events(spark, data_dir)
    events_table = raw_store.events_table(spark, new_scratch_path(spark, "store"))
    vendor_col = col("vendor")
    for vendor in LIVE_VENDORS:
        events_table.append(events.filter(vendor_col == vendor))
    events_table.append(
        events.filter(vendor_col.isNull() | ~vendor_col.isin(*LIVE_VENDORS))
    )
    raw_store.compact(events_table)
    return raw_store.manifest(events_table)

"""Streaming jobs that ingest live lines. Per-event-id state is kept in Spark's state store.

Quarantined lines go through the same aggregation under their own grouping keys, so each line is parsed only once.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    isnotnull,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from tallyhouse.analytics.drift import FEED_KEYS, explode_payload_keys
from tallyhouse.functions.times import duration
from tallyhouse.jobs.ingest import apply_patches, keep_extra_fields
from tallyhouse.jobs.raw_store import events_table
from tallyhouse.operators.facts import select_fact_rows, resolve_for_facts
from tallyhouse.operators.joins import lookup_join, union_with_label, union_all
from tallyhouse.operators.normalize import is_valid_event, with_timestamps
from tallyhouse.operators.screening import split_by_possible_match, split_off_new
from tallyhouse.schemas import (
    ENVELOPE_COLUMNS,
    LINES_SCHEMA,
    MONEY_FACTS,
    READ_ORDER_COLUMNS,
    REJECTED_RECORD_SCHEMA,
)
from tallyhouse.scratch import materialize, staged
from tallyhouse.session import concurrently
from tallyhouse.sinks.batch_table import BatchTable, KeyedTable
from tallyhouse.sinks.day_table import DayTable, collect_distinct_days
from tallyhouse.sinks.tables import quarantine_path
from tallyhouse.sources import live
from tallyhouse.streaming.job import StreamJob


class LiveIngest(StreamJob):
    """Upsert live lines into the raw store in ``folder``, and count how often each event was delivered.

    Each field is merged in read order across all lines seen so far, so files may arrive in any order.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = events_table(spark, folder)
        self.deliveries = BatchTable(
            spark, f"{folder}/deliveries", "event_id STRING, deliveries BIGINT"
        )
        self.quarantine = BatchTable(
            spark, quarantine_path(folder, "live_stream"), REJECTED_RECORD_SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        lines = live.drop_redundant_line_text(live.parse_lines(stream))
        # A line with extra fields is routed twice: into its event's patch, and in full to the side table.
        routes = array(
            when(live.is_event_line(), False), when(isnotnull("line_text"), True)
        )
        line = struct(*LINES_SCHEMA.names, "verdict", "event_id", "ingested_at")
        routed = lines.withColumn("is_whole", explode(array_compact(routes)))
        return routed.groupBy(
            "event_id", when(col("is_whole"), line).alias("line")
        ).agg(*live.patch_aggregates())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, "patches") as updates:
            patches = updates.filter("line IS NULL")
            lines = updates.filter("line IS NOT NULL").select("line.*")
            concurrently(
                self.spark,
                partial(self._upsert, patches),
                partial(keep_extra_fields, lines, self.folder),
                partial(
                    self.deliveries.write,
                    patches.withColumnRenamed("lines", "deliveries"),
                    batch_id,
                ),
                partial(
                    self.quarantine.write, live.get_rejected_lines(lines), batch_id
                ),
            )

    def read(self) -> DataFrame:
        deliveries = self.deliveries.read()
        counts = deliveries.groupBy("event_id").agg(
            F.max("deliveries").alias("deliveries")
        )
        candidates, unmatched = split_by_possible_match(
            self.events.read(), deliveries.select("event_id")
        )
        # Use only the ids to find events not delivered exactly once, and join full rows for just those events.
        candidate_counts = (
            candidates.select("event_id")
            .distinct()
            .join(counts, "event_id", "left")
            .fillna({"deliveries": 0})
        )
        non_default_counts = candidate_counts.filter("deliveries != 1")
        events_to_join, delivered_once = split_by_possible_match(
            candidates, non_default_counts.select("event_id")
        )
        undelivered = unmatched.withColumn("deliveries", lit(0).cast("long"))
        return union_all(
            lookup_join(events_to_join, non_default_counts, ["event_id"]),
            delivered_once,
            undelivered,
        ).fillna({"deliveries": 1})

    def _upsert(self, patches: DataFrame) -> None:
        with split_off_new(patches, self.events.read(), "event_id") as (
            updates,
            inserts,
        ):
            apply_patches(updates, self.events, inserts)


class EventDedup(StreamJob):
    """Deduplicate events, keeping the first line of each; divert lines that are late or missing a timestamp.

    Lateness compares each line's ingestion time with its own event time. A watermark would depend on the
    other lines in the stream, which would make the result depend on batch boundaries.
    """

    output_mode = "update"
    columns = """event_id STRING, event_type STRING, event_time TIMESTAMP, vendor STRING, payload STRING,
                 ingested_at TIMESTAMP"""

    def __init__(self, spark: SparkSession, folder: str, max_delay_days: int = 8):
        super().__init__(spark, folder)
        self.max_delay_days = max_delay_days
        self.events = BatchTable(spark, f"{folder}/events", self.columns)
        self.diverted = BatchTable(spark, f"{folder}/diverted", REJECTED_RECORD_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        occurred_at = col("event_time")
        ingested_at = col("ingested_at")
        is_late = ingested_at > occurred_at + duration(days=self.max_delay_days)
        rejection_reason = when(
            occurred_at.isNull() | ingested_at.isNull(), "untimed"
        ).when(is_late, "late")
        lines = (
            with_timestamps(
                live.event_lines(stream),
                event_time="event_time",
                ingested_at="ingested_at",
            )
            .select(
                *LINES_SCHEMA.names,
                *ENVELOPE_COLUMNS,
                rejection_reason.alias("diversion"),
            )
            .withColumn("line_text", when(isnotnull("diversion"), col("line_text")))
        )
        return _deduplicate_lines(lines, reason="diversion")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, "lines") as lines:
            concurrently(
                self.spark,
                partial(self.events.write, lines.filter("diversion IS NULL"), batch_id),
                partial(
                    self.diverted.write,
                    live.to_quarantine_rows(lines, reason="diversion"),
                    batch_id,
                ),
            )

    def read(self) -> DataFrame:
        return self.events.read()


class MoneyFacts(StreamJob):
    """Append each new payment and refund to its fact table once, using its first valid line.

    Ids in ``stored_events`` are skipped because the batch load already covers them. The fact tables use the
    warehouse layout, so ``folder`` may be a warehouse.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, stored_events: DataFrame):
        super().__init__(spark, folder)
        self.stored_ids = stored_events.select("event_id")
        self.facts = [DayTable.inside(spark, folder, fact) for fact in MONEY_FACTS]
        self.quarantine = BatchTable(
            spark, quarantine_path(folder, "money_lines"), REJECTED_RECORD_SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        resolved = resolve_for_facts(
            live.event_lines(stream).select(*LINES_SCHEMA.names, *ENVELOPE_COLUMNS),
            *MONEY_FACTS,
        )
        lines = resolved.drop("payload").withColumn(
            "line_text", when(~is_valid_event(), col("line_text"))
        )
        # Deduplicate across all event types, so that a later line can't turn a shipment into a payment.
        return _deduplicate_lines(lines, reason="problem")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, "lines") as lines:
            # Filter the stored ids to this batch's ids first, so they are scanned but not shuffled.
            existing_ids = self.stored_ids.join(
                lines.select("event_id"), "event_id", "left_semi"
            )
            with staged(
                lines.filter(is_valid_event()).join(
                    existing_ids, "event_id", "left_anti"
                ),
                "new",
            ) as new_events:
                days = collect_distinct_days(new_events, to_date("occurred_at"))
                concurrently(
                    self.spark,
                    *(
                        partial(
                            fact.insert_missing,
                            select_fact_rows(new_events, fact.spec),
                            "event_id",
                            days,
                        )
                        for fact in self.facts
                    ),
                    partial(
                        self.quarantine.write,
                        live.to_quarantine_rows(lines, reason="problem"),
                        batch_id,
                    ),
                )

    def read(self) -> DataFrame:
        return union_with_label(
            "fact", {table.spec.name: table.read() for table in self.facts}
        )


class DriftAlerts(StreamJob):
    """Alert once for each payload key not found in ``stored_events`` for that vendor and event type."""

    output_mode = "update"
    key = (*FEED_KEYS, "payload_key")

    def __init__(self, spark: SparkSession, folder: str, stored_events: DataFrame):
        super().__init__(spark, folder)
        self.known = materialize(
            explode_payload_keys(stored_events).select(*self.key).distinct(),
            "known-keys",
        )
        alert_schema = (
            ", ".join(f"{name} STRING" for name in (*self.key, "first_file"))
            + ", first_line BIGINT"
        )
        self.alerts = BatchTable(spark, f"{folder}/alerts", alert_schema)
        self.sightings = KeyedTable(
            spark, f"{folder}/sightings", f"{alert_schema}, lines BIGINT", self.key
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        first_position = F.min(struct(*READ_ORDER_COLUMNS))
        return (
            explode_payload_keys(live.event_lines(stream, (*FEED_KEYS, "payload")))
            .withColumn("batch_time", current_timestamp())
            .groupBy(*self.key)
            .agg(
                first_position["file_path"].alias("first_file"),
                first_position["line_no"].alias("first_line"),
                count("*").alias("lines"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(
            lookup_join(batch_df, self.known, self.key, "left_anti"), "sightings"
        ) as unknown_keys:
            concurrently(
                self.spark,
                partial(self.alerts.write, unknown_keys.filter("is_new"), batch_id),
                partial(self.sightings.upsert, unknown_keys, batch_id),
            )

    def read(self) -> DataFrame:
        return self.sightings.read()


def _deduplicate_lines(lines: DataFrame, reason: str) -> DataFrame:
    """Emit each event id's first line once, plus every line with a rejection ``reason``. Requires update mode.

    Emitted rows can't be retracted, so a line that arrives later but is earlier in read order is rejected as
    ``out_of_order``. Batches are identified by their timestamp, which Spark preserves when it retries a batch.
    """
    position = struct(*READ_ORDER_COLUMNS)
    aggregated = (
        lines.withColumn("batch_time", current_timestamp())
        .groupBy(
            col("event_id").alias("id"),
            when(isnotnull(reason), position).alias("aside"),
        )
        .agg(
            min_by(struct(*lines.columns, "batch_time"), position).alias("line"),
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
    )
    first_lines = aggregated.select("line.*", "first_seen", "last_seen").filter(
        "batch_time = last_seen"
    )
    out_of_order = when(col("first_seen") != col("last_seen"), "out_of_order")
    return first_lines.withColumn(reason, coalesce(reason, out_of_order)).select(
        *lines.columns
    )

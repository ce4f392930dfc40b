"""Exactly-once loading of live files, tracked in a ledger of per-file line and event counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyhouse import filesystem
from tallyhouse.jobs.ingest import apply_lines
from tallyhouse.jobs.raw_store import events_table
from tallyhouse.schemas import REJECTED_RECORD_SCHEMA
from tallyhouse.scratch import staged
from tallyhouse.session import concurrently
from tallyhouse.sinks.batch_table import BatchTable
from tallyhouse.sinks.tables import quarantine_path
from tallyhouse.sources import live

_ENTRY = """file_path STRING, lines BIGINT, blank_lines BIGINT, rejected_lines BIGINT,
            new_events BIGINT, repeated_events BIGINT"""
_LOADED = "_LOADED"


class FileLedger:
    """Tracks the files loaded into a store, with one batch of entries per run.

    New events can only be identified before they are stored, so a run writes its entries first, then
    stores the events, then marks the batch as loaded. The next run recovers any unmarked batch.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store
        self.events = events_table(spark, store)
        self.quarantine = BatchTable(
            spark, quarantine_path(store, "ledger"), REJECTED_RECORD_SCHEMA
        )
        self._entries = BatchTable(spark, f"{store}/ledger", _ENTRY)

    def read(self) -> DataFrame:
        """Return one entry per loaded file."""
        return self._entries.read_batches(self._entries.batches(_LOADED)).drop("batch")

    def load_new_files(self, lines: DataFrame) -> None:
        """Recover incomplete runs, then load the files in ``lines`` that aren't in the ledger yet."""
        run_ids = self._entries.batches()
        for pending_run_id in sorted(
            set(run_ids) - set(self._entries.batches(_LOADED))
        ):
            pending_lines = lines.join(
                self._entries.read_batches([pending_run_id]), "file_path", "left_semi"
            )
            self._store(live.parse_lines(pending_lines), pending_run_id)

        new_lines = lines.join(self.read(), "file_path", "left_anti")
        with staged(
            live.drop_redundant_line_text(live.parse_lines(new_lines)), "new-lines"
        ) as parsed:
            if not parsed.isEmpty():
                run_id = max(run_ids, default=-1) + 1
                self._entries.write(self._count(parsed), run_id)
                self._store(parsed, run_id)

    def _count(self, parsed: DataFrame) -> DataFrame:
        """Build a run's ledger entries. An event not yet stored counts as new in the first file that contains it."""
        new_event_counts = (
            parsed.filter(live.is_event_line())
            .groupBy("event_id")
            .agg(F.min("file_path").alias("file_path"))
            .join(self.events.read(), "event_id", "left_anti")
            .groupBy("file_path")
            .agg(count("*").alias("new_events"))
        )
        line_counts = parsed.groupBy("file_path").agg(
            count("*").alias("lines"),
            count_if(col("verdict") == "blank").alias("blank_lines"),
            count_if(live.is_rejected_line()).alias("rejected_lines"),
            count_if(live.is_event_line()).alias("event_lines"),
        )
        entries = line_counts.join(new_event_counts, "file_path", "left").fillna(0)
        return entries.withColumn(
            "repeated_events", col("event_lines") - col("new_events")
        )

    def _store(self, parsed: DataFrame, run_id: int) -> None:
        concurrently(
            self.spark,
            lambda: apply_lines(parsed, self.store),
            lambda: self.quarantine.write(live.get_rejected_lines(parsed), run_id),
        )
        filesystem.write_text(self.spark, f"{self._entries.folder(run_id)}/{_LOADED}")

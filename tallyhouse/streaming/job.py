"""Base classes for streaming jobs, covering table and checkpoint locations and query startup."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import configure
from tallyhouse.sinks.batch_table import KeyedTable


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in ``folder``.

    On restart, Spark retries the unfinished batch with the same batch id. ``write_batch`` must be
    idempotent so that no rows are lost or duplicated.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = configure(spark), folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's transformations to the streaming DataFrame."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of transformed rows to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start or resume the job, with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return [
            writer.start(
                checkpointLocation=f"{self.folder}/_progress/{type(self).__name__}"
            )
        ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


class AggregateJob(StreamJob):
    """A streaming aggregation whose updated rows are upserted into a table.

    Rows are partially aggregated before the shuffle, so a hot key costs one row per task, and a batch reads
    and writes only the affected keys. There is no watermark, so late events are never dropped.
    """

    output_mode = "update"
    table_name: str
    key: tuple[str, ...]
    columns: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/{self.table_name}", self.columns, self.key
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.current_rows(self.spark, self.folder)

    @classmethod
    def current_rows(cls, spark: SparkSession, folder: str) -> DataFrame:
        """Read the latest row for each key from a job's ``folder``, without starting the job."""
        return KeyedTable(
            spark, f"{folder}/{cls.table_name}", cls.columns, cls.key
        ).read()

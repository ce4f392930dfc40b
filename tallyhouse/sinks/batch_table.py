"""Tables partitioned by batch id. A replayed batch overwrites its own partition, so writes are idempotent."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse import filesystem
from tallyhouse.operators.picking import last_per_key

_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}


class BatchTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def folder(self, batch_id: int | str) -> str:
        """Return the partition path for ``batch_id``."""
        return f"{self.path}/batch={batch_id}"

    def batches(self, marker: str = "_SUCCESS") -> list[int]:
        """Return the sorted ids of batches that have a ``marker`` file; by default, the committed batches."""
        paths = filesystem.glob_paths(self.spark, f"{self.folder('*')}/{marker}")
        return sorted(int(re.search(r"batch=(\d+)/[^/]+$", path)[1]) for path in paths)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the partition for ``batch_id`` with ``df``. Columns not in the table schema are dropped."""
        df.select(*self.schema.names).write.mode("overwrite").options(
            **_SUCCESS_MARKER_OPTIONS
        ).parquet(self.folder(batch_id))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batches()).drop("batch")

    def read_latest(self) -> DataFrame:
        """Read the latest committed batch."""
        return self.read_batches(self.batches()[-1:]).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch id in the ``batch`` column."""
        if not batch_ids:
            return (
                self.spark.createDataFrame([], self.schema)
                .limit(0)
                .withColumn("batch", lit(0))
            )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, batch_ids)).select(
            *self.schema.names, "batch"
        )


class KeyedTable:
    """A merge-on-read table with one current row per ``key``, for consecutive batches of small updates.

    Each batch writes only its changed rows, and reads return the latest row per key. Every
    ``snapshot_every`` batches a full snapshot is written instead, so readers can skip all earlier batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        snapshot_every: int = 64,
    ):
        self.key = key
        self.snapshot_every = snapshot_every
        self._versions = BatchTable(spark, path, schema)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows in ``df``, which must have unique keys."""
        df = df.select(*self._versions.schema.names)
        if batch_id and batch_id % self.snapshot_every == 0:
            previous_versions = self._since_snapshot(batch_id - 1)
            df = self._current(
                previous_versions.unionByName(df.withColumn("batch", lit(batch_id)))
            )
        self._versions.write(df, batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current(
            self._since_snapshot(max(self._versions.batches(), default=-1))
        )

    def _since_snapshot(self, last_batch_id: int) -> DataFrame:
        snapshot_batch_id = max(last_batch_id - last_batch_id % self.snapshot_every, 0)
        return self._versions.read_batches(range(snapshot_batch_id, last_batch_id + 1))

    def _current(self, versions: DataFrame) -> DataFrame:
        return last_per_key(versions, self.key, ["batch"]).select(
            *self._versions.schema.names
        )

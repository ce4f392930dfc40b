"""Day-partitioned Parquet tables that support crash-safe overwrites of individual partitions."""

import json
import uuid
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
)

from tallyhouse import filesystem
from tallyhouse.functions.text import sql_string
from tallyhouse.operators.joins import lookup_join, join_old_and_new
from tallyhouse.operators.screening import semi_join_keys, anti_join_keys
from tallyhouse.schemas import DATE, TableSpec
from tallyhouse.scratch import staged
from tallyhouse.session import concurrently, configure, task_slots

# The partition value that Spark uses for rows with a null day.
NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Days are hashed into at least this many buckets, so that AQE can coalesce them into evenly sized tasks.
MIN_DAY_BUCKETS = 64

# Parquet pages have their own checksums, so mounted disks don't need .crc sidecar files.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame doesn't match the table's declared schema."""


class MissingTableError(FileNotFoundError):
    """Raised when a job's source table doesn't exist."""


class _StagedWrite(NamedTuple):
    """Data staged in ``folder``, with its partition values (``days``) and row count (``rows``)."""

    folder: str
    days: set[str]
    rows: int


class _PendingOverwrite(NamedTuple):
    """An overwrite of ``days`` from the staging directory ``stage``, which has no rows for the ``emptied`` days."""

    stage: str
    days: list[str]
    emptied: list[str]


def day_partition_value(day: Column) -> Column:
    """Return the partition value for ``day``. Days are passed between functions in this string form."""
    return coalesce(day.cast("string"), lit(NULL_DAY_PARTITION))


def collect_distinct_days(df: DataFrame, day: Column | str) -> list[str]:
    """Collect the sorted, distinct day partition values of ``df``. One value per day keeps the result small."""
    days = df.select(day).toDF("day").distinct()
    return sorted(
        value for (value,) in days.select(day_partition_value(col("day"))).collect()
    )


def is_in_days(column: str, days: Collection[str | date]) -> Column:
    """Return whether the date ``column`` is in ``days``. Enables partition pruning on a table's day column."""
    date_literals = ", ".join(
        f"DATE {sql_string(str(day))}" for day in days if day != NULL_DAY_PARTITION
    )
    is_listed = expr(f"{column} IN ({date_literals})" if date_literals else "false")
    return (
        isnull(column) | is_listed
        if NULL_DAY_PARTITION in days
        else isnotnull(column) & is_listed
    )


def with_day_partition(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate ``df`` against the declared schema, then add column descriptions and the day partition column."""
    expected_dtypes = [
        (field.name, field.dataType.simpleString()) for field in spec.columns
    ]
    if df.dtypes != expected_dtypes:
        raise SchemaMismatchError(
            f"{spec.name} declares {expected_dtypes}, but the rows have {df.dtypes}"
        )
    return df.to(spec.schema).withColumn(spec.day_column, spec.day())


def rebalance_by_day(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply :func:`with_day_partition` and rebalance, so a small day goes to one task and a large one is split."""
    num_buckets = max(task_slots(df.sparkSession), MIN_DAY_BUCKETS)
    return with_day_partition(df, spec).hint("rebalance", num_buckets, spec.day_column)


def day_partitioned_writer(
    partitioned_df: DataFrame, spec: TableSpec
) -> DataFrameWriter:
    """Return a day-partitioned writer sorted by the clustering columns. Each task writes one file per day it holds."""
    clustered_df = partitioned_df.sortWithinPartitions(
        spec.day_column, *spec.cluster_by
    )
    return clustered_df.write.partitionBy(spec.day_column).options(
        **_NO_CHECKSUM_OPTIONS
    )


class DayTable:
    """A table at ``path`` with the schema and layout of ``spec``. Supports only one writer at a time.

    Overwriting partitions in place loses data if the job fails midway, so new data is first staged
    and recorded in a ``_pending`` marker file. While the overwrite is pending, readers load the affected
    partitions from the staged copy, and the next writer completes the commit.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = configure(spark)
        self.path = path
        self.spec = spec
        self._schema = spec.schema.add(spec.day_column, DATE)
        self._note_path = f"{path}/_pending"

    @classmethod
    def inside(cls, spark: SparkSession, folder: str, spec: TableSpec) -> "DayTable":
        """Return the table at ``<folder>/<spec.name>``."""
        return cls(spark, f"{folder}/{spec.name}", spec)

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return (
            filesystem.glob_exists(self.spark, self._day_folder("*"))
            or self._pending() is not None
        )

    def required(self) -> "DayTable":
        """Return the table, raising if it is missing. Used for sources, so a mistyped path isn't read as empty."""
        if not filesystem.exists(self.spark, self.path):
            raise MissingTableError(f"there is no table at {self.path}")
        return self

    def create_if_missing(self) -> None:
        """Initialize a missing table with one empty file, so that any reader can infer its schema."""
        if not self.exists():
            self._no_rows().drop(self.spec.day_column).write.parquet(
                self._day_folder(NULL_DAY_PARTITION)
            )

    def read(self, days: Collection[str | date] | None = None) -> DataFrame:
        """Read the declared columns, optionally only for ``days``. A missing table reads as empty."""
        return self.read_with_day(days).drop(self.spec.day_column)

    def read_with_day(self, days: Collection[str | date] | None = None) -> DataFrame:
        """Like :meth:`read`, with the day column appended. Skips file listing for all other partitions."""
        reader = self.spark.read.schema(self._schema).option("basePath", self.path)
        paths = self._folders(days)
        df = reader.parquet(*paths) if paths else self._no_rows()
        if pending := self._pending():
            df = df.filter(~is_in_days(self.spec.day_column, pending.days)).unionByName(
                self._read_stage(pending)
            )
        return df if days is None else df.filter(is_in_days(self.spec.day_column, days))

    def rows_with(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys``. Non-key columns are read only from partitions with a match."""
        days = collect_distinct_days(
            semi_join_keys(self.read_with_day(), keys), self.spec.day_column
        )
        return semi_join_keys(self.read(days), keys)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. Existing rows are removed only after the new ones have been staged."""
        if not self.exists():
            return self.append(df)
        stage = self._write_stage(rebalance_by_day(df, self.spec))
        self._swap_in(
            stage,
            stage.days.union(
                collect_distinct_days(self.read_with_day(), self.spec.day_column)
            ),
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files, without checking for existing rows."""
        self.finish_pending()
        day_partitioned_writer(rebalance_by_day(df, self.spec), self.spec).mode(
            "append"
        ).parquet(self.path)

    def insert_missing(
        self, df: DataFrame, key: str, days: Collection[str] | None = None
    ) -> None:
        """Append the rows whose key isn't in the table (or in ``days``, if given), so that reruns are idempotent."""
        if self.exists():
            df = lookup_join(df, self.read(days).select(key), [key], "left_anti")
        self.append(df)

    def merge(
        self, df: DataFrame, keys: DataFrame, append_df: DataFrame | None = None
    ) -> None:
        """Replace all rows that match ``keys`` with ``df``. Keys with no row in ``df`` are deleted.

        ``append_df`` is appended unchecked, so its keys must be in neither ``keys`` nor the table.
        """
        self.apply_changes(
            join_old_and_new(self.rows_with(keys), df, keys.columns),
            keys.columns,
            append_df,
        )

    def apply_changes(
        self, changes: DataFrame, key: Sequence[str], append_df: DataFrame | None = None
    ) -> None:
        """Apply inserts, updates and deletes, given as pairs of nullable ``old`` and ``new`` structs.

        Unchanged pairs are skipped. Inserts are appended, along with any ``append_df`` rows. Only the partitions
        affected by an update or delete are rewritten, and their other rows are copied without a shuffle.
        """

        def expand_struct(df: DataFrame, column: str) -> DataFrame:
            return df.filter(isnotnull(column)).select(f"{column}.*")

        with staged(
            changes.filter("NOT old <=> new").select("old", "new"), "changes"
        ) as diff_df:
            self.finish_pending()
            old_df = expand_struct(diff_df, "old")
            updated_df = expand_struct(diff_df.filter("old IS NOT NULL"), "new")
            if days := collect_distinct_days(old_df.union(updated_df), self.spec.day()):
                anti_joined_df, passthrough_df = anti_join_keys(
                    self.read(days), old_df.select(*key)
                )
                rebalanced_df = rebalance_by_day(
                    anti_joined_df.unionByName(updated_df), self.spec
                )
                self._replace(
                    with_day_partition(passthrough_df, self.spec).unionByName(
                        rebalanced_df
                    ),
                    days,
                )
            inserts_df = expand_struct(diff_df.filter("old IS NULL"), "new")
            self.append(
                inserts_df if append_df is None else inserts_df.unionByName(append_df)
            )

    def days_touched_by(self, df: DataFrame, key: str) -> list[str]:
        """Return the partitions of ``df`` plus those that currently contain its keys. Reads only the key column."""
        matched_df = self.read_with_day().join(
            df.select(key).distinct(), key, "left_semi"
        )
        days = matched_df.select(self.spec.day_column).union(df.select(self.spec.day()))
        return collect_distinct_days(days, self.spec.day_column)

    def upsert(
        self, df: DataFrame, key: str, days: Collection[str] | None = None
    ) -> None:
        """Upsert on a unique, non-null ``key``, rewriting only the affected partitions.

        Pass them as ``days`` if they are known. ``df`` is read more than once, so it should be materialized.
        """
        days = self.days_touched_by(df, key) if days is None else days
        self.replace_days(
            df.unionByName(self.read(days).join(df.select(key), key, "left_anti")), days
        )

    def replace_days(
        self, df: DataFrame, days: Collection[str], expected_rows: int | None = None
    ) -> None:
        """Overwrite the ``days`` partitions with ``df``, truncating those that receive no rows.

        ``df`` may be derived from the table itself. Raises ``ValueError`` and leaves the table unchanged if
        any row falls outside ``days``, or if the row count differs from ``expected_rows``.
        """
        if days:
            self._replace(rebalance_by_day(df, self.spec), days, expected_rows)

    def finish_pending(self) -> None:
        """Commit the pending staged overwrite, if there is one. Runs before every write to the table."""
        pending = self._pending()
        if pending is None:
            return
        staged_df = self._read_stage(pending)
        writer = (
            day_partitioned_writer(staged_df, self.spec)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        truncate_tasks = [partial(self._empty_day, day) for day in pending.emptied]
        concurrently(self.spark, partial(writer.parquet, self.path), *truncate_tasks)
        filesystem.write_text(self.spark, self._note_path, "")

    def _replace(
        self,
        partitioned_df: DataFrame,
        days: Collection[str],
        expected_rows: int | None = None,
    ) -> None:
        stage = self._write_stage(partitioned_df)
        if unexpected_days := stage.days - set(days):
            raise ValueError(
                f"rows of {sorted(unexpected_days)} lie outside the days to replace in {self.path}"
            )
        if expected_rows not in (None, stage.rows):
            raise ValueError(
                f"expected {expected_rows} rows for {self.path}, but got {stage.rows}"
            )
        self._swap_in(stage, set(days))

    def _write_stage(self, partitioned_df: DataFrame) -> _StagedWrite:
        """Write to a staging directory. Rows stay grouped by day, so committing them needs no shuffle."""
        self.finish_pending()
        folder = f"_staged/{uuid.uuid4().hex}"
        observation = Observation()
        distinct_days = collect_set(day_partition_value(col(self.spec.day_column)))
        observed_df = partitioned_df.observe(
            observation, distinct_days.alias("days"), count("*").alias("rows")
        )
        observed_df.write.parquet(f"{self.path}/{folder}")
        metrics = observation.get
        return _StagedWrite(folder, set(metrics["days"]), metrics["rows"])

    def _swap_in(self, stage: _StagedWrite, days: set[str]) -> None:
        pending = _PendingOverwrite(
            stage.folder, sorted(days), emptied=sorted(days - stage.days)
        )
        filesystem.write_text(
            self.spark, self._note_path, json.dumps(pending._asdict())
        )
        self.finish_pending()
        fs, staging_path = filesystem.resolve_path(
            self.spark, f"{self.path}/{stage.folder}"
        )
        fs.delete(staging_path, True)

    def _pending(self) -> _PendingOverwrite | None:
        try:
            return _PendingOverwrite(
                **json.loads(filesystem.read_text(self.spark, self._note_path))
            )
        except json.JSONDecodeError:
            # The marker is missing or empty, or its write was interrupted before any partition was modified.
            return None

    def _folders(self, days: Collection[str | date] | None) -> list[str]:
        if days is None:
            return [self.path] if filesystem.exists(self.spark, self.path) else []
        existing_days = {
            path.rpartition("=")[2]
            for path in filesystem.glob_paths(self.spark, self._day_folder("*"))
        }
        return [
            self._day_folder(day)
            for day in sorted(existing_days.intersection(map(str, days)))
        ]

    def _read_stage(self, pending: _PendingOverwrite) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(
            f"{self.path}/{pending.stage}"
        )

    def _empty_day(self, day: str) -> None:
        if filesystem.exists(self.spark, self._day_folder(day)):
            self._no_rows().drop(self.spec.day_column).write.mode("overwrite").parquet(
                self._day_folder(day)
            )

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], self._schema).limit(0)

    def _day_folder(self, day: str) -> str:
        return f"{self.path}/{self.spec.day_column}={day}"

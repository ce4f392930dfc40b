"""Replay a stored table through a streaming job, to backfill its tables or test it on historical data.

Rerunning a replay with the same job folder resumes from its checkpoint.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from tallyhouse import filesystem
from tallyhouse.schemas import LINES_SCHEMA, RAW_EVENTS, READ_ORDER_COLUMNS
from tallyhouse.session import task_slots
from tallyhouse.streaming.job import StreamJob

DEFAULT_BATCHES = 3


def replay_events(
    job: StreamJob, path: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stream the raw events stored at ``path`` through ``job``, and return its result.

    Event order doesn't matter, so a table with enough files is streamed in place.
    """
    spark = job.spark
    read_events = spark.read.schema(RAW_EVENTS.schema).parquet
    if filesystem.count_files(read_events(path)) < num_batches:
        path = _write_repartitioned(
            read_events(path), f"{job.folder}/replay", num_batches * task_slots(spark)
        )
    files_per_batch = math.ceil(filesystem.count_files(read_events(path)) / num_batches)
    job.catch_up(
        spark.readStream.schema(RAW_EVENTS.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
    return job.read()


def replay_lines(
    job: StreamJob, path: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stream the live lines stored at ``path`` through ``job`` in read order, and return its result.

    The lines are range-partitioned into slices, which are moved into the job's input directory one at a time.
    """
    spark = job.spark
    staging_dir = f"{job.folder}/replay/waiting"
    input_dir = f"{job.folder}/replay/inbox"
    if not filesystem.exists(spark, input_dir):
        files_per_slice = task_slots(spark)
        partitioned = (
            spark.read.schema(LINES_SCHEMA)
            .parquet(path)
            .repartitionByRange(num_batches * files_per_slice, *READ_ORDER_COLUMNS)
        )
        sliced = partitioned.withColumn(
            "slice", floor(spark_partition_id() / files_per_slice)
        )
        sliced.write.mode("overwrite").partitionBy("slice").parquet(staging_dir)
        filesystem.make_folder(spark, input_dir)

    lines = spark.readStream.schema(LINES_SCHEMA).parquet(
        input_dir, recursiveFileLookup=True
    )
    for slice_dir in (f"slice={index}" for index in range(num_batches)):
        if filesystem.exists(spark, f"{staging_dir}/{slice_dir}"):
            filesystem.move(
                spark, f"{staging_dir}/{slice_dir}", f"{input_dir}/{slice_dir}"
            )
        job.catch_up(lines)
    return job.read()


def _write_repartitioned(df: DataFrame, path: str, num_files: int) -> str:
    marker = f"{path}/_copied"
    if not filesystem.exists(df.sparkSession, marker):
        df.write.mode("overwrite").option(
            "maxRecordsPerFile", df.count() // num_files + 1
        ).parquet(path)
        filesystem.write_text(df.sparkSession, marker)
    return path

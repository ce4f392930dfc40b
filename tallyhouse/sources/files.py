"""Read directories of text files into the same schemas as the stored line and file tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_name,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    split,
    timestamp_micros,
    unix_micros,
)

from tallyhouse import filesystem
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize
from tallyhouse.session import configure
from tallyhouse.sources import json_arrays

LIVE_FILE_GLOB = "*.jsonl"
EXPORT_FILE_GLOB = "*.json"
RATE_FILE_GLOB = "*.csv"

_LINE_END_PATTERN = r"(?:\r\n|\r|\n)"


def read_json_arrays(
    spark: SparkSession,
    root: str,
    pattern: str = EXPORT_FILE_GLOB,
    part_objects: int = json_arrays.OBJECTS_PER_CHUNK,
) -> DataFrame:
    """Recursively read matching files under ``root`` as ``file_path``, ``file_text`` and ``elements_before``.

    Large arrays are split into chunks of about ``part_objects`` objects, so files can be of any size.
    Spark's readers skip zero-byte files, but an empty file indicates a failed export, so it still gets a row.
    """
    file_path = input_file_name().alias("file_path")
    reader = configure(spark).read
    fragments = reader.text(
        root,
        lineSep=json_arrays.FRAGMENT_DELIMITER,
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    file_sizes = _list_non_empty_files(spark, root, pattern).select(file_path, "length")
    files = filesystem.input_files(fragments).join(file_sizes, "file_path", "left")
    return json_arrays.split_into_chunks(
        _with_line_numbers(fragments, file_path), files, part_objects
    )


def read_lines(
    spark: SparkSession, root: str, pattern: str = LIVE_FILE_GLOB
) -> DataFrame:
    """Recursively read matching files under ``root`` as ``file_path``, ``line_no`` and ``line_text``."""
    return _with_line_numbers(
        configure(spark).read.text(
            root, pathGlobFilter=pattern, recursiveFileLookup=True
        )
    )


def read_new_lines(
    spark: SparkSession,
    root: str,
    known_files: DataFrame,
    pattern: str = LIVE_FILE_GLOB,
) -> DataFrame:
    """Like :func:`read_lines`, but exclude files whose ``file_path`` is in ``known_files``.

    Files older than the oldest new file aren't opened, so the cost scales with new data rather than the full history.
    """
    files = _list_non_empty_files(configure(spark), root, pattern).select(
        "_metadata.file_path", "modificationTime"
    )
    min_mtime_df = files.join(known_files, "file_path", "left_anti").agg(
        unix_micros(F.min("modificationTime"))
    )
    is_recent = col("_metadata.file_modification_time") >= timestamp_micros(
        lit(min_mtime_df.first()[0])
    )
    text_df = spark.read.text(root, pathGlobFilter=pattern, recursiveFileLookup=True)
    return _with_line_numbers(text_df.filter(is_recent)).join(
        known_files, "file_path", "left_anti"
    )


def stream_lines(
    spark: SparkSession,
    root: str,
    pattern: str = LIVE_FILE_GLOB,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Like :func:`read_lines`, but stream files as they arrive under ``root``, oldest first.

    A stream can't number lines across splits, so each file is read by one task. That suits the small
    files that feeds roll every few minutes; backfill very large files with :func:`read_lines`.
    """
    reader = configure(spark).readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.text(
        root, wholetext=True, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    lines = split(
        regexp_replace("value", rf"{_LINE_END_PATTERN}\z", ""), _LINE_END_PATTERN
    )
    indexed_df = files.select(
        "_metadata.file_path", posexplode(lines).alias("index", "line_text")
    )
    return indexed_df.select(
        "file_path", (col("index") + 1).cast("long").alias("line_no"), "line_text"
    )


def _with_line_numbers(
    text_df: DataFrame, file_path: Column | str = "_metadata.file_path"
) -> DataFrame:
    """Assign per-file line numbers, even when a large file is read as multiple input splits.

    Lines are numbered within their split, then offset by the line count of the file's preceding splits.
    """
    lines = materialize(
        text_df.select(
            file_path,
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        ),
        "lines",
    )
    last_line_no = F.sum(count("*")).over(
        Window.partitionBy("file_path").orderBy("split")
    )
    offsets = lines.groupBy("file_path", "split").agg(
        (last_line_no - F.max("serial")).alias("shift")
    )
    line_no = col("serial") + col("shift")
    return lookup_join(lines, offsets, ["file_path", "split"]).select(
        "file_path", line_no.alias("line_no"), "line_text"
    )


def _list_non_empty_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Return one row per non-empty file. Files are opened only if their content is selected."""
    return spark.read.load(
        root, format="binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )

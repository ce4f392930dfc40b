"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import configure
from tallyhouse.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return _read(spark, data_dir, "documents")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw crawled web pages: ``page_id``, ``url`` and ``html``."""
    return _read(spark, data_dir, "pages")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data: ``item_id`` and ``text``."""
    return _read(spark, data_dir, "benchmark")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id``, plus ``quality`` and ``toxic`` as 0 or 1."""
    return _read(spark, data_dir, "labels")


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return configure(spark).read.parquet(table_path(data_dir, table_name))

"""Writers for full-refresh tables and reports, and for the quarantine, which accumulates across runs."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, struct, to_json

from tallyhouse import filesystem

log = logging.getLogger(__name__)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df``, and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def report_path(folder: str, name: str) -> str:
    """Return the path of the report ``name`` in a store or warehouse."""
    return f"{folder}/reports/{name}"


def write_report(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as JSON Lines to ``<folder>/reports/<name>``, and return the written report."""
    path = report_path(folder, name)
    df.write.mode("overwrite").json(path, ignoreNullFields=False)
    log.info("wrote report %s", path)
    return df.sparkSession.read.schema(df.schema).json(path)


def quarantine_path(folder: str, name: str) -> str:
    """Return the path of the quarantine table ``name`` in a store or warehouse."""
    return f"{folder}/quarantine/{name}"


def write_quarantine(rejected: DataFrame, folder: str, name: str) -> None:
    """Add the input that a run rejected to ``<folder>/quarantine/<name>``. Earlier rejects stay, each once."""
    spark = rejected.sparkSession
    path = quarantine_path(folder, name)
    if filesystem.exists(spark, path):
        digest = sha2(to_json(struct(*rejected.columns)), 256)
        existing_df = (
            spark.read.schema(rejected.schema)
            .parquet(path)
            .select(digest.alias("_digest"))
        )
        rejected = (
            rejected.withColumn("_digest", digest)
            .join(existing_df, "_digest", "left_anti")
            .drop("_digest")
        )
    rejected.hint("rebalance").write.mode("append").parquet(path)


def overwrite_quarantine(rejected: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite and return the quarantine table. The full-refresh counterpart of :func:`write_quarantine`."""
    return overwrite_table(rejected.hint("rebalance"), quarantine_path(folder, name))

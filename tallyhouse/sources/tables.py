"""Readers for the input tables in a data directory, each a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.functions.money import finite_or_null
from tallyhouse.session import configure
from tallyhouse.sources import rates


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a table with an explicit ``schema``, which avoids a schema inference job."""
    return configure(spark).read.schema(schema).parquet(table_path(data_dir, name))


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw events received so far, one row per ``event_id``."""
    return read_table(spark, data_dir, "events_raw", schemas.RAW_EVENTS.schema)


def live_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the newly arrived event files."""
    return read_table(spark, data_dir, "live_lines", schemas.LINES_SCHEMA)


def legacy_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy system's export files, one row per file."""
    return read_table(spark, data_dir, "legacy_exports", schemas.WHOLE_FILES_SCHEMA)


def fx_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the exchange-rate CSV files."""
    return read_table(spark, data_dir, "fx_lines", schemas.LINES_SCHEMA)


def read_fx_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid exchange-rate quotes, one per date."""
    return rates.quotes(fx_lines(spark, data_dir))


def carrier_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parcel handovers reported by carriers."""
    return read_table(spark, data_dir, "carrier_handovers", schemas.HANDOVERS_SCHEMA)


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders fact table written by a previous load."""
    return _fact(spark, data_dir, "wh_orders", schemas.FACT_ORDERS)


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payments fact table written by a previous load."""
    return _fact(spark, data_dir, "wh_payments", schemas.FACT_PAYMENTS)


def refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the refunds fact table written by a previous load."""
    return _fact(spark, data_dir, "wh_refunds", schemas.FACT_REFUNDS)


def facts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the orders, payments and refunds fact tables."""
    return orders(spark, data_dir), payments(spark, data_dir), refunds(spark, data_dir)


def _fact(
    spark: SparkSession, data_dir: str, name: str, spec: schemas.TableSpec
) -> DataFrame:
    return read_table(spark, data_dir, name, spec.schema).withColumn(
        "amount", finite_or_null(col("amount"))
    )

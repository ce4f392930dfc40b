"""Approximate queries backed by data sketches."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import estimates
from tallyhouse.operators.bloom import build_filter
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sinks.tables import overwrite_table
from tallyhouse.sources import tables


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and all-time distinct active orders per vendor from stored daily sketches."""
    sketches = estimates.daily_order_sketches(tables.read_raw_events(spark, data_dir))
    return estimates.estimate_active_orders(
        overwrite_table(sketches, new_scratch_path(spark, "order_sketches"))
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of payment amounts in naira per month and vendor."""
    return estimates.payment_quantiles(
        tables.read_raw_events(spark, data_dir), tables.read_fx_quotes(spark, data_dir)
    )


def approx_redelivery_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag live events as definitely new or possible duplicates using a stored Bloom filter of raw event ids."""
    bloom_filter = overwrite_table(
        build_filter(tables.read_raw_events(spark, data_dir), "event_id"),
        new_scratch_path(spark, "ids"),
    )
    return estimates.flag_possible_duplicates(
        tables.live_lines(spark, data_dir), bloom_filter
    )


def approx_vendor_buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of buyers shared by each pair of vendors from stored sketches."""
    sketches = estimates.buyer_sketches(tables.read_raw_events(spark, data_dir))
    return estimates.buyer_overlap(
        overwrite_table(sketches, new_scratch_path(spark, "buyer_sketches"))
    )

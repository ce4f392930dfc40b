"""Approximate metrics from bounded-size sketches, for queries whose exact results need a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    to_date,
    xxhash64,
)

from tallyhouse.analytics.revenue import converted_payments
from tallyhouse.functions.times import month_of
from tallyhouse.functions.vocabulary import has_known_order, is_creation
from tallyhouse.operators.bloom import probe_filter
from tallyhouse.operators.normalize import sound, timed
from tallyhouse.sources import live

# Sketches have 2**14 buckets, for a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
PERCENTS = (25, 50, 75, 95, 99)


def order_sketch() -> Column:
    """Aggregate ``order_id`` into a HyperLogLog sketch. Ids are hashed first because the sketch skips empty strings."""
    return hll_sketch_agg(xxhash64("order_id"), SKETCH_BITS)


def daily_order_sketches(events: DataFrame) -> DataFrame:
    """Count timestamped events with a known order and sketch their order ids, per day and vendor."""
    return (
        timed(events, "order_id")
        .filter(has_known_order())
        .groupBy(to_date("occurred_at").alias("day"), "vendor")
        .agg(count("*").alias("events"), order_sketch().alias("sketch"))
    )


def estimate_active_orders(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, monthly and all-time distinct active orders per vendor by merging the daily sketches."""
    periods = array(
        col("day").cast("string"), date_format("day", "yyyy-MM"), lit("all")
    )
    return (
        daily_sketches.withColumn("period", explode(periods))
        .groupBy("period", "vendor")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_orders"),
        )
    )


def payment_quantiles(
    events: DataFrame, quotes: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute approximate percentiles of successful payment amounts in naira, per month and vendor."""
    quantiles = percentile_approx(
        "naira", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "quantiles")
    return (
        converted_payments(events, quotes)
        .groupBy(month_of("occurred_at").alias("month"), "vendor")
        .agg(count("*").alias("payments"), quantiles.alias("quantiles"))
        .select("*", explode(percentile_map).alias("percent", "value_ngn"))
        .select("month", "vendor", "percent", "payments", "value_ngn")
    )


def flag_possible_duplicates(lines: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Check each live event id against a Bloom filter of stored ids. False means the id is definitely new."""
    event_ids = (
        live.event_lines(lines, ()).groupBy("event_id").agg(count("*").alias("lines"))
    )
    return probe_filter(event_ids, "event_id", bloom_filter, "maybe_stored")


def buyer_sketches(events: DataFrame) -> DataFrame:
    """Build a theta sketch of each vendor's buyers. Sketches store a sample of email hashes, never raw emails."""
    return (
        sound(events.filter(is_creation() & isnotnull("vendor")), "email")
        .filter("email IS NOT NULL")
        .groupBy("vendor")
        .agg(theta_sketch_agg("email", SKETCH_BITS).alias("sketch"))
    )


def buyer_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate buyer intersection and union sizes for each vendor pair. The join produces only one row per pair."""
    numbered = sketches.withColumn(
        "vendor_no", row_number().over(Window.orderBy("vendor"))
    )
    left = numbered.withColumnsRenamed({"vendor": "vendor_1", "sketch": "sketch_1"})
    right = (
        numbered.filter("vendor_no > 1")
        .withColumnsRenamed({"vendor": "vendor_2", "sketch": "sketch_2"})
        .withColumn("vendor_no", explode(sequence(lit(1), col("vendor_no") - 1)))
    )
    union_size = theta_sketch_estimate(theta_union("sketch_1", "sketch_2", SKETCH_BITS))
    overlap = theta_sketch_estimate(theta_intersection("sketch_1", "sketch_2"))
    return left.join(right, "vendor_no").select(
        "vendor_1",
        "vendor_2",
        least(overlap, union_size).alias("approx_shared"),
        union_size.alias("approx_either"),
    )

"""Key profiling and schema drift detection for vendor payloads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    count,
    count_if,
    datediff,
    explode,
    from_json,
    get,
    is_variant_null,
    lit,
    posexplode_outer,
    to_date,
)

from tallyhouse.functions.json_shape import SHAPE_TYPE, json_shape
from tallyhouse.operators.normalize import (
    with_payload_entries,
    with_payload_keys,
    with_timestamps,
)

# A feed is one vendor's events of one type, which share a payload schema.
FEED_KEYS = ("vendor", "event_type")


def explode_payload_keys(df: DataFrame) -> DataFrame:
    """Explode each JSON object payload into one row per top-level ``payload_key``."""
    return with_payload_keys(df).withColumn("payload_key", explode("keys")).drop("keys")


def payload_key_profile(events: DataFrame) -> DataFrame:
    """Return the event count, JSON null count and share of payloads for each top-level key in each feed."""
    # Each payload yields exactly one row with a zero or null index, so counting those gives the feed's payload count.
    first_key_count = count_if(coalesce("index", lit(0)) == 0)
    feed_payload_count = F.sum(first_key_count).over(Window.partitionBy(*FEED_KEYS))
    return (
        with_payload_entries(events)
        .select(
            *FEED_KEYS,
            posexplode_outer("entries").alias("index", "payload_key", "value")
        )
        .groupBy(*FEED_KEYS, "payload_key")
        .agg(
            count("*").alias("events"),
            count_if(is_variant_null("value")).alias("null_values"),
            (count("*") / feed_payload_count).alias("share"),
        )
        .filter("payload_key IS NOT NULL")
    )


def drift_timeline(events: DataFrame, new_after_days: int = 30) -> DataFrame:
    """Return the first and last event date of every nested path and value type in each feed.

    A path ``is_new`` if it appeared more than ``new_after_days`` after the feed's first event. Events
    are pre-aggregated by payload schema, so only the few distinct schemas are exploded into paths.
    """
    schema_stats = (
        with_timestamps(events, occurred_at="event_time")
        .filter("occurred_at IS NOT NULL")
        .select(
            *FEED_KEYS,
            to_date("occurred_at").alias("day"),
            json_shape("payload").alias("shape")
        )
        .groupBy(*FEED_KEYS, "shape")
        .agg(
            count("*").alias("events"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    # Append a null pair so that empty objects still count towards the feed's start date.
    path_type_pairs = array_append(from_json("shape", SHAPE_TYPE), lit(None))
    feed_start = F.min("first_day").over(Window.partitionBy(*FEED_KEYS))
    return (
        schema_stats.withColumn("pair", explode(path_type_pairs))
        .groupBy(
            *FEED_KEYS, get("pair", 0).alias("path"), get("pair", 1).alias("json_type")
        )
        .agg(
            F.sum("events").alias("events"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
        .withColumn("is_new", datediff("first_day", feed_start) > new_after_days)
        .filter("path IS NOT NULL")
    )

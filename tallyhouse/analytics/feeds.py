"""Vendor feed monitoring: duplicates, upsert changes, late arrivals and outages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_trunc,
    equal_null,
    explode,
    inline,
    isnull,
    lit,
    sha2,
    struct,
    try_divide,
    unhex,
    unix_seconds,
    when,
)

from tallyhouse.analytics.drift import FEED_KEYS
from tallyhouse.functions.content_ids import canonical_json
from tallyhouse.functions.money import total
from tallyhouse.functions.times import duration, hours_between, seconds_between
from tallyhouse.functions.vocabulary import LIVE_VENDORS, has_kind, is_legacy
from tallyhouse.operators.normalize import with_timestamps
from tallyhouse.operators.percentiles import cumulative_distribution, percentile
from tallyhouse.operators.running import CumulativeMax, with_running_values
from tallyhouse.schemas import ENVELOPE_VALUE_COLUMNS
from tallyhouse.scratch import materialize
from tallyhouse.sources import live

SECONDS_PER_DAY = 86_400
CANDIDATE_BOUND_HOURS = (1, 3, 24, 72, 168, 192, 720)


def duplicate_profile(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Count duplicate event ids, exact duplicate lines and already stored events in the live input, per feed.

    Lines are compared by hash to avoid shuffling their text.
    """
    duplicate_count = F.sum("lines") - count("*")
    return (
        live.event_lines(lines, FEED_KEYS)
        .groupBy(*FEED_KEYS, "event_id")
        .agg(
            count("*").alias("lines"),
            count_distinct(unhex(sha2("line_text", 256))).alias("texts"),
        )
        .join(events.select("event_id", lit(True).alias("stored")), "event_id", "left")
        .groupBy(*FEED_KEYS)
        .agg(
            F.sum("lines").alias("lines"),
            count("*").alias("events"),
            duplicate_count.alias("duplicates"),
            (F.sum("lines") - F.sum("texts")).alias("exact_copies"),
            count("stored").alias("already_stored"),
            (duplicate_count / F.sum("lines")).alias("duplicate_share"),
        )
    )


def upsert_change_audit(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Dry-run the live upsert, reporting which events it would insert and which fields it would update.

    Payloads are compared as canonical JSON, so formatting differences are ignored. Stored events are first semi-joined
    to the incoming ids; if Spark finds those small enough to broadcast, no other stored payloads are shuffled.
    """
    patches = materialize(live.build_patches(live.parse_lines(lines)), "patches")
    matched_events = events.join(patches.select("event_id"), "event_id", "left_semi")
    stored = matched_events.withColumnsRenamed(
        {name: f"old_{name}" for name in ENVELOPE_VALUE_COLUMNS}
    )
    joined = patches.join(stored.withColumn("stored", lit(True)), "event_id", "left")

    # Only payloads whose raw text differs are sent to Python for canonicalization.
    new, old = col("payload"), col("old_payload")
    is_json_equal = canonical_json(when(new != old, new)) == canonical_json(
        when(new != old, old)
    )
    equality_checks = {
        name: equal_null(name, f"old_{name}") for name in ENVELOPE_VALUE_COLUMNS
    }
    equality_checks["payload"] |= col("equal_in_value").eqNullSafe(True)
    changed = [
        when(col("stored") & col(f"has_{name}") & ~equal, name)
        for name, equal in equality_checks.items()
    ]
    action = when(isnull("stored"), "inserted").when(
        col("changed_fields") == "", "unchanged"
    )
    return (
        joined.withColumn("equal_in_value", is_json_equal)
        .withColumn("changed_fields", concat_ws(",", *changed))
        .select(
            "event_id",
            "lines",
            action.otherwise("updated").alias("action"),
            "changed_fields",
        )
    )


def lateness_profile(events: DataFrame) -> DataFrame:
    """Profile ingestion lag in seconds per feed, with exact percentiles. A lag of over one day counts as late."""
    lag = unix_seconds("arrived_at") - unix_seconds("occurred_at")
    late_count = total("frequency", where=col("lag") > SECONDS_PER_DAY)
    return (
        cumulative_distribution(
            _filter_complete_timestamps(events).withColumn("lag", lag), FEED_KEYS, "lag"
        )
        .groupBy(*FEED_KEYS)
        .agg(
            F.sum("frequency").alias("events"),
            total("frequency", where=col("lag") < 0).alias("early"),
            late_count.alias("late"),
            (late_count / F.sum("frequency")).alias("late_share"),
            percentile("lag", 50).alias("p50_seconds"),
            percentile("lag", 95).alias("p95_seconds"),
            F.max("lag").alias("max_seconds"),
        )
    )


def watermark_loss_profile(
    events: DataFrame, delay_hours: Sequence[int] = CANDIDATE_BOUND_HOURS
) -> DataFrame:
    """Count the live events a stream would have dropped for each watermark delay, given their actual arrival order.

    An event is dropped if it trails the maximum event time of earlier arrivals by more than the delay.
    """
    # Replay simultaneous arrivals in event-time order, so none advances the watermark past another.
    replay_order = ["arrived_at", "occurred_at"]
    arrivals = materialize(
        _filter_complete_timestamps(events.filter(~is_legacy()))
        .groupBy(*replay_order)
        .agg(
            count("*").alias("events"), count_if(has_kind("payment")).alias("payments")
        ),
        "arrivals",
    )
    hours_behind = hours_between("occurred_at", "newest")
    loss_aggs = [
        struct(
            lit(hours).alias("bound_hours"),
            total("events").alias("events"),
            total("events", where=hours_behind > hours).alias("lost"),
            total("payments", where=hours_behind > hours).alias("lost_payments"),
        )
        for hours in delay_hours
    ]
    return (
        with_running_values(
            arrivals, [], replay_order, {"newest": CumulativeMax("occurred_at")}
        )
        .agg(array(*loss_aggs).alias("losses"))
        .select(inline("losses"))
        .withColumn("lost_share", try_divide("lost", "events"))
    )


def feed_gaps(events: DataFrame, vendors: Sequence[str] = LIVE_VENDORS) -> DataFrame:
    """Find ingestion gaps of more than two hours per vendor, and count the events in the 15 minutes after each.

    Such a gap always crosses hourly buckets, so only each hour's first and last arrival need to be sorted.
    """
    arrivals = (
        with_timestamps(
            events.filter(col("vendor").isin(*vendors)), arrived_at="ingested_at"
        )
        .filter("arrived_at IS NOT NULL")
        .select("vendor", "arrived_at", date_trunc("hour", "arrived_at").alias("hour"))
    )
    previous_arrival = F.lag(F.max("arrived_at")).over(
        Window.partitionBy("vendor").orderBy("hour")
    )
    # The catch-up period may extend into the next hourly bucket, so emit each gap for both hours.
    gap_hours = materialize(
        arrivals.groupBy("vendor", "hour")
        .agg(previous_arrival.alias("gap_start"), F.min("arrived_at").alias("gap_end"))
        .filter(col("gap_end") > col("gap_start") + duration(hours=2))
        .withColumn("hour", explode(array("hour", col("hour") + duration(hours=1)))),
        "gaps",
    )
    return (
        arrivals.join(gap_hours, ["vendor", "hour"])
        .filter(col("arrived_at") < col("gap_end") + duration(minutes=15))
        .groupBy("vendor", "gap_start", "gap_end")
        .agg(
            seconds_between("gap_start", "gap_end").alias("gap_seconds"),
            count("*").alias("catch_up_events"),
        )
    )


def _filter_complete_timestamps(events: DataFrame) -> DataFrame:
    parsed = with_timestamps(events, occurred_at="event_time", arrived_at="ingested_at")
    return parsed.filter("occurred_at IS NOT NULL AND arrived_at IS NOT NULL")

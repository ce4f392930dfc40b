"""Raw event store audits: parse failures, duplicates and load outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    nullif,
    sha2,
    when,
)

from tallyhouse.analytics.drift import FEED_KEYS
from tallyhouse.functions.content_ids import canonical_json, fingerprint, short_id
from tallyhouse.functions.times import iso_seconds
from tallyhouse.functions.vocabulary import (
    KINDS,
    UNKNOWN,
    has_kind,
    has_known_order,
    is_legacy,
    matching_kinds,
)
from tallyhouse.operators.facts import FACT_ROUTES, order_event_rank
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.normalize import (
    is_valid_event,
    resolve_events,
    timed,
    with_payload_fields,
)
from tallyhouse.operators.picking import top_per_key
from tallyhouse.schemas import CORE_FACTS, FACT_ORDERS
from tallyhouse.scratch import materialize


def unresolved_field_profile(events: DataFrame) -> DataFrame:
    """Count normalization failures and fallbacks to default values per vendor and event kind."""
    kind = col("kind")
    is_object = col("is_object")
    label = (
        when(kind == "payment", col("status"))
        .when(kind == "refund", col("reason"))
        .when(kind == "shipment", col("stage"))
    )
    return (
        resolve_events(events, "order_id", "amount", "status", "reason", "stage")
        .withColumn("kind", explode(matching_kinds(*KINDS)))
        .groupBy("vendor", "kind")
        .agg(
            count("*").alias("events"),
            count_if(isnull("event_time")).alias("missing_time"),
            count_if(isnotnull("event_time") & isnull("occurred_at")).alias("bad_time"),
            count_if(~is_object).alias("bad_payload"),
            count_if(is_object & ~has_known_order()).alias("unknown_id"),
            count_if(col("amount") == 0).alias("zero_amount"),
            count_if(is_object & isnull("amount")).alias("bad_amount"),
            count_if(label == UNKNOWN).alias("unknown_label"),
        )
    )


def event_load_outcomes(events: DataFrame) -> DataFrame:
    """Classify each event's load outcome per fact table: loaded, superseded, quarantined or unrouted.

    For a superseded order event, ``superseded_by`` is the event loaded into the order fact table instead.
    """
    fact_by_kind = {FACT_ROUTES[fact.name].kind: fact.name for fact in CORE_FACTS}
    target_facts = array(
        *(when(has_kind(kind), name) for kind, name in fact_by_kind.items())
    )
    routes = materialize(
        resolve_events(events.filter(has_kind(*fact_by_kind)), "order_id")
        .select(
            "event_id",
            explode(target_facts).alias("fact"),
            "problem",
            "order_id",
            "event_time",
        )
        .filter("fact IS NOT NULL"),
        "routes",
    )
    needs_dedup = (col("fact") == FACT_ORDERS.name) & is_valid_event()
    latest = (
        routes.filter(needs_dedup)
        .groupBy("order_id")
        .agg(max_by("event_id", order_event_rank()).alias("winner"))
    )
    dedup_outcomes = lookup_join(
        routes.filter(needs_dedup), latest, ["order_id"]
    ).select(
        "event_id",
        "fact",
        when(col("event_id") == col("winner"), "loaded")
        .otherwise("superseded")
        .alias("fate"),
        nullif("winner", "event_id").alias("superseded_by"),
    )
    other_outcomes = routes.filter(~needs_dedup).select(
        "event_id",
        "fact",
        when(is_valid_event(), "loaded").otherwise("quarantined").alias("fate"),
    )
    unrouted = events.filter(~has_kind(*fact_by_kind)).select(
        "event_id", lit("none").alias("fact"), lit("unrouted").alias("fate")
    )
    return union_all(dedup_outcomes, other_outcomes, unrouted)


def find_content_duplicates(events: DataFrame) -> DataFrame:
    """Assign each timestamped live event a content-based id and find duplicates sent under other event ids.

    ``keeper_id`` is the smallest ``event_id`` in each group of duplicates. Digests are shuffled instead of payloads.
    """
    digest = fingerprint(
        "vendor",
        "event_type",
        "order_id",
        iso_seconds("occurred_at"),
        canonical_json("payload"),
    )
    live_events = timed(events.filter(~is_legacy()), "order_id")
    digests = materialize(
        live_events.select("event_id", digest.alias("digest")), "fingerprints"
    )
    duplicates = (
        digests.groupBy("digest")
        .agg(count("*").alias("copies"), F.min("event_id").alias("keeper_id"))
        .filter("copies > 1")
    )
    return lookup_join(digests, duplicates, ["digest"]).select(
        "event_id",
        short_id("digest").alias("content_id"),
        coalesce("copies", lit(1)).alias("copies"),
        coalesce("keeper_id", "event_id").alias("keeper_id"),
    )


def repair_event_times(events: DataFrame) -> DataFrame:
    """Fall back to the payload timestamp when the envelope's is missing, unparseable or just the ingestion time."""
    uses_ingestion_time = is_legacy() & equal_null("event_time", "ingested_at")
    should_repair = isnotnull("own_time") & (
        isnull("occurred_at") | uses_ingestion_time
    )
    envelope_time = col("occurred_at")
    payload_time = col("own_time.time")
    return (
        resolve_events(events, "own_time")
        .filter("is_object")
        .select(
            "event_id",
            envelope_time.alias("envelope_time"),
            payload_time.alias("payload_time"),
            col("own_time.key").alias("time_key"),
            should_repair.alias("repaired"),
            when(should_repair, payload_time)
            .otherwise(envelope_time)
            .alias("best_time"),
        )
    )


def hot_order_ids(events: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Find hot keys, such as vendor placeholders, that cover at least ``min_share`` of events with an order id.

    An exact count is cheaper than a sketch plus a second pass, since parsing costs more than the shuffle.
    """
    counts = (
        with_payload_fields(events, "order_id")
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .count()
    )
    return (
        counts.withColumn("total_events", counts.select(F.sum("count")).scalar())
        .filter(col("count") >= col("total_events") * min_share)
        .withColumnRenamed("count", "approx_events")
    )


def audit_sample(events: DataFrame, per_feed: int = 25) -> DataFrame:
    """Return a deterministic sample stratified by vendor and event type.

    ``weight`` is the number of events each row represents. Events with the smallest id hashes are
    selected, and their payloads are joined back afterwards to avoid sorting them.
    """
    hashed_ids = events.select(
        "event_id", *FEED_KEYS, sha2("event_id", 256).alias("lot")
    )
    feed_size = count("*")
    weights = events.groupBy(*FEED_KEYS).agg(
        (feed_size / least(feed_size, lit(per_feed))).alias("weight")
    )
    weighted_sample = lookup_join(
        top_per_key(hashed_ids, FEED_KEYS, ["lot"], per_feed), weights, FEED_KEYS
    )
    sampled_ids = materialize(
        weighted_sample.select("event_id", "position", "weight"), "sample"
    )
    return events.join(sampled_ids, "event_id").select(
        "event_id", *FEED_KEYS, "payload", "position", "weight"
    )

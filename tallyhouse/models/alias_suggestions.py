"""Suggest which unknown payload keys are aliases of known fields.

A renamed key scores well on three metrics, while a key that is merely new (such as a fee alongside the
amount) fails at least one of them:

- ``exclusivity``: the key appears only where the field is missing;
- ``gap_coverage``: within the event types that use the key, it appears wherever the field is missing;
- ``value_similarity``: the key's values resemble the field's.

The first two need only the keys, so values are read just for the few candidate pairs that pass them.
Items nested in orders and refunds are analysed in the same way, as payloads of kind ``item``.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    get,
    lit,
    log10,
    lower,
    regexp_replace,
    sqrt,
    substring,
    to_json,
    try_divide,
    upper,
    when,
)

from tallyhouse.functions.fields import FIELDS, ITEM_FIELDS, Elements, Field
from tallyhouse.functions.money import total
from tallyhouse.functions.vocabulary import KINDS, matching_kinds
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.normalize import (
    compute_once,
    with_payload_entries,
    with_payload_fields,
    with_payload_keys,
)
from tallyhouse.operators.picking import last_per_key
from tallyhouse.scratch import materialize

# The fields that the loads read from each kind of event.
FIELDS_BY_KIND = {
    "order": (
        "order_id",
        "own_time",
        "amount",
        "currency",
        "email",
        "region",
        "items",
        "change",
    ),
    "payment": (
        "order_id",
        "own_time",
        "amount",
        "currency",
        "status",
        "method",
        "transaction_ref",
    ),
    "refund": ("order_id", "own_time", "amount", "currency", "reason", "items"),
    "shipment": ("order_id", "own_time", "stage", "carrier", "tracking"),
    "item": tuple(ITEM_FIELDS),
}

_VENDOR_KIND_COLUMNS = ("vendor", "kind")
_ALIAS_PAIR_COLUMNS = (*_VENDOR_KIND_COLUMNS, "payload_key", "field")


def suggest_aliases(
    events: DataFrame, fields: Mapping[str, Field] = FIELDS, min_confidence: float = 0.5
) -> DataFrame:
    """Return the unknown keys that are likely aliases of ``fields``, with their metrics, per vendor and kind."""
    single_kind_events = compute_once(events, kinds=matching_kinds(*KINDS)).filter(
        "size(kinds) = 1"
    )
    payloads = single_kind_events.select(
        lower("vendor").alias("vendor"),
        get("kinds", 0).alias("kind"),
        "event_type",
        "payload",
    )
    baskets = with_payload_fields(
        payloads.filter("kind IN ('order', 'refund')"),
        items=Elements(fields["items"].keys),
    )
    payloads = payloads.union(
        baskets.select("vendor", lit("item"), "event_type", explode("items"))
    )
    key_score = col("exclusivity") * sqrt("gap_coverage")
    pairs = _compute_key_evidence(
        payloads, _build_known_fields(events.sparkSession, {**ITEM_FIELDS, **fields})
    )
    candidates = materialize(pairs.filter(key_score >= min_confidence), "candidates")
    evidence = (
        lookup_join(
            candidates, _value_similarity(payloads, candidates), _ALIAS_PAIR_COLUMNS
        )
        .drop("field_keys")
        .withColumn("confidence", key_score * col("value_similarity"))
        .filter(col("confidence") >= min_confidence)
    )
    return last_per_key(
        evidence, [*_VENDOR_KIND_COLUMNS, "payload_key"], ["confidence", "field"]
    )


def _build_known_fields(spark: SparkSession, fields: Mapping[str, Field]) -> DataFrame:
    """Build one row per kind and field, with its ``field_keys`` and all the kind's known keys (``familiar_keys``)."""
    rows = [
        {
            "kind": kind,
            "field": name,
            "field_keys": fields[name].top_level_keys,
            "familiar_keys": [
                key for other in field_names for key in fields[other].top_level_keys
            ],
        }
        for kind, field_names in FIELDS_BY_KIND.items()
        for name in field_names
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _compute_key_evidence(payloads: DataFrame, known_fields: DataFrame) -> DataFrame:
    """Compute ``exclusivity`` and ``gap_coverage`` for every (unknown key, field) pair from key set counts."""
    key_set_counts = materialize(
        with_payload_keys(payloads)
        .groupBy(*_VENDOR_KIND_COLUMNS, "event_type", "keys")
        .count(),
        "layouts",
    )
    key_sets_with_fields = key_set_counts.join(broadcast(known_fields), "kind")
    missing_field_count = total("count", where=~arrays_overlap("keys", "field_keys"))
    group_columns = [*_VENDOR_KIND_COLUMNS, "event_type", "field"]
    gaps = key_sets_with_fields.groupBy(*group_columns).agg(
        missing_field_count.alias("gaps")
    )
    key_usage = (
        key_sets_with_fields.withColumn(
            "payload_key", explode(array_except("keys", "familiar_keys"))
        )
        .groupBy(*group_columns, "field_keys", "payload_key")
        .agg(F.sum("count").alias("events"), missing_field_count.alias("filled"))
    )
    return (
        lookup_join(key_usage, gaps, group_columns)
        .groupBy(*_ALIAS_PAIR_COLUMNS, "field_keys")
        .agg(
            F.sum("events").alias("events"),
            (F.sum("filled") / F.sum("events")).alias("exclusivity"),
            try_divide(F.sum("filled"), F.sum("gaps")).alias("gap_coverage"),
        )
    )


def _value_similarity(payloads: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute the Bhattacharyya coefficient (0 to 1) between a key's and a field's value signature distributions."""
    candidate_keys = candidates.select(
        *_ALIAS_PAIR_COLUMNS,
        explode(array_append("field_keys", col("payload_key"))).alias("key")
    )
    values = with_payload_entries(
        lookup_join(payloads, candidates, _VENDOR_KIND_COLUMNS, "left_semi")
    ).select(*_VENDOR_KIND_COLUMNS, explode("entries"))
    signature_counts = (
        compute_once(
            lookup_join(
                values, candidate_keys, [*_VENDOR_KIND_COLUMNS, "key"], "left_semi"
            ),
            json=to_json("value"),
        )
        .groupBy(
            *_VENDOR_KIND_COLUMNS, "key", _value_signature(col("json")).alias("look")
        )
        .count()
    )
    is_alias = col("key") == col("payload_key")
    alias_count = col("new").cast("double")
    field_count = col("old")
    return (
        lookup_join(
            signature_counts, candidate_keys, [*_VENDOR_KIND_COLUMNS, "key"], "inner"
        )
        .groupBy(*_ALIAS_PAIR_COLUMNS, "look")
        .agg(
            total("count", where=is_alias).alias("new"),
            total("count", where=~is_alias).alias("old"),
        )
        .groupBy(*_ALIAS_PAIR_COLUMNS)
        .agg(
            try_divide(
                F.sum(sqrt(alias_count * field_count)),
                sqrt(F.sum(alias_count) * F.sum(field_count)),
            ).alias("value_similarity")
        )
    )


def _value_signature(json: Column) -> Column:
    """Reduce a JSON value to a signature: opening bracket, order of magnitude, enum-like label or text pattern."""
    first_char = substring(json, 1, 1)
    magnitude = floor(log10(1 + F.abs(json.try_cast("double"))))
    pattern = regexp_replace(
        regexp_replace(json, r"[\p{L}\p{M} ]+", "a"), r"[a\d]*\d[a\d]*", "9"
    )
    return (
        when(first_char.isin("[", "{"), first_char)
        .when(first_char != '"', coalesce(magnitude.cast("string"), json))
        .when(json.rlike(r'^"[A-Za-z_]{0,24}"\z'), upper(json))
        .otherwise(pattern)
    )

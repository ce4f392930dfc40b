"""JSON Lines export of events, partitioned by ingestion date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    replace,
    struct,
    substr,
    to_date,
    to_json,
)

from tallyhouse.functions.times import iso_seconds
from tallyhouse.operators.normalize import with_timestamps
from tallyhouse.schemas import RAW_EVENTS, TEXT
from tallyhouse.session import configure

UNDATED_PARTITION = "undated"


def write_jsonl(events: DataFrame, path: str) -> None:
    """Overwrite the export at ``path``, normalizing parseable timestamps. Payloads must be valid JSON."""
    envelope = struct(
        "event_id",
        "event_type",
        coalesce(iso_seconds("occurred_at"), "event_time").alias("event_time"),
        "vendor",
        coalesce(iso_seconds("arrived_at"), "ingested_at").alias("ingested_at"),
    )
    # Embed the raw payload text to preserve number formatting, which content ids depend on.
    # Replacing line breaks is safe: in valid JSON, an unescaped one can only be whitespace.
    payload = replace(replace("payload", lit("\n"), lit(" ")), lit("\r"), lit(" "))
    after_opening_brace = substr(
        to_json(envelope, {"ignoreNullFields": "false"}), lit(2)
    )
    line = concat(lit('{"payload":'), payload, lit(","), after_opening_brace)
    partition_value = coalesce(
        to_date("arrived_at").cast("string"), lit(UNDATED_PARTITION)
    )
    (
        with_timestamps(events, occurred_at="event_time", arrived_at="ingested_at")
        .select(partition_value.alias("folder"), line.alias("line"))
        .hint("rebalance", "folder")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("folder")
        .text(path)
    )


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read exported events, including the ``folder`` partition column."""
    return (
        configure(spark).read.schema(RAW_EVENTS.schema.add("folder", TEXT)).json(path)
    )

"""Schemas and physical layout of the raw store and the warehouse tables."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import to_date
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyhouse.functions.times import parse_timestamp

TEXT = StringType()
TIME = TimestampType()
DATE = DateType()
NUMBER = DoubleType()
COUNT = LongType()


def nullable_field(
    name: str, data_type: DataType, description: str | None = None
) -> StructField:
    """Build a nullable field with an optional description that is persisted in Parquet metadata."""
    return StructField(
        name, data_type, metadata={"comment": description} if description else {}
    )


@dataclass(frozen=True)
class TableSpec:
    """Definition of a date-partitioned table. The partition column ``day_column`` is the date of ``dated_by``."""

    name: str
    columns: tuple[StructField, ...]
    cluster_by: tuple[str, ...] = ()
    day_column: str = "event_date"
    dated_by: str = "event_time"

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.columns]

    @property
    def schema(self) -> StructType:
        """The schema, with column descriptions and clustering positions as metadata persisted in every data file."""
        cluster_metadata = {
            name: {"cluster_position": position}
            for position, name in enumerate(self.cluster_by, 1)
        }
        return StructType(
            [
                StructField(
                    field.name,
                    field.dataType,
                    metadata=field.metadata | cluster_metadata.get(field.name, {}),
                )
                for field in self.columns
            ]
        )

    def day(self) -> Column:
        """Return a row's partition date, or null if its timestamp is missing or unparseable."""
        is_string = self.schema[self.dated_by].dataType == TEXT
        return to_date(parse_timestamp(self.dated_by) if is_string else self.dated_by)


RAW_EVENTS = TableSpec(
    "events_raw",
    (
        nullable_field("event_id", TEXT, "Unique id of the event"),
        nullable_field("event_type", TEXT, "Type as the sender spelled it"),
        nullable_field("event_time", TEXT, "When it happened, as sent"),
        nullable_field("vendor", TEXT, "Who sent it"),
        nullable_field("payload", TEXT, "The sender's JSON"),
        nullable_field("ingested_at", TEXT, "When it arrived, as stamped"),
    ),
    day_column="ingest_date",
    dated_by="ingested_at",
)

EXTRA_FIELDS = TableSpec(
    "event_extra_fields",
    (
        nullable_field("event_id", TEXT, "The event that carried the field"),
        nullable_field("field_name", TEXT, "A top-level key beyond the envelope"),
        nullable_field("value_json", TEXT, "Its latest value as canonical JSON"),
        nullable_field("file_path", TEXT, "The file that brought that value"),
        nullable_field("line_no", COUNT, "Its line in that file"),
        nullable_field("ingested_at", TEXT, "When that line arrived, as stamped"),
    ),
    day_column="ingest_date",
    dated_by="ingested_at",
)

FACT_ORDERS = TableSpec(
    "fact_orders",
    (
        nullable_field(
            "order_id", TEXT, "The order, whichever key its vendor uses for it"
        ),
        nullable_field("event_time", TIME, "When the order last changed"),
        nullable_field(
            "amount",
            NUMBER,
            "Order value in its own currency; 0 after an update that names none",
        ),
        nullable_field("vendor", TEXT, "Who sent the latest event"),
    ),
    cluster_by=("vendor", "order_id"),
)

FACT_PAYMENTS = TableSpec(
    "fact_payments",
    (
        nullable_field("event_id", TEXT, "The raw event behind this row"),
        nullable_field(
            "order_id", TEXT, "The order being paid; it may be missing from fact_orders"
        ),
        nullable_field("event_time", TIME, "When the buyer tried to pay"),
        nullable_field("amount", NUMBER, "Sum charged, in its own currency"),
        nullable_field("status", TEXT, "Outcome as the vendor reported it"),
        nullable_field("vendor", TEXT, "Who sent the event"),
    ),
    cluster_by=("status", "vendor"),
)

FACT_REFUNDS = TableSpec(
    "fact_refunds",
    (
        nullable_field("event_id", TEXT, "The raw event behind this row"),
        nullable_field(
            "order_id",
            TEXT,
            "The order being refunded; it may be missing from fact_orders",
        ),
        nullable_field("event_time", TIME, "When the money was returned"),
        nullable_field("amount", NUMBER, "Sum returned, in its own currency"),
        nullable_field("reason", TEXT, "Cause as the vendor reported it"),
        nullable_field("vendor", TEXT, "Who sent the event"),
    ),
    cluster_by=("reason", "vendor"),
)

FACT_SHIPMENTS = TableSpec(
    "fact_shipments",
    (
        nullable_field("event_id", TEXT, "The raw event behind this row"),
        nullable_field("order_id", TEXT, "The order being shipped"),
        nullable_field("event_time", TIME, "When the parcel reached the stage"),
        nullable_field(
            "carrier", TEXT, "Who carries the parcel, where the sender says so"
        ),
        nullable_field("status", TEXT, "Stage as the vendor reported it"),
    ),
)

MONEY_FACTS = (FACT_PAYMENTS, FACT_REFUNDS)
CORE_FACTS = (FACT_ORDERS, *MONEY_FACTS)
FACTS = (*CORE_FACTS, FACT_SHIPMENTS)

ORDER_DAILY_BY_DAY = TableSpec(
    "order_daily_by_day",
    (
        nullable_field("order_date", DATE, "Day on which the orders last changed"),
        nullable_field("vendor", TEXT, "Who sent their latest events"),
        nullable_field("total_orders", COUNT, "Orders with an id"),
        nullable_field("gross_revenue", NUMBER, "Their amounts, unconverted"),
    ),
    cluster_by=("vendor",),
    day_column="day",
    dated_by="order_date",
)

ORDER_MOVES = TableSpec(
    "order_moves",
    (
        nullable_field("order_id", TEXT, "The order that got a new current event"),
        nullable_field("event_id", TEXT, "That event"),
        nullable_field("event_time", TEXT, "When it happened, as sent"),
        nullable_field("day", DATE, "The day that the order entered"),
        nullable_field("amount", NUMBER, "The order's value from then on"),
        nullable_field("vendor", TEXT, "Who sent the event"),
        nullable_field("batch", COUNT, "The batch of the stream that brought it"),
        nullable_field(
            "filed_under",
            DATE,
            "The day that the order entered, the day it left, or its home day",
        ),
    ),
    day_column="filing_date",
    dated_by="filed_under",
)

ENVELOPE_COLUMNS = tuple(RAW_EVENTS.names)
ENVELOPE_VALUE_COLUMNS = ENVELOPE_COLUMNS[1:]

# Text input schemas: one row per line, or one row per file.
LINES_SCHEMA = StructType(
    [
        nullable_field("file_path", TEXT),
        nullable_field("line_no", COUNT),
        nullable_field("line_text", TEXT),
    ]
)
WHOLE_FILES_SCHEMA = StructType(
    [nullable_field("file_path", TEXT), nullable_field("file_text", TEXT)]
)
READ_ORDER_COLUMNS = ("file_path", "line_no")

# A handover is a carrier's confirmation that it received a parcel.
HANDOVERS_SCHEMA = StructType(
    [
        nullable_field("handover_id", COUNT),
        nullable_field("tracking", TEXT),
        nullable_field("carrier", TEXT),
        nullable_field("handed_at", TIME),
    ]
)

# Quarantine schemas for rejected file fragments and rejected events.
REJECTED_RECORD_SCHEMA = "file_path STRING, position BIGINT, reason STRING, text STRING"
REJECTED_EVENT_SCHEMA = ", ".join(
    f"{name} STRING" for name in (*ENVELOPE_COLUMNS, "reason")
)

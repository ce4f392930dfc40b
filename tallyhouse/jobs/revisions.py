"""Revision history of raw events, so that upserts lose no data and a bad load can be rolled back."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    when,
)

from tallyhouse.functions.content_ids import canonical_json
from tallyhouse.jobs.raw_store import events_table
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.picking import last_per_key
from tallyhouse.operators.running import (
    LastNonNull,
    Lag,
    CumulativeSum,
    with_running_values,
)
from tallyhouse.operators.screening import split_by_possible_match, split_off_new
from tallyhouse.schemas import (
    ENVELOPE_COLUMNS,
    ENVELOPE_VALUE_COLUMNS,
    READ_ORDER_COLUMNS,
)
from tallyhouse.scratch import staged
from tallyhouse.sinks.batch_table import BatchTable
from tallyhouse.sinks.day_table import MissingTableError
from tallyhouse.sources import live

_REVISION = (
    "event_id STRING, revision BIGINT, file_path STRING, line_no BIGINT, "
    + ", ".join(f"{name} STRING" for name in ENVELOPE_VALUE_COLUMNS)
)


class RevisionHistory:
    """An append-only revision table in ``base_dir``. Each load adds one batch, visible only once complete."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self._table = BatchTable(spark, f"{base_dir}/event_revisions", _REVISION)

    def read(self) -> DataFrame:
        """Return one row per event and ``revision``, with its source line position and the resulting envelope."""
        return self._table.read()

    def start(self, events: DataFrame) -> None:
        """Record existing ``events`` as revision 1. No-op if the history is already initialized."""
        if not self._table.batches():
            lineage_columns = {
                "file_path": lit(None).cast("string"),
                "line_no": lit(None).cast("long"),
            }
            self._table.write(
                events.withColumns(lineage_columns | {"revision": lit(1).cast("long")}),
                0,
            )

    def load(self, lines: DataFrame) -> None:
        """Append a revision for each event line that introduces a new id or changes a field.

        Lines are applied in read order. The source line of an event's latest revision is its high-water
        mark: lines at or before it are skipped, so reloading the same files adds no revisions.
        """
        history = self.read()
        batch_id = max(self._table.batches(), default=-1) + 1
        with (
            staged(
                live.event_lines(lines).drop("line_text", "verdict"), "lines"
            ) as incoming,
            split_off_new(incoming, history, "event_id") as (upserts, inserts),
        ):
            # False positives from the pre-filter have no incoming line, so they produce no revision.
            candidate_revisions, _ = split_by_possible_match(
                history, upserts.select("event_id")
            )
            latest = last_per_key(candidate_revisions, ["event_id"], ["revision"])
            self._table.write(
                _first_revisions(inserts).unionByName(_next_revisions(latest, upserts)),
                batch_id,
            )

    def restore(self, store: str, after_file: str) -> None:
        """Restore ``store`` to its state just after ``after_file`` was loaded, using only the history."""
        if not self._table.batches():
            raise MissingTableError(f"there is no history at {self._table.path}")
        revisions = self.read().filter(
            isnull("file_path") | (col("file_path") <= after_file)
        )
        events_table(self.spark, store).overwrite(
            last_per_key(revisions, ["event_id"], ["revision"]).select(
                *ENVELOPE_COLUMNS
            )
        )


def _first_revisions(inserts: DataFrame) -> DataFrame:
    """Build revision 1 for new events with a single line, which need no change detection."""
    return inserts.select(
        "event_id",
        lit(1).cast("long").alias("revision"),
        *READ_ORDER_COLUMNS,
        *live.initial_envelope_values(),
    )


def _next_revisions(latest: DataFrame, incoming: DataFrame) -> DataFrame:
    """Build a revision for each line that changes an event, using ``latest`` as the baseline for every field."""
    position = struct(*READ_ORDER_COLUMNS)
    is_baseline = isnotnull("revision")
    with_high_water_mark = lookup_join(
        incoming, latest.select("event_id", position.alias("reached")), ["event_id"]
    )
    unprocessed = with_high_water_mark.filter(
        isnull("reached") | (position > col("reached"))
    ).drop("reached")
    # Invalid JSON has no canonical form; prefix the raw text so it never equals a valid payload.
    payload_value = coalesce(canonical_json("payload"), concat(lit("?"), "payload"))
    timeline = union_all(latest, unprocessed).withColumn(
        "payload_value", sha2(payload_value, 256)
    )

    def get_field_update(name: str) -> Column:
        comparison_value = col("payload_value" if name == "payload" else name).alias(
            "compared"
        )
        return when(
            is_baseline | col(f"has_{name}"),
            struct(col(name).alias("value"), comparison_value),
        )

    state = array(*(f"now_{name}.compared" for name in ENVELOPE_VALUE_COLUMNS))
    is_change = ~is_baseline & ~state.eqNullSafe(col("state_before"))
    numbered = with_running_values(
        timeline,
        ["event_id"],
        READ_ORDER_COLUMNS,
        {
            f"now_{name}": LastNonNull(get_field_update(name))
            for name in ENVELOPE_VALUE_COLUMNS
        },
        {"state_before": Lag(state)},
        {"number": CumulativeSum(coalesce("revision", is_change.cast("long")))},
    )
    values = (col(f"now_{name}.value").alias(name) for name in ENVELOPE_VALUE_COLUMNS)
    return numbered.filter(is_change).select(
        "event_id", col("number").alias("revision"), *READ_ORDER_COLUMNS, *values
    )

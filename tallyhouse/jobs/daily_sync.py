"""Daily incremental sync: load new live files and update the warehouse to match a full rebuild from the store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from tallyhouse.jobs import ingest, raw_store
from tallyhouse.jobs.added_keys import payment_fields
from tallyhouse.jobs.warehouse import (
    build_order_daily,
    check_health,
    read_facts,
    reinit_order_daily,
)
from tallyhouse.operators.facts import (
    select_fact_rows,
    rejected_events,
    resolve_for_facts,
    filter_events_for_facts,
)
from tallyhouse.operators.joins import lookup_join, join_old_and_new, union_with_label
from tallyhouse.operators.normalize import sound
from tallyhouse.operators.screening import split_by_possible_match, semi_join_keys
from tallyhouse.schemas import FACT_ORDERS, FACTS
from tallyhouse.scratch import staged
from tallyhouse.session import concurrently
from tallyhouse.sinks.batch_table import BatchTable
from tallyhouse.sinks.day_table import DayTable
from tallyhouse.sinks.tables import write_quarantine, write_report
from tallyhouse.sources import live


def synced_files(spark: SparkSession, warehouse: str) -> BatchTable:
    """Return the table of synced files and their event and rejected line counts, with one batch per run."""
    return BatchTable(
        spark,
        f"{warehouse}/synced_files",
        "file_path STRING, event_lines BIGINT, rejected_lines BIGINT",
    )


def sync(lines_df: DataFrame, store: str, warehouse: str) -> None:
    """Load the files in ``lines_df`` that have not been synced yet and apply their changes to the warehouse.

    A correction may move an event to another day, order or fact table, or retract it. Files are marked as synced
    last, so the next run completes an interrupted one. The events' previous order IDs are saved first, because
    the upsert overwrites them in the store. Nothing is modified if the store is missing.
    """
    spark = lines_df.sparkSession
    events_table = raw_store.events_table(spark, store).required()
    files_table = synced_files(spark, warehouse)
    run_id = max(files_table.batches(), default=-1) + 1
    new_lines_df = lines_df.join(files_table.read(), "file_path", "left_anti")
    with staged(
        live.drop_redundant_line_text(live.parse_lines(new_lines_df)), "lines"
    ) as parsed_df:
        if parsed_df.isEmpty():
            return
        event_ids_df = parsed_df.filter(live.is_event_line()).select("event_id")
        prior_orders_path = f"{warehouse}/_syncs/{run_id}/orders_before"
        _order_ids(events_table.rows_with(event_ids_df)).write.mode("append").parquet(
            prior_orders_path
        )
        ingest.store_lines(parsed_df, store)
        _carry(
            events_table,
            event_ids_df,
            spark.read.schema("order_id STRING").parquet(prior_orders_path),
            warehouse,
        )

        build_order_daily(
            DayTable.inside(spark, warehouse, FACT_ORDERS).read(), warehouse
        )
        reinit_order_daily(spark, warehouse)
        write_report(
            check_health(spark, warehouse), warehouse, f"quality_by_sync/run={run_id}"
        )
        files_table.write(live.count_lines_per_file(parsed_df), run_id)


def snapshot_facts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Union all four fact tables into a common schema, keyed by ``fact`` and ``row_key``."""
    facts = zip(FACTS, read_facts(spark, warehouse, FACTS))
    union_df = union_with_label(
        "fact",
        {fact.name: df.withColumn("row_key", col(fact.names[0])) for fact, df in facts},
    )
    label = coalesce("status", "reason").alias("label")
    return union_df.select(
        "fact",
        "row_key",
        "order_id",
        "event_time",
        "amount",
        label,
        "carrier",
        "vendor",
    )


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two snapshots, returning each row's latest values and ``action``: inserted, deleted, updated or kept."""
    action = expr(
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                WHEN old <=> new THEN 'kept' ELSE 'updated' END"""
    )
    joined_df = join_old_and_new(before, after, ["fact", "row_key"])
    return joined_df.select(
        coalesce("new", "old").alias("row"), action.alias("action")
    ).select("row.*", "action")


def _order_ids(events_df: DataFrame) -> DataFrame:
    return (
        sound(filter_events_for_facts(events_df, FACT_ORDERS), "order_id")
        .select("order_id")
        .distinct()
    )


def _carry(
    events_table: DayTable,
    event_ids_df: DataFrame,
    prior_orders_df: DataFrame,
    warehouse: str,
) -> None:
    """Merge the changed events into the fact tables and quarantine the rejected ones.

    Affected orders are recomputed from all of their events, because any earlier event may become the current one.
    """
    spark = events_table.spark
    changed_df = filter_events_for_facts(events_table.rows_with(event_ids_df), *FACTS)
    orders_table, *event_fact_tables = (
        DayTable.inside(spark, warehouse, fact) for fact in FACTS
    )
    with staged(
        resolve_for_facts(
            changed_df, *FACTS, payment_fields=payment_fields(spark, warehouse)
        ),
        "touched",
    ) as resolved_df:
        order_ids_df = (
            filter_events_for_facts(resolved_df, FACT_ORDERS)
            .select("order_id")
            .union(prior_orders_df)
        )
        order_events_df, _ = split_by_possible_match(
            resolve_for_facts(
                filter_events_for_facts(events_table.read(), FACT_ORDERS), FACT_ORDERS
            ),
            order_ids_df,
        )
        current_orders_df = semi_join_keys(
            select_fact_rows(order_events_df, FACT_ORDERS), order_ids_df
        )
        concurrently(
            spark,
            partial(orders_table.merge, current_orders_df, order_ids_df),
            *(
                partial(
                    table.merge, select_fact_rows(resolved_df, table.spec), event_ids_df
                )
                for table in event_fact_tables
            ),
            partial(
                write_quarantine, rejected_events(resolved_df), warehouse, "events"
            ),
        )

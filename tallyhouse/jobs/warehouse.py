"""Jobs that create and rebuild the warehouse: a directory of fact tables, dimensions and the daily aggregate."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from tallyhouse import filesystem
from tallyhouse.analytics.health import quality_report
from tallyhouse.analytics.revenue import order_daily
from tallyhouse.functions.text import sql_string
from tallyhouse.jobs import derived, trained_models
from tallyhouse.jobs.added_keys import payment_fields
from tallyhouse.jobs.incremental import init_order_daily
from tallyhouse.operators.calendars import date_dimension
from tallyhouse.operators.facts import (
    select_fact_rows,
    rejected_events,
    resolve_for_facts,
    filter_events_for_facts,
)
from tallyhouse.operators.joins import union_with_label
from tallyhouse.schemas import (
    CORE_FACTS,
    FACT_ORDERS,
    FACTS,
    ORDER_DAILY_BY_DAY,
    TableSpec,
)
from tallyhouse.scratch import staged
from tallyhouse.session import concurrently
from tallyhouse.sinks.day_table import DayTable
from tallyhouse.sinks.tables import (
    overwrite_table,
    report_path,
    write_quarantine,
    write_report,
)
from tallyhouse.streaming.current import read_current_tables

DERIVED_TABLES = (
    "dim_date",
    "dim_fx_rate",
    "fact_order_daily",
    *derived.TABLES,
    derived.PARCEL_ORPHANS,
)


def read_facts(
    spark: SparkSession, warehouse: str, facts: Sequence[TableSpec] = CORE_FACTS
) -> list[DataFrame]:
    """Read the tables in ``facts`` (by default orders, payments and refunds)."""
    return concurrently(
        spark, *(DayTable.inside(spark, warehouse, fact).read for fact in facts)
    )


def create_facts(spark: SparkSession, warehouse: str) -> None:
    """Create any missing fact tables, leaving existing ones unchanged."""
    concurrently(
        spark,
        *(DayTable.inside(spark, warehouse, fact).create_if_missing for fact in FACTS),
    )


def adopt_fact(rows: DataFrame, warehouse: str, fact: TableSpec) -> None:
    """Import externally built rows into a fact table. Their columns must match the declared schema."""
    DayTable.inside(rows.sparkSession, warehouse, fact).insert_missing(
        rows, key=fact.names[0]
    )


def describe_facts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each fact table's columns, descriptions, clustering and row count, as read from its Parquet files."""

    def describe_fact(fact: TableSpec) -> DataFrame:
        fact_df = spark.read.parquet(DayTable.inside(spark, warehouse, fact).path).drop(
            fact.day_column
        )
        column_metadata = [
            struct(
                lit(field.name).alias("column_name"),
                lit(position).alias("position"),
                lit(field.dataType.simpleString()).alias("data_type"),
                lit(field.metadata.get("cluster_position"))
                .cast("int")
                .alias("cluster_position"),
                lit(field.metadata.get("comment")).cast("string").alias("description"),
            )
            for position, field in enumerate(fact_df.schema, 1)
        ]
        return fact_df.agg(count("*").alias("table_rows")).select(
            inline(array(*column_metadata)), "table_rows"
        )

    descriptions = concurrently(
        spark, *(partial(describe_fact, fact) for fact in FACTS)
    )
    return union_with_label(
        "table_name", {fact.name: df for fact, df in zip(FACTS, descriptions)}
    )


def load_facts(
    events: DataFrame, warehouse: str, facts: Sequence[TableSpec] = CORE_FACTS
) -> None:
    """Rebuild ``facts`` (by default orders, payments and refunds) and quarantine their invalid events.

    Payloads are parsed once for all facts. Each table is fully overwritten, so an interrupted run is safe to retry.
    """
    _rebuild(events, warehouse, facts, quarantine="events")
    reinit_order_daily(events.sparkSession, warehouse)


def reinit_order_daily(spark: SparkSession, warehouse: str) -> None:
    """Rebuild ``order_daily_by_day``, if it exists, from the order fact."""
    if DayTable.inside(spark, warehouse, ORDER_DAILY_BY_DAY).exists():
        init_order_daily(
            DayTable.inside(spark, warehouse, FACT_ORDERS).read(), warehouse
        )


def load_fact(events: DataFrame, warehouse: str, fact: TableSpec) -> DayTable:
    """Rebuild a single fact table and quarantine its invalid source events."""
    _rebuild(events, warehouse, [fact], quarantine=fact.name)
    return DayTable.inside(events.sparkSession, warehouse, fact)


def build_order_daily(orders: DataFrame, warehouse: str) -> DataFrame:
    """Overwrite ``fact_order_daily`` with order counts and gross revenue per day and vendor."""
    return overwrite_table(order_daily(orders), f"{warehouse}/fact_order_daily")


def build_date_dimension(spark: SparkSession, warehouse: str) -> DataFrame:
    """Overwrite ``dim_date`` with one row per day of the reporting calendar."""
    return overwrite_table(date_dimension(spark), f"{warehouse}/dim_date")


def check_health(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write and return the four-metric data quality report for the fact tables."""
    write_report(quality_report(*read_facts(spark, warehouse)), warehouse, "quality")
    return last_health_check(spark, warehouse)


def last_health_check(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the most recent data quality report."""
    report = spark.read.json(
        report_path(warehouse, "quality"), "position INT, metric STRING, value BIGINT"
    )
    return report.orderBy("position")


def register_views(spark: SparkSession, warehouse: str) -> None:
    """Register each warehouse table as a temporary view of the same name."""
    for fact in FACTS:
        DayTable.inside(spark, warehouse, fact).read_with_day().createOrReplaceTempView(
            fact.name
        )
    for name, path in _existing_table_paths(spark, warehouse).items():
        spark.read.parquet(path).createOrReplaceTempView(name)
    for name, df in read_current_tables(spark, warehouse).items():
        df.createOrReplaceTempView(name)


def publish(spark: SparkSession, warehouse: str, database: str) -> None:
    """Register the warehouse tables as external tables in the catalog ``database`` so other tools can query them.

    The catalog doesn't discover new partitions automatically, so call this after each load.
    Tables maintained by streaming jobs are published as snapshots of their current rows.
    """
    if not database.isidentifier():
        raise ValueError(f"not a database name: {database!r}")
    create_facts(spark, warehouse)
    root = filesystem.qualify_path(spark, warehouse)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for fact in FACTS:
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {database}.{fact.name} ({fact.schema.toDDL()}, {fact.day_column} DATE)
                USING parquet PARTITIONED BY ({fact.day_column}) LOCATION {sql_string(f"{root}/{fact.name}")}"""
        )
        spark.sql(f"REPAIR TABLE {database}.{fact.name} SYNC PARTITIONS")
    paths = _existing_table_paths(spark, root)
    for name, df in read_current_tables(spark, root).items():
        paths[name] = f"{root}/published/{name}"
        overwrite_table(df, paths[name])
    for name, path in paths.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} USING parquet LOCATION {sql_string(path)}"
        )
        spark.catalog.refreshTable(f"{database}.{name}")


def _existing_table_paths(spark: SparkSession, warehouse: str) -> dict[str, str]:
    """Return the paths of the existing derived and prediction tables, keyed by table name."""
    paths = {
        name: f"{warehouse}/{name}" for name in DERIVED_TABLES
    } | trained_models.prediction_paths(warehouse)
    return {
        name: path for name, path in paths.items() if filesystem.exists(spark, path)
    }


def _rebuild(
    events: DataFrame, warehouse: str, facts: Sequence[TableSpec], quarantine: str
) -> None:
    spark = events.sparkSession
    tables = [DayTable.inside(spark, warehouse, fact) for fact in facts]
    fields = payment_fields(spark, warehouse)
    with staged(
        resolve_for_facts(
            filter_events_for_facts(events, *facts), *facts, payment_fields=fields
        ),
        "resolved",
    ) as resolved:
        write_tasks = [
            partial(table.overwrite, select_fact_rows(resolved, table.spec))
            for table in tables
        ]
        concurrently(
            spark,
            *write_tasks,
            partial(write_quarantine, rejected_events(resolved), warehouse, quarantine),
        )

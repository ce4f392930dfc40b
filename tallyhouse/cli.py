"""Load, maintain and query marketplace events. Run with ``python -m tallyhouse`` or ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import filesystem
from tallyhouse.functions.fields import RENAMED_AMOUNT_KEYS, RENAMED_STATUS_KEYS
from tallyhouse.jobs import (
    daily_sync,
    derived,
    incremental,
    ingest,
    raw_store,
    trained_models,
)
from tallyhouse.jobs import warehouse as warehouse_jobs
from tallyhouse.jobs.full_run import run_all_phases
from tallyhouse.jobs.ledger import FileLedger
from tallyhouse.jobs.revisions import RevisionHistory
from tallyhouse.plans import (
    commerce,
    facts,
    finance,
    loads,
    predictions,
    quality,
    sketches,
    streams,
)
from tallyhouse.schemas import FACT_ORDERS, FACTS, RAW_EVENTS
from tallyhouse.session import build_session
from tallyhouse.sinks.day_table import DayTable
from tallyhouse.sinks.jsonl import read_jsonl
from tallyhouse.sources import files
from tallyhouse.sources.rates import quotes
from tallyhouse.streaming.ingest import DriftAlerts, EventDedup, LiveIngest, MoneyFacts
from tallyhouse.streaming.orders import (
    CurrentOrders,
    OrderPaymentMatch,
    ShipmentTracker,
)
from tallyhouse.streaming.totals import OrderDaily, QualityReport
from tallyhouse.streaming.windows import (
    ApproxDailyOrders,
    HourlyTakings,
    PaymentWindows,
)

PREVIEW_ROWS = 50


def load_exports(
    spark: SparkSession, source: str, store: str, *, run_stamp: str = ""
) -> None:
    """Upsert the legacy export files under SOURCE into STORE."""
    report_df = ingest.load_exports(
        files.read_json_arrays(spark, source), store, run_stamp or _now()
    )
    _write_or_show(report_df.groupBy("event_type").sum("records", "rejected"))


def load_live(
    spark: SparkSession, source: str, store: str, *, new_files_only: bool = False
) -> None:
    """Upsert the .jsonl files under SOURCE into STORE, optionally skipping files already in its ledger."""
    if new_files_only:
        ledger = FileLedger(spark, store)
        loaded_files_df = ledger.read()
        ledger.load_new_files(files.read_new_lines(spark, source, loaded_files_df))
        _write_or_show(ledger.read().join(loaded_files_df, "file_path", "left_anti"))
    else:
        _write_or_show(ingest.load_live(files.read_lines(spark, source), store))


def load_rates(spark: SparkSession, source: str, warehouse: str) -> None:
    """Rebuild the daily exchange rates from the CSV files under SOURCE."""
    ingest.load_rates(files.read_lines(spark, source, files.RATE_FILE_GLOB), warehouse)


def validate(
    spark: SparkSession, live: str, exports: str, rates: str, out: str
) -> None:
    """Validate LIVE, EXPORTS and RATES without loading them, and write the rejected records to OUT."""
    rejected_df = ingest.validate_inputs(
        files.read_lines(spark, live),
        files.read_json_arrays(spark, exports),
        files.read_lines(spark, rates, files.RATE_FILE_GLOB),
        out,
    )
    _write_or_show(rejected_df.groupBy("source", "reason").count())


def setup(spark: SparkSession, warehouse: str) -> None:
    """Create any missing fact tables, then describe all fact tables."""
    warehouse_jobs.create_facts(spark, warehouse)
    _write_or_show(warehouse_jobs.describe_facts(spark, warehouse))


def rebuild(spark: SparkSession, store: str, warehouse: str) -> None:
    """Rebuild the four fact tables, the date dimension and the daily order aggregate from STORE."""
    events_df = _read_stored_events(spark, store).read()
    warehouse_jobs.load_facts(events_df, warehouse, FACTS)
    warehouse_jobs.build_date_dimension(spark, warehouse)
    warehouse_jobs.build_order_daily(
        DayTable.inside(spark, warehouse, FACT_ORDERS).read(), warehouse
    )


def merge(
    spark: SparkSession, store: str, warehouse: str, *, ingest_days: Sequence[str] = ()
) -> None:
    """Merge all or selected ingest days from STORE into the fact tables and refresh the daily order aggregate."""
    events_df = _read_stored_events(spark, store).read(ingest_days or None)
    incremental.merge_orders(events_df, warehouse)
    incremental.merge_money(events_df, warehouse)
    incremental.merge_shipments(events_df, warehouse)
    warehouse_jobs.build_order_daily(
        DayTable.inside(spark, warehouse, FACT_ORDERS).read(), warehouse
    )


def sync(spark: SparkSession, source: str, store: str, warehouse: str) -> None:
    """Load new .jsonl files under SOURCE and apply the resulting inserts, updates and deletes to WAREHOUSE."""
    synced_files_table = daily_sync.synced_files(spark, warehouse)
    already_synced_df = synced_files_table.read()
    daily_sync.sync(
        files.read_new_lines(spark, source, already_synced_df), store, warehouse
    )
    _write_or_show(
        synced_files_table.read().join(already_synced_df, "file_path", "left_anti")
    )


def derive(
    spark: SparkSession,
    store: str,
    warehouse: str,
    *,
    tables: Sequence[str] = (),
    rates: str = "",
) -> None:
    """Rebuild derived tables such as line_items and dim_parcel (default: all). Tables in naira require --rates."""
    events_df = _read_stored_events(spark, store).read()
    builders = {
        name: partial(derived.build_table, name, events_df, warehouse)
        for name in derived.FROM_EVENTS
    }
    if set(tables or derived.TABLES) & set(derived.FROM_EVENTS_AND_RATES):
        rate_quotes_df = _read_rate_quotes(spark, rates)
        for name in derived.FROM_EVENTS_AND_RATES:
            builders[name] = partial(
                derived.build_table, name, events_df, warehouse, rate_quotes_df
            )
    orders_df = DayTable.inside(spark, warehouse, FACT_ORDERS).read()
    builders[derived.PARCELS] = partial(
        derived.build_parcels, events_df, orders_df, warehouse
    )
    for build in [_choose(builders, name) for name in tables or derived.TABLES]:
        build()


def train(
    spark: SparkSession,
    model: str,
    store: str,
    warehouse: str,
    *,
    cutoff: str = "",
    rates: str = "",
) -> None:
    """Train MODEL on STORE and save it to WAREHOUSE with a predictions table of the same name.

    refund_risk, delivery_hours and recommendations train on data before --cutoff (e.g. 2025-03-01).
    customer_segments requires --rates. event_kinds requires neither option.
    """
    trainer = _choose(trained_models.TRAINERS, model)
    inputs = [_read_stored_events(spark, store).read()]
    if model in trained_models.TRAINERS_WITH_CUTOFF:
        inputs.append(date.fromisoformat(_require_option(cutoff, "--cutoff")))
    if model in trained_models.TRAINERS_WITH_RATES:
        inputs.append(_read_rate_quotes(spark, rates))
    _write_or_show(trainer(*inputs, trained_models.model_folder(warehouse, model)))


def keep_revisions(spark: SparkSession, source: str, store: str) -> None:
    """Add the .jsonl files under SOURCE to the revision history of STORE. Run this before loading them."""
    history = RevisionHistory(spark, store)
    history.start(_read_stored_events(spark, store).read())
    history.load(files.read_lines(spark, source))


def roll_back(spark: SparkSession, store: str, file: str, out: str) -> None:
    """Write to OUT the state of STORE just after FILE was loaded, using the revision history."""
    RevisionHistory(spark, store).restore(
        out, after_file=filesystem.qualify_path(spark, file)
    )


def backfill(
    spark: SparkSession,
    store: str,
    warehouse: str,
    *,
    amount_keys: Sequence[str] = RENAMED_AMOUNT_KEYS,
    status_keys: Sequence[str] = RENAMED_STATUS_KEYS,
) -> None:
    """Backfill payments whose amount or status was sent under a renamed key."""
    events_df = _read_stored_events(spark, store).read()
    audit_df = incremental.backfill_payments(
        events_df, warehouse, amount_keys, status_keys
    )
    _write_or_show(audit_df.groupBy("changed").count())


def health(spark: SparkSession, warehouse: str) -> None:
    """Write and print the data quality report."""
    for row in warehouse_jobs.check_health(spark, warehouse).collect():
        print(f"{row.metric}: {row.value}")


def run(
    spark: SparkSession,
    exports: str,
    live: str,
    store: str,
    warehouse: str,
    *,
    run_stamp: str = "",
) -> None:
    """Run all pipeline phases. Pass the --run-stamp of an interrupted run to resume it."""
    run_stamp = run_stamp or _now()
    print(f"run stamp: {run_stamp}")
    run_all_phases(
        files.read_json_arrays(spark, exports),
        files.read_lines(spark, live),
        store,
        warehouse,
        run_stamp,
    )
    _write_or_show(warehouse_jobs.last_health_check(spark, warehouse))


def compact(spark: SparkSession, store: str) -> None:
    """Compact the small files in each daily partition of STORE."""
    print(
        f"days compacted: {len(raw_store.compact(_read_stored_events(spark, store)))}"
    )


def export(spark: SparkSession, store: str, out: str) -> None:
    """Export STORE to OUT as JSON Lines, with one directory per day."""
    raw_store.export_jsonl(_read_stored_events(spark, store).read(), out)


def restore(spark: SparkSession, source: str, store: str) -> None:
    """Upsert the exported events in SOURCE into STORE."""
    ingest.upsert_events(read_jsonl(spark, f"{source}/events").drop("folder"), store)


def stream(
    spark: SparkSession,
    job: str,
    source: str,
    out: str,
    *,
    store: str = "",
    rates: str = "",
    every: str = "",
) -> None:
    """Run a streaming JOB on the files under SOURCE until caught up, or at an interval with --every '1 minute'.

    Jobs that read .jsonl files: ingest (OUT is the store), dedup, money-facts and drift-alerts
    (the last two require --store).
    Jobs that read Parquet files of deduplicated raw events: orders, order-daily, quality, payment-match,
    shipments, payment-windows, daily-activity and takings (requires --rates).
    """

    def read_events() -> DataFrame:
        return _read_stored_events(spark, _require_option(store, "--store")).read()

    jsonl_jobs = {
        "ingest": lambda: LiveIngest(spark, out),
        "dedup": lambda: EventDedup(spark, out),
        "money-facts": lambda: MoneyFacts(spark, out, read_events()),
        "drift-alerts": lambda: DriftAlerts(spark, out, read_events()),
    }
    parquet_jobs = {
        "orders": lambda: CurrentOrders(spark, out),
        "order-daily": lambda: OrderDaily(spark, out),
        "quality": lambda: QualityReport(spark, out),
        "payment-match": lambda: OrderPaymentMatch(spark, out),
        "shipments": lambda: ShipmentTracker(spark, out),
        "payment-windows": lambda: PaymentWindows(spark, out),
        "daily-activity": lambda: ApproxDailyOrders(spark, out),
        "takings": lambda: HourlyTakings(spark, out, _read_rate_quotes(spark, rates)),
    }
    streaming_job = _choose(jsonl_jobs | parquet_jobs, job)()
    if job in jsonl_jobs:
        stream_df = files.stream_lines(spark, source)
    else:
        stream_df = spark.readStream.schema(RAW_EVENTS.schema).parquet(source)
    if every:
        streaming_job.start(stream_df, processingTime=every)
        spark.streams.awaitAnyTermination()
    else:
        streaming_job.catch_up(stream_df)
        print(f"caught up; the tables are in {out}")


def publish(spark: SparkSession, warehouse: str, database: str) -> None:
    """Register the warehouse tables and their partitions under DATABASE in the Spark catalog."""
    warehouse_jobs.publish(spark, warehouse, database)


def sql(spark: SparkSession, warehouse: str, statement: str, *, out: str = "") -> None:
    """Run a SQL STATEMENT against the warehouse tables."""
    warehouse_jobs.register_views(spark, warehouse)
    _write_or_show(spark.sql(statement), out)


def query(spark: SparkSession, name: str, data: str, *, out: str = "") -> None:
    """Run a named query against the tables in DATA."""
    _write_or_show(_choose(named_queries(), name)(spark, data), out)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            loads,
            facts,
            quality,
            finance,
            commerce,
            sketches,
            predictions,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


COMMANDS = (
    validate,
    load_exports,
    load_live,
    load_rates,
    setup,
    rebuild,
    merge,
    sync,
    derive,
    train,
    keep_revisions,
    roll_back,
    backfill,
    health,
    run,
    compact,
    export,
    restore,
    stream,
    publish,
    sql,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the command-line arguments) and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    options.pop("command")(build_session(options.pop("master")), **options)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in ``COMMANDS``.

    Positional parameters after ``spark`` become positional arguments; keyword-only parameters become options.
    """
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    query_help = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in named_queries().items()
    )
    for function in COMMANDS:
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=function.__doc__.splitlines()[0],
            description=inspect.getdoc(function),
            epilog=query_help if function is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=function)
        for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
            option = "--" + name.replace("_", "-")
            default = parameter.default
            if default is parameter.empty:
                subparser.add_argument(name, metavar=name.upper())
            elif default is False:
                subparser.add_argument(option, action="store_true")
            else:
                subparser.add_argument(
                    option,
                    default=default,
                    nargs=None if isinstance(default, str) else "*",
                )
    return parser


def _read_stored_events(spark: SparkSession, store: str) -> DayTable:
    return raw_store.events_table(spark, store).required()


def _read_rate_quotes(spark: SparkSession, rates: str) -> DataFrame:
    return quotes(
        files.read_lines(spark, _require_option(rates, "--rates"), files.RATE_FILE_GLOB)
    )


def _choose(choices: dict[str, Callable], name: str) -> Callable:
    if name not in choices:
        raise SystemExit(f"{name!r} is none of: {', '.join(choices)}")
    return choices[name]


def _require_option(value: str, option: str) -> str:
    if not value:
        raise SystemExit(f"this job needs {option}")
    return value


def _write_or_show(df: DataFrame, out: str = "") -> None:
    """Write ``df`` as Parquet to the new directory ``out``, or show a preview if ``out`` is not set."""
    if out:
        df.write.parquet(out)
    else:
        df.show(PREVIEW_ROWS, truncate=80)


def _now() -> str:
    return datetime.now(UTC).isoformat()

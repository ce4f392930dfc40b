"""Pipeline entry point: legacy load, live load, fact rebuild, derived tables and health check."""

import logging
from urllib.parse import quote

from pyspark.sql import DataFrame

from tallyhouse import filesystem
from tallyhouse.jobs import ingest, raw_store, warehouse
from tallyhouse.schemas import FACT_ORDERS, FACTS
from tallyhouse.sinks.day_table import DayTable

log = logging.getLogger(__name__)


def run_all_phases(
    export_files: DataFrame,
    live_lines: DataFrame,
    store: str,
    warehouse_path: str,
    run_stamp: str,
) -> list[str]:
    """Run the pipeline phases in order and return the names of those that were executed.

    Each completed phase writes a marker file under its ``run_stamp``. Rerunning with the same stamp resumes
    from the first incomplete phase; a new stamp starts a new run.
    """
    spark = export_files.sparkSession
    raw_table = raw_store.events_table(spark, store)
    orders_table = DayTable.inside(spark, warehouse_path, FACT_ORDERS)
    phases = {
        "legacy_load": lambda: ingest.load_exports(export_files, store, run_stamp),
        "live_load": lambda: ingest.load_live(live_lines, store),
        "facts": lambda: warehouse.load_facts(
            raw_table.required().read(), warehouse_path, FACTS
        ),
        "date_dimension": lambda: warehouse.build_date_dimension(spark, warehouse_path),
        "daily_table": lambda: warehouse.build_order_daily(
            orders_table.read(), warehouse_path
        ),
        "health_check": lambda: warehouse.check_health(spark, warehouse_path),
    }
    # URL-encode the timestamp because Hadoop paths can't contain colons.
    marker_dir = f"{warehouse_path}/_runs/{quote(run_stamp, safe='')}"
    executed_phases = []
    for name, phase in phases.items():
        if filesystem.exists(spark, f"{marker_dir}/{name}"):
            log.info("phase %s of run %s is already finished", name, run_stamp)
            continue
        phase()
        filesystem.write_text(spark, f"{marker_dir}/{name}")
        executed_phases.append(name)
    return executed_phases

"""Read the output tables of the streaming aggregations as the latest row per key."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import filesystem
from tallyhouse.streaming.orders import (
    CurrentOrders,
    OrderPaymentMatch,
    ShipmentTracker,
)
from tallyhouse.streaming.windows import (
    ApproxDailyOrders,
    HourlyTakings,
    PaymentWindows,
)

JOBS = (
    CurrentOrders,
    OrderPaymentMatch,
    ShipmentTracker,
    PaymentWindows,
    HourlyTakings,
    ApproxDailyOrders,
)


def read_current_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return each existing table's current rows, by name. The files are changelogs, so don't read them directly."""
    jobs_with_output = (
        job for job in JOBS if filesystem.exists(spark, f"{folder}/{job.table_name}")
    )
    return {job.table_name: job.current_rows(spark, folder) for job in jobs_with_output}

"""The date dimension and gap filling for daily time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    day,
    explode,
    lit,
    month,
    sequence,
    year,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

# The warehouse's reporting date range.
CALENDAR_START = date(2023, 1, 1)
CALENDAR_END = date(2026, 12, 31)


def date_dimension(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Return ``date_id``, ``year``, ``month`` and ``day`` for every date from ``start`` to ``end``, inclusive."""
    date_id = date_add(lit(start), col("id").cast("int"))
    return spark.range((end - start).days + 1, numPartitions=1).select(
        date_id.alias("date_id"),
        year(date_id).cast("long").alias("year"),
        month(date_id).cast("long").alias("month"),
        day(date_id).cast("long").alias("day"),
    )


def fill_missing_days(
    daily_df: DataFrame, key_columns: Sequence[str] = ()
) -> DataFrame:
    """Return a row for every key and every ``day`` in the table's date range, filling missing values with 0."""
    daily_df = materialize(daily_df, "daily")
    date_range = daily_df.select(sequence(F.min("day"), F.max("day")).alias("days"))
    if key_columns:
        date_range = (
            daily_df.select(*key_columns)
            .distinct()
            .withColumn("days", date_range.scalar())
        )
    date_spine = date_range.select(*key_columns, explode("days").alias("day"))
    return lookup_join(date_spine, daily_df, [*key_columns, "day"]).fillna(0)

"""Currency conversion at the effective rate, which is the latest quote on or before a given day.

Quotes and daily rates have at most one row per calendar day, regardless of event volume. They can
therefore be sorted in an unpartitioned window and broadcast, so the events are never shuffled.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_sub,
    explode,
    lead,
    least,
    lit,
    sequence,
    to_date,
    when,
)

from tallyhouse.operators.calendars import CALENDAR_END, CALENDAR_START, date_dimension


def build_daily_rates(quotes: DataFrame, end_date: date) -> DataFrame:
    """Forward-fill ``rate_date`` and ``usdngn`` for each ``day`` from the first quote through ``end_date``."""
    next_quote_date = lead("rate_date").over(Window.orderBy("rate_date"))
    return (
        quotes.filter(col("rate_date") <= end_date)
        .withColumn("last_day", least(date_sub(next_quote_date, 1), lit(end_date)))
        .select(
            explode(sequence("rate_date", "last_day")).alias("day"),
            "rate_date",
            "usdngn",
        )
    )


def build_rate_calendar(
    quotes: DataFrame, start_date: date = CALENDAR_START, end_date: date = CALENDAR_END
) -> DataFrame:
    """Return each calendar day's effective rate, flagged as stale if forward-filled; null before the first quote."""
    days = date_dimension(quotes.sparkSession, start_date, end_date).select(
        col("date_id").alias("day")
    )
    days_with_rates = days.join(
        broadcast(build_daily_rates(quotes, end_date)), "day", "left"
    )
    return days_with_rates.withColumn("rate_is_stale", col("rate_date") < col("day"))


def with_naira(events: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add ``usdngn``, ``rate_date`` and the ``naira`` value of ``full_amount`` to resolved events.

    ``naira`` is null for currencies other than NGN and USD, and for USD amounts with no effective rate.
    """
    last_quote_date = quotes.agg(F.max("rate_date")).first()[0] or CALENDAR_START
    rates = build_daily_rates(quotes, last_quote_date).withColumnRenamed(
        "day", "_rate_day"
    )
    day = to_date("occurred_at")
    amount = col("full_amount")
    currency = col("currency")
    rate_day = when(day > last_quote_date, last_quote_date).otherwise(day)
    naira = when(currency == "NGN", amount).when(
        currency == "USD", amount * col("usdngn")
    )
    events_with_rates = events.join(
        broadcast(rates), rate_day == col("_rate_day"), "left"
    )
    return events_with_rates.drop("_rate_day").withColumn("naira", naira)

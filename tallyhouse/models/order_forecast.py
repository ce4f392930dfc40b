"""Forecast daily orders per vendor as a weekly trend multiplied by day-of-week seasonality.

Day and week offsets are relative to the forecast start, so historical offsets are negative. The model is fitted
on the full history, with weekly weights that decay exponentially.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from tallyhouse.functions.money import total
from tallyhouse.scratch import materialize

BASELINE_DAYS = 28
TREND_HALF_LIFE_WEEKS = 6
PATTERN_HALF_LIFE_WEEKS = 26
# Prior strength: at this many orders, a vendor's own seasonality has the same weight as the marketplace's.
PATTERN_PRIOR_ORDERS = 2_000


def forecast_orders(
    orders: DataFrame, start: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start`` using only earlier data, alongside actuals and a flat baseline.

    Vendors with no orders in the four weeks before ``start`` are treated as churned and excluded.
    """
    daily_orders = materialize(
        orders.withColumn("ahead", datediff("event_time", lit(start)))
        .filter(isnotnull("vendor") & (col("ahead") < horizon_days))
        .groupBy("vendor", "ahead")
        .agg(count("*").alias("orders")),
        "daily-orders",
    )
    return (
        _aggregate_vendor_history(daily_orders.filter("ahead < 0"))
        .filter("baseline_orders > 0")
        .withColumn("ahead", explode(sequence(lit(0), lit(horizon_days - 1))))
        .join(daily_orders, ["vendor", "ahead"], "left")
        .select(
            "vendor",
            date_add(lit(start), "ahead").alias("day"),
            coalesce("orders", lit(0)).alias("actual_orders"),
            "baseline_orders",
            (_weekly_trend() * _weekday_share()).alias("forecast_orders"),
        )
    )


def _week_offset() -> Column:
    return floor(col("ahead") / 7)


def _weekday_offset() -> Column:
    return pmod("ahead", 7)


def _aggregate_vendor_history(history: DataFrame) -> DataFrame:
    """Compute the per-vendor aggregates needed to fit the trend and day-of-week seasonality."""
    week = _week_offset()
    week_weight = _decay_weight(_week_offset(), TREND_HALF_LIFE_WEEKS)
    decayed_orders = col("orders") * _decay_weight(week, PATTERN_HALF_LIFE_WEEKS)
    weekday_totals = [
        total(decayed_orders, where=_weekday_offset() == weekday)
        for weekday in range(7)
    ]
    global_shares = history.select(
        array(*(try_divide(orders, F.sum(decayed_orders)) for orders in weekday_totals))
    ).scalar()
    return (
        history.groupBy("vendor")
        .agg(
            (
                total("orders", where=col("ahead") >= -BASELINE_DAYS) / BASELINE_DAYS
            ).alias("baseline_orders"),
            F.min(week).alias("first_week"),
            F.sum(col("orders") * week_weight).alias("trend_orders"),
            F.sum(col("orders") * week_weight * week).alias("trend_moment"),
            F.sum(decayed_orders).alias("past_orders"),
            array(*weekday_totals).alias("weekday_orders"),
        )
        .withColumn("usual_shares", global_shares)
    )


def _decay_weight(week: Column, half_life_weeks: int) -> Column:
    return F.pow(2.0, week / half_life_weeks)


def _weekly_trend() -> Column:
    """Extrapolate a weighted least-squares fit of weekly totals since ``first_week``. Missing weeks count as 0."""

    def moment(power: int) -> Column:
        def add_term(acc: Column, week: Column) -> Column:
            return acc + _decay_weight(week, TREND_HALF_LIFE_WEEKS) * F.pow(week, power)

        return aggregate(sequence("first_week", lit(-1)), lit(0.0), add_term)

    total_weight = moment(0)
    weighted_orders = col("trend_orders")
    mean_week = moment(1) / total_weight
    slope = try_divide(
        col("trend_moment") - mean_week * weighted_orders,
        moment(2) - mean_week * moment(1),
    )
    trend_delta = when(
        col("first_week") < -1, slope * (_week_offset() - mean_week)
    ).otherwise(0)
    return greatest(weighted_orders / total_weight + trend_delta, lit(0.0))


def _weekday_share() -> Column:
    """Return the weekday's share of the vendor's orders, shrunk towards the marketplace share at low volumes."""
    vendor_orders = get("weekday_orders", _weekday_offset())
    global_share = get("usual_shares", _weekday_offset())
    return (vendor_orders + PATTERN_PRIOR_ORDERS * global_share) / (
        col("past_orders") + PATTERN_PRIOR_ORDERS
    )

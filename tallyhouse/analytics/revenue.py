"""Revenue metrics by day and vendor."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    date_add,
    date_format,
    datediff,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    grouping,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from tallyhouse.analytics.orders import first_payments, order_changes
from tallyhouse.functions.money import round_to_cents, total
from tallyhouse.functions.times import month_of
from tallyhouse.functions.vocabulary import has_kind, is_success
from tallyhouse.operators.calendars import (
    CALENDAR_END,
    CALENDAR_START,
    fill_missing_days,
)
from tallyhouse.operators.currency import with_naira
from tallyhouse.operators.facts import build_fact, get_placed_orders
from tallyhouse.operators.joins import union_with_label
from tallyhouse.operators.normalize import timed, with_timestamps
from tallyhouse.schemas import FACT_ORDERS

# Use 52 weeks so that year-over-year comparisons fall on the same weekday.
YEAR_AGO_DAYS = 52 * 7


def order_daily(orders: DataFrame) -> DataFrame:
    """Aggregate orders and gross revenue per day and vendor. Order fact ids are unique, so no distinct is needed."""
    return orders.groupBy(to_date("event_time").alias("order_date"), "vendor").agg(
        count("order_id").alias("total_orders"), F.sum("amount").alias("gross_revenue")
    )


def daily_revenue_report(events: DataFrame) -> DataFrame:
    """Build the daily report from raw events, newest first. The unpartitioned window only sorts aggregated rows."""
    newest_first = Window.orderBy(
        desc_nulls_last("order_date"), asc_nulls_last("vendor")
    )
    position = row_number().over(newest_first).cast("long")
    return (
        order_daily(build_fact(events, FACT_ORDERS))
        .select(position.alias("position"), "*")
        .orderBy("position")
    )


def daily_revenue_ngn(events: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Compute daily order revenue in NGN, with counts of unconverted orders and those using an earlier day's rate."""
    day = to_date("occurred_at")
    has_stale_rate = (
        (col("currency") == "USD") & isnotnull("naira") & (col("rate_date") < day)
    )
    return (
        with_naira(get_placed_orders(events, "full_amount", "currency"), fx_rates)
        .groupBy(day.alias("order_date"), "vendor")
        .agg(
            count("*").alias("orders"),
            total("naira").alias("revenue_ngn"),
            count_if(isnull("naira")).alias("unconverted_orders"),
            count_if(has_stale_rate).alias("stale_rate_orders"),
        )
    )


def fx_gain_loss(events: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Compute the NGN gain or loss on USD orders between placement and first payment, per month and vendor.

    Both values use the order amount, converted at the rate in effect on each date. Orders that are
    unpaid or missing either value are excluded.
    """
    usd_orders = get_placed_orders(events, "full_amount", "currency").filter(
        "currency = 'USD'"
    )
    placed_orders = with_naira(usd_orders, fx_rates).select(
        "order_id",
        "vendor",
        "full_amount",
        "currency",
        month_of("occurred_at").alias("month"),
        col("naira").alias("when_placed"),
    )
    payment_times = first_payments(events).withColumnRenamed("paid_at", "occurred_at")
    return (
        with_naira(placed_orders.join(payment_times, "order_id"), fx_rates)
        .filter("when_placed IS NOT NULL AND naira IS NOT NULL")
        .groupBy("month", "vendor")
        .agg(
            count("*").alias("orders"),
            F.sum("full_amount").alias("amount_usd"),
            F.sum("when_placed").alias("ngn_when_placed"),
            F.sum("naira").alias("ngn_when_paid"),
            F.sum(col("naira") - col("when_placed")).alias("gain_ngn"),
        )
    )


def daily_net_revenue(payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Aggregate successful payments, refunds and net revenue per day and vendor."""
    is_refund = col("kind") == "refund"
    paid = total("amount", where=~is_refund)
    refunded = total("amount", where=is_refund)
    return (
        union_with_label(
            "kind",
            {"payment": payments.filter(is_success("status")), "refund": refunds},
        )
        .groupBy(to_date("event_time").alias("day"), "vendor")
        .agg(
            count_if(~is_refund).alias("payments"),
            count_if(is_refund).alias("refunds"),
            round_to_cents(paid).alias("paid"),
            round_to_cents(refunded).alias("refunded"),
            round_to_cents(paid - refunded).alias("net"),
        )
        .withColumn(
            "refund_ratio", when(col("paid") > 0, col("refunded") / col("paid"))
        )
    )


def calendar_trend(orders: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue per vendor, with trailing 7-day, month-to-date and 52-week lagged values."""
    daily = (
        orders.withColumn("day", to_date("event_time"))
        .filter(isnotnull("vendor") & col("day").between(CALENDAR_START, CALENDAR_END))
        .groupBy("vendor", "day")
        .agg(count("*").alias("orders"), total("amount").alias("takings"))
    )
    vendor_window = Window.partitionBy("vendor").orderBy("day")
    mtd_window = Window.partitionBy("vendor", month_of("day")).orderBy("day")
    return fill_missing_days(daily, ["vendor"]).select(
        "vendor",
        "day",
        "orders",
        round_to_cents("takings").alias("revenue"),
        round_to_cents(
            F.sum("takings").over(vendor_window.rowsBetween(-6, Window.currentRow))
        ).alias("revenue_7d"),
        round_to_cents(F.sum("takings").over(mtd_window)).alias("revenue_mtd"),
        round_to_cents(lag("takings", YEAR_AGO_DAYS).over(vendor_window)).alias(
            "revenue_year_ago"
        ),
    )


def revenue_rollup(orders: DataFrame) -> DataFrame:
    """Roll up orders, revenue and average priced order value by month, year and all time, per vendor and overall.

    Orders are pre-aggregated by month, so only the few monthly rows are exploded into the coarser periods.
    """
    price = when(col("amount") > 0, col("amount"))
    monthly = orders.groupBy(month_of("event_time").alias("month"), "vendor").agg(
        count("*").alias("orders"),
        F.sum("amount").alias("revenue"),
        count(price).alias("priced_orders"),
        F.sum(price).alias("priced_revenue"),
    )
    dated_periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    periods = when(isnull("month"), lit(["undated", "all"])).otherwise(dated_periods)
    return (
        monthly.withColumn("period", explode(periods))
        .groupingSets([["period", "vendor"], ["period"]], "period", "vendor")
        .agg(
            (grouping("vendor") == 1).alias("all_vendors"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("gross_revenue"),
            try_divide(F.sum("priced_revenue"), F.sum("priced_orders")).alias(
                "average_order"
            ),
        )
        .select(
            "period",
            "all_vendors",
            "vendor",
            "orders",
            "gross_revenue",
            "average_order",
        )
    )


def converted_payments(events: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Return timestamped successful payment events with a non-null ``naira`` value."""
    payments = timed(
        events.filter(has_kind("payment")), "full_status", "full_amount", "currency"
    )
    return with_naira(payments.filter(is_success("full_status")), fx_rates).filter(
        "naira IS NOT NULL"
    )


def revenue_restatements(events: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Compute daily payment revenue as of the same day, the next day and a week later, plus the final total."""
    ingestion_lag_days = datediff("arrived_at", "occurred_at")
    return (
        with_timestamps(converted_payments(events, fx_rates), arrived_at="ingested_at")
        .filter("arrived_at IS NOT NULL")
        .groupBy(to_date("occurred_at").alias("day"), "vendor")
        .agg(
            count("*").alias("payments"),
            count_if(ingestion_lag_days > 0).alias("late_payments"),
            total("naira", where=ingestion_lag_days <= 0).alias("ngn_same_day"),
            total("naira", where=ingestion_lag_days <= 1).alias("ngn_next_day"),
            total("naira", where=ingestion_lag_days <= 7).alias("ngn_one_week"),
            F.sum("naira").alias("ngn_final"),
        )
    )


def weekly_as_of_totals(
    events: DataFrame, first_cutoff: date, last_cutoff: date
) -> DataFrame:
    """Compute order totals per vendor as of each weekly cutoff, using only events ingested before it.

    Cutoffs are indexed from 0. Each order is first reduced to one candidate per ingestion week, so its
    window partition size is bounded by the number of cutoffs regardless of its event count.
    """
    last_week_index = (last_cutoff - first_cutoff).days // 7
    known_from = greatest(
        floor(datediff("arrived_at", lit(first_cutoff)) / 7) + 1, lit(0)
    ).cast("int")
    order_window = Window.partitionBy("order_id").orderBy("known_from")
    return (
        with_timestamps(order_changes(events), arrived_at="ingested_at")
        .withColumn("known_from", known_from)
        .filter(isnotnull("arrived_at") & (col("known_from") <= last_week_index))
        .groupBy("order_id", "known_from")
        .agg(
            F.max(struct("occurred_at", "event_id", "vendor", "amount")).alias(
                "candidate"
            )
        )
        .select(
            "known_from",
            lead(col("known_from") - 1, default=last_week_index)
            .over(order_window)
            .alias("known_until"),
            F.max("candidate").over(order_window).alias("state"),
        )
        .groupBy("known_from", "known_until", "state.vendor")
        .agg(count("*").alias("orders"), F.sum("state.amount").alias("revenue"))
        .withColumn("week", explode(sequence("known_from", "known_until")))
        .groupBy(date_add(lit(first_cutoff), 7 * col("week")).alias("cutoff"), "vendor")
        .agg(
            F.sum("orders").alias("total_orders"),
            round_to_cents(total("revenue")).alias("gross_revenue"),
        )
    )

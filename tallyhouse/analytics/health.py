"""Data quality checks on the fact tables: totals, orphaned transactions, stale rows and daily anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    equal_null,
    forall,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    sort_array,
    struct,
    to_date,
    transform,
    upper,
    when,
)

from tallyhouse.functions.money import total
from tallyhouse.functions.text import trimmed
from tallyhouse.functions.vocabulary import has_known_order
from tallyhouse.operators.calendars import date_dimension, fill_missing_days
from tallyhouse.operators.facts import build_fact
from tallyhouse.operators.joins import lookup_join, union_with_label, union_all
from tallyhouse.schemas import TableSpec

# The four health metrics, with the labels that the daily report prints.
METRICS = {
    "orders": "Total Clean Orders",
    "payments": "Total Payments Recorded",
    "refunds": "Total Refunds Processed",
    "orphaned_payments": "Orphaned Payments (No matching order)",
}

BASELINE_WEEKS = 8


def quality_report(
    orders: DataFrame, payments: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Return the four health metrics in report order. A payment is orphaned if its order id is null or unmatched.

    Rows are counted per order id instead of joined, so each table is scanned once and a hot key reduces to one row.
    """
    one = lit(1)
    counts = union_all(
        orders.select("order_id", one.alias("orders")),
        payments.select("order_id", one.alias("payments")),
        refunds.select(one.alias("refunds")),
    )
    sums = [total(name).alias(name) for name in ("orders", "payments", "refunds")]
    orphan_count = total("payments", where=isnull("order_id") | (col("orders") == 0))
    return unpivot_metrics(
        counts.groupBy("order_id")
        .agg(*sums)
        .agg(*sums, orphan_count.alias("orphaned_payments"))
    )


def unpivot_metrics(totals: DataFrame) -> DataFrame:
    """Unpivot a single row of metric columns into report rows of ``position``, ``metric`` and ``value``."""
    metric_structs = [
        struct(
            lit(position).alias("position"),
            lit(label).alias("metric"),
            col(name).alias("value"),
        )
        for position, (name, label) in enumerate(METRICS.items(), 1)
    ]
    return totals.select(inline(array(*metric_structs))).orderBy("position")


def orphaned_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the payments that the quality report counts as orphaned."""
    return payments.join(orders, "order_id", "left_anti").select(*payments.columns)


def orphan_money_events(
    orders: DataFrame, payments: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Return payments and refunds with no valid order, with the ``cause`` and a suggested id for near matches.

    Unlike in the quality report, placeholder ids never match. A near match is an id that differs only in
    case or leading and trailing whitespace.
    """
    valid_ids = orders.filter(has_known_order()).select("order_id")
    normalized_id = when(has_known_order(), upper(trimmed("order_id")))
    id_lookup = valid_ids.groupBy(normalized_id.alias("loose_id")).agg(
        F.min("order_id").alias("suggested_order_id")
    )
    transactions = union_with_label("kind", {"payment": payments, "refund": refunds})
    orphans = transactions.join(valid_ids, "order_id", "left_anti").withColumn(
        "loose_id", normalized_id
    )
    cause = (
        when(isnull("order_id"), "null_id")
        .when(~has_known_order(), "placeholder")
        .when(isnotnull("suggested_order_id"), "near_match")
        .otherwise("no_order")
    )
    return lookup_join(orphans, id_lookup, ["loose_id"]).select(
        "kind",
        "event_id",
        "order_id",
        "amount",
        cause.alias("cause"),
        "suggested_order_id",
    )


def find_stale_rows(stored: DataFrame, events: DataFrame, spec: TableSpec) -> DataFrame:
    """Find ``stored`` rows of a payment or refund fact table whose raw event has since been corrected.

    ``changed_fields`` lists the columns that a merge would update, and ``amount_change`` is its effect on totals.
    """
    changed = [
        when(~equal_null(f"old.{name}", f"new.{name}"), name)
        for name in spec.names
        if name != "event_id"
    ]
    old_amount, new_amount = (
        coalesce(f"{side}.amount", lit(0.0)) for side in ("old", "new")
    )
    return (
        stored.alias("old")
        .join(build_fact(events, spec).alias("new"), "event_id")
        .select(
            "event_id",
            concat_ws(",", *changed).alias("changed_fields"),
            (new_amount - old_amount).alias("amount_change"),
        )
        .filter("changed_fields != ''")
    )


def daily_activity(
    orders: DataFrame, payments: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Compute the health metrics, the count of orders with a non-null id, and gross revenue per day and vendor.

    Payments are aggregated before the join to orders, so a hot order id reduces to one row per day and vendor.
    """
    one = lit(1)
    day = to_date("event_time").alias("day")
    payment_counts = (
        payments.groupBy(day, "vendor", "order_id")
        .agg(count("*").alias("payments"))
        .join(orders.select("order_id", one.alias("has_order")), "order_id", "left")
        .withColumn("orphaned_payments", when(isnull("has_order"), col("payments")))
    )
    activity = union_all(
        orders.select(day, "vendor", "order_id", "amount", one.alias("orders")),
        payment_counts.select("day", "vendor", "payments", "orphaned_payments"),
        refunds.select(day, "vendor", one.alias("refunds")),
    )
    return activity.groupBy("day", "vendor").agg(
        count("order_id").alias("total_orders"),
        F.sum("amount").alias("gross_revenue"),
        *(total(name).alias(name) for name in METRICS),
    )


def daily_anomaly_flags(
    orders: DataFrame, payments: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Compare each day's health metrics with the median of the same weekday over the previous eight weeks.

    ``spread`` is the median absolute deviation (MAD) of those weeks from that ``baseline``. A day is an anomaly if
    its absolute deviation exceeds ``max(5 * spread, baseline / 2, 5)``.
    """
    series = fill_missing_days(_daily_metrics(orders, payments, refunds)).unpivot(
        "day", list(METRICS), "metric", "value"
    )
    metric_window = Window.partitionBy("metric").orderBy("day")
    history = array(
        *(
            lag("value", 7 * week).over(metric_window)
            for week in range(1, BASELINE_WEEKS + 1)
        )
    )
    baseline = col("baseline")
    threshold = greatest(5 * col("spread"), baseline / 2, lit(5))
    return (
        series.withColumn("history", history)
        .withColumn(
            "baseline",
            when(forall("history", isnotnull), _weekly_median(col("history"))),
        )
        .withColumn(
            "spread",
            _weekly_median(transform("history", lambda x: F.abs(x - baseline))),
        )
        .withColumn(
            "is_anomaly", (F.abs(col("value") - baseline) > threshold).eqNullSafe(True)
        )
        .select("metric", "day", "value", "baseline", "spread", "is_anomaly")
    )


def calendar_coverage(
    orders: DataFrame, payments: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Left join the date dimension to the daily health metrics to reveal days that were never loaded."""
    metrics = _daily_metrics(orders, payments, refunds).withColumnRenamed(
        "day", "date_id"
    )
    return (
        date_dimension(orders.sparkSession).join(metrics, "date_id", "left").fillna(0)
    )


def _daily_metrics(
    orders: DataFrame, payments: DataFrame, refunds: DataFrame
) -> DataFrame:
    activity = daily_activity(orders, payments, refunds).filter("day IS NOT NULL")
    return activity.groupBy("day").agg(*(F.sum(name).alias(name) for name in METRICS))


def _weekly_median(values: Column) -> Column:
    sorted_values = sort_array(values)
    return (
        sorted_values[(BASELINE_WEEKS - 1) // 2] + sorted_values[BASELINE_WEEKS // 2]
    ) / 2

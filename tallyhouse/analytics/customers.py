"""Customer analytics: the customer dimension, cohort retention and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    first,
    isnotnull,
    lit,
    min_by,
    months_between,
    struct,
    when,
)

from tallyhouse.functions.money import total
from tallyhouse.functions.times import month_of
from tallyhouse.functions.vocabulary import has_known_order, is_creation
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.currency import with_naira
from tallyhouse.operators.facts import get_placed_orders
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.normalize import sound
from tallyhouse.scratch import materialize

# Placeholder used at checkout when the buyer provides no email.
GUEST_EMAIL = "guest@checkout.example"


def build_customer_dimension(events: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return one row per email with its order count, most frequent region and spend in naira.

    Orders are pre-aggregated by region and vendor, which reduces even the guest email (a hot key) to a few rows.
    """
    orders = get_placed_orders(
        events, "email", "region", "full_amount", "currency"
    ).filter("email IS NOT NULL")
    region_rank = when(isnotnull("region"), struct(-col("region_orders"), "region"))
    return (
        with_naira(orders, quotes)
        .groupBy("email", "region", "vendor")
        .agg(
            count("*").alias("orders"),
            F.min("occurred_at").alias("first_order_at"),
            F.max("occurred_at").alias("last_order_at"),
            F.sum("naira").alias("spend_ngn"),
        )
        # Repartition once so the window and the second aggregation share a shuffle.
        .repartition("email")
        .withColumn(
            "region_orders", F.sum("orders").over(Window.partitionBy("email", "region"))
        )
        .groupBy("email")
        .agg(
            F.sum("orders").alias("orders"),
            F.min("first_order_at").alias("first_order_at"),
            F.max("last_order_at").alias("last_order_at"),
            count_distinct("vendor").alias("vendors"),
            min_by("region", region_rank).alias("region"),
            total("spend_ngn").alias("spend_ngn"),
        )
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first order."""
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        get_placed_orders(events, "email")
        .filter("email IS NOT NULL")
        .groupBy("email", month_of("occurred_at").alias("month"))
        .agg(count("*").alias("orders"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("email")))
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("customers"), F.sum("orders").alias("orders"))
        .withColumn("cohort_size", first("customers").over(cohort_window))
        .withColumn("retention", col("customers") / col("cohort_size"))
    )


def resolve_customer_identities(
    events: DataFrame, guest_email: str = GUEST_EMAIL
) -> DataFrame:
    """Map each email to a customer, defined as a connected component of emails linked by shared orders.

    ``customer_id`` is the component's smallest email; ``emails`` and ``orders`` are counts for the component.
    Each email is linked to the smallest email on its order, which yields the same components as
    linking all pairs.
    """
    order_emails = materialize(
        sound(events.filter(is_creation()), "order_id", "email")
        .filter(has_known_order() & (col("email") != guest_email))
        .select("order_id", "email"),
        "emails",
    )
    orders = materialize(
        order_emails.groupBy("order_id").agg(
            F.min("email").alias("smallest"), F.max("email").alias("greatest")
        ),
        "orders",
    )
    shared_orders = lookup_join(
        order_emails, orders.filter("smallest != greatest"), ["order_id"], "inner"
    )
    components = connected_components(
        shared_orders.select(col("email").alias("a"), col("smallest").alias("b"))
    )

    # Attribute each order to its smallest email only, so summing over a component does not double count.
    members = materialize(
        union_all(
            order_emails.select("email"),
            orders.select(col("smallest").alias("email"), "order_id"),
        )
        .groupBy("email")
        .agg(count("order_id").alias("own_orders"))
        .join(components.withColumnRenamed("node", "email"), "email", "left")
        .withColumns(
            {
                "is_linked": isnotnull("component"),
                "component": coalesce("component", "email"),
            }
        ),
        "members",
    )
    component_stats = (
        members.filter("is_linked")
        .groupBy("component")
        .agg(
            F.min("email").alias("customer_id"),
            count("*").alias("emails"),
            F.sum("own_orders").alias("orders"),
        )
    )
    return lookup_join(members, component_stats, ["component"]).select(
        "email",
        coalesce("customer_id", "email").alias("customer_id"),
        coalesce("emails", lit(1)).alias("emails"),
        coalesce("orders", "own_orders").alias("orders"),
    )

"""Queries on orders, parcels, products and customers."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import custody, customers, fulfilment, orders, products
from tallyhouse.jobs import derived
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources import tables


def orders_carry_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each order, forward-filling the amount so that updates don't zero it."""
    return orders.forward_fill_amounts(tables.read_raw_events(spark, data_dir))


def order_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each order with its validity period."""
    return derived.build_table(
        "order_history",
        tables.read_raw_events(spark, data_dir),
        new_scratch_path(spark, "warehouse"),
    )


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each order's milestones from creation to refund."""
    return derived.build_table(
        "order_lifecycle",
        tables.read_raw_events(spark, data_dir),
        new_scratch_path(spark, "warehouse"),
    )


def order_funnel_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid, shipped, delivered and refunded orders per order week and vendor."""
    return orders.weekly_funnel(tables.read_raw_events(spark, data_dir))


def unpaid_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day backlog of unpaid orders by vendor and age."""
    return orders.unpaid_backlog(tables.read_raw_events(spark, data_dir))


def shipment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment stage transitions and their durations, including backward transitions."""
    return fulfilment.stage_transitions(tables.read_raw_events(spark, data_dir))


def delivery_times_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid and delivered order volumes and lead times per region and vendor."""
    return fulfilment.delivery_times_by_region(tables.read_raw_events(spark, data_dir))


def carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcel delivery rate and transit time per carrier."""
    return fulfilment.carrier_performance(tables.read_raw_events(spark, data_dir))


def parcel_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the parcel dimension: each tracking number with its order, furthest stage and orphan events."""
    events = tables.read_raw_events(spark, data_dir)
    stored_orders = tables.orders(spark, data_dir)
    return derived.build_parcels(
        events, stored_orders, new_scratch_path(spark, "warehouse")
    )


def parcel_custody_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each parcel's consecutive custody legs from carrier handover reports."""
    return custody.build_custody_legs(tables.carrier_handovers(spark, data_dir))


def shipment_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment event with the carrier that had custody of the parcel at event time."""
    return custody.resolve_shipment_carriers(
        tables.read_raw_events(spark, data_dir),
        tables.carrier_handovers(spark, data_dir),
    )


def line_items_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the flattened line items of all orders and refunds."""
    return derived.build_table(
        "line_items",
        tables.read_raw_events(spark, data_dir),
        new_scratch_path(spark, "warehouse"),
    )


def top_skus_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling SKUs per month and region."""
    return products.top_skus_by_region(tables.read_raw_events(spark, data_dir))


def sku_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refund rates per SKU, covering item-level and full-order refunds."""
    return products.refund_rates(tables.read_raw_events(spark, data_dir))


def frequent_sku_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of SKUs that are frequently ordered together."""
    return products.frequent_sku_sets(tables.read_raw_events(spark, data_dir))


def sku_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SKUs by centrality in the co-purchase graph."""
    return products.copurchase_rank(tables.read_raw_events(spark, data_dir))


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer dimension, with activity and spend in naira."""
    events = tables.read_raw_events(spark, data_dir)
    quotes = tables.read_fx_quotes(spark, data_dir)
    return derived.build_table(
        "dim_customer", events, new_scratch_path(spark, "warehouse"), quotes
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly cohort of new customers that orders again in later months."""
    return customers.cohort_retention(tables.read_raw_events(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the email-to-customer mapping."""
    return derived.build_table(
        "customer_emails",
        tables.read_raw_events(spark, data_dir),
        new_scratch_path(spark, "warehouse"),
    )

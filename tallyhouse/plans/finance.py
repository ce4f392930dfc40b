"""Queries on revenue, payments and refunds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import payments, reconciliation, revenue
from tallyhouse.jobs import derived
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources import tables

# The first and last Mondays covered by the weekly audit.
FIRST_AUDIT_CUTOFF = date(2025, 1, 6)
LAST_AUDIT_CUTOFF = date(2025, 5, 5)


def daily_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts and gross revenue per day and vendor directly from raw events, newest first."""
    return revenue.daily_revenue_report(tables.read_raw_events(spark, data_dir))


def daily_revenue_ngn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily order revenue per vendor, converted to naira."""
    events = tables.read_raw_events(spark, data_dir)
    quotes = tables.read_fx_quotes(spark, data_dir)
    return derived.build_table(
        "daily_revenue_ngn", events, new_scratch_path(spark, "warehouse"), quotes
    )


def daily_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collected, refunded and net amounts per day and vendor."""
    return revenue.daily_net_revenue(
        tables.payments(spark, data_dir), tables.refunds(spark, data_dir)
    )


def revenue_calendar_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily revenue series per vendor, with trailing and prior-year metrics."""
    return revenue.calendar_trend(tables.orders(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up order counts, revenue and average order value by month, by year and overall."""
    return revenue.revenue_rollup(tables.orders(spark, data_dir))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restatements of daily revenue caused by payments that arrived after the day closed."""
    return revenue.revenue_restatements(
        tables.read_raw_events(spark, data_dir), tables.read_fx_quotes(spark, data_dir)
    )


def orders_as_known_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time order totals as of the start of each audited week."""
    return revenue.weekly_as_of_totals(
        tables.read_raw_events(spark, data_dir), FIRST_AUDIT_CUTOFF, LAST_AUDIT_CUTOFF
    )


def fx_normalized_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order, payment and refund amount in both NGN and USD."""
    return payments.converted_amounts(
        tables.read_raw_events(spark, data_dir), tables.read_fx_quotes(spark, data_dir)
    )


def fx_settlement_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the FX gain or loss in naira on USD orders between placement and payment."""
    return revenue.fx_gain_loss(
        tables.read_raw_events(spark, data_dir), tables.read_fx_quotes(spark, data_dir)
    )


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order against its payments and refunds, and report discrepancies."""
    return reconciliation.order_states(*tables.facts(spark, data_dir))


def order_balance_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's running balance of payments and refunds."""
    return reconciliation.balance_ledger(
        tables.payments(spark, data_dir), tables.refunds(spark, data_dir)
    )


def refund_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the latest preceding successful payment for the same order."""
    return reconciliation.match_refunds(
        tables.payments(spark, data_dir), tables.refunds(spark, data_dir)
    )


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases where a buyer was charged the same amount twice within ten minutes."""
    return reconciliation.duplicate_charges(tables.payments(spark, data_dir))


def reused_transaction_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction references shared by multiple successful payment events."""
    return reconciliation.reused_transactions(tables.read_raw_events(spark, data_dir))


def payment_retry_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group payment attempts into checkout sessions."""
    return payments.sessionize_payment_attempts(tables.payments(spark, data_dir))


def orphan_payment_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely unpaid order for each orphaned payment."""
    return reconciliation.suggest_orphan_matches(
        tables.orders(spark, data_dir), tables.payments(spark, data_dir)
    )


def payment_method_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly mix and success rate of payment methods per vendor."""
    return payments.method_success(tables.read_raw_events(spark, data_dir))


def payment_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's payment attempts and success rate by weekday and hour."""
    return payments.hour_profile(tables.payments(spark, data_dir))


def refund_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank refund reasons per month and vendor."""
    return payments.refund_reasons(tables.refunds(spark, data_dir))

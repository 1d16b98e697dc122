"""Slices of the data by purchase month and buyer state, and the panels computed inside one.

A slice keeps the orders (every status) whose purchase month lies in an inclusive range and
whose buyer is in chosen states, together with their items, payments and reviews. Every
analysis run on the sliced Dataset is recomputed inside it: cohorts start at the first
purchase in the slice, and the repeat rate counts orders in the slice only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import month_bounds, month_label
from orderlens.operators.orders import (
    PURCHASED,
    delivered_order_facts,
    delivered_order_rows,
    distinct_orders,
    sharing_delivered_orders,
)
from orderlens.operators.reshape import one_row
from orderlens.plans import customers, delivery, payments, report, revenue
from orderlens.sources.dataset import Dataset


def filter_month_range(orders: DataFrame, start_month: str | None, end_month: str | None) -> DataFrame:
    """Orders whose purchase month is within ``[start_month, end_month]``; ``None`` is unbounded.

    A NULL purchase time fails any bound. The test is a range on the raw timestamp, so it
    reaches the Parquet scan.
    """
    lower, upper = month_bounds(start_month, end_month)
    cond = None
    if lower is not None:
        cond = F.col(PURCHASED) >= lower
    if upper is not None:
        c = F.col(PURCHASED) < upper
        cond = c if cond is None else cond & c
    return orders if cond is None else orders.where(cond)


def filter_states(orders: DataFrame, customers_df: DataFrame, states: Sequence[str] | None) -> DataFrame:
    """Orders whose buyer's state is in ``states`` (exact); ``None`` keeps all, ``[]`` keeps none.

    A semi-join against the buyers of those states: the keys are never collected.
    """
    if states is None:
        return orders
    states = list(states)
    if not states:
        return orders.where(F.lit(False))
    chosen = customers_df.where(F.col("customer_state").isin(states)).select("customer_id")
    return orders.join(chosen, "customer_id", "left_semi")


def slice_orders(ds: Dataset, start_month=None, end_month=None, states: Sequence[str] | None = None) -> Dataset:
    """The Dataset with only its orders restricted, for analyses that join child rows to orders anyway."""
    kept = filter_states(filter_month_range(distinct_orders(ds), start_month, end_month), ds.customers, states)
    return ds.with_tables(orders=kept.select(*ds.orders.columns), orders_distinct=True)


def slice_dataset(
    ds: Dataset,
    start_month: str | None = None,
    end_month: str | None = None,
    states: Sequence[str] | None = None,
) -> Dataset:
    """The Dataset restricted to orders in the month range and states, with their child rows.

    Orders keep every status, identical repeats once. Buyers, products and categories stay whole.
    """
    sliced = slice_orders(ds, start_month, end_month, states)
    keys = sliced.orders.select("order_id")
    return sliced.with_tables(
        items=ds.items.join(keys, "order_id", "left_semi"),
        payments=ds.payments.join(keys, "order_id", "left_semi"),
        reviews=ds.reviews.join(keys, "order_id", "left_semi"),
    )


def filter_options(ds: Dataset) -> DataFrame:
    """Values for the filters: months of delivered orders and states of all buyers, sorted."""
    months = (
        delivered_order_rows(ds)
        .where(F.col(PURCHASED).isNotNull())
        .select(F.lit("month").alias("dimension"), month_label(PURCHASED).alias("value"))
    )
    states = ds.customers.where(F.col("customer_state").isNotNull()).select(
        F.lit("state").alias("dimension"), F.col("customer_state").alias("value")
    )
    return months.unionByName(states).distinct().orderBy("dimension", "value")


def order_preview(ds: Dataset, n: int = 100) -> DataFrame:
    """The first ``n`` delivered orders by ``order_id`` (byte order) with month and whole delivery days."""
    return (
        delivered_order_facts(ds)
        .select("order_id", "customer_id", "month", "delivery_days")
        .orderBy(F.col("order_id").asc_nulls_first())
        .limit(n)
    )


def slice_kpis(ds: Dataset, start_month=None, end_month=None, states=None) -> DataFrame:
    return report.kpis(slice_orders(ds, start_month, end_month, states))


def slice_monthly_revenue(ds: Dataset, start_month=None, end_month=None, states=None) -> DataFrame:
    """Monthly revenue of the slice's delivered orders with items; NULL months left out, NULL revenue as 0."""
    monthly = revenue.monthly_revenue(slice_orders(ds, start_month, end_month, states))
    return (
        monthly.where(F.col("month").isNotNull())
        .select("month", F.coalesce("monthly_revenue", F.lit(0).cast("decimal(28,2)")).alias("revenue"))
        .orderBy("month")
    )


def slice_top_categories(ds: Dataset, start_month=None, end_month=None, states=None, n: int = 10) -> DataFrame:
    return revenue.top_categories(slice_orders(ds, start_month, end_month, states), n)


def slice_payment_share(ds: Dataset, start_month=None, end_month=None, states=None) -> DataFrame:
    return payments.payment_share(slice_orders(ds, start_month, end_month, states))


def slice_delivery_days_by_review(ds: Dataset, start_month=None, end_month=None, states=None) -> DataFrame:
    return delivery.delivery_days_by_review(slice_orders(ds, start_month, end_month, states))


def slice_orders_by_weekday(ds: Dataset, start_month=None, end_month=None, states=None) -> DataFrame:
    return report.orders_by_weekday(slice_orders(ds, start_month, end_month, states))


def slice_retention_matrix(
    ds: Dataset, start_month=None, end_month=None, states=None, cohorts: int = 12, periods: int = 7
) -> DataFrame:
    return customers.retention_matrix(slice_orders(ds, start_month, end_month, states), cohorts, periods)


def slice_order_preview(ds: Dataset, start_month=None, end_month=None, states=None, n: int = 100) -> DataFrame:
    return order_preview(slice_orders(ds, start_month, end_month, states), n)


SLICE_INSIGHT_COLUMNS = ("peak_month", "peak_revenue", "top_category", "repeat_rate_pct", "avg_delivery_days")


def dashboard_insights(ds: Dataset) -> DataFrame:
    """Peak month, top category, repeat rate and mean delivery time (each order once)."""
    ds = sharing_delivered_orders(ds)
    parts = [
        revenue.peak_month(ds).select(F.col("month").alias("peak_month"), F.col("revenue").alias("peak_revenue")),
        revenue.top_category(ds).select(F.col("category").alias("top_category")),
        customers.repeat_purchase_rate(ds),
        delivery.average_delivery_days(ds),
    ]
    return one_row(parts, SLICE_INSIGHT_COLUMNS)


def slice_key_insights(ds: Dataset, start_month=None, end_month=None, states=None) -> DataFrame:
    return dashboard_insights(slice_orders(ds, start_month, end_month, states))

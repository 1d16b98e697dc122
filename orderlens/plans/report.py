"""Report-level results: overview, headline numbers, weekday counts, insights and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import weekday_index
from orderlens.functions.labels import format_metric, money_in_units
from orderlens.functions.numbers import money_sum, rounded_money
from orderlens.operators.orders import PURCHASED, delivered_orders, item_totals, sharing_delivered_orders
from orderlens.operators.reshape import complete_weekdays, one_row
from orderlens.plans.customers import ACCOUNT, repeat_purchase_rate, repeat_rate_of_rows
from orderlens.plans.delivery import average_delivery_days, review_weighted_delivery_days
from orderlens.plans.payments import top_payment_method
from orderlens.plans.revenue import monthly_revenue, peak_month, top_categories, top_category, top_cities
from orderlens.sources.dataset import Dataset

def _zero():
    return F.lit(0).cast("decimal(28,2)")


def orders_by_weekday(ds: Dataset) -> DataFrame:
    """Delivered order rows per purchase weekday: seven rows, Monday (0) first, 0 where none."""
    counts = (
        delivered_orders(ds)
        .where(F.col(PURCHASED).isNotNull())
        .groupBy(weekday_index(PURCHASED).alias("weekday_index"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return complete_weekdays(counts)


def _delivered_with_items(ds: Dataset) -> DataFrame:
    """Every delivered order row, left-joined to its items' sums (NULL without items)."""
    return delivered_orders(ds).join(item_totals(ds.items), "order_id", "left")


def _order_values(rows: DataFrame) -> DataFrame:
    """One row per delivered ``order_id``: whether it has items and the value of its joined rows.

    The rows are folded per order, which needs no further shuffle because the join already
    grouped them by order.
    """
    return rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.max(F.col("item_rows").isNotNull()).alias("has_items"),
        F.sum("value_sum").alias("value_sum"),
        F.min(PURCHASED).alias("first_purchase"),
        F.max(PURCHASED).alias("last_purchase"),
    )


def _order_value_mean():
    return rounded_money(
        F.coalesce(F.sum(F.when(F.col("has_items"), F.col("value_sum"))), F.lit(0)),
        F.count_if(F.col("has_items")),
    )


def dataset_overview(ds: Dataset) -> DataFrame:
    """Delivered order rows, item revenue, mean order value and the span of purchase dates."""
    return _order_values(_delivered_with_items(ds)).agg(
        F.coalesce(F.sum("order_rows"), F.lit(0)).cast("bigint").alias("delivered_orders"),
        F.coalesce(money_sum("value_sum"), _zero()).alias("total_revenue"),
        _order_value_mean().alias("avg_order_value"),
        F.min("first_purchase").cast("date").alias("first_date"),
        F.max("last_purchase").cast("date").alias("last_date"),
    )


KPI_COLUMNS = ("total_revenue", "total_orders", "avg_order_value", "repeat_rate_pct")


def kpis(ds: Dataset, customer_key: str = ACCOUNT) -> DataFrame:
    """Revenue, delivered orders (with or without items), mean order value and repeat rate.

    The mean is over orders with items, so it is not revenue divided by orders. The repeat rate is
    per buyer account, or per person with ``customer_key="customer_unique_id"``.
    """
    rows = _delivered_with_items(ds)
    money = _order_values(rows).agg(
        F.coalesce(money_sum("value_sum"), _zero()).alias("total_revenue"),
        F.count_if(F.col("order_id").isNotNull()).alias("total_orders"),
        _order_value_mean().alias("avg_order_value"),
    )
    # By account, both parts read the same joined rows, so their scans and shuffles are planned once.
    repeats = repeat_rate_of_rows(rows) if customer_key == ACCOUNT else repeat_purchase_rate(ds, customer_key)
    return one_row([money, repeats], KPI_COLUMNS)


INSIGHT_COLUMNS = (
    "top_category",
    "top_category_revenue",
    "peak_month",
    "peak_revenue",
    "avg_delivery_days",
    "repeat_rate_pct",
    "top_payment_type",
    "top_payment_share_pct",
)


def key_insights(ds: Dataset, review_weighted: bool = False, customer_key: str = ACCOUNT) -> DataFrame:
    """One row of findings: top category, peak month, mean delivery days, repeat rate, top payment.

    ``review_weighted`` takes the mean delivery time after the join to reviews, as the batch
    report does; ``customer_key`` sets whose repeat rate it is. A part without an answer is NULL.
    """
    ds = sharing_delivered_orders(ds)
    delivery = review_weighted_delivery_days(ds) if review_weighted else average_delivery_days(ds)
    parts = [
        top_category(ds).select(F.col("category").alias("top_category"), F.col("revenue").alias("top_category_revenue")),
        peak_month(ds).select(F.col("month").alias("peak_month"), F.col("revenue").alias("peak_revenue")),
        delivery,
        repeat_purchase_rate(ds, customer_key),
        top_payment_method(ds).select(
            F.col("payment_type").alias("top_payment_type"), F.col("share_pct").alias("top_payment_share_pct")
        ),
    ]
    return one_row(parts, INSIGHT_COLUMNS)


def metric_labels(ds: Dataset) -> DataFrame:
    """The headline numbers as text: ``R$1,234,567``, ``12,345``, ``R$154.20``, ``3.1%``."""
    row = kpis(ds).select(
        format_metric("total_revenue", 0, prefix="R$").alias("total_revenue"),
        format_metric("total_orders", 0).alias("total_orders"),
        format_metric("avg_order_value", 2, prefix="R$").alias("avg_order_value"),
        format_metric("repeat_rate_pct", 1, suffix="%").alias("repeat_rate_pct"),
    )
    return row.select(
        F.expr(
            "stack(4, 'total_revenue', total_revenue, 'total_orders', total_orders, "
            "'avg_order_value', avg_order_value, 'repeat_rate_pct', repeat_rate_pct) as (metric, label)"
        )
    )


def chart_labels(ds: Dataset) -> DataFrame:
    """The points and bars of the three revenue charts, each with its value and a short label.

    Months carry thousands (``R$12K``) and stand in calendar order; the top categories and cities
    carry millions (``R$1.2M``) and stand in rank order. ``position`` counts from 1 in each chart.
    """
    ds = sharing_delivered_orders(ds)
    months = monthly_revenue(ds).where(F.col("month").isNotNull())
    charts = [
        ("monthly_revenue", months, "month", "monthly_revenue", [F.col("month")], (1000, 0, "K")),
        ("top_categories", top_categories(ds), "category", "revenue", [F.col("revenue").desc(), F.col("category")], (1000000, 1, "M")),
        ("top_cities", top_cities(ds), "city", "revenue", [F.col("revenue").desc(), F.col("city")], (1000000, 1, "M")),
    ]
    parts = [
        # The windows number a chart's few rows.
        df.select(
            F.lit(chart).alias("chart"),
            F.row_number().over(Window.partitionBy(F.lit(chart)).orderBy(*order)).alias("position"),
            F.col(item).alias("item"),
            F.coalesce(F.col(value), _zero()).alias("value"),
        ).withColumn("label", money_in_units("value", unit, digits, "R$", suffix))
        for chart, df, item, value, order, (unit, digits, suffix) in charts
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).orderBy("chart", "position")

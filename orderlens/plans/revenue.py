"""Revenue analyses: headline totals, monthly trend, categories, cities and order values.

``total_value`` is item price plus freight. Categories are ranked by price alone. Money is
exact and rounded once to cents, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import month_label, month_start
from orderlens.functions.numbers import money_sum, rounded_money
from orderlens.operators.orders import (
    PURCHASED,
    delivered_items,
    delivered_order_values,
    english_categories,
    product_categories,
)
from orderlens.operators.reshape import best_row, top_k
from orderlens.sources.dataset import Dataset


def _revenue(value_sum: str = "value_sum", value_count: str = "value_count"):
    """Sum of per-order value sums; NULL when no item had both price and freight."""
    return F.when(F.sum(value_count) > 0, money_sum(value_sum))


def revenue_summary(ds: Dataset) -> DataFrame:
    """Delivered orders with items: ``total_orders``, ``total_revenue`` and the mean value per **item**."""
    rows = delivered_order_values(ds)
    return rows.agg(
        F.count_distinct("order_id").alias("total_orders"),
        _revenue().alias("total_revenue"),
        rounded_money(F.sum("value_sum"), F.sum("value_count")).alias("avg_item_value"),
    )


def monthly_revenue(ds: Dataset) -> DataFrame:
    """Per purchase month (``YYYY-MM``): distinct delivered orders with items and their revenue."""
    rows = delivered_order_values(ds).withColumn("month", month_start(PURCHASED))
    return (
        rows.groupBy("month")
        .agg(F.count_distinct("order_id").alias("total_orders"), _revenue().alias("monthly_revenue"))
        .select(month_label("month").alias("month"), "total_orders", "monthly_revenue")
        .orderBy(F.col("month").asc_nulls_first())
    )


def order_totals(ds: Dataset) -> DataFrame:
    """Value of each delivered order that has items; 0 when every item lacks a price or freight."""
    return (
        delivered_order_values(ds)
        .groupBy("order_id")
        .agg(F.coalesce(money_sum("value_sum"), F.lit(0).cast("decimal(28,2)")).alias("order_value"))
    )


def average_order_value(ds: Dataset) -> DataFrame:
    """Mean of :func:`order_totals`, so per **order**; NULL without delivered orders with items."""
    return order_value_parts(delivered_order_values(ds)).select("avg_order_value")


def order_value_parts(rows: DataFrame) -> DataFrame:
    """One-row ``avg_order_value`` from delivered order rows with item sums.

    The sum of all order values equals the sum of the per-row value sums, so the mean needs no
    per-order aggregate: it is that sum over the number of distinct orders.
    """
    return rows.agg(
        rounded_money(
            F.coalesce(F.sum("value_sum"), F.lit(0)), F.count_distinct("order_id")
        ).alias("avg_order_value")
    )


def peak_month(ds: Dataset) -> DataFrame:
    """The month with the largest revenue, the earliest on a tie; no row when none."""
    # Purchases at an unknown time have no revenue that counts here. A filter on the month would reach the scan of the
    # orders, which other analyses could then no longer share.
    monthly = monthly_revenue(ds).select("month", F.when(F.col("month").isNotNull(), F.col("monthly_revenue")).alias("revenue"))
    return best_row(monthly, "revenue", "month")


def category_revenue(ds: Dataset, n: int = 15) -> DataFrame:
    """Top ``n`` English categories by item price (freight excluded).

    Only translated categories of known products count (inner joins). ``order_count`` is the
    number of distinct delivered orders; ``avg_item_price`` the mean price per item.
    """
    items = delivered_items(ds).select("order_id", "product_id", "price")
    joined = items.join(english_categories(ds), "product_id", "inner")
    grouped = joined.groupBy("category").agg(
        F.count_distinct("order_id").alias("order_count"),
        money_sum("price").alias("category_revenue"),
        rounded_money(F.sum("price"), F.count("price")).alias("avg_item_price"),
    )
    return top_k(grouped, n, "category_revenue", "category")


def _category_price_totals(ds: Dataset, items: DataFrame) -> DataFrame:
    """Sum of item price per display category, NULL categories left out.

    Prices are first summed per product, map-side, so a best-selling product is combined
    before the shuffle and the category lookup joins one row per product.
    """
    per_product = items.groupBy("product_id").agg(F.sum("price").alias("price_sum"))
    return (
        per_product.join(product_categories(ds), "product_id", "inner")
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.coalesce(money_sum("price_sum"), F.lit(0).cast("decimal(28,2)")).alias("revenue"))
    )


def top_categories(ds: Dataset, n: int = 10) -> DataFrame:
    """Top ``n`` display categories by item price; the native name stands in where untranslated."""
    return top_k(_category_price_totals(ds, delivered_items(ds)), n, "revenue", "category")


def top_category(ds: Dataset) -> DataFrame:
    """The single best display category and its price total; no row when no item has a category."""
    return top_categories(ds, 1)


def city_state_revenue(ds: Dataset, n: int = 10) -> DataFrame:
    """Top ``n`` (city, state) pairs of buyers by revenue, with distinct orders.

    City and state are taken exactly as stored; NULL is a group of its own.
    """
    rows = delivered_order_values(ds).join(
        ds.customers.select("customer_id", F.col("customer_city").alias("city"), F.col("customer_state").alias("state")),
        "customer_id",
        "inner",
    )
    grouped = rows.groupBy("city", "state").agg(
        F.count_distinct("order_id").alias("orders"), _revenue().alias("revenue")
    )
    return top_k(grouped, n, "revenue", "city", "state")


def top_cities(ds: Dataset, n: int = 10) -> DataFrame:
    """Top ``n`` city names by revenue; namesake cities of different states merge, NULL city drops out.

    Each order's value (its :func:`order_totals` row) counts once per delivered row of the
    order, under that row's buyer. Rows and totals come from one join, already grouped by
    order, so the two meet without another shuffle.
    """
    rows = delivered_order_values(ds)
    totals = rows.groupBy("order_id").agg(
        F.coalesce(money_sum("value_sum"), F.lit(0).cast("decimal(28,2)")).alias("order_value")
    )
    per_row = (
        rows.select("order_id", "customer_id")
        .join(totals, "order_id", "inner")
        .join(ds.customers.select("customer_id", F.col("customer_city").alias("city")), "customer_id", "inner")
    )
    grouped = (
        per_row.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.coalesce(money_sum("order_value"), F.lit(0).cast("decimal(28,2)")).alias("revenue"))
    )
    return top_k(grouped, n, "revenue", "city")


def state_monthly_revenue(ds: Dataset) -> DataFrame:
    """Orders and revenue for every (buyer state, purchase month) in one pass.

    An order whose buyer or state is unknown falls under a NULL state; a NULL purchase time
    under a NULL month.
    """
    rows = delivered_order_values(ds).join(
        ds.customers.select("customer_id", F.col("customer_state").alias("state")), "customer_id", "left"
    )
    return (
        rows.withColumn("month", month_start(PURCHASED))
        .groupBy("state", "month")
        .agg(F.count_distinct("order_id").alias("total_orders"), _revenue().alias("revenue"))
        .select("state", month_label("month").alias("month"), "total_orders", "revenue")
    )

"""Revenue by every combination of month, state and category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import month_label
from orderlens.functions.numbers import total_value
from orderlens.operators.orders import PURCHASED, delivered_orders, product_categories
from orderlens.sources.dataset import Dataset

DIMENSIONS = ("month", "state", "category")


def revenue_cube(ds: Dataset) -> DataFrame:
    """Orders and revenue of delivered orders for each of the eight ways to split them, with ``split_by`` naming the way.

    Items are summed per order and category before they meet the orders, and all splits come from one pass over
    those sums. A missing month, state or category is a group of its own.
    """
    value = total_value()
    per_product = ds.items.groupBy("order_id", "product_id").agg(F.sum(value).alias("value"), F.sum("price").alias("price"))
    baskets = (
        per_product.join(product_categories(ds).select("product_id", "category"), "product_id", "left")
        .groupBy("order_id", "category")
        .agg(F.sum("value").alias("value"), F.sum("price").alias("price"))
    )
    orders = delivered_orders(ds).select("order_id", "customer_id", month_label(PURCHASED).alias("month"))
    states = ds.customers.select("customer_id", F.col("customer_state").alias("state"))
    rows = baskets.join(orders, "order_id").join(states, "customer_id", "left")
    cube = rows.cube(*DIMENSIONS).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("value").cast("decimal(28,2)").alias("revenue"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(28,2)").alias("price_revenue"),
        F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS]).alias("split_by"),
    )
    # Spark gives the grand total of no rows as a row of its own.
    return cube.where("orders > 0").select("split_by", *DIMENSIONS, "orders", "revenue", "price_revenue").orderBy("split_by", *DIMENSIONS)

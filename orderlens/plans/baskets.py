"""What buyers put into one order together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.orders import delivered_order_rows
from orderlens.sources.dataset import Dataset


def products_bought_together(ds: Dataset) -> DataFrame:
    """Pairs of products that share a delivered order, with how much oftener than by chance.

    ``lift`` is the number of shared orders over the number expected if the two products were
    bought independently. Quantities and repeated rows don't matter, and rare pairs are kept. An
    order is matched with itself on ``order_id``, so the best-selling product is spread over all
    the orders it is in; it meets the product counts only once per partner.
    """
    baskets = (
        ds.items.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .join(delivered_order_rows(ds).select("order_id"), "order_id", "left_semi")
        .distinct()
    )
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    counts_a = counts.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a"))
    counts_b = counts.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b"))
    all_orders = baskets.select(F.count_distinct("order_id")).scalar()
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pairs.join(counts_a, "product_a")
        .join(counts_b, "product_b")
        .select(
            "product_a", "product_b", "orders", "orders_a", "orders_b", (F.col("orders") * all_orders / chance).alias("lift")
        )
    )

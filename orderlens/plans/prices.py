"""How product prices move from sale to sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import month_start
from orderlens.operators.orders import order_purchase_times
from orderlens.operators.series import with_previous
from orderlens.sources.dataset import Dataset


def price_changes(ds: Dataset) -> DataFrame:
    """Each time at which a product's price differs from its price at the sale before.

    A product's price at a moment is the lowest among its sales at exactly that time. ``change_pct`` is not
    rounded, and NULL where the earlier price was 0.
    """
    sales = ds.items.where(F.col("price").isNotNull()).select("order_id", "product_id", "price").join(order_purchase_times(ds), "order_id")
    prices = sales.groupBy("product_id", F.col("placed_at").alias("changed_at")).agg(F.min("price").alias("price"))
    before = F.struct(F.col("changed_at").alias("at"), "price")
    rows = with_previous(prices.withColumn("month", month_start("changed_at")), ["product_id"], "month", ["changed_at"], before)
    old = F.col("previous.price")
    rise = 100 * (F.col("price") - old).cast("double") / old.cast("double")
    return (
        rows.where(F.col("price") != old)
        .select("product_id", "changed_at", F.col("previous.at").alias("previous_at"), old.alias("previous_price"), "price", F.when(old != 0, rise).alias("change_pct"))
        .orderBy("product_id", "changed_at")
    )

"""Revenue forecasts per product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_bounds, month_label, month_offset, month_start
from orderlens.operators.orders import PURCHASED, delivered_orders, product_categories
from orderlens.sources.dataset import Dataset


def category_revenue_forecast(ds: Dataset, first_month: str, months: int = 3) -> DataFrame:
    """Expected item revenue of every category in each of ``months`` months from ``first_month`` on.

    The whole shop's revenue of the same month a year earlier is scaled by the growth of the last
    twelve months over the twelve before, then shared among the categories as they sold in the last
    twelve months. Single categories are too small for a season of their own. Only orders
    purchased before ``first_month`` are read. A shop without that month a year earlier is
    expected to sell as in its mean month so far.
    """
    if not 1 <= months <= 12:
        raise ValueError(f"months must be from 1 to 12, got {months}")
    start, _ = month_bounds(first_month, None)
    orders = delivered_orders(ds).where(F.col(PURCHASED) < start).select("order_id", month_start(PURCHASED).alias("month"))
    per_product = (
        ds.items.where(F.col("price").isNotNull())
        .select("order_id", "product_id", "price")
        .join(orders, "order_id")
        .groupBy("product_id", "month")
        .agg(F.sum("price").alias("price"))
    )
    # One row per category and month, which the rest works on; ``ago`` is 1 for the last month.
    history = (
        per_product.join(product_categories(ds), "product_id")
        .where(F.col("category").isNotNull())
        .groupBy("category", month_offset("month", start.cast("date")).alias("ago"))
        .agg(F.sum("price").cast("double").alias("revenue"))
    )

    def revenue_of(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("revenue"))), F.lit(0.0))

    ago = F.col("ago")
    categories = history.groupBy("category").agg(
        revenue_of(ago <= 12).alias("recent"),
        revenue_of(ago.between(13, 24)).alias("before"),
        F.sum("revenue").alias("ever"),
        F.max("ago").alias("oldest"),
        *[revenue_of(ago == 12 - k).alias(f"season_{k}") for k in range(months)],
    )
    # The windows span one row per category.
    everything = Window.partitionBy()
    recent, before, ever = (F.sum(c).over(everything) for c in ("recent", "before", "ever"))
    oldest = F.max("oldest").over(everything)
    growth = F.when((oldest >= 24) & (before > 0), recent / before).otherwise(1.0)
    share = F.when(recent > 0, F.col("recent") / recent).otherwise(F.try_divide("ever", ever))
    expected = [
        F.struct(
            month_label(F.add_months(start.cast("date"), k)).alias("month"),
            F.coalesce(
                share * F.coalesce(F.nullif(F.sum(f"season_{k}").over(everything), F.lit(0.0)) * growth, ever / oldest), F.lit(0.0)
            ).alias("forecast_revenue"),
        )
        for k in range(months)
    ]
    return categories.select("category", F.array(*expected).alias("months")).select("category", F.inline("months"))

"""Approximate distinct counts for very large data.

Distinct counts are the costly part of several analyses: an exact one shuffles every
distinct (group, key) pair. These variants keep a HyperLogLog sketch per group instead,
which combines map-side and shuffles a few kilobytes per group. Groups and sums stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_label, month_start
from orderlens.functions.numbers import money_sum
from orderlens.operators.orders import PURCHASED, delivered_items, delivered_order_rows, english_categories
from orderlens.sources.dataset import Dataset

# Relative standard deviation of the sketches: about 1%, so nearly every estimate falls
# within 3% of the exact count.
RSD = 0.01


def approx_monthly_buyers(ds: Dataset, rsd: float = RSD) -> DataFrame:
    """Approximate distinct buyer accounts per purchase month of delivered orders."""
    return (
        delivered_order_rows(ds)
        .where(F.col(PURCHASED).isNotNull())
        .groupBy(month_start(PURCHASED).alias("m"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("buyers"))
        .select(month_label("m").alias("month"), "buyers")
        .orderBy("month")
    )


def approx_category_order_counts(ds: Dataset, rsd: float = RSD) -> DataFrame:
    """Per English category: approximate distinct delivered orders and the exact price total."""
    items = delivered_items(ds).select("order_id", "product_id", "price")
    return (
        items.join(english_categories(ds), "product_id", "inner")
        .groupBy("category")
        .agg(
            F.approx_count_distinct("order_id", rsd).cast("double").alias("order_count"),
            money_sum("price").alias("category_revenue"),
        )
        .orderBy(F.col("category_revenue").desc_nulls_last(), "category")
    )


def approx_cohort_retention(ds: Dataset, rsd: float = RSD) -> DataFrame:
    """Cohort retention by calendar month with sketched distinct customer counts.

    The cohort of each customer (first purchase month) is exact; the customers of a cohort
    in a month are counted by sketch, without forming distinct pairs.
    """
    rows = (
        delivered_order_rows(ds)
        .where(F.col("customer_id").isNotNull() & F.col(PURCHASED).isNotNull())
        .select("customer_id", month_start(PURCHASED).alias("month"))
    )
    firsts = rows.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    counts = (
        rows.join(firsts, "customer_id", "inner")
        .groupBy("cohort", "month")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"))
    )
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return (
        counts.withColumn("cohort_customers", size)
        .select(
            month_label("cohort").alias("cohort_month"),
            month_label("month").alias("order_month"),
            "customers",
            "cohort_customers",
            (F.col("customers") * 100.0 / F.col("cohort_customers")).alias("retention_rate"),
        )
        .orderBy("cohort_month", "order_month")
    )

"""Days on which a category sells far more or less than is usual for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.orders import order_purchase_times, product_categories
from orderlens.sources.dataset import Dataset

WEEKS = 8
LIMIT = 4.0
DEVIATION = 1.4826  # times the median absolute difference: the standard deviation of a normal distribution


def _median(values: Column) -> Column:
    """The mean of the middle two of an even number of values."""
    ordered = F.array_sort(values)
    return (ordered[WEEKS // 2 - 1] + ordered[WEEKS // 2]) / 2


def sales_anomalies(ds: Dataset) -> DataFrame:
    """Categories and days whose order count is more than four spreads away from that of the same weekday before.

    Both the expected count and the spread are medians over the last eight weeks, which single odd
    days don't move. Every day's count is handed on to the eight days that it is compared with, so days
    without orders need no rows unless one of those eight weeks had some.
    """
    placed = order_purchase_times(ds).select("order_id", F.to_date("placed_at").alias("day"))
    named = product_categories(ds).where("category IS NOT NULL").select("product_id", "category")
    bought = ds.items.select("order_id", "product_id").join(named, "product_id").select("order_id", "category").distinct()
    counts = bought.join(placed, "order_id").groupBy("category", "day").agg(F.count("*").alias("orders"))
    handed = counts.select("category", "day", "orders", F.explode(F.sequence(F.lit(0), F.lit(WEEKS))).alias("week"))
    handed = handed.select("category", F.date_add("day", 7 * F.col("week")).alias("day"), "week", "orders")
    weeks = [F.coalesce(F.max(F.when(F.col("week") == k, F.col("orders"))), F.lit(0)) for k in range(WEEKS + 1)]
    days = handed.groupBy("category", "day").agg(weeks[0].alias("orders"), F.array(*weeks[1:]).alias("_before"))
    span = placed.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    judged = days.where(F.col("day").between(F.date_add(span.select("first").scalar(), 7 * WEEKS), span.select("last").scalar()))
    judged = judged.withColumn("expected", _median(F.col("_before")))
    usual = DEVIATION * _median(F.transform("_before", lambda n: F.abs(n - F.col("expected"))))
    spread = F.greatest(usual, F.sqrt(F.greatest("expected", F.lit(1.0))))
    scored = judged.withColumn("score", (F.col("orders") - F.col("expected")) / spread)
    return scored.where(F.abs("score") > LIMIT).select("category", "day", "orders", "expected", "score").orderBy("category", "day")

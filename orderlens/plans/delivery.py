"""Delivery time against review score, and mean delivery time.

Two definitions are kept apart on purpose: the SQL analysis takes fractional days over orders
of any status, the report takes whole days (rounded down) over delivered orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import SECONDS_PER_DAY
from orderlens.functions.numbers import rounded_double
from orderlens.operators.orders import DELIVERED_AT, distinct_orders, delivered_orders, with_order_dates
from orderlens.sources.dataset import Dataset


def delivery_time_by_review(ds: Dataset) -> DataFrame:
    """Mean fractional delivery days per review score over orders of any status with a delivery date.

    ``order_count`` counts joined review rows; a NULL score is a group of its own.
    """
    orders = with_order_dates(distinct_orders(ds).where(F.col(DELIVERED_AT).isNotNull()))
    rows = orders.select("order_id", "delivery_seconds").join(
        ds.reviews.select("order_id", "review_score"), "order_id", "inner"
    )
    return (
        rows.groupBy("review_score")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            rounded_double(
                F.sum("delivery_seconds"),
                F.count("delivery_seconds") * F.lit(SECONDS_PER_DAY),
                1,
                numerator_scale=6,
            ).alias("avg_delivery_days"),
        )
        .orderBy(F.col("review_score").asc_nulls_first())
    )


def _reviewed_delivered(ds: Dataset) -> DataFrame:
    return with_order_dates(delivered_orders(ds)).select("order_id", "delivery_days").join(
        ds.reviews.select("order_id", "review_score"), "order_id", "left"
    )


def delivery_days_by_review(ds: Dataset) -> DataFrame:
    """Mean whole delivery days per score over delivered orders, unrounded.

    Reviews are left-joined, so an order with two reviews counts twice; rows without whole
    days or score drop out.
    """
    rows = _reviewed_delivered(ds).where(
        F.col("delivery_days").isNotNull() & F.col("review_score").isNotNull()
    )
    return (
        rows.groupBy("review_score")
        .agg((F.sum(F.col("delivery_days").cast("bigint")) / F.count(F.lit(1))).alias("avg_delivery_days"))
        .orderBy("review_score")
    )


def average_delivery_days(ds: Dataset) -> DataFrame:
    """Mean whole delivery days, each delivered order row once, rounded to 1 decimal."""
    rows = with_order_dates(delivered_orders(ds))
    return rows.agg(
        rounded_double(F.sum("delivery_days"), F.count("delivery_days"), 1).alias("avg_delivery_days")
    )


def review_weighted_delivery_days(ds: Dataset) -> DataFrame:
    """Mean whole delivery days after the left join to reviews: an order counts once per review row."""
    rows = _reviewed_delivered(ds)
    return rows.agg(
        rounded_double(F.sum("delivery_days"), F.count("delivery_days"), 1).alias("avg_delivery_days")
    )

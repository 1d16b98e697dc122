"""Delivery times of the routes between states, from summaries that can be added up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import fractional_days, month_label
from orderlens.operators.orders import DELIVERED_AT, PURCHASED, delivered_orders
from orderlens.sources.dataset import Dataset
from orderlens.sources.sinks import read_written, write_table

# The size of a quantile sketch: with 2000, ranks are off by about a fifth of a percentage point.
SKETCH_SIZE = 2000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def route_summaries(ds: Dataset, sellers: DataFrame) -> DataFrame:
    """For each route and purchase month the number of ``deliveries`` and a quantile sketch of their ``times`` in days.

    A route is a pair of ``seller_state`` and ``buyer_state``, NULL where unknown. An order row counts once on
    each route that one of its items takes.
    """
    origins = ds.items.select("order_id", "seller_id").distinct().join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
    days = fractional_days(PURCHASED, DELIVERED_AT)
    orders = delivered_orders(ds).select("order_id", "customer_id", month_label(PURCHASED).alias("month"), days.alias("days")).where("days IS NOT NULL")
    buyers = ds.customers.select("customer_id", F.col("customer_state").alias("buyer_state"))
    rows = orders.join(origins.select("order_id", "seller_state").distinct(), "order_id").join(buyers, "customer_id", "left")
    return rows.groupBy("seller_state", "buyer_state", "month").agg(F.count("*").alias("deliveries"), F.kll_sketch_agg_double("days", SKETCH_SIZE).alias("times"))


def route_percentiles(summaries: DataFrame, start_month: str | None = None, end_month: str | None = None) -> DataFrame:
    """Typical and worst delivery times per route over an inclusive range of months, from the summaries alone."""
    if start_month is not None:
        summaries = summaries.where(F.col("month") >= start_month)
    if end_month is not None:
        summaries = summaries.where(F.col("month") <= end_month)
    merged = summaries.groupBy("seller_state", "buyer_state").agg(F.sum("deliveries").alias("deliveries"), F.kll_merge_agg_double("times").alias("_times"))
    values = [F.kll_sketch_get_quantile_double("_times", F.lit(p)).alias(name) for name, p in PERCENTILES.items()]
    return merged.select("seller_state", "buyer_state", "deliveries", *values).orderBy(F.asc_nulls_first("seller_state"), F.asc_nulls_first("buyer_state"))


def delivery_time_percentiles(ds: Dataset, sellers: DataFrame, out: str) -> DataFrame:
    """Stores the summaries under ``out`` and answers from them for all months."""
    write_table(route_summaries(ds, sellers), out, "route_summaries")
    return route_percentiles(read_written(ds.spark, out, "route_summaries"))

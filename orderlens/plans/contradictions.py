"""Orders whose stored values contradict each other or are missing, before reports rest on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import money_sum, total_value
from orderlens.operators.orders import DELIVERED, DELIVERED_AT, PURCHASED
from orderlens.sources.dataset import Dataset
from orderlens.sources.sinks import read_written, write_table


def _any(condition: Column) -> Column:
    return F.max(F.coalesce(condition, F.lit(False)))


def order_contradictions(ds: Dataset) -> DataFrame:
    """One row per ``order_id`` and ``problem`` that any of its rows shows, with the value of the order's items.

    Statuses are compared without white space at their ends and in lower case; ``status spelling`` marks those that
    are stored otherwise, which an exact filter misses.
    """
    status = F.lower(F.regexp_replace("order_status", r"(?U)^\s+|\s+$", ""))
    buyers = ds.customers.select("customer_id").distinct().withColumn("known_buyer", F.lit(True))
    rows = ds.orders.withColumns({"row": F.struct(*ds.orders.columns), "status": status}).join(buyers, "customer_id", "left")
    delivered, arrival = F.col("status") == DELIVERED, F.col(DELIVERED_AT)
    orders = rows.groupBy("order_id").agg(
        _any(F.col("order_status") != F.col("status")).alias("status spelling"),
        (F.min("row") != F.max("row")).alias("conflicting rows"),
        _any(F.col(PURCHASED).isNull()).alias("no purchase time"),
        _any(delivered & arrival.isNull()).alias("no delivery time"),
        _any(arrival < F.col(PURCHASED)).alias("delivered before purchase"),
        _any((F.col("status") == "canceled") & arrival.isNotNull()).alias("canceled but delivered"),
        _any(F.col("known_buyer").isNull()).alias("unknown buyer"),
        _any(delivered).alias("delivered"),
    )
    items = ds.items.groupBy("order_id").agg(money_sum(total_value()).alias("value"), _any(total_value().isNull()).alias("no price"))
    found = orders.join(items, "order_id", "left").withColumn("no items", F.col("delivered") & F.col("no price").isNull())
    problems = [c for c in found.columns if c not in ("order_id", "value", "delivered")]
    named = F.array_compact(F.array(*[F.when(F.col(p), F.lit(p)) for p in problems]))
    revenue = F.coalesce("value", F.lit(0).cast("decimal(28,2)")).alias("revenue")
    return found.select("order_id", F.explode(named).alias("problem"), revenue)


def contradiction_report(ds: Dataset, out: str) -> DataFrame:
    """Writes ``order_contradictions`` and ``problems``, their orders and revenue per problem, under ``out``; returns the first."""
    write_table(order_contradictions(ds), out, "order_contradictions")
    found = read_written(ds.spark, out, "order_contradictions")
    summary = found.groupBy("problem").agg(F.count("*").alias("orders"), money_sum("revenue").alias("revenue"))
    write_table(summary.orderBy(F.col("orders").desc(), "problem"), out, "problems")
    return found

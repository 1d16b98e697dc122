"""How sellers do across their orders: sales, cancellations, punctual handover and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import money_sum
from orderlens.operators.orders import DELIVERED
from orderlens.sources.dataset import Dataset


def _order_outcomes(orders: DataFrame) -> DataFrame:
    """Per ``order_id``: whether any row says delivered or canceled, and the earliest handover to the carrier."""
    has = lambda status: F.max(F.coalesce(F.col("order_status") == status, F.lit(False)))
    return orders.groupBy("order_id").agg(
        has(DELIVERED).alias("delivered"), has("canceled").alias("canceled"), F.min("order_delivered_carrier_date").alias("handed_over")
    )


def seller_scorecard(ds: Dataset) -> DataFrame:
    """One row per ``seller_id`` of the items, with its orders, revenue, late handovers and mean review.

    ``orders`` are the seller's distinct known orders, ``revenue`` the prices of its items in delivered ones.
    ``late_handover_pct`` is the share of its items that reached the carrier after their deadline, among those
    handed over at a known time. All reviews of an order count for each of its sellers. Shares and means are NULL
    where nothing counts. Items are shuffled once, by order; what follows per seller is summed before it moves.
    """
    scores = ds.reviews.groupBy("order_id").agg(F.sum("review_score").alias("score_sum"), F.count("review_score").alias("scores"))
    known = _order_outcomes(ds.orders).join(scores, "order_id", "left").withColumn("known", F.lit(True))
    items = ds.items.select("order_id", "seller_id", "price", "shipping_limit_date").join(known, "order_id", "left")
    outcome = {c: F.first(c).alias(c) for c in ("known", "delivered", "canceled", "score_sum", "scores")}
    per_order = items.groupBy("order_id", "seller_id").agg(
        *outcome.values(),
        F.sum(F.when(F.col("delivered"), F.col("price"))).alias("price_sum"),
        F.count("handed_over").alias("handovers"),
        F.count_if(F.col("handed_over") > F.col("shipping_limit_date")).alias("late"),
    )
    share = lambda part, whole: F.when(whole > 0, part.cast("double") / whole)
    return (
        per_order.groupBy("seller_id")
        .agg(
            F.count("known").alias("orders"),
            F.count_if("delivered").alias("delivered_orders"),
            F.count_if("canceled").alias("canceled_orders"),
            F.coalesce(money_sum("price_sum"), F.lit(0).cast("decimal(28,2)")).alias("revenue"),
            share(F.sum("late") * 100, F.sum("handovers")).alias("late_handover_pct"),
            share(F.sum("score_sum"), F.sum("scores")).alias("avg_review_score"),
        )
        .orderBy("seller_id")
    )

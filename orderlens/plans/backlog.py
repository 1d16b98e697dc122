"""Orders that wait for delivery, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.orders import order_lifecycles
from orderlens.sources.dataset import Dataset


def open_orders_by_day(ds: Dataset) -> DataFrame:
    """For every day the orders placed by then and not yet delivered, and those of them promised for an earlier day.

    Each order adds one where it becomes open or overdue and takes one off where it arrives, so
    the days' counts are running sums over one row per day, whatever the number of orders and of days each waits.
    """
    orders = order_lifecycles(ds.orders).where("NOT void AND placed_at IS NOT NULL")
    days = orders.select(F.to_date("placed_at").alias("placed"), F.to_date("delivered_at").alias("delivered"), F.date_add("promised_day", 1).alias("late"))
    late = F.greatest("placed", "late")
    steps = F.array(
        F.struct(F.col("placed").alias("day"), F.lit(1).alias("open"), F.lit(0).alias("overdue"), F.lit(1).alias("placed")),
        F.struct(F.greatest("placed", "delivered").alias("day"), F.lit(-1).alias("open"), F.lit(0).alias("overdue"), F.lit(0).alias("placed")),
        F.struct(late.alias("day"), F.lit(0).alias("open"), F.lit(1).alias("overdue"), F.lit(0).alias("placed")),
        F.struct(F.greatest(late, "delivered").alias("day"), F.lit(0).alias("open"), F.lit(-1).alias("overdue"), F.lit(0).alias("placed")),
    )
    # An order without a delivery day never ends, and one without a promise is never overdue.
    counted = F.filter(
        steps,
        lambda s: ((s["open"] >= 0) & (s["overdue"] >= 0) | F.col("delivered").isNotNull()) & ((s["overdue"] == 0) | F.col("late").isNotNull()),
    )
    changes = days.select(F.inline(counted)).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("open", "overdue", "placed")])
    # From here on there is one row per calendar day.
    span = changes.where("placed > 0").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    every = changes.unionByName(span, allowMissingColumns=True).groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("open", "overdue", "placed")])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    return (
        every.select("day", F.sum("open").over(so_far).alias("open_orders"), F.sum("overdue").over(so_far).alias("overdue_orders"), F.sum("placed").over(so_far).alias("_begun"), F.sum("placed").over(ahead).alias("_left"))
        .where("_begun > 0 AND _left > 0")
        .select("day", "open_orders", "overdue_orders")
        .orderBy("day")
    )

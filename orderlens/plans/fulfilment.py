"""The fulfilment side of the marketplace: sellers, order statuses, late arrivals, freight cost,
review answers and review scores per category.

Every analysis here aggregates before it joins where it can (items per seller and order,
items per order), so the joins run at order grain and partial aggregation combines a hot key
(one seller or state holding a large share of the rows) before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import elapsed_seconds, fractional_days, month_label, month_start
from orderlens.functions.numbers import money_sum, percentage, rounded_double, rounded_ratio, total_value
from orderlens.operators.orders import (
    DELIVERED_AT,
    ESTIMATED_AT,
    PURCHASED,
    delivered_order_rows,
    delivered_orders,
    distinct_orders,
    product_categories,
    with_order_dates,
)
from orderlens.sources.dataset import Dataset

SECONDS_PER_HOUR = 3600


def seller_revenue(ds: Dataset) -> DataFrame:
    """Revenue, orders, items and mean whole delivery days per ``seller_id``, highest revenue first.

    Items are first summed per (seller, order), then joined to the distinct delivered order
    rows, as an item row joins every delivered row of its order. ``revenue`` is price plus
    freight; ``avg_delivery_days`` is the mean whole delivery days over the seller's
    (seller, order row) pairs that have a delivery date, rounded to 1 decimal.
    """
    tv = total_value()
    per_order = ds.items.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum(tv).alias("value_sum"),
    )
    orders = with_order_dates(delivered_orders(ds)).select("order_id", "delivery_days")
    pairs = per_order.join(orders, "order_id", "inner")
    return (
        pairs.groupBy("seller_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("item_rows").alias("items"),
            money_sum("value_sum").alias("revenue"),
            rounded_double(F.sum("delivery_days"), F.count("delivery_days"), 1).alias("avg_delivery_days"),
        )
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id").asc_nulls_first())
    )


def order_status_by_month(ds: Dataset) -> DataFrame:
    """How the orders of each purchase month ended up: order rows per status and their share.

    Counts distinct order rows of every status (identical repeats once) per purchase month and
    ``order_status``; ``share_pct`` is the share of the month's rows, rounded to 1 decimal, so a
    rising share of ``canceled`` or ``unavailable`` shows up month by month. A NULL month or
    status is a group of its own. The month totals come from a window over the aggregated
    (month, status) rows, a handful per month.
    """
    counts = (
        distinct_orders(ds)
        .groupBy(month_label(month_start(PURCHASED)).alias("month"), "order_status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return counts.withColumn(
        "share_pct", percentage("orders", F.sum("orders").over(Window.partitionBy("month")))
    ).orderBy(F.col("month").asc_nulls_first(), F.col("order_status").asc_nulls_first())


def late_delivery_rate(ds: Dataset) -> DataFrame:
    """Share of delivered orders arriving after their estimated date, per purchase month and review score.

    Counts distinct delivered order rows that have a delivery date; an order is late when it
    reached the buyer on a later day than promised: a parcel that comes during the promised day is in time. An order counts once in
    each review score it has (distinct scores), and orders without a review, or with only NULL
    scores, form the NULL score. ``late_pct`` is rounded to 1 decimal.
    """
    orders = delivered_orders(ds).where(F.col(DELIVERED_AT).isNotNull()).select(
        "order_id",
        month_label(month_start(PURCHASED)).alias("month"),
        (F.to_date(DELIVERED_AT) > F.to_date(ESTIMATED_AT)).alias("late"),
    )
    scores = ds.reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score").distinct()
    rows = orders.join(scores, "order_id", "left")
    return (
        rows.groupBy("month", "review_score")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.count(F.when(F.col("late"), F.lit(1))).alias("late_orders"),
        )
        .withColumn("late_pct", percentage("late_orders", "delivered_orders"))
        .orderBy(F.col("month").asc_nulls_first(), F.col("review_score").asc_nulls_first())
    )


def freight_share_by_state(ds: Dataset) -> DataFrame:
    """Freight as a share of item price per buyer state and purchase month, over delivered orders.

    Items that lack a price or a freight charge are left out, so both sums cover the same items. Items
    are summed per order before meeting the orders and buyers; ``freight_pct`` is
    ``100 * freight / price`` rounded to 2 decimals (NULL when the price total is 0).
    Orders whose buyer is unknown drop out; a NULL state is a group of its own.
    """
    both = ds.items.where(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    per_order = both.groupBy("order_id").agg(
        F.sum("price").alias("price_sum"),
        F.sum("freight_value").alias("freight_sum"),
    )
    orders = delivered_orders(ds).select("order_id", "customer_id", month_label(month_start(PURCHASED)).alias("month"))
    rows = orders.join(per_order, "order_id", "inner").join(
        ds.customers.select("customer_id", "customer_state"), "customer_id", "inner"
    )
    return (
        rows.groupBy("customer_state", "month")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            money_sum("price_sum").alias("price"),
            money_sum("freight_sum").alias("freight"),
        )
        .withColumn(
            "freight_pct",
            rounded_ratio(F.col("freight") * F.lit(100), "price", 2, 2, 2).cast("double"),
        )
        .orderBy(F.col("customer_state").asc_nulls_first(), "month")
    )


def review_response_time(ds: Dataset) -> DataFrame:
    """Hours from a review's creation to its answer, per review score and month of creation.

    Identical review rows (same id, order, score and times) count once. ``reviews`` counts
    them all, ``answered`` those with an answer time, and ``avg_response_hours`` is the exact
    mean over answered reviews, rounded to 1 decimal.
    """
    reviews = ds.reviews.select(
        "review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp"
    ).dropDuplicates()
    rows = reviews.select(
        "review_score",
        month_label(month_start("review_creation_date")).alias("month"),
        elapsed_seconds("review_creation_date", "review_answer_timestamp").alias("response_seconds"),
    )
    return (
        rows.groupBy("review_score", "month")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("response_seconds").alias("answered"),
            rounded_double(
                F.sum("response_seconds"),
                F.count("response_seconds") * F.lit(SECONDS_PER_HOUR),
                1,
                numerator_scale=6,
            ).alias("avg_response_hours"),
        )
        .orderBy(F.col("review_score").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def category_review_scores(ds: Dataset) -> DataFrame:
    """How buyers rate each display category: delivered orders, reviews and the mean score.

    An order counts once in each category among its items; items whose product or category
    is unknown form the NULL category. An order's scores are its distinct (review, score) rows
    with a score. ``reviewed_orders`` counts orders with any score, ``reviews`` the scores,
    ``avg_score`` is their exact mean rounded to 2 decimals and ``low_score_pct`` the share of
    scores of 1 or 2 (1 decimal). Orders are reduced to (order, category) pairs and reviews to
    one row per order before they meet, so the join runs at order grain. Most orders first.
    """
    pairs = (
        ds.items.select("order_id", "product_id")
        .join(delivered_order_rows(ds).select("order_id"), "order_id", "left_semi")
        .join(product_categories(ds).select("product_id", "category"), "product_id", "left")
        .select("order_id", "category")
        .distinct()
    )
    scores = (
        ds.reviews.where(F.col("review_score").isNotNull())
        .select("review_id", "order_id", "review_score")
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.sum("review_score").alias("score_sum"),
            F.count(F.when(F.col("review_score") <= 2, F.lit(1))).alias("low_count"),
        )
    )
    rows = pairs.join(scores, "order_id", "left")
    return (
        rows.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("review_count").alias("reviewed_orders"),
            F.coalesce(F.sum("review_count"), F.lit(0)).alias("reviews"),
            rounded_double(F.sum("score_sum"), F.sum("review_count"), 2).alias("avg_score"),
            percentage(F.sum("low_count"), F.sum("review_count")).alias("low_score_pct"),
        )
        .orderBy(F.col("orders").desc(), F.col("category").asc_nulls_first())
    )


def shipping_lanes(ds: Dataset, sellers: DataFrame) -> DataFrame:
    """Volume, freight, delivery time and lateness for each pair of seller state and buyer state.

    States are taken as stored; an unknown seller or buyer gives a NULL state, a group of its own.
    ``freight_pct`` covers the items that have both a price and a freight charge. Delivery time and
    lateness count an order row once per pair, however many of its items take that route. Items are
    summed per order and seller state before they meet the orders; nothing is rounded.
    """
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    per_seller = ds.items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.when(both, F.col("price"))).alias("price"),
        F.sum(F.when(both, F.col("freight_value"))).alias("freight"),
    )
    per_origin = (
        per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .groupBy("order_id", "seller_state")
        .agg(*[F.sum(c).alias(c) for c in ("items", "price", "freight")])
    )
    late = F.to_date(DELIVERED_AT) > F.to_date(ESTIMATED_AT)
    orders = delivered_orders(ds).select(
        "order_id",
        "customer_id",
        fractional_days(PURCHASED, DELIVERED_AT).alias("days"),
        F.when(F.col(DELIVERED_AT).isNotNull(), F.coalesce(late, F.lit(False)).cast("int")).alias("late"),
    )
    rows = per_origin.join(orders, "order_id").join(
        ds.customers.select("customer_id", F.col("customer_state").alias("buyer_state")), "customer_id", "left"
    )
    price = F.sum("price")
    return (
        rows.groupBy("seller_state", "buyer_state")
        .agg(
            F.sum("items").alias("items"),
            F.count_distinct("order_id").alias("orders"),
            F.when(price != 0, 100 * F.sum("freight").cast("double") / price.cast("double")).alias("freight_pct"),
            F.avg("days").alias("avg_delivery_days"),
            (100 * F.avg("late")).alias("late_pct"),
        )
        .orderBy(F.col("seller_state").asc_nulls_first(), F.col("buyer_state").asc_nulls_first())
    )

"""Order-level building blocks.

Delivered orders are the rows whose status is exactly ``'delivered'`` (case and blanks
matter), with identical repeated rows counted once. Child rows (items, payments, reviews)
are joined to those rows by ``order_id``; a child row joins every distinct delivered row of
its order, as a SQL join does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import (
    elapsed_seconds,
    fractional_days,
    month_label,
    month_start,
    weekday_name,
    whole_days,
)
from orderlens.functions.numbers import total_value
from orderlens.sources.dataset import Dataset

DELIVERED = "delivered"
PURCHASED = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_AT = "order_estimated_delivery_date"


def distinct_orders(ds: Dataset) -> DataFrame:
    """Order rows of every status, identical repeats once.

    The de-duplication aggregates map-side first, so a group of copies, however large, is
    combined before the shuffle.
    """
    return ds.orders if ds.orders_distinct else ds.orders.dropDuplicates()


def delivered_orders(ds: Dataset) -> DataFrame:
    """Delivered order rows, identical repeats once. The status test reaches the scan."""
    rows = ds.orders.where(F.col("order_status") == F.lit(DELIVERED))
    return rows if ds.orders_distinct else rows.dropDuplicates()


def sharing_delivered_orders(ds: Dataset) -> Dataset:
    """The Dataset with delivered orders only, identical repeats once, for analyses made of several parts.

    Every part reads the same rows, so Spark scans and shuffles them once and reuses the result. The status is
    equal in all rows and so is no key of the de-duplication but its first value; Spark doesn't move a part's own
    filters beneath a first value, where they would make each part's scan differ from the others'.
    """
    if ds.orders_distinct:
        return ds
    keys = [c for c in ds.orders.columns if c != "order_status"]
    return ds.with_tables(orders=delivered_order_rows(ds).dropDuplicates(keys), orders_distinct=True)


def delivered_order_rows(ds: Dataset) -> DataFrame:
    """Delivered order rows with repeats kept, for answers that repeats cannot change."""
    return ds.orders.where(F.col("order_status") == F.lit(DELIVERED))


def order_lifecycles(orders: DataFrame) -> DataFrame:
    """One row per ``order_id`` with what all of its rows say together.

    ``placed_at`` and ``delivered_at`` are the earliest known times, ``promised_day`` the latest promise.
    ``void`` marks orders that were canceled or unavailable, or are delivered at an unknown time.
    """
    status = F.col("order_status")
    rows = orders.groupBy("order_id").agg(
        F.min(PURCHASED).alias("placed_at"),
        F.min(DELIVERED_AT).alias("delivered_at"),
        F.max(F.to_date(ESTIMATED_AT)).alias("promised_day"),
        F.max(F.coalesce(status.isin("canceled", "unavailable"), F.lit(False))).alias("gone"),
        F.max(F.coalesce(status == DELIVERED, F.lit(False))).alias("arrived"),
    )
    void = F.col("gone") | (F.col("arrived") & F.col("delivered_at").isNull())
    return rows.select("order_id", "placed_at", "delivered_at", "promised_day", void.alias("void"))


def order_purchase_times(ds: Dataset) -> DataFrame:
    """``order_id`` and ``placed_at``, the earliest purchase time among its rows of any status, where one is known."""
    placed = ds.orders.where(F.col(PURCHASED).isNotNull()).groupBy("order_id")
    return placed.agg(F.min(PURCHASED).alias("placed_at"))


def with_order_dates(orders: DataFrame) -> DataFrame:
    """Adds purchase ``month`` (first-of-month date), ``weekday`` and delivery durations."""
    return orders.withColumns(
        {
            "month": month_start(PURCHASED),
            "weekday": weekday_name(PURCHASED),
            "delivery_seconds": elapsed_seconds(PURCHASED, DELIVERED_AT),
            "delivery_days_exact": fractional_days(PURCHASED, DELIVERED_AT),
            "delivery_days": whole_days(PURCHASED, DELIVERED_AT),
        }
    )


def delivered_order_facts(ds: Dataset) -> DataFrame:
    """Delivered orders with purchase month label, weekday name and delivery days."""
    return with_order_dates(delivered_orders(ds)).select(
        "order_id",
        "customer_id",
        PURCHASED,
        DELIVERED_AT,
        month_label("month").alias("month"),
        "weekday",
        "delivery_days_exact",
        "delivery_days",
    )


def item_totals(items: DataFrame) -> DataFrame:
    """One row per ``order_id`` of the items: row count and exact sums and counts of the values.

    Aggregating the items before they meet the orders turns an item-level join into an
    order-level one; the output is already partitioned by ``order_id`` for that join.
    """
    tv = total_value()
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum(tv).alias("value_sum"),
        F.count(tv).alias("value_count"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_count"),
    )


def delivered_order_values(ds: Dataset, orders: DataFrame | None = None) -> DataFrame:
    """Delivered order rows that have items, each with its items' sums (``item_totals``).

    ``orders`` defaults to :func:`delivered_orders`; pass another set of delivered rows to
    restrict it.
    """
    base = delivered_orders(ds) if orders is None else orders
    return base.select("order_id", "customer_id", PURCHASED).join(item_totals(ds.items), "order_id", "inner")


def delivered_items(ds: Dataset, *order_columns: str) -> DataFrame:
    """Item rows of delivered orders (repeats kept) with the named order columns added."""
    return ds.items.join(delivered_orders(ds).select("order_id", *order_columns), "order_id", "inner")


def product_categories(ds: Dataset) -> DataFrame:
    """Display category of every product: the English name where translated, else the native one.

    Columns: ``product_id``, ``category``, ``translated``. Names match exactly; NULL never matches.
    The translation is a left lookup, so untranslated products keep their native name.
    """
    names = ds.categories.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("english")
    )
    joined = ds.products.select("product_id", "product_category_name").join(
        names, "product_category_name", "left"
    )
    return joined.select(
        "product_id",
        F.coalesce("english", "product_category_name").alias("category"),
        F.col("english").isNotNull().alias("translated"),
    )


def english_categories(ds: Dataset) -> DataFrame:
    """``product_id`` → English ``category`` for translated products only (inner, exact)."""
    return ds.products.select("product_id", "product_category_name").join(
        ds.categories.select("product_category_name", F.col("product_category_name_english").alias("category")),
        "product_category_name",
        "inner",
    ).select("product_id", "category")


def attribute_to_person(df: DataFrame, ds: Dataset) -> DataFrame:
    """Adds ``customer_unique_id`` by an exact inner join on ``customer_id``; rows without a buyer drop out."""
    return df.join(ds.customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")


def person_orders(ds: Dataset) -> DataFrame:
    """``person``, ``order_id`` and ``placed_at`` of every delivered order of a known purchase time, over all accounts of a person."""
    rows = delivered_order_rows(ds).where(F.col(PURCHASED).isNotNull()).select("order_id", "customer_id", PURCHASED)
    owned = attribute_to_person(rows, ds).withColumnRenamed("customer_unique_id", "person")
    return owned.groupBy("person", "order_id").agg(F.min(PURCHASED).alias("placed_at"))

"""Key profile of the raw tables, to check them before the analyses run.

Nothing is dropped: every figure counts rows as they are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.reshape import one_row
from orderlens.sources.dataset import Dataset

PROFILE_COLUMNS = (
    "table_name",
    "key_column",
    "rows",
    "distinct_rows",
    "null_keys",
    "distinct_keys",
    "repeated_keys",
    "orphan_rows",
)


def key_profile(
    df: DataFrame, table_name: str, key: str, parent: DataFrame | None = None, parent_key: str = "order_id"
) -> DataFrame:
    """One row of key figures for one table.

    Identical rows are counted first and then rolled up per key, both combined before the
    shuffle, so a key held by a third of the rows costs no more than any other. With ``parent``,
    rows whose non-NULL ``parent_key`` is not in that table count as orphans; only the distinct
    keys meet the parent.
    """
    n = F.count(F.lit(1)).alias("n")
    per_key = df.groupBy(*df.columns).agg(n).groupBy(key).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_rows"))
    has_key = F.col(key).isNotNull()
    zero = F.lit(0)
    figures = per_key.agg(
        F.coalesce(F.sum("n"), zero).cast("bigint").alias("rows"),
        F.coalesce(F.sum("distinct_rows"), zero).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(~has_key, F.col("n"))), zero).cast("bigint").alias("null_keys"),
        F.count_if(has_key).cast("bigint").alias("distinct_keys"),
        F.count_if(has_key & (F.col("n") >= 2)).cast("bigint").alias("repeated_keys"),
    )
    if parent is None:
        figures = figures.withColumn("orphan_rows", F.lit(None).cast("bigint"))
    else:
        children = df.where(F.col(parent_key).isNotNull()).groupBy(parent_key).agg(n)
        orphans = children.join(parent.select(parent_key), parent_key, "left_anti")
        figures = one_row([figures, orphans.agg(F.coalesce(F.sum("n"), zero).cast("bigint").alias("orphan_rows"))], PROFILE_COLUMNS[2:])
    return figures.select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"), *PROFILE_COLUMNS[2:])


def table_key_profile(ds: Dataset) -> DataFrame:
    """One row per table: rows, distinct rows, NULL, distinct and repeated keys, and orphan rows.

    Orphans are child rows whose order is missing from ``shop_orders``, and orders whose buyer
    is missing from ``buyers``; the other tables have none to count (NULL).
    """
    o = ds.orders
    parts = [
        key_profile(o, "shop_orders", "order_id", ds.customers, "customer_id"),
        key_profile(ds.items, "order_items", "order_id", o),
        key_profile(ds.payments, "order_payments", "order_id", o),
        key_profile(ds.reviews, "order_reviews", "review_id", o),
        key_profile(ds.customers, "buyers", "customer_id"),
        key_profile(ds.products, "products", "product_id"),
        key_profile(ds.categories, "category_names", "product_category_name"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Monthly revenue kept as a stored table and updated by batches of new rows.

Each batch of order and item rows carries an id. Applying a batch keeps its delivered orders and
its items' sums per order, works out what the orders it touches change in their months, and adds
those changes to the stored months. The new table is written as a new version, and the pointer to
it, together with the list of applied batch ids, is replaced last. Applying a batch id again
changes nothing, and a run stopped midway leaves the previous version in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import month_label, month_start
from orderlens.operators.orders import PURCHASED
from orderlens.sources.schemas import ORDERS
from orderlens.streaming.changes import delivered_versions, keep_batch, kept_rows, order_changes, sums_per_order
from orderlens.streaming.store import fold_totals, read_current, read_pointer

TOTALS = {"revenue": "decimal(38,2)", "priced_items": "bigint", "orders_with_items": "bigint"}


def stored_monthly_revenue(spark: SparkSession, store: str) -> DataFrame:
    """The table at ``store`` as it stands: ``month``, ``total_orders``, ``monthly_revenue``."""
    schema = ", ".join(["month date", *(f"{c} {kind}" for c, kind in TOTALS.items())])
    return read_current(spark, store, schema).select(
        month_label("month").alias("month"),
        F.col("orders_with_items").alias("total_orders"),
        F.when(F.col("priced_items") > 0, F.col("revenue")).cast("decimal(28,2)").alias("monthly_revenue"),
    )


def upsert_monthly_revenue(
    spark: SparkSession, store: str, batch_id: str, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Folds one batch of ``shop_orders`` and ``order_items`` rows into the table at ``store``.

    Returns the stored table after the batch. Months left without orders that have items go.
    """
    state = read_pointer(spark, store) or {"version": 0, "applied": []}
    if str(batch_id) in state["applied"]:
        return stored_monthly_revenue(spark, store)
    # Folders carry the batch's number: an id may hold characters that folder names can't.
    number = state["version"] + 1
    versions = delivered_versions(orders.select(*ORDERS.column_names), month_start(PURCHASED).alias("month"))
    new_orders = keep_batch(versions, f"{store}/orders", number)
    new_items = keep_batch(sums_per_order(items), f"{store}/items", number)
    touched = new_orders.select("order_id").unionByName(new_items.select("order_id"))
    changes = order_changes(
        kept_rows(spark, f"{store}/orders", number, touched), kept_rows(spark, f"{store}/items", number, touched), number, ("month",)
    )
    fold_totals(changes, store, number, list(TOTALS), keys=["month"], extra={"applied": [*state["applied"], str(batch_id)]})
    return stored_monthly_revenue(spark, store)

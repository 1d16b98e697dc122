"""Clean order tables for later analyses: one current row per order, no repeats, orphans set aside."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.orders import DELIVERED_AT, PURCHASED
from orderlens.sources.dataset import TABLE_NAMES, Dataset
from orderlens.sources.sinks import read_written, write_table

# An order's statuses from first to last.
STATUSES = ("created", "approved", "invoiced", "processing", "shipped", "unavailable", "canceled", "delivered")


def current_orders(orders: DataFrame) -> DataFrame:
    """One row per ``order_id``: the one whose status is furthest along, then the one with later dates.

    Statuses lose outer white space and are lower-cased; unknown ones come before all others. The
    rest of the row stays as stored. The row is the greatest structure of its order, with NULL
    lowest, which Spark finds with a partial maximum before the shuffle.
    """
    status = F.lower(F.regexp_replace("order_status", r"(?U)^\s+|\s+$", ""))
    progress = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in STATUSES]), status), F.lit(0))
    decisive = (
        DELIVERED_AT,
        "order_delivered_carrier_date",
        "order_approved_at",
        PURCHASED,
        "order_estimated_delivery_date",
        "customer_id",
    )
    row = F.struct(progress.alias("progress"), *decisive, status.alias("order_status"))
    latest = orders.groupBy("order_id").agg(F.max(row).alias("row"))
    return latest.select(*[c if c == "order_id" else F.col(f"row.{c}") for c in orders.columns])


def clean_order_tables(ds: Dataset, out: str) -> DataFrame:
    """Writes the cleaned orders, items, payments and reviews under ``out`` and returns the orders.

    Identical rows of items, payments and reviews count once. Those of unknown orders go to tables
    named ``quarantined_...``. The table ``cleaning_report`` has the rows read, repeated, quarantined
    and kept of each table; for orders, repeated rows are all those that gave way to the kept one.
    """
    spark = ds.spark
    write_table(current_orders(ds.orders), out, TABLE_NAMES["orders"])
    orders = read_written(spark, out, TABLE_NAMES["orders"])
    known = orders.select("order_id", F.lit(True).alias("known"))
    figures = [(TABLE_NAMES["orders"], ds.orders.count(), 0, orders.count())]
    for field in ("items", "payments", "reviews"):
        name, rows = TABLE_NAMES[field], getattr(ds, field)
        marked = rows.dropDuplicates().join(known, "order_id", "left").select(*rows.columns, "known")
        marked.persist(StorageLevel.DISK_ONLY)
        try:
            write_table(marked.where("known").drop("known"), out, name)
            write_table(marked.where("known IS NULL").drop("known"), out, f"quarantined_{name}")
        finally:
            marked.unpersist()
        aside, kept = (read_written(spark, out, n).count() for n in (f"quarantined_{name}", name))
        figures.append((name, rows.count(), aside, kept))
    report = spark.createDataFrame(
        [(name, read, read - aside - kept, aside, kept) for name, read, aside, kept in figures],
        "table_name string, rows_read bigint, repeated bigint, quarantined bigint, kept bigint",
    )
    write_table(report, out, "cleaning_report")
    return orders

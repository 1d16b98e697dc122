"""How new rows change totals that were taken over all rows before them.

Every batch of rows is kept under its number. When a batch comes in, only the orders or customers
that it touches are looked at: what they add to a total with the batch, less what they added
without it. Such changes are added to running totals, so no total is ever taken afresh.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.orders import DELIVERED, item_totals

ITEM_SUMS = ("item_rows", "value_sum", "value_count")
KEY_BITS = 2**25


def keep_batch(rows: DataFrame, root: str, batch: int) -> DataFrame:
    """Stores the rows under the batch's number, in place of an interrupted earlier try, and reads them back."""
    folder = f"{root}/batch={batch}"
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def likely_rows(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """All rows that share a key with ``touched``, and a few others.

    Each touched key sets one of ``KEY_BITS`` bits by its hash. The bits are few enough to be sent to every task, so most
    other rows are dropped where they are read and an exact join afterwards moves little more than it needs.
    """
    # Keys are hashed as text, since the same number hashes differently as int and as bigint.
    place = F.pmod(F.xxhash64(*[F.col(c).cast("string") for c in touched.columns]), F.lit(KEY_BITS))
    word, bit = F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    bits = touched.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return rows.join(F.broadcast(bits), (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0), "left_semi")


def kept_rows(spark: SparkSession, root: str, batch: int, touched: DataFrame) -> DataFrame:
    """The rows of all batches up to this one that share a key with ``touched``."""
    rows = spark.read.parquet(root).where(F.col("batch") <= batch)
    return likely_rows(rows, touched).join(touched.distinct(), touched.columns, "left_semi")


def delivered_versions(orders: DataFrame, *columns: Column | str) -> DataFrame:
    """Delivered order rows as ``order_id``, the given columns and ``row_id``, equal for identical rows only."""
    text = [F.col(c).cast("string").alias(c) for c in orders.columns]  # times as text keep their microseconds, which JSON would cut off
    row_id = F.sha2(F.to_json(F.struct(*text)), 256)
    return orders.where(F.col("order_status") == F.lit(DELIVERED)).select("order_id", *columns, row_id.alias("row_id")).distinct()


def sums_per_order(items: DataFrame) -> DataFrame:
    return item_totals(items).select("order_id", *ITEM_SUMS)


def _change(after: Column, before: Column) -> Column:
    """1 when something became true with the batch, -1 when it no longer is, else 0."""
    return after.cast("long") - before.cast("long")


def _distinct_rows(versions: DataFrame, keys: list[str], batch: int) -> DataFrame:
    """Per key the number of distinct order rows with the batch (``now``) and without it (``old``)."""
    first_seen = versions.groupBy(*keys, "row_id").agg(F.min("batch").alias("batch"))
    return first_seen.groupBy(*keys).agg(F.count(F.lit(1)).alias("now"), F.count_if(F.col("batch") < batch).alias("old"))


def order_changes(versions: DataFrame, sums: DataFrame, batch: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """What the touched orders change, per order and ``keys``.

    ``revenue`` and ``priced_items`` count an order's items once for each of its distinct rows;
    ``orders`` and ``orders_with_items`` count the order once.
    """
    rows = _distinct_rows(versions, ["order_id", *keys], batch)
    old = F.col("batch") < batch
    items = sums.groupBy("order_id").agg(
        *[F.sum(c).alias(c) for c in ITEM_SUMS], *[F.sum(F.when(old, F.col(c))).alias(f"old_{c}") for c in ITEM_SUMS]
    )

    def both(c: str) -> tuple[Column, Column]:
        return F.coalesce(c, F.lit(0)), F.coalesce(f"old_{c}", F.lit(0))

    (n, old_n), (value, old_value), (priced, old_priced) = map(both, ITEM_SUMS)
    now, before = F.col("now"), F.col("old")
    return rows.join(items, "order_id", "left").select(
        *keys,
        (value * now - old_value * before).cast("decimal(38,2)").alias("revenue"),
        (priced * now - old_priced * before).alias("priced_items"),
        _change(now > 0, before > 0).alias("orders"),
        _change((now > 0) & (n > 0), (before > 0) & (old_n > 0)).alias("orders_with_items"),
    )


def account_changes(versions: DataFrame, batch: int) -> DataFrame:
    """Per touched account whether it became known (``accounts``) and a repeat buyer (``repeaters``)."""
    rows = _distinct_rows(versions, ["customer_id", "order_id"], batch).groupBy("customer_id").agg(
        F.sum("now").alias("now"), F.sum("old").alias("old")
    )
    now, old = F.col("now"), F.col("old")
    return rows.select(_change(now > 0, old > 0).alias("accounts"), _change(now > 1, old > 1).alias("repeaters"))


def cohort_changes(months: DataFrame, batch: int) -> DataFrame:
    """How the touched customers' (cohort, month) cells change; ``months`` holds their purchase months.

    A customer whose first month moves leaves all cells of the old cohort and enters those of the new.
    """
    first_seen = months.groupBy("customer_id", "month").agg(F.min("batch").alias("batch"))
    customer, old = Window.partitionBy("customer_id"), F.col("batch") < batch
    cohorts = first_seen.select(
        "month",
        F.min("month").over(customer).alias("cohort"),
        F.when(old, F.min(F.when(old, F.col("month"))).over(customer)).alias("old_cohort"),
    )
    enters = cohorts.select("cohort", "month", F.lit(1).cast("long").alias("customers"))
    leaves = cohorts.where("old_cohort IS NOT NULL").select(
        F.col("old_cohort").alias("cohort"), "month", F.lit(-1).cast("long").alias("customers")
    )
    return enters.unionByName(leaves)

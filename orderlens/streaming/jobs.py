"""Streaming jobs over folders that receive new table files.

Each ``start_*`` function starts the streaming queries of one analysis and returns them;
``refresh_*`` or ``*_result`` gives the current result from the job's state folder; each
``run_*`` function processes every file present, stops, and returns the result. Run a
``run_*`` function again, or start the queries with a processing-time trigger, to take in
files that arrived since: progress lives in checkpoints under the state folder, so no row
is lost or counted twice across stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.dates import SECONDS_PER_DAY, month_label, month_start
from orderlens.functions.numbers import percentage, rounded_double, rounded_money, total_value
from orderlens.operators.orders import DELIVERED, DELIVERED_AT, ESTIMATED_AT, PURCHASED, with_order_dates
from orderlens.operators.reshape import one_row
from orderlens.sources.readers import conform
from orderlens.sources.schemas import ITEMS, ORDERS, PAYMENTS, REVIEWS, TableSpec, ddl
from orderlens.streaming.by_order import table_mark, totals_by_order
from orderlens.streaming.changes import (
    account_changes,
    cohort_changes,
    delivered_versions,
    keep_batch,
    kept_rows,
    order_changes,
    sums_per_order,
)
from orderlens.streaming.keyed import fold_keyed, read_keyed
from orderlens.streaming.store import commit_version, fold_totals, read_current, read_pointer


def table_stream(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    key_type: str = "string",
) -> DataFrame:
    """New files of one table under ``path`` as a stream, typed by ``spec``."""
    reader = spark.readStream.schema(ddl(spec, key_type)).format(fmt)
    if fmt == "csv":
        reader = reader.options(header=True, multiLine=True, escape='"')
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.load(path), spec)


Orders = DataFrame | Callable[[], DataFrame]


def _current(orders: Orders) -> DataFrame:
    """The order table as it stands; a function that reads it gives each batch the rows that have come since."""
    return orders if isinstance(orders, DataFrame) else orders()


def _sums_sink(orders: Orders, state_dir: str, keys: list[str], sums: dict[str, Column], refresh: Callable[[int, str | None], object]):
    """A foreachBatch function that stores each batch's sums per order, and then updates the result."""
    # A DataFrame keeps its rows while the query runs; what a function reads may differ from batch to batch.
    mark = table_mark(orders) if isinstance(orders, DataFrame) else None

    def fold(batch: DataFrame, batch_id: int) -> None:
        keep_batch(batch.groupBy(*keys).agg(*[value.alias(name) for name, value in sums.items()]), f"{state_dir}/rows", batch_id)
        refresh(batch_id, mark)

    return fold


def _last_batch(spark: SparkSession, state_dir: str) -> int | None:
    """The last batch that the result holds."""
    return (read_pointer(spark, f"{state_dir}/result") or {}).get("batch")


def _refreshed(result: DataFrame, state_dir: str, batch: int | None = None) -> DataFrame:
    """Commits the result as the next version of the job's one result table and reads it back."""
    spark, root = result.sparkSession, f"{state_dir}/result"
    state = read_pointer(spark, root) or {"version": 0}
    commit_version(result, root, state["version"] + 1, {"batch": batch})
    return read_current(spark, root)


def _start(df: DataFrame, state_dir: str, name: str, mode: str, sink, trigger: dict | None) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{state_dir}/checkpoints/{name}")
        .foreachBatch(sink)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.queryName(f"{name}_{abs(hash(state_dir)) % 10**8}").start()


def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _key_type(orders: Orders) -> str:
    return _current(orders).schema["order_id"].dataType.simpleString()


def _delivered(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_status") == F.lit(DELIVERED)).dropDuplicates()


# The next three analyses stream in rows that belong to orders, and keep sums per order
# (``streaming.by_order``). The order table meets those sums when the result is refreshed, after each
# batch, so rows may come before their order exists or is delivered.


def start_monthly_revenue(
    spark: SparkSession, items_dir: str, orders: Orders, state_dir: str, trigger=None, max_files_per_trigger=None
) -> list[StreamingQuery]:
    items = table_stream(spark, items_dir, ITEMS, max_files_per_trigger=max_files_per_trigger, key_type=_key_type(orders))
    sums = {"value_sum": F.sum("tv").cast("decimal(29,2)"), "value_count": F.count("tv")}
    refresh = lambda batch, mark: refresh_monthly_revenue(spark, orders, state_dir, batch, mark)
    sink = _sums_sink(orders, state_dir, ["order_id"], sums, refresh)
    return [_start(items.select("order_id", total_value().alias("tv")), state_dir, "rows", "append", sink, trigger)]


def _revenue_of_orders(orders: DataFrame, sums: DataFrame) -> DataFrame:
    rows = _delivered(orders).select("order_id", month_start(PURCHASED).alias("month")).join(sums, "order_id")
    return rows.groupBy("order_id", "month").agg(
        F.max("orders").alias("orders"), F.sum("value_sum").cast("decimal(38,2)").alias("value_sum"), F.sum("value_count").alias("value_count")
    ).drop("order_id")


def refresh_monthly_revenue(
    spark: SparkSession, orders: Orders, state_dir: str, batch: int | None = None, mark: str | None = None
) -> DataFrame:
    """Monthly revenue of all items up to ``batch``, or so far, by the orders as they stand now.

    ``mark`` is the ``table_mark`` of the orders, where it is known.
    """
    table, batch = _current(orders), _last_batch(spark, state_dir) if batch is None else batch
    totals = totals_by_order(
        table, mark or table_mark(table), state_dir, batch, ["order_id"], ["value_sum", "value_count"],
        "month date, orders bigint, value_sum decimal(38,2), value_count bigint", _revenue_of_orders,
    )
    months = totals.select(
        month_label("month").alias("month"),
        F.col("orders").alias("total_orders"),
        F.when(F.col("value_count") > 0, F.col("value_sum").cast("decimal(28,2)")).alias("monthly_revenue"),
    )
    return _refreshed(months, state_dir, batch).orderBy(F.col("month").asc_nulls_first())


def run_monthly_revenue(spark, items_dir, orders, state_dir, max_files_per_trigger=None) -> DataFrame:
    _await(start_monthly_revenue(spark, items_dir, orders, state_dir, None, max_files_per_trigger))
    return refresh_monthly_revenue(spark, orders, state_dir)


def start_payment_breakdown(
    spark: SparkSession, payments_dir: str, orders: Orders, state_dir: str, trigger=None, max_files_per_trigger=None
) -> list[StreamingQuery]:
    pays = table_stream(spark, payments_dir, PAYMENTS, max_files_per_trigger=max_files_per_trigger, key_type=_key_type(orders))
    sums = {
        "value_sum": F.sum("payment_value"),
        "value_count": F.count("payment_value"),
        "installments": F.sum("payment_installments"),
        "installment_rows": F.count("payment_installments"),
    }
    refresh = lambda batch, mark: refresh_payment_breakdown(spark, orders, state_dir, batch, mark)
    sink = _sums_sink(orders, state_dir, ["order_id", "payment_type"], sums, refresh)
    return [_start(pays, state_dir, "rows", "append", sink, trigger)]


PAYMENT_SUMS = {"value_sum": "decimal(38,2)", "value_count": "bigint", "installments": "bigint", "installment_rows": "bigint"}


def _payments_of_orders(orders: DataFrame, sums: DataFrame) -> DataFrame:
    rows = _delivered(orders).select("order_id").join(sums, "order_id")
    return rows.groupBy("order_id", "payment_type").agg(
        F.max("orders").alias("orders"), *[F.sum(c).cast(kind).alias(c) for c, kind in PAYMENT_SUMS.items()]
    ).drop("order_id")


def refresh_payment_breakdown(
    spark: SparkSession, orders: Orders, state_dir: str, batch: int | None = None, mark: str | None = None
) -> DataFrame:
    """The payment mix of all payments up to ``batch``, or so far, by the orders as they stand now."""
    table, batch = _current(orders), _last_batch(spark, state_dir) if batch is None else batch
    schema = ", ".join(["payment_type string, orders bigint", *(f"{c} {kind}" for c, kind in PAYMENT_SUMS.items())])
    types = totals_by_order(
        table, mark or table_mark(table), state_dir, batch, ["order_id", "payment_type"], list(PAYMENT_SUMS), schema, _payments_of_orders
    )
    result = types.select(
        "payment_type",
        F.col("orders").alias("order_count"),
        F.when(F.col("value_count") > 0, F.col("value_sum").cast("decimal(28,2)")).alias("total_revenue"),
        rounded_double("installments", "installment_rows", 1).alias("avg_installments"),
    )
    return _refreshed(result, state_dir, batch).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("payment_type").asc_nulls_first())


def run_payment_breakdown(spark, payments_dir, orders, state_dir, max_files_per_trigger=None) -> DataFrame:
    _await(start_payment_breakdown(spark, payments_dir, orders, state_dir, None, max_files_per_trigger))
    return refresh_payment_breakdown(spark, orders, state_dir)


def start_delivery_time_by_review(
    spark: SparkSession, reviews_dir: str, orders: Orders, state_dir: str, trigger=None, max_files_per_trigger=None
) -> list[StreamingQuery]:
    reviews = table_stream(spark, reviews_dir, REVIEWS, max_files_per_trigger=max_files_per_trigger, key_type=_key_type(orders))
    refresh = lambda batch, mark: refresh_delivery_time_by_review(spark, orders, state_dir, batch, mark)
    sink = _sums_sink(orders, state_dir, ["order_id", "review_score"], {"reviews": F.count(F.lit(1))}, refresh)
    return [_start(reviews, state_dir, "rows", "append", sink, trigger)]


def _delivery_of_reviews(orders: DataFrame, sums: DataFrame) -> DataFrame:
    dated = with_order_dates(orders.where(F.col(DELIVERED_AT).isNotNull()).dropDuplicates()).select("order_id", "delivery_seconds")
    seconds = F.col("delivery_seconds")
    return dated.join(sums, "order_id").select(
        "review_score",
        "reviews",
        (seconds * F.col("reviews")).cast("decimal(38,6)").alias("seconds"),
        F.when(seconds.isNotNull(), F.col("reviews")).otherwise(0).alias("timed_rows"),
    )


def refresh_delivery_time_by_review(
    spark: SparkSession, orders: Orders, state_dir: str, batch: int | None = None, mark: str | None = None
) -> DataFrame:
    """Delivery time against the score of all reviews up to ``batch``, or so far, by the orders as they stand now."""
    table, batch = _current(orders), _last_batch(spark, state_dir) if batch is None else batch
    scores = totals_by_order(
        table, mark or table_mark(table), state_dir, batch, ["order_id", "review_score"], ["reviews"],
        "review_score int, reviews bigint, seconds decimal(38,6), timed_rows bigint", _delivery_of_reviews,
    )
    days = rounded_double(F.col("seconds").cast("decimal(30,6)"), F.col("timed_rows") * F.lit(SECONDS_PER_DAY), 1, numerator_scale=6)
    result = scores.select("review_score", F.col("reviews").alias("order_count"), days.alias("avg_delivery_days"))
    return _refreshed(result, state_dir, batch).orderBy(F.col("review_score").asc_nulls_first())


def run_delivery_time_by_review(spark, reviews_dir, orders, state_dir, max_files_per_trigger=None) -> DataFrame:
    _await(start_delivery_time_by_review(spark, reviews_dir, orders, state_dir, None, max_files_per_trigger))
    return refresh_delivery_time_by_review(spark, orders, state_dir)


OVERDUE_STATE = {
    "last_purchase": ("timestamp_ntz", "max"),
    "promised_day": ("date", "max"),
    "delivered_at": ("timestamp_ntz", "min"),
    "gone": ("boolean", "max"),
    "arrived": ("boolean", "max"),
}


def start_overdue_deliveries(
    spark: SparkSession, orders_dir: str, state_dir: str, trigger=None, max_files_per_trigger=None, key_type: str = "string"
) -> list[StreamingQuery]:
    """Keeps a table of orders that are not delivered by their promised day, while order rows stream in.

    All that an order's rows say is folded into one row, so they may come in any order and more than once.
    Orders that arrived in time or were canceled stay so whatever comes later; they are kept apart and not read again
    for the result.
    """
    orders = table_stream(spark, orders_dir, ORDERS, max_files_per_trigger=max_files_per_trigger, key_type=key_type)
    status = F.col("order_status")
    rows = orders.select(
        "order_id",
        F.col(PURCHASED).alias("last_purchase"),
        F.to_date(ESTIMATED_AT).alias("promised_day"),
        F.col(DELIVERED_AT).alias("delivered_at"),
        F.coalesce(status.isin("canceled", "unavailable"), F.lit(False)).alias("gone"),
        F.coalesce(status == DELIVERED, F.lit(False)).alias("arrived"),
    )
    settled = F.col("gone") | (F.to_date("delivered_at") <= F.col("promised_day"))

    def fold(batch: DataFrame, batch_id: int) -> None:
        how = {c: combine for c, (_, combine) in OVERDUE_STATE.items()}
        fold_keyed(batch, f"{state_dir}/orders", batch_id, ["order_id"], how, settled, "last_purchase")
        _refreshed(_overdue(batch.sparkSession, state_dir, key_type), state_dir)

    return [_start(rows, state_dir, "overdue", "append", fold, trigger)]


def _overdue(spark: SparkSession, state_dir: str, key_type: str) -> DataFrame:
    columns = ", ".join([f"order_id {key_type}", *(f"{c} {kind}" for c, (kind, _) in OVERDUE_STATE.items())])
    rows, latest = read_keyed(spark, f"{state_dir}/orders", columns, done=False)
    today, arrived = F.to_date(F.lit(latest).cast("timestamp_ntz")), F.to_date("delivered_at")
    late = (F.col("promised_day") < today) & ~(F.col("arrived") & arrived.isNull())
    days = F.datediff(F.least(arrived, today), "promised_day")
    return rows.where(late).select("order_id", "promised_day", "delivered_at", days.alias("days_late"))


def overdue_deliveries_result(spark: SparkSession, state_dir: str, key_type: str = "string") -> DataFrame:
    """The overdue orders as of the last batch."""
    schema = f"order_id {key_type}, promised_day date, delivered_at timestamp_ntz, days_late int"
    return read_current(spark, f"{state_dir}/result", schema).orderBy("order_id")


def run_overdue_deliveries(spark, orders_dir, state_dir, max_files_per_trigger=None, key_type: str = "string") -> DataFrame:
    _await(start_overdue_deliveries(spark, orders_dir, state_dir, None, max_files_per_trigger, key_type))
    return overdue_deliveries_result(spark, state_dir, key_type)


# The last two analyses add each batch's changes to running totals (``streaming.changes``).


def start_cohort_retention(
    spark: SparkSession, orders_dir: str, state_dir: str, trigger=None, max_files_per_trigger=None, key_type: str = "string"
) -> list[StreamingQuery]:
    """Keeps distinct buyers per (cohort, month), however late and out of order their orders come."""
    orders = table_stream(spark, orders_dir, ORDERS, max_files_per_trigger=max_files_per_trigger, key_type=key_type)
    known = F.col("customer_id").isNotNull() & F.col(PURCHASED).isNotNull()
    months = orders.where((F.col("order_status") == F.lit(DELIVERED)) & known).select(
        "customer_id", month_start(PURCHASED).alias("month")
    )

    def fold(batch: DataFrame, batch_id: int) -> None:
        new = keep_batch(batch.distinct(), f"{state_dir}/months", batch_id)
        touched = kept_rows(batch.sparkSession, f"{state_dir}/months", batch_id, new.select("customer_id"))
        fold_totals(cohort_changes(touched, batch_id), f"{state_dir}/cells", batch_id, ["customers"], keys=["cohort", "month"])

    return [_start(months, state_dir, "cohort_cells", "append", fold, trigger)]


def cohort_retention_result(spark: SparkSession, state_dir: str) -> DataFrame:
    cells = read_current(spark, f"{state_dir}/cells", "cohort date, month date, customers long")
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return (
        cells.withColumn("cohort_customers", size)
        .select(
            month_label("cohort").alias("cohort_month"),
            month_label("month").alias("order_month"),
            "customers",
            "cohort_customers",
            percentage("customers", "cohort_customers").alias("retention_rate"),
        )
        .orderBy("cohort_month", "order_month")
    )


def run_cohort_retention(spark, orders_dir, state_dir, max_files_per_trigger=None) -> DataFrame:
    _await(start_cohort_retention(spark, orders_dir, state_dir, None, max_files_per_trigger))
    return cohort_retention_result(spark, state_dir)


KPI_TOTALS = {
    "revenue": "decimal(38,2)",
    "orders": "long",
    "orders_with_items": "long",
    "accounts": "long",
    "repeaters": "long",
}


def start_kpis(
    spark: SparkSession,
    orders_dir: str,
    items_dir: str,
    state_dir: str,
    trigger=None,
    max_files_per_trigger=None,
    key_type: str = "string",
) -> list[StreamingQuery]:
    """Keeps the headline numbers current while order and item rows stream in, in any order.

    Both tables go through one query, so that each batch commits all numbers together.
    """
    orders = table_stream(spark, orders_dir, ORDERS, max_files_per_trigger=max_files_per_trigger, key_type=key_type)
    items = table_stream(spark, items_dir, ITEMS, max_files_per_trigger=max_files_per_trigger, key_type=key_type)
    both = orders.select(F.struct(*orders.columns).alias("order")).unionByName(
        items.select(F.struct(*items.columns).alias("item")), allowMissingColumns=True
    )

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new_orders = delivered_versions(batch.where("order IS NOT NULL").select("order.*"), "customer_id")
        new_orders = keep_batch(new_orders, f"{state_dir}/orders", batch_id)
        new_items = sums_per_order(batch.where("item IS NOT NULL").select("item.*"))
        new_items = keep_batch(new_items, f"{state_dir}/items", batch_id)
        order_ids = new_orders.select("order_id").unionByName(new_items.select("order_id"))
        of_orders = order_changes(
            kept_rows(spark, f"{state_dir}/orders", batch_id, order_ids),
            kept_rows(spark, f"{state_dir}/items", batch_id, order_ids),
            batch_id,
        )
        accounts = new_orders.where("customer_id IS NOT NULL").select("customer_id")
        of_accounts = account_changes(kept_rows(spark, f"{state_dir}/orders", batch_id, accounts), batch_id)
        changes = of_orders.unionByName(of_accounts, allowMissingColumns=True)
        fold_totals(changes, f"{state_dir}/totals", batch_id, list(KPI_TOTALS))

    return [_start(both, state_dir, "kpis", "append", fold, trigger)]


def kpis_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """The four numbers from the running totals; before any batch, no orders."""
    totals = read_current(spark, f"{state_dir}/totals", ", ".join(f"{c} {kind}" for c, kind in KPI_TOTALS.items()))
    return one_row([totals], list(KPI_TOTALS)).select(
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(28,2)").alias("total_revenue"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        rounded_money(F.col("revenue"), F.col("orders_with_items")).alias("avg_order_value"),
        percentage(F.col("repeaters"), F.col("accounts")).alias("repeat_rate_pct"),
    )


def run_kpis(spark, orders_dir, items_dir, state_dir, max_files_per_trigger=None) -> DataFrame:
    _await(start_kpis(spark, orders_dir, items_dir, state_dir, None, max_files_per_trigger))
    return kpis_result(spark, state_dir)

"""Totals over rows that belong to orders, such as payments, kept while those rows stream in.

Each batch's sums per order are stored under its number. The totals belong to one content of the order table: as long as
it stays the same, a batch adds only what its own rows bring. After the order table has changed, the next totals take in
the stored sums of all batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.streaming.changes import kept_rows, likely_rows
from orderlens.streaming.store import fold_totals, read_current, read_pointer


def table_mark(table: DataFrame) -> str:
    """A text that is equal for tables of the same rows in any order, and differs for others."""
    # A hash passes over NULLs, so it is also told where they are.
    values = [*table.columns, *[F.col(c).isNull() for c in table.columns]]
    hashes = [F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)") for seed in (0, 1)]
    count, *sums = table.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(h), F.lit(0)) for h in hashes]).first()
    return "_".join(str(n) for n in (count, *map(int, sums)))


def new_sums(rows: DataFrame, keys: Sequence[str], sums: Sequence[str], start: int) -> DataFrame:
    """Per key the sums of the batches from ``start`` on; ``orders`` is 1 where no earlier batch had the key, else 0."""
    new = F.col("batch") >= start
    return rows.groupBy(*keys).agg(
        *[F.sum(F.when(new, F.col(c))).alias(c) for c in sums], (F.min("batch") >= start).cast("long").alias("orders")
    )


def totals_by_order(
    orders: DataFrame,
    mark: str,
    state_dir: str,
    batch: int | None,
    keys: Sequence[str],
    sums: Sequence[str],
    schema: str,
    match: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """The totals of all batches up to ``batch`` for the order table with this ``mark``.

    ``match(orders, sums)`` joins order rows to the sums per ``keys``. Its first column is what the totals are grouped by, the
    others are added up; ``schema`` names and types them all.
    """
    spark, stored, root = orders.sparkSession, f"{state_dir}/rows", f"{state_dir}/totals/{mark}"
    start = (read_pointer(spark, root) or {"version": -1})["version"] + 1
    if batch is not None and start <= batch:
        touched = spark.read.parquet(stored).where(F.col("batch").between(start, batch)).select("order_id")
        rows = new_sums(kept_rows(spark, stored, batch, touched), keys, sums, start)
        changes = match(likely_rows(orders, touched), rows)
        group, *columns = changes.columns
        fold_totals(changes, root, batch, columns, keys=[group])
    return read_current(spark, root, schema)

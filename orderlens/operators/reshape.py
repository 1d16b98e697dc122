"""Small reshapes of aggregated results: top-k, one-row summaries, shares, pivots, weekdays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def top_k(df: DataFrame, k: int, measure: str, *tie_keys: str) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (NULL last), ties to the smaller keys (NULL first).

    Spark plans this as a per-partition top-k followed by a merge, never a full sort.
    """
    order = [F.col(measure).desc_nulls_last()] + [F.col(k_).asc_nulls_first() for k_ in tie_keys]
    return df.orderBy(*order).limit(k)


def best_row(df: DataFrame, measure: str, *tie_keys: str) -> DataFrame:
    """The row with the largest non-NULL ``measure``, ties to the smaller keys; empty if none."""
    return top_k(df.where(F.col(measure).isNotNull()), 1, measure, *tie_keys)


def one_row(parts: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Collapses several at-most-one-row results into exactly one row with ``columns``.

    Each part contributes its own columns; a part that is empty leaves its columns NULL.
    The parts are stacked and folded by one global aggregate instead of being cross-joined.
    """
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def share_of_total(measure: str) -> Column:
    """``sum(measure)`` over all rows, for shares of a small aggregated result."""
    return F.sum(measure).over(Window.partitionBy())


def pivot_zero_fill(
    df: DataFrame, row: str, column: str, values: Sequence[int], value: str, prefix: str
) -> DataFrame:
    """Long to wide over fixed pivot ``values``; absent cells are 0. Columns ``prefix + value``."""
    wide = df.groupBy(row).pivot(column, list(values)).agg(F.sum(value))
    return wide.select(
        row, *[F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("bigint").alias(f"{prefix}{v}") for v in values]
    )


def complete_weekdays(counts: DataFrame, index: str = "weekday_index", measure: str = "orders") -> DataFrame:
    """Aligns per-weekday counts to all seven days, Monday (0) first; missing days count 0."""
    spark = counts.sparkSession
    days = spark.createDataFrame(list(enumerate(WEEKDAYS)), f"{index} int, weekday string")
    return (
        days.join(F.broadcast(counts.select(index, measure)), index, "left")
        .select(index, "weekday", F.coalesce(F.col(measure), F.lit(0)).cast("bigint").alias(measure))
        .orderBy(index)
    )

"""What came before, in series of any length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, keys: Sequence[str], part: str, order: Sequence[str], value: Column, name: str = "previous") -> DataFrame:
    """Adds ``value`` of the row before, in ``order`` among rows of equal ``keys``; NULL for the first one.

    A series is cut where ``part``, which must not fall along ``order``, changes. Each part is sorted
    by itself, and its first row takes the last value of the part before. So the series of one very popular
    key, which may be a good part of all rows, is spread over many tasks. ``value`` must not be NULL.
    """
    last = rows.groupBy(*keys, part).agg(F.max_by(value, F.struct(*order)).alias("_last"))
    carried = last.select(*keys, part, F.lag("_last").over(Window.partitionBy(*keys).orderBy(part)).alias("_carried"))
    here = Window.partitionBy(*keys, part).orderBy(*order)
    joined = rows.join(carried, [*keys, part], "left")
    return joined.withColumn(name, F.coalesce(F.lag(value).over(here), F.col("_carried"))).drop("_carried")

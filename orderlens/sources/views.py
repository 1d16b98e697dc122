"""SQL access: the loaded tables as temporary views under fixed names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.dataset import Dataset


def register_views(ds: Dataset, prefix: str = "") -> DataFrame:
    """Registers each table as the temporary view ``prefix + table name``, replacing older ones.

    Returns one row per view: ``view_name`` and ``row_count``.
    """
    spark = ds.spark
    parts = []
    for name, df in ds.tables().items():
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        parts.append(
            spark.table(view).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(view).alias("view_name"), "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

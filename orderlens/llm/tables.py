"""Intermediate tables in the cluster's shared folder, and links joined into groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as a table to a new folder under ``spark.checkpoint.dir`` and read back.

    What follows starts from the files: nothing before them is computed again, even when
    executors are lost.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def group_links(links: DataFrame, purpose: str = "groups") -> DataFrame:
    """``node`` and ``root`` (the least node of its group) for every node of the links ``a``, ``b``.

    Each pass first ties all larger neighbours of a node to its least neighbour, then does the same
    for the smaller ones. A group of any shape becomes a star in a number of passes that grows
    with the logarithm of its size, and no group is ever gathered in one place.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), purpose)
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), purpose)

"""Groups of sellers who serve the same buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.orders import attribute_to_person
from orderlens.session import fresh_folder
from orderlens.sources.dataset import Dataset

ROUNDS = 20
LEVELS = 3


def seller_links(ds: Dataset) -> DataFrame:
    """``a``, ``b`` and ``weight`` for every two sellers that some person bought from both, ``a`` before ``b``.

    ``weight`` is the number of such persons. Persons with the same sellers are counted together before their sellers are paired.
    """
    owned = attribute_to_person(ds.orders.select("order_id", "customer_id"), ds).select("order_id", "customer_unique_id").distinct()
    served = ds.items.select("order_id", "seller_id").distinct().join(owned, "order_id").groupBy("customer_unique_id")
    circles = served.agg(F.array_sort(F.collect_set("seller_id")).alias("sellers")).where(F.size("sellers") > 1)
    circles = circles.groupBy("sellers").agg(F.count("*").alias("weight"))
    pairs = circles.select(F.posexplode("sellers").alias("place", "a"), "sellers", "weight")
    pairs = pairs.select("a", F.explode(F.expr("slice(sellers, place + 2, size(sellers))")).alias("b"), "weight")
    return pairs.groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def _written(df: DataFrame) -> DataFrame:
    folder = fresh_folder(df.sparkSession, "communities")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def settle(links: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``node`` and ``community`` after nodes have moved to the community that raises modularity most, until none gains or for ``rounds`` rounds.

    ``links`` has both directions of each link, and loops. All nodes choose at once, but only half of them, another
    half each round, may move, so that two nodes don't keep changing places.
    """
    total = links.agg(F.sum("weight")).first()[0] or 0
    degrees = _written(links.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("degree")))
    between = links.where("a <> b")
    state = degrees.select("node", F.col("node").alias("community"), "degree")
    for turn in range(rounds):
        sizes = state.groupBy("community").agg(F.sum("degree").alias("size"), F.count("*").alias("members"))
        near = between.join(state.select(F.col("node").alias("b"), "community"), "b").groupBy(F.col("a").alias("node"), "community").agg(F.sum("weight").alias("near"))
        # Staying is a choice too, also for nodes without a neighbour in their own community.
        choices = near.unionByName(state.select("node", "community", F.lit(0).alias("near"))).groupBy("node", "community").agg(F.sum("near").alias("near"))
        choices = choices.join(sizes, "community").join(state.select("node", F.col("community").alias("own"), "degree"), "node")
        stays = F.col("community") == F.col("own")
        gain = F.col("near") - F.col("degree") * (F.col("size") - F.when(stays, F.col("degree")).otherwise(0)) / F.lit(float(total))
        best = choices.groupBy("node", "own", "degree").agg(
            F.max_by(F.struct("community", "members"), F.struct(F.round(gain, 9), stays)).alias("best"),
            F.max(F.when(stays, F.col("members"))).alias("members"),
        )
        target = F.col("best.community")
        # Of two nodes that are alone, only the later one may join the other.
        wants = (target != F.col("own")) & ~((F.col("members") == 1) & (F.col("best.members") == 1) & (target > F.col("own")))
        may = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
        moved = best.select("node", F.when(wants & may, target).otherwise(F.col("own")).alias("community"), "degree", wants.alias("wants"))
        moved = _written(moved)
        state = moved.drop("wants")
        if moved.where("wants").isEmpty():
            break
    return state.select("node", "community")


def find_communities(links: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``node`` and ``community`` for every node of ``links`` (``a``, ``b``, ``weight``, each link once).

    Once nodes have settled, each community becomes a node, and communities may join in the same way.
    """
    graph = _written(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")))
    found = None
    for _ in range(levels):
        settled = settle(graph)
        found = settled if found is None else _written(
            found.join(settled.select(F.col("node").alias("community"), F.col("community").alias("_next")), "community").select("node", F.col("_next").alias("community"))
        )
        if settled.where("node <> community").isEmpty():
            break
        ends = [settled.select(F.col("node").alias(c), F.col("community").alias(f"_{c}")) for c in ("a", "b")]
        merged = graph.join(ends[0], "a").join(ends[1], "b").groupBy(F.col("_a").alias("a"), F.col("_b").alias("b"))
        graph = _written(merged.agg(F.sum("weight").alias("weight")))
    return found


def seller_communities(ds: Dataset) -> DataFrame:
    """The community of every seller who shares a buyer with another, named after its first seller, and its size."""
    found = find_communities(seller_links(ds))
    names = found.groupBy("community").agg(F.min("node").alias("_first"), F.count("*").alias("sellers"))
    return found.join(names, "community").select(F.col("node").alias("seller_id"), F.col("_first").alias("community"), "sellers").orderBy("seller_id")

"""Whether buyers come back, when, and for what."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_start
from orderlens.operators.orders import person_orders, product_categories
from orderlens.operators.series import with_previous
from orderlens.sources.dataset import Dataset


def repurchase_curve(ds: Dataset) -> DataFrame:
    """The share of persons who have ordered again, by days since their first order (Kaplan-Meier estimate).

    Persons who haven't returned count as long as they have been watched: up to the last day on which anyone
    ordered. Orders are first counted per person and day, then persons per number of days, so the estimate itself runs on
    one row per number of days.
    """
    days = person_orders(ds).groupBy("person", F.to_date("placed_at").alias("day")).agg(F.count("*").alias("orders"))
    by_day = Window.partitionBy("person").orderBy("day")
    first = days.select("day", "orders", F.lead("day").over(by_day).alias("_next"), F.row_number().over(by_day).alias("_place"), F.max("day").over(Window.partitionBy("person")).alias("_last"))
    again = F.when(F.col("orders") > 1, 0).otherwise(F.datediff("_next", "day"))
    persons = first.where("_place = 1").select(again.alias("again"), F.when(again.isNull(), F.col("day")).alias("since"), "_last")
    counts = persons.groupBy("again", "since").agg(F.count("*").alias("persons"), F.max("_last").alias("_last"))
    until = F.max("_last").over(Window.partitionBy())
    spans = counts.select(F.coalesce("again", F.datediff(until, "since")).alias("days"), F.when(F.col("again").isNotNull(), F.col("persons")).otherwise(0).alias("returned"), "persons")
    spans = spans.groupBy("days").agg(F.sum("returned").alias("returned"), F.sum("persons").alias("persons"))
    at_risk = F.sum("persons").over(Window.orderBy("days").rowsBetween(0, Window.unboundedFollowing))
    rows = spans.select("days", at_risk.alias("at_risk"), "returned").where("returned > 0")
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return rows.select("days", "at_risk", "returned", (1 - stayed).alias("returned_share")).orderBy("days")


def next_category(ds: Dataset) -> DataFrame:
    """How often a person's order with one category is followed by an order with another, or the same.

    Orders without a known category are passed over. ``share`` is the part of all transitions from ``category``; ``lift``
    compares it with the part of all transitions that lead to ``next_category``.
    """
    named = product_categories(ds).where("category IS NOT NULL").select("product_id", "category")
    baskets = ds.items.select("order_id", "product_id").join(named, "product_id").groupBy("order_id").agg(F.collect_set("category").alias("categories"))
    orders = person_orders(ds).join(baskets, "order_id").withColumn("month", month_start("placed_at"))
    pairs = with_previous(orders, ["person"], "month", ["placed_at", "order_id"], F.col("categories")).where("previous IS NOT NULL")
    moves = pairs.select("categories", F.explode("previous").alias("category")).select("category", F.explode("categories").alias("next_category"))
    counts = moves.groupBy("category", "next_category").agg(F.count("*").alias("transitions"))

    def total(*keys: str):
        return F.sum("transitions").over(Window.partitionBy(*keys))

    share = F.col("transitions") / total("category")
    lift = share / (total("next_category") / total())
    return counts.select("category", "next_category", "transitions", share.alias("share"), lift.alias("lift")).orderBy("category", "next_category")

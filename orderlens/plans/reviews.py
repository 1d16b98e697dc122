"""What reviews say: the words of complaints, and the risk that a delivered order earns one."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlens.functions.dates import ntz_literal, whole_days
from orderlens.operators.orders import DELIVERED_AT, ESTIMATED_AT, PURCHASED, delivered_order_rows
from orderlens.sources.dataset import Dataset

POOR_SCORE = 2
GOOD_SCORE = 4

# Orders of average risk that every group of orders is mixed with, so that small groups don't stray.
PRIOR_ORDERS = 20


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """The texts in Unicode form NFC, which Spark has no function for."""
    return texts.str.normalize("NFC")


def _words(text: str) -> Column:
    found = F.regexp_extract_all(composed(F.lower(F.coalesce(text, F.lit("")))), F.lit(r"([\p{L}\p{M}]+)"), F.lit(1))
    return F.array_distinct(found)


def complaint_terms(ds: Dataset) -> DataFrame:
    """Words by how much oftener they occur in poor reviews (1 or 2) than in good ones (4 or 5).

    A word is a run of letters and combining marks; case and the way accents are encoded don't
    matter. It counts once per review. The shares are over the reviews that have any word. Every
    word is given; counts are combined before the shuffle, so frequent words are no burden.
    """
    score = F.col("review_score")
    judged = ds.reviews.where((score <= POOR_SCORE) | (score >= GOOD_SCORE)).dropDuplicates()
    reviews = judged.select(
        (score <= POOR_SCORE).alias("poor"),
        F.array_union(_words("review_comment_title"), _words("review_comment_message")).alias("words"),
    ).where(F.size("words") > 0)
    counts = (
        reviews.select("poor", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count_if("poor").alias("poor_reviews"), F.count_if(~F.col("poor")).alias("good_reviews"))
    )

    def share(count: str, total: Column) -> Column:
        reviews_of_kind = reviews.select(total).scalar()
        return F.when(reviews_of_kind > 0, 100 * F.col(count) / reviews_of_kind).otherwise(0.0)

    shares = counts.withColumns(
        {
            "poor_pct": share("poor_reviews", F.count_if("poor")),
            "good_pct": share("good_reviews", F.count_if(~F.col("poor"))),
        }
    )
    return shares.withColumn("difference", F.col("poor_pct") - F.col("good_pct"))


def poor_review_risk(ds: Dataset, cutoff) -> DataFrame:
    """For each order delivered from ``cutoff`` on, the estimated chance of a review score of 1 or 2.

    Orders are grouped by how late they came, or for those in time by how many weeks they took;
    the risk is the share of poor reviews of such orders, drawn towards the overall share where
    there are few. Only reviews written before ``cutoff`` count. Without any, the risk is 0.5.
    """
    since = ntz_literal(cutoff)
    days_late = F.date_diff(F.to_date(DELIVERED_AT), F.to_date(ESTIMATED_AT))
    weeks = F.floor(whole_days(PURCHASED, DELIVERED_AT) / 7)
    # Late orders get groups from 101 on, the others groups up to 6.
    group = F.when(days_late > 0, 100 + F.least(days_late, F.lit(10))).otherwise(
        F.greatest(F.lit(0), F.least(F.coalesce(weeks, F.lit(0)), F.lit(6)))
    )
    orders = (
        delivered_order_rows(ds)
        .where(F.col(DELIVERED_AT).isNotNull())
        .groupBy("order_id")
        .agg(F.max(group).cast("int").alias("group"), F.max(DELIVERED_AT).alias("delivered_at"))
    )
    past = ds.reviews.where((F.col("review_creation_date") < since) & F.col("review_score").isNotNull())
    learned = (
        past.select("review_id", "order_id", "review_score").distinct().join(orders, "order_id")
        .groupBy("group")
        .agg(F.count_if(F.col("review_score") <= POOR_SCORE).alias("poor"), F.count(F.lit(1)).alias("reviews"))
    )
    overall = F.coalesce(learned.select(F.sum("poor") / F.sum("reviews")).scalar(), F.lit(0.5))
    return (
        orders.where(F.col("delivered_at") >= since)
        .join(learned, "group", "left")
        .select(
            "order_id",
            (
                (F.coalesce("poor", F.lit(0)) + PRIOR_ORDERS * overall) / (F.coalesce("reviews", F.lit(0)) + PRIOR_ORDERS)
            ).alias("risk"),
        )
    )

"""Estimates beat the plain guess on the part of the data they did not learn from."""

import os

import pytest
from pyspark.sql import functions as F

import fixture
from orderlens.plans.forecast import category_revenue_forecast
from orderlens.plans.reviews import poor_review_risk
from orderlens.sources.readers import load_dataset


@pytest.fixture(scope="module")
def ds(spark, data_dir):
    return load_dataset(spark, os.path.join(data_dir, "sf0.01"))


def test_late_orders_carry_more_risk(ds):
    cutoff = "2024-07-01 00:00:00"
    risks = poor_review_risk(ds, cutoff)
    rows = ds.reviews.where("review_score IS NOT NULL").join(risks, "order_id").select("review_score", "risk").toPandas()
    poor = rows["review_score"] <= 2
    ranks = rows["risk"].rank()
    pairs = poor.sum() * (~poor).sum()
    assert (ranks[poor].sum() - poor.sum() * (poor.sum() + 1) / 2) / pairs > 0.55
    assert abs(rows["risk"].mean() - poor.mean()) < 0.06
    # Later reviews teach nothing.
    changed = ds.with_tables(
        reviews=ds.reviews.withColumn("review_score", F.when(F.col("review_creation_date") < cutoff, F.col("review_score")))
    )
    assert poor_review_risk(changed, cutoff).exceptAll(risks).isEmpty()


def test_estimates_without_history(spark):
    ds = fixture.build(spark)
    assert {r["risk"] for r in poor_review_risk(ds, "2017-01-01 00:00:00").collect()} == {0.5}
    assert category_revenue_forecast(ds, "2017-01").count() == 0
    # One month of history: each category is expected to go on as it was.
    january = {tuple(r) for r in category_revenue_forecast(ds, "2018-01", 1).collect()}
    assert january == {("books", "2018-01", 100.0), ("games", "2018-01", 50.0)}

"""Hand-checked answers for the seller, order status, late delivery, freight, review answer,
category review and installment analyses."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

import fixture
from orderlens.plans import fulfilment
from orderlens.sources.schemas import REVIEWS, ddl


@pytest.fixture(scope="module")
def ds(spark):
    return fixture.build(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_seller_revenue_ranks_sellers(ds):
    items = ds.items.withColumn(
        "seller_id", F.when(F.col("order_id").isin("o3", "o8"), F.lit("s2")).otherwise(F.lit("s1"))
    )
    got = rows(fulfilment.seller_revenue(ds.with_tables(items=items)))
    # s1: o1 (2 items), o2, o4 (no delivery date), o5 (delivered before purchase), o6 (2 items), o7.
    # Whole delivery days 1, 5, -1, 3, 20 -> 5.6. s2: o3 (10 days) and o8 (7 days) -> 8.5.
    assert got == [("s1", 6, 8, D("585.00"), 5.6), ("s2", 2, 2, D("424.99"), 8.5)]


def test_seller_revenue_counts_repeated_order_rows_once(ds):
    orders = ds.orders.unionByName(ds.orders.where(F.col("order_id") == "o1"))
    got = rows(fulfilment.seller_revenue(ds.with_tables(orders=orders)))
    assert got == [("s1", 8, 10, D("1009.99"), 6.4)]


def test_late_delivery_rate_is_strictly_after_estimate(ds):
    orders = ds.orders.withColumn(
        "order_estimated_delivery_date", F.col("order_purchase_timestamp") + F.expr("INTERVAL 7 DAYS")
    )
    got = rows(fulfilment.late_delivery_rate(ds.with_tables(orders=orders)))
    # o8 arrives exactly on its estimate and is on time; o4 has no delivery date and drops out;
    # o1 has two scores and counts in both; o6 and o9 have no review.
    assert got == [
        ("2017-12", 1, 1, 1, 100.0),
        ("2017-12", 4, 1, 0, 0.0),
        ("2017-12", 5, 1, 0, 0.0),
        ("2018-01", 5, 1, 0, 0.0),
        ("2018-02", 4, 1, 0, 0.0),
        ("2018-04", 3, 1, 1, 100.0),
        ("2018-04", 5, 1, 0, 0.0),
        ("2018-06", None, 2, 0, 0.0),
    ]


def test_freight_share_by_state(ds):
    assert rows(fulfilment.freight_share_by_state(ds)) == [
        ("MG", "2017-12", 1, D("40.00"), D("4.00"), 10.0),
        ("RJ", "2018-01", 1, D("80.00"), D("20.00"), 25.0),
        ("RJ", "2018-04", 1, D("90.00"), D("10.00"), 11.11),
        ("SP", "2017-12", 1, D("150.00"), D("15.00"), 10.0),
        ("SP", "2018-01", 1, D("100.00"), D("10.00"), 10.0),
        ("SP", "2018-02", 1, D("180.00"), D("19.99"), 11.11),
        ("SP", "2018-04", 1, D("200.00"), D("25.00"), 12.5),
        ("SP", "2018-06", 1, D("60.00"), D("6.00"), 10.0),
    ]


def test_review_response_time(spark, ds):
    ts = fixture.ts
    reviews = spark.createDataFrame(
        [
            ("r1", "o1", 5, None, None, ts("2018-01-03 00:00:00"), ts("2018-01-03 12:00:00")),
            ("r1", "o1", 5, None, None, ts("2018-01-03 00:00:00"), ts("2018-01-03 12:00:00")),
            ("r2", "o2", 5, None, None, ts("2018-01-20 00:00:00"), ts("2018-01-21 01:30:00")),
            ("r3", "o3", 3, None, None, ts("2018-01-31 23:00:00"), None),
            ("r4", "o4", None, None, None, ts("2018-02-01 00:00:00"), ts("2018-02-01 00:20:00")),
            ("r5", "o5", 5, None, None, ts("2018-02-10 00:00:00"), ts("2018-02-10 00:03:00")),
        ],
        ddl(REVIEWS),
    )
    got = rows(fulfilment.review_response_time(ds.with_tables(reviews=reviews)))
    # The repeated r1 counts once; 3 minutes is 0.05 hours, a half that rounds away from zero.
    assert got == [
        (None, "2018-02", 1, 1, 0.3),
        (3, "2018-01", 1, 0, None),
        (5, "2018-01", 2, 2, 18.8),
        (5, "2018-02", 1, 1, 0.1),
    ]


def test_order_status_by_month(spark):
    extra = [
        ("o1", "c1", "delivered", "2017-12-31 23:00:00", "2018-01-02 11:00:00"),
        ("x1", "c6", "canceled", "2017-12-10 00:00:00", None),
        ("x2", "c6", "shipped", "2017-12-11 00:00:00", None),
        ("x3", "c6", None, None, None),
        ("x4", "c6", "canceled", "2018-01-05 00:00:00", None),
    ]
    ds = fixture.build(spark, orders=fixture.ORDER_ROWS + extra)
    # The repeated o1 row counts once; 2018-01 splits two delivered to one canceled.
    assert rows(fulfilment.order_status_by_month(ds)) == [
        (None, None, 1, 100.0),
        ("2017-11", "canceled", 1, 100.0),
        ("2017-12", "canceled", 1, 25.0),
        ("2017-12", "delivered", 2, 50.0),
        ("2017-12", "shipped", 1, 25.0),
        ("2018-01", "canceled", 1, 33.3),
        ("2018-01", "delivered", 2, 66.7),
        ("2018-02", "delivered", 1, 100.0),
        ("2018-04", "delivered", 2, 100.0),
        ("2018-06", "delivered", 2, 100.0),
    ]


def test_category_review_scores(ds):
    # o1 holds books and games and two reviews, so both count in each; o6 has no review;
    # p4 has no category and p9 no product row, so o5 and o7 form the NULL category.
    assert rows(fulfilment.category_review_scores(ds)) == [
        ("books", 3, 2, 3, 4.67, 0.0),
        (None, 2, 2, 2, 3.0, 50.0),
        ("games", 2, 2, 3, 3.67, 33.3),
        ("raro", 2, 2, 2, 3.5, 0.0),
    ]

"""Hand-checked answers on the ten-order fixture."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

import fixture
from orderlens.plans import customers, delivery, report, revenue, slicing


@pytest.fixture(scope="module")
def ds(spark):
    return fixture.build(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_revenue_summary_is_per_item(ds):
    assert rows(revenue.revenue_summary(ds)) == [(8, D("1009.99"), D("101.00"))]


def test_monthly_revenue(ds):
    assert rows(revenue.monthly_revenue(ds)) == [
        ("2017-12", 2, D("209.00")),
        ("2018-01", 2, D("210.00")),
        ("2018-02", 1, D("199.99")),
        ("2018-04", 2, D("325.00")),
        ("2018-06", 1, D("66.00")),
    ]


def test_category_revenue_translated_only(ds):
    assert rows(revenue.category_revenue(ds)) == [
        ("books", 3, D("260.00"), D("65.00")),
        ("games", 2, D("130.00"), D("65.00")),
    ]


def test_top_categories_fall_back_to_native(ds):
    assert rows(revenue.top_categories(ds)) == [("raro", D("380.00")), ("books", D("260.00")), ("games", D("130.00"))]


def test_top_categories_without_translation(spark):
    bare = fixture.build(spark, categories=False)
    assert [r[0] for r in rows(revenue.top_categories(bare))] == ["raro", "livros", "jogos"]
    assert rows(revenue.category_revenue(bare)) == []


def test_rfm_scores_and_segments(ds):
    got = {r["customer_id"]: (r["recency_score"], r["freq_score"], r["monetary_score"], r["segment"])
           for r in customers.rfm_scores(ds, fixture.AS_OF).collect()}
    assert got == {
        "c1": (3, 2, 3, "Champions"),
        "c2": (2, 2, 2, "Loyal Customers"),
        "c3": (3, 1, 1, "Recent Customers"),
        "c4": (1, 1, 1, "At Risk"),
        "c5": (2, 1, 1, "Need Attention"),
    }
    assert sorted(rows(customers.rfm_segments(ds, fixture.AS_OF))) == [
        ("At Risk", 1, D("44.00"), D("1.00")),
        ("Champions", 1, D("500.00"), D("3.00")),
        ("Loyal Customers", 1, D("200.00"), D("2.00")),
        ("Need Attention", 1, D("199.99"), D("1.00")),
        ("Recent Customers", 1, D("66.00"), D("1.00")),
    ]


def test_cohort_retention_calendar_months(ds):
    assert rows(customers.cohort_retention(ds)) == [
        ("2017-12", "2017-12", 2, 2, 100.0),
        ("2017-12", "2018-01", 1, 2, 50.0),
        ("2017-12", "2018-04", 1, 2, 50.0),
        ("2018-01", "2018-01", 1, 1, 100.0),
        ("2018-01", "2018-04", 1, 1, 100.0),
        ("2018-02", "2018-02", 1, 1, 100.0),
        ("2018-02", "2018-06", 1, 1, 100.0),
        ("2018-06", "2018-06", 1, 1, 100.0),
    ]


def test_retention_matrix_offsets(ds):
    assert rows(customers.retention_matrix(ds, periods=5)) == [
        ("2017-12", 100.0, 50.0, 0.0, 0.0, 50.0),
        ("2018-01", 100.0, 0.0, 0.0, 100.0, 0.0),
        ("2018-02", 100.0, 0.0, 0.0, 0.0, 100.0),
        ("2018-06", 100.0, 0.0, 0.0, 0.0, 0.0),
    ]


def test_cities(ds):
    assert rows(revenue.city_state_revenue(ds)) == [
        ("springfield", "SP", 3, D("500.00")),
        ("lakeside", "SP", 2, D("265.99")),
        ("springfield", "RJ", 2, D("200.00")),
        ("hilltop", "MG", 1, D("44.00")),
    ]
    assert rows(revenue.top_cities(ds)) == [("springfield", D("700.00")), ("lakeside", D("265.99")), ("hilltop", D("44.00"))]


def test_delivery_by_review(ds):
    assert rows(delivery.delivery_time_by_review(ds)) == [(1, 2, 12.5), (3, 1, 10.5), (4, 2, 4.3), (5, 3, 2.1)]
    got = rows(delivery.delivery_days_by_review(ds))
    assert [(s, round(v, 6)) for s, v in got] == [(1, 20.0), (3, 10.0), (4, 4.0), (5, 1.666667)]
    assert rows(delivery.average_delivery_days(ds)) == [(5.9,)]
    assert rows(delivery.review_weighted_delivery_days(ds)) == [(5.3,)]


def test_weekdays_always_seven(ds):
    assert rows(report.orders_by_weekday(ds)) == [
        (0, "Monday", 2), (1, "Tuesday", 1), (2, "Wednesday", 3), (3, "Thursday", 0),
        (4, "Friday", 1), (5, "Saturday", 0), (6, "Sunday", 2),
    ]


def test_overview_kpis_peak(ds):
    import datetime as dt

    assert rows(report.dataset_overview(ds)) == [(9, D("1009.99"), D("126.25"), dt.date(2017, 12, 5), dt.date(2018, 6, 20))]
    assert rows(report.kpis(ds)) == [(D("1009.99"), 9, D("126.25"), 60.0)]
    assert rows(revenue.peak_month(ds)) == [("2018-04", D("325.00"))]


def test_slice_recomputes_inside(ds):
    assert rows(slicing.slice_kpis(ds, "2018-01", "2018-04", ["SP"])) == [(D("534.99"), 3, D("178.33"), 50.0)]


def test_empty_state_list_keeps_nothing(ds):
    assert rows(slicing.slice_kpis(ds, None, None, [])) == [(D("0.00"), 0, None, None)]


def test_key_insights_one_row_even_when_empty(ds):
    empty = slicing.slice_dataset(ds, None, None, [])
    assert rows(report.key_insights(empty)) == [(None, None, None, None, None, None, None, None)]


def test_metric_labels(ds):
    assert dict(rows(report.metric_labels(ds))) == {
        "total_revenue": "R$1,010",
        "total_orders": "9",
        "avg_order_value": "R$126.25",
        "repeat_rate_pct": "60.0%",
    }


def test_headline_numbers_per_person(spark):
    # Made-up case: two accounts with one order each belong to one person.
    ds = fixture.build(spark)
    one = ds.with_tables(
        orders=ds.orders.where("order_id IN ('o6', 'o7')"), customers=ds.customers.withColumn("customer_unique_id", F.lit("u"))
    )
    assert report.kpis(one).first()["repeat_rate_pct"] == 0.0
    assert report.kpis(one, "customer_unique_id").first()["repeat_rate_pct"] == 100.0
    assert report.key_insights(one, customer_key="customer_unique_id").first()["repeat_rate_pct"] == 100.0

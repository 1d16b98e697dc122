"""Invariants between analyses, stability, and plan shape on the sample tables."""

import os

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import customers, fulfilment, report, revenue, slicing
from orderlens.sources.readers import load_dataset

AS_OF = "2025-01-01 00:00:00"


@pytest.fixture(scope="module")
def ds(spark, data_dir):
    return load_dataset(spark, os.path.join(data_dir, "sf0.01"))


def test_months_add_up_to_total(ds):
    total = revenue.revenue_summary(ds).first()["total_revenue"]
    assert revenue.monthly_revenue(ds).agg(F.sum("monthly_revenue")).first()[0] == total


def test_segments_add_up_to_customers(ds):
    n = customers.rfm_metrics(ds).count()
    assert customers.rfm_segments(ds, AS_OF).agg(F.sum("customer_count")).first()[0] == n


def test_retention_starts_at_100(ds):
    assert {r[0] for r in customers.retention_matrix(ds).select("m0").collect()} == {100.0}


def test_weekdays_add_up(ds):
    dated = ds.orders.where("order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL").dropDuplicates()
    assert report.orders_by_weekday(ds).agg(F.sum("orders")).first()[0] == dated.count()


def test_unfiltered_slice_changes_nothing(ds):
    assert slicing.slice_kpis(ds).collect() == report.kpis(ds).collect()


def test_disjoint_state_slices_add_up(ds):
    states = [r[0] for r in ds.customers.select("customer_state").where("customer_state IS NOT NULL").distinct().collect()]
    half = len(states) // 2
    a = {r[0]: r[1] for r in slicing.slice_monthly_revenue(ds, states=states[:half]).collect()}
    b = {r[0]: r[1] for r in slicing.slice_monthly_revenue(ds, states=states[half:]).collect()}
    both = {r[0]: r[1] for r in slicing.slice_monthly_revenue(ds, states=states).collect()}
    assert {m: a.get(m, 0) + b.get(m, 0) for m in both} == both


def test_state_months_match_slices(ds):
    grid = revenue.state_monthly_revenue(ds).where("state = 'OE' AND month IS NOT NULL")
    want = {r[0]: r[1] for r in slicing.slice_monthly_revenue(ds, states=["OE"]).collect()}
    assert {r["month"]: r["revenue"] or 0 for r in grid.collect()} == want


def test_answers_do_not_depend_on_partitioning(spark, ds):
    spread = ds.with_tables(orders=ds.orders.repartition(13), items=ds.items.repartition(5))
    assert revenue.monthly_revenue(spread).collect() == revenue.monthly_revenue(ds).collect()


def test_status_filter_reaches_the_scan(ds):
    plan = revenue.monthly_revenue(ds)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(order_status,delivered)" in plan


def test_month_range_reaches_the_scan(ds):
    df = slicing.slice_dataset(ds, "2022-01", "2022-03").orders
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_purchase_timestamp" in plan


def test_statuses_add_up_to_distinct_orders(ds):
    got = fulfilment.order_status_by_month(ds).agg(F.sum("orders")).first()[0]
    assert got == ds.orders.dropDuplicates().count()


def test_sellers_add_up_to_revenue(ds):
    total = fulfilment.seller_revenue(ds).agg(F.sum("revenue")).first()[0]
    assert total == revenue.revenue_summary(ds).first()["total_revenue"]


@pytest.mark.parametrize(
    "name",
    [
        "kpis",
        "key_insights",
        "cohort_retention",
        "retention_matrix",
        "rfm_segments",
        "top_cities",
        "slice_kpis",
        "seller_revenue",
        "order_status_by_month",
        "installment_profile",
    ],
)
def test_no_python_in_plans(spark, data_dir, name):
    plan = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_approximate_counts_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = {r[0]: r[1] for r in jobs.approx_monthly_buyers(spark, root).collect()}
    dsx = load_dataset(spark, root)
    exact = {
        r[0]: r[1]
        for r in dsx.orders.where("order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL")
        .groupBy(F.date_format(F.col("order_purchase_timestamp").cast("date"), "yyyy-MM"))
        .agg(F.count_distinct("customer_id"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    cats = {r[0]: r[1] for r in jobs.approx_category_order_counts(spark, root).collect()}
    exact_cats = {r[0]: r[1] for r in revenue.category_revenue(dsx, n=1000).collect()}
    assert cats.keys() == exact_cats.keys()
    assert all(abs(cats[c] - exact_cats[c]) <= 0.05 * exact_cats[c] for c in exact_cats)
    ret = {(r[0], r[1]): r for r in jobs.approx_cohort_retention(spark, root).collect()}
    exact_ret = {(r[0], r[1]): r for r in customers.cohort_retention(dsx).collect()}
    assert ret.keys() == exact_ret.keys()
    for k, r in exact_ret.items():
        assert abs(ret[k]["customers"] - r["customers"]) <= 0.05 * r["customers"]
        assert abs(ret[k]["retention_rate"] - r["retention_rate"]) <= 0.1 * r["retention_rate"] + 0.05

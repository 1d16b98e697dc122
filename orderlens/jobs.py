"""Runnable jobs: each loads the tables under a folder and runs one analysis.

Every function here takes ``(spark, root)``, where ``root`` is a folder holding the seven
tables, and returns a DataFrame. Parameterised analyses run with the example settings below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import orders as order_ops
from orderlens.plans import (
    anomalies,
    approximate,
    backlog,
    baskets,
    cleaning,
    communities,
    contradictions,
    cube,
    customers,
    delivery,
    drivers,
    facts,
    forecast,
    fulfilment,
    payments,
    prices,
    profiling,
    repeat,
    report,
    reporting,
    revenue,
    reviews,
    routes,
    scorecard,
    slicing,
    sql_report,
    states,
)
from orderlens.session import fresh_folder
from orderlens.sources.readers import table_row_counts
from orderlens.sources.views import register_views as register_table_views
from orderlens.sources.readers import load_dataset, load_table
from orderlens.sources.schemas import SELLERS

# Reference time for recency scores: the first moment after the four purchase years the
# example data covers.
RFM_AS_OF = "2025-01-01 00:00:00"

# The estimates learn from what was known before these times, so the rest of the data can judge them.
REVIEW_RISK_CUTOFF = "2024-07-01 00:00:00"
FORECAST_FROM = "2024-09"

# The example dashboard selection: an inclusive month range and three buyer states.
SLICE_START = "2022-01"
SLICE_END = "2023-12"
SLICE_STATES = ("OE", "PI", "OK")


def _ds(spark: SparkSession, root: str):
    return load_dataset(spark, root)


def _slice(spark: SparkSession, root: str):
    return slicing.slice_dataset(_ds(spark, root), SLICE_START, SLICE_END, SLICE_STATES)


# Revenue


def revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_summary(_ds(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.monthly_revenue(_ds(spark, root))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.category_revenue(_ds(spark, root))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return revenue.top_categories(_ds(spark, root))


def top_category(spark: SparkSession, root: str) -> DataFrame:
    return revenue.top_category(_ds(spark, root))


def city_state_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.city_state_revenue(_ds(spark, root))


def top_cities(spark: SparkSession, root: str) -> DataFrame:
    return revenue.top_cities(_ds(spark, root))


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    return revenue.order_totals(_ds(spark, root))


def average_order_value(spark: SparkSession, root: str) -> DataFrame:
    return revenue.average_order_value(_ds(spark, root))


def peak_month(spark: SparkSession, root: str) -> DataFrame:
    return revenue.peak_month(_ds(spark, root))


def state_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.state_monthly_revenue(_ds(spark, root))


# Customers


def rfm_metrics(spark: SparkSession, root: str) -> DataFrame:
    return customers.rfm_metrics(_ds(spark, root))


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return customers.rfm_scores(_ds(spark, root), RFM_AS_OF)


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return customers.rfm_segments(_ds(spark, root), RFM_AS_OF)


def rfm_scores_by_person(spark: SparkSession, root: str) -> DataFrame:
    return customers.rfm_scores(_ds(spark, root), RFM_AS_OF, customer_key=customers.PERSON)


def rfm_segments_by_person(spark: SparkSession, root: str) -> DataFrame:
    return customers.rfm_segments(_ds(spark, root), RFM_AS_OF, customer_key=customers.PERSON)


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_cohorts(_ds(spark, root))


def customer_cohorts_by_person(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_cohorts(_ds(spark, root), customers.PERSON)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.cohort_retention(_ds(spark, root))


def cohort_retention_by_person(spark: SparkSession, root: str) -> DataFrame:
    return customers.cohort_retention(_ds(spark, root), customers.PERSON)


def cohort_count_matrix(spark: SparkSession, root: str) -> DataFrame:
    return customers.cohort_count_matrix(_ds(spark, root), periods=12)


def retention_matrix(spark: SparkSession, root: str) -> DataFrame:
    return customers.retention_matrix(_ds(spark, root), cohorts=12, periods=7)


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    return customers.repeat_purchase_rate(_ds(spark, root))


def repeat_purchase_rate_by_person(spark: SparkSession, root: str) -> DataFrame:
    return customers.repeat_purchase_rate(_ds(spark, root), customers.PERSON)


# Delivery


def delivery_time_by_review(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_time_by_review(_ds(spark, root))


def delivery_days_by_review(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_days_by_review(_ds(spark, root))


def average_delivery_days(spark: SparkSession, root: str) -> DataFrame:
    return delivery.average_delivery_days(_ds(spark, root))


def review_weighted_delivery_days(spark: SparkSession, root: str) -> DataFrame:
    return delivery.review_weighted_delivery_days(_ds(spark, root))


# Payments


def payment_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return payments.payment_breakdown(_ds(spark, root))


def installment_profile(spark: SparkSession, root: str) -> DataFrame:
    return payments.installment_profile(_ds(spark, root))


def payment_share(spark: SparkSession, root: str) -> DataFrame:
    return payments.payment_share(_ds(spark, root))


def top_payment_method(spark: SparkSession, root: str) -> DataFrame:
    return payments.top_payment_method(_ds(spark, root))


# Report


def orders_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return report.orders_by_weekday(_ds(spark, root))


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    return report.dataset_overview(_ds(spark, root))


def kpis(spark: SparkSession, root: str) -> DataFrame:
    return report.kpis(_ds(spark, root))


def key_insights(spark: SparkSession, root: str) -> DataFrame:
    return report.key_insights(_ds(spark, root))


def metric_labels(spark: SparkSession, root: str) -> DataFrame:
    return report.metric_labels(_ds(spark, root))


# Facts and filters


def delivered_order_facts(spark: SparkSession, root: str) -> DataFrame:
    return order_ops.delivered_order_facts(_ds(spark, root))


def delivered_item_facts(spark: SparkSession, root: str) -> DataFrame:
    return facts.delivered_item_facts(_ds(spark, root))


def product_categories(spark: SparkSession, root: str) -> DataFrame:
    return order_ops.product_categories(_ds(spark, root))


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    return slicing.filter_options(_ds(spark, root))


def order_preview(spark: SparkSession, root: str) -> DataFrame:
    return slicing.order_preview(_ds(spark, root))


# Slices


def slice_dataset(spark: SparkSession, root: str) -> DataFrame:
    return _slice(spark, root).orders


def slice_kpis(spark: SparkSession, root: str) -> DataFrame:
    return slicing.slice_kpis(_ds(spark, root), SLICE_START, SLICE_END, SLICE_STATES)


def slice_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return slicing.slice_monthly_revenue(_ds(spark, root), SLICE_START, SLICE_END, SLICE_STATES)


def slice_top_categories(spark: SparkSession, root: str) -> DataFrame:
    return slicing.slice_top_categories(_ds(spark, root), SLICE_START, SLICE_END, SLICE_STATES)


def slice_payment_share(spark: SparkSession, root: str) -> DataFrame:
    return slicing.slice_payment_share(_ds(spark, root), SLICE_START, SLICE_END, SLICE_STATES)


def slice_delivery_days_by_review(spark: SparkSession, root: str) -> DataFrame:
    return slicing.slice_delivery_days_by_review(_ds(spark, root), SLICE_START, SLICE_END, SLICE_STATES)


def slice_orders_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return slicing.slice_orders_by_weekday(_ds(spark, root), SLICE_START, SLICE_END, SLICE_STATES)


def slice_retention_matrix(spark: SparkSession, root: str) -> DataFrame:
    return slicing.slice_retention_matrix(_ds(spark, root), SLICE_START, SLICE_END, SLICE_STATES)


def slice_key_insights(spark: SparkSession, root: str) -> DataFrame:
    return slicing.slice_key_insights(_ds(spark, root), SLICE_START, SLICE_END, SLICE_STATES)


def slice_order_preview(spark: SparkSession, root: str) -> DataFrame:
    return slicing.slice_order_preview(_ds(spark, root), SLICE_START, SLICE_END, SLICE_STATES)


# Loading and checking


def load_order_tables(spark: SparkSession, root: str) -> DataFrame:
    """Reads the seven tables by column name and reports the rows read per table."""
    return table_row_counts(_ds(spark, root))


def register_views(spark: SparkSession, root: str) -> DataFrame:
    return register_table_views(_ds(spark, root))


def table_key_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.table_key_profile(_ds(spark, root))


# Approximate counts


def approx_monthly_buyers(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_monthly_buyers(_ds(spark, root))


def approx_category_order_counts(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_category_order_counts(_ds(spark, root))


def approx_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_cohort_retention(_ds(spark, root))


# Reports, written under a fresh folder in the session's shared checkpoint folder


def sql_query_report(spark: SparkSession, root: str) -> DataFrame:
    return sql_report.sql_query_report(_ds(spark, root), fresh_folder(spark, "sql_query_report"), RFM_AS_OF)


def batch_report(spark: SparkSession, root: str) -> DataFrame:
    return reporting.batch_report(_ds(spark, root), fresh_folder(spark, "batch_report"))


def dashboard_report(spark: SparkSession, root: str) -> DataFrame:
    return reporting.dashboard_report(
        _ds(spark, root), fresh_folder(spark, "dashboard_report"), SLICE_START, SLICE_END, SLICE_STATES
    )


# Fulfilment


def seller_revenue(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.seller_revenue(_ds(spark, root))


def order_status_by_month(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.order_status_by_month(_ds(spark, root))


def category_review_scores(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.category_review_scores(_ds(spark, root))


def late_delivery_rate(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.late_delivery_rate(_ds(spark, root))


def freight_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.freight_share_by_state(_ds(spark, root))


def review_response_time(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.review_response_time(_ds(spark, root))


def shipping_lanes(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.shipping_lanes(_ds(spark, root), load_table(spark, root, SELLERS))


# Checks, estimates and associations


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return payments.payment_reconciliation(_ds(spark, root))


def cohort_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return customers.cohort_lifetime_value(_ds(spark, root))


def chart_labels(spark: SparkSession, root: str) -> DataFrame:
    return report.chart_labels(_ds(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return baskets.products_bought_together(_ds(spark, root))


def complaint_terms(spark: SparkSession, root: str) -> DataFrame:
    return reviews.complaint_terms(_ds(spark, root))


def poor_review_risk(spark: SparkSession, root: str) -> DataFrame:
    return reviews.poor_review_risk(_ds(spark, root), REVIEW_RISK_CUTOFF)


def category_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.category_revenue_forecast(_ds(spark, root), FORECAST_FROM)


def clean_order_tables(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_order_tables(_ds(spark, root), fresh_folder(spark, "clean_order_tables"))


def dashboard_by_state(spark: SparkSession, root: str) -> DataFrame:
    return states.dashboard_by_state(_ds(spark, root), fresh_folder(spark, "dashboard_by_state"))


# How sales, prices, buyers and deliveries develop


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_changes(_ds(spark, root))


def open_orders_by_day(spark: SparkSession, root: str) -> DataFrame:
    return backlog.open_orders_by_day(_ds(spark, root))


def repurchase_curve(spark: SparkSession, root: str) -> DataFrame:
    return repeat.repurchase_curve(_ds(spark, root))


def next_category(spark: SparkSession, root: str) -> DataFrame:
    return repeat.next_category(_ds(spark, root))


def sales_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.sales_anomalies(_ds(spark, root))


def revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    return cube.revenue_cube(_ds(spark, root))


def delivery_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return routes.delivery_time_percentiles(_ds(spark, root), load_table(spark, root, SELLERS), fresh_folder(spark, "delivery_time_percentiles"))


def delay_drivers(spark: SparkSession, root: str) -> DataFrame:
    return drivers.delay_drivers(_ds(spark, root), load_table(spark, root, SELLERS))


def seller_communities(spark: SparkSession, root: str) -> DataFrame:
    return communities.seller_communities(_ds(spark, root))


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return scorecard.seller_scorecard(_ds(spark, root))


def order_contradictions(spark: SparkSession, root: str) -> DataFrame:
    return contradictions.contradiction_report(_ds(spark, root), fresh_folder(spark, "order_contradictions"))

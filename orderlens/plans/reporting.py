"""End-to-end reports: the batch report and one dashboard view, written as tables.

Each output is written whole; running a report again replaces every output table instead of
adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderlens.operators.orders import distinct_orders
from orderlens.plans import customers, delivery, payments, report, revenue, slicing
from orderlens.sources.dataset import Dataset, persist_dataset, unpersist_dataset
from orderlens.sources.sinks import read_written, write_tables


SLICED = ("orders", "items", "payments", "reviews")


def batch_report(ds: Dataset, out: str) -> DataFrame:
    """Computes the batch report's tables and writes each under ``out``.

    Written: dataset_overview, monthly_revenue, payment_share, top_categories,
    delivery_days_by_review, orders_by_weekday, top_cities, retention_matrix (8 cohorts,
    6 periods), repeat_purchase_rate and key_insights. Returns the written key_insights row,
    whose mean delivery time counts an order once per review row, as the report prints it.
    """
    base = persist_dataset(ds.with_tables(orders=distinct_orders(ds), orders_distinct=True), ["orders"])
    try:
        write_tables(
            {
                "dataset_overview": report.dataset_overview(base),
                "monthly_revenue": revenue.monthly_revenue(base),
                "payment_share": payments.payment_share(base),
                "top_categories": revenue.top_categories(base),
                "delivery_days_by_review": delivery.delivery_days_by_review(base),
                "orders_by_weekday": report.orders_by_weekday(base),
                "top_cities": revenue.top_cities(base),
                "retention_matrix": customers.retention_matrix(base, cohorts=8, periods=6),
                "repeat_purchase_rate": customers.repeat_purchase_rate(base),
                "key_insights": report.key_insights(base, review_weighted=True),
            },
            out,
        )
    finally:
        unpersist_dataset(base, ["orders"])
    return read_written(ds.spark, out, "key_insights")


def dashboard_report(
    ds: Dataset,
    out: str,
    start_month: str | None = None,
    end_month: str | None = None,
    states: Sequence[str] | None = None,
) -> DataFrame:
    """Computes every dashboard panel for one selection and writes each under ``out``.

    The filter options cover the whole data; every other panel is computed inside the slice,
    which is cached once and shared by the panels. Returns the written headline numbers.
    """
    write_tables({"filter_options": slicing.filter_options(ds)}, out)
    # Only the sliced tables are cached; buyers, products and categories stay whole and are
    # read from their files.
    sliced = persist_dataset(slicing.slice_dataset(ds, start_month, end_month, states), SLICED)
    try:
        panels = {
            "slice_kpis": report.kpis(sliced),
            "slice_monthly_revenue": slicing.slice_monthly_revenue(sliced),
            "slice_top_categories": revenue.top_categories(sliced, 10),
            "slice_payment_share": payments.payment_share(sliced),
            "slice_delivery_days_by_review": delivery.delivery_days_by_review(sliced),
            "slice_orders_by_weekday": report.orders_by_weekday(sliced),
            "slice_retention_matrix": customers.retention_matrix(sliced, cohorts=12, periods=7),
            "slice_key_insights": slicing.dashboard_insights(sliced),
            "order_preview": slicing.order_preview(sliced, 100),
        }
        write_tables(panels, out)
    finally:
        unpersist_dataset(sliced, SLICED)
    return read_written(ds.spark, out, "slice_kpis")

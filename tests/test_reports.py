"""Reports write every table whole; the SQL analyses agree with the DataFrame ones."""

import os

import pytest
from pyspark.sql import functions as F

from orderlens.plans import customers, revenue
from orderlens.plans.reporting import batch_report, dashboard_report
from orderlens.sources.readers import load_dataset
from orderlens.sources.sinks import write_table

AS_OF = "2025-01-01 00:00:00"


def test_batch_report_writes_and_reruns_whole(spark, data_dir, scratch):
    ds = load_dataset(spark, os.path.join(data_dir, "sf0.001"))
    first = batch_report(ds, scratch).collect()
    again = batch_report(ds, scratch).collect()
    assert first == again
    written = sorted(n for n in os.listdir(scratch) if not n.startswith("."))
    assert written == sorted([
        "dataset_overview", "monthly_revenue", "payment_share", "top_categories", "delivery_days_by_review",
        "orders_by_weekday", "top_cities", "retention_matrix", "repeat_purchase_rate", "key_insights",
    ])
    monthly = spark.read.parquet(os.path.join(scratch, "monthly_revenue")).orderBy("month")
    assert monthly.collect() == revenue.monthly_revenue(ds).collect()
    assert len(spark.read.parquet(os.path.join(scratch, "retention_matrix")).columns) == 7


def test_the_old_table_stays_until_the_new_one_is_complete(spark, scratch):
    write_table(spark.range(5), scratch, "t")
    reader = spark.read.parquet(f"{scratch}/t")
    with pytest.raises(Exception, match="stopped"):
        write_table(spark.range(9).select(F.raise_error(F.lit("stopped")).cast("long").alias("id")), scratch, "t")
    assert reader.count() == 5
    # A table may even be made from its own earlier copy.
    write_table(reader.where("id > 2"), scratch, "t")
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/t").collect()) == [3, 4]


def test_dashboard_report(spark, data_dir, scratch):
    ds = load_dataset(spark, os.path.join(data_dir, "sf0.001"))
    kpis = dashboard_report(ds, scratch, "2022-01", "2023-12", ["OE", "PI"]).collect()
    assert len(kpis) == 1
    assert spark.read.parquet(os.path.join(scratch, "order_preview")).count() <= 100
    assert len(spark.read.parquet(os.path.join(scratch, "slice_retention_matrix")).columns) == 8

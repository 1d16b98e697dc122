"""Cleaned order tables on small made-up rows."""

from pyspark.sql import functions as F

import fixture
from orderlens.plans.cleaning import clean_order_tables, current_orders


def test_stale_rows_repeats_and_orphans_are_set_aside(spark, scratch):
    ds = fixture.build(spark)
    stale = ds.orders.where("order_id = 'o1'").withColumn("order_status", F.lit(" Shipped"))
    # An order that is known only in other letters, and one item of no order.
    loud = ds.orders.where("order_id = 'o2'").withColumn("order_status", F.lit("DELIVERED "))
    orders = ds.orders.where("order_id <> 'o2'").unionByName(loud).unionByName(stale).unionByName(stale)
    orphan = ds.items.limit(1).withColumn("order_id", F.lit("nowhere"))
    dirty = ds.with_tables(orders=orders, items=ds.items.unionByName(ds.items.limit(1)).unionByName(orphan))
    cleaned = clean_order_tables(dirty, scratch)
    assert sorted(map(tuple, cleaned.collect()), key=str) == sorted(map(tuple, ds.orders.collect()), key=str)
    report = {r["table_name"]: tuple(r)[1:] for r in spark.read.parquet(f"{scratch}/cleaning_report").collect()}
    n = ds.items.count()
    assert report["shop_orders"] == (12, 2, 0, 10)
    assert report["order_items"] == (n + 2, 1, 1, n)
    assert spark.read.parquet(f"{scratch}/quarantined_order_items").first()["order_id"] == "nowhere"
    assert current_orders(cleaned).exceptAll(cleaned).isEmpty()

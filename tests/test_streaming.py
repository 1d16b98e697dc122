"""Streaming and incremental jobs on small made-up batches: arrival order, restarts, repeats."""

import os
from decimal import Decimal as D
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import fixture
from orderlens.plans import delivery, report, revenue
from orderlens.plans.customers import cohort_retention
from orderlens.sources.schemas import ORDERS, ddl
from orderlens.streaming import jobs as stream_jobs
from orderlens.streaming.changes import likely_rows
from orderlens.streaming.keyed import fold_keyed
from orderlens.streaming.store import read_current, read_pointer
from orderlens.streaming.upsert import stored_monthly_revenue, upsert_monthly_revenue


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_monthly_revenue_stream_resumes(spark, scratch):
    ds = fixture.build(spark)
    items_dir, state = os.path.join(scratch, "items"), os.path.join(scratch, "state")
    _land(ds.items.where("order_id < 'o4'"), items_dir)
    first = stream_jobs.run_monthly_revenue(spark, items_dir, ds.orders, state)
    assert {r["month"] for r in first.collect()} == {"2017-12", "2018-01", "2018-04"}
    _land(ds.items.where("order_id >= 'o4'"), items_dir)
    # A second run is a restart: it reads only the new file and keeps the earlier state.
    assert rows(stream_jobs.run_monthly_revenue(spark, items_dir, ds.orders, state)) == rows(revenue.monthly_revenue(ds))


def test_cohorts_move_when_an_early_order_arrives_late(spark, scratch):
    ds = fixture.build(spark)
    orders_dir, state = os.path.join(scratch, "orders"), os.path.join(scratch, "state")
    _land(ds.orders.where("order_id <> 'o1'"), orders_dir)
    before = {(r[0], r[1]) for r in stream_jobs.run_cohort_retention(spark, orders_dir, state).collect()}
    assert ("2018-01", "2018-01") in before
    _land(ds.orders.where("order_id = 'o1'"), orders_dir)
    after = stream_jobs.run_cohort_retention(spark, orders_dir, state)
    assert rows(after) == rows(cohort_retention(ds))


def test_kpis_stream_with_items_before_orders(spark, scratch):
    ds = fixture.build(spark)
    o_dir, i_dir, state = (os.path.join(scratch, n) for n in ("o", "i", "state"))
    _land(ds.items, i_dir)
    _land(ds.orders.where("order_id < 'o5'"), o_dir)
    stream_jobs.run_kpis(spark, o_dir, i_dir, state, 1)
    # Repeated order rows arrive too; they count once.
    _land(ds.orders.where("order_id >= 'o5'"), o_dir)
    _land(ds.orders.where("order_id = 'o6'"), o_dir)
    assert rows(stream_jobs.run_kpis(spark, o_dir, i_dir, state, 1)) == rows(report.kpis(ds))


def test_upsert_is_idempotent_and_removes_emptied_months(spark, scratch):
    ds = fixture.build(spark)
    store = os.path.join(scratch, "store")
    upsert_monthly_revenue(spark, store, "a", ds.orders.where("order_id < 'o5'"), ds.items.where("order_id > 'o3'"))
    again = upsert_monthly_revenue(spark, store, "a", ds.orders, ds.items)
    assert rows(again) == [("2018-01", 1, D("100.00"))]
    final = upsert_monthly_revenue(
        spark, store, "b", ds.orders.where("order_id >= 'o5'"), ds.items.where("order_id <= 'o3'")
    )
    assert rows(final) == rows(revenue.monthly_revenue(ds))


def test_upsert_takes_empty_batches(spark, scratch):
    ds = fixture.build(spark)
    store = os.path.join(scratch, "store")
    assert rows(upsert_monthly_revenue(spark, store, "0", ds.orders.limit(0), ds.items.limit(0))) == []
    upsert_monthly_revenue(spark, store, "1", ds.orders, ds.items.limit(0))
    assert rows(upsert_monthly_revenue(spark, store, "2", ds.orders.limit(0), ds.items)) == rows(
        revenue.monthly_revenue(ds)
    )


def test_upsert_leaves_old_version_when_a_run_fails(spark, scratch):
    ds = fixture.build(spark)
    store = os.path.join(scratch, "store")
    first = rows(upsert_monthly_revenue(spark, store, "a", ds.orders, ds.items))
    # A division by zero stops the second run while it writes.
    broken = ds.items.withColumn("price", (F.col("price") / F.lit(0)).cast("decimal(18,2)"))
    with pytest.raises(Exception):
        upsert_monthly_revenue(spark, store, "b", ds.orders, broken)

    assert rows(stored_monthly_revenue(spark, store)) == first


def test_upsert_takes_any_batch_id_and_integer_keys(spark, scratch):
    ds = fixture.build(spark)
    number = F.substring("order_id", 2, 9).cast("bigint")
    orders, items = (df.withColumn("order_id", number) for df in (ds.orders, ds.items))
    store = os.path.join(scratch, "store")
    upsert_monthly_revenue(spark, store, "50%25/a b", orders, items.limit(0))
    assert rows(upsert_monthly_revenue(spark, store, "", orders, items)) == rows(revenue.monthly_revenue(ds))


def test_results_are_current_between_batches(spark, scratch):
    ds = fixture.build(spark)
    folder, orders_dir, state = (os.path.join(scratch, n) for n in ("items", "orders", "state"))
    _land(ds.orders.where("order_id < 'o4'"), orders_dir)
    _land(ds.items.where("order_id < 'o4'"), folder)
    orders = lambda: spark.read.parquet(orders_dir)
    query = stream_jobs.start_monthly_revenue(spark, folder, orders, state, {"processingTime": "0 seconds"})[0]
    try:
        query.processAllAvailable()
        early = ds.with_tables(orders=orders(), items=ds.items.where("order_id < 'o4'"))
        assert rows(read_current(spark, f"{state}/result")) == rows(revenue.monthly_revenue(early))
        _land(ds.orders.where("order_id >= 'o4'"), orders_dir)
        _land(ds.items.where("order_id >= 'o4'"), folder)
        query.processAllAvailable()
        assert rows(read_current(spark, f"{state}/result")) == rows(revenue.monthly_revenue(ds))
    finally:
        query.stop()


def test_order_rows_a_microsecond_apart_both_count(spark, scratch):
    ds = fixture.build(spark)
    again = ds.orders.where("order_id = 'o2'").withColumn("order_purchase_timestamp", F.expr("order_purchase_timestamp + interval 0.000001 second"))
    orders = ds.orders.unionByName(again)
    got = upsert_monthly_revenue(spark, os.path.join(scratch, "store"), "a", orders, ds.items)
    assert rows(got) == rows(revenue.monthly_revenue(ds.with_tables(orders=orders)))


def test_a_batch_reads_only_the_folders_of_its_keys(spark, scratch):
    root = os.path.join(scratch, "keyed")
    table = lambda *pairs: spark.createDataFrame(pairs, "k int, n long")
    fold_keyed(table(*[(k, 1) for k in range(200)]), root, 0, ["k"], {"n": "sum"})
    folders = read_pointer(spark, root)["versions"][-1]["folders"]
    fold_keyed(table((7, 5), (7, 1)), root, 1, ["k"], {"n": "sum"})
    now = read_pointer(spark, root)["versions"][-1]["folders"]
    changed = [b for b in folders if now[b] != folders[b]]
    assert len(changed) == 1
    # With every other folder unreadable, the same batch can run again and gives the same rows.
    for bucket, folder in folders.items():
        if bucket not in changed:
            for part in Path(folder).rglob("part-*.parquet"):
                part.write_bytes(b"not a table, made up for this test")
    fold_keyed(table((7, 5), (7, 1)), root, 1, ["k"], {"n": "sum"})
    found = {r.k: r.n for r in spark.read.parquet(now[changed[0]]).collect()}
    assert found[7] == 7 and set(found.values()) == {1, 7}


def test_overdue_orders_come_and_go(spark, scratch):
    # order, status, purchased, delivered, promised
    first = [
        ("late", "shipped", "2024-01-01", None, "2024-01-05"),
        ("lost", "shipped", "2024-01-01", None, "2024-01-05"),
        ("canceled later", "shipped", "2024-01-01", None, "2024-01-05"),
        ("in time", "delivered", "2024-01-01", "2024-01-05 23:00", "2024-01-05"),
        ("unknown", "delivered", "2024-01-01", None, "2024-01-05"),
        ("promised anew", "shipped", "2024-01-01", None, "2024-01-05"),
        ("not due", "created", "2024-01-10 08:00", None, "2024-01-10"),
    ]
    second = [
        ("late", "delivered", "2024-01-01", "2024-01-08 01:00", "2024-01-05"),
        ("canceled later", "canceled", "2024-01-01", None, "2024-01-05"),
        ("promised anew", "shipped", None, None, "2024-02-05"),
        ("in time", "shipped", "2024-01-01", None, "2024-01-04"),
        ("unknown", "delivered", "2024-01-01", "2024-03-01", "2024-01-05"),
        ("new", "created", "2024-01-20", None, "2024-01-30"),
    ]
    land = lambda part: _land(spark.createDataFrame([(o, "c", s, *[fixture.ts(t) for t in (p, None, None, d, e)]) for o, s, p, d, e in part], ddl(ORDERS)), folder)
    folder, state = os.path.join(scratch, "orders"), os.path.join(scratch, "state")
    land(first)
    got = stream_jobs.run_overdue_deliveries(spark, folder, state).collect()
    assert {r.order_id: r.days_late for r in got} == {"late": 5, "lost": 5, "canceled later": 5, "promised anew": 5}
    land(second)
    land(second)
    got = stream_jobs.run_overdue_deliveries(spark, folder, state, 1).collect()
    assert {r.order_id: r.days_late for r in got} == {"late": 3, "lost": 15, "not due": 10, "unknown": 15}


def test_earlier_rows_of_other_keys_are_dropped_before_the_join(spark):
    kept = spark.range(100000).select(F.col("id").alias("k"))
    touched = spark.range(0, 100000, 1000).select(F.col("id").cast("int").alias("k"))
    likely = likely_rows(kept, touched)
    assert likely.join(touched, "k", "left_semi").count() == 100
    assert likely.count() < 200


def _later_batch_share(spark, scratch, run, table, analysis):
    """Bytes that a later batch of few rows adds to the stored state, as a share of those of a first batch of many rows."""
    ds, folder, state = fixture.build(spark), os.path.join(scratch, "in"), os.path.join(scratch, "state")
    many = lambda df: df.crossJoin(spark.range(2000)).withColumn("order_id", F.md5(F.concat_ws("-", "order_id", "id")))
    orders, added = many(ds.orders).drop("id"), many(getattr(ds, table))
    size = lambda: sum(f.stat().st_size for f in Path(state).rglob("*.parquet"))
    _land(added.where("id < 1990").drop("id"), folder)
    run(spark, folder, orders, state)
    first = size()
    _land(added.where("id >= 1990").drop("id"), folder)
    assert rows(run(spark, folder, orders, state)) == rows(analysis(ds.with_tables(orders=orders, **{table: added.drop("id")})))
    return (size() - first) / first


def test_a_batch_of_reviews_stores_only_its_own_rows(spark, scratch):
    assert _later_batch_share(spark, scratch, stream_jobs.run_delivery_time_by_review, "reviews", delivery.delivery_time_by_review) < 0.2


def test_a_batch_of_items_stores_only_its_own_rows(spark, scratch):
    assert _later_batch_share(spark, scratch, stream_jobs.run_monthly_revenue, "items", revenue.monthly_revenue) < 0.2

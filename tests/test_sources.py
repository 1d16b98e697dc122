"""Reading tables by column name from CSV and Parquet."""

import os

import pytest

import fixture
from orderlens.plans import revenue, slicing
from orderlens.sources.dataset import persist_dataset, unpersist_dataset
from orderlens.sources.readers import MissingTableError, load_dataset, table_row_counts
from orderlens.sources.views import register_views


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def _csv_folder(root, with_categories=True):
    # Made-up rows: a byte-order mark, reordered and extra columns, a quoted newline and doubled quotes.
    _write(
        os.path.join(root, "shop_orders.csv"),
        "\ufeffcustomer_id,order_id,extra,order_status,order_purchase_timestamp,order_approved_at,"
        "order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date\n"
        'c1,o1,"say ""hi""\nthere",delivered,2018-01-01 08:00:00,,,2018-01-06 08:00:00,2018-01-10 00:00:00\n'
        "c2,o2,x,delivered,2018-02-01 08:00:00,,,,2018-02-10 00:00:00\n",
    )
    _write(
        os.path.join(root, "order_items.csv"),
        "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
        "o1,1,p1,s1,2018-01-02 00:00:00,100.00,10.00\n"
        "o2,1.0,p2,s1,2018-02-02 00:00:00,50.50,\n",
    )
    _write(os.path.join(root, "order_payments.csv"),
           "order_id,payment_sequential,payment_type,payment_installments,payment_value\no1,1,boleto,1,110.00\n")
    _write(os.path.join(root, "order_reviews.csv"),
           "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,"
           "review_answer_timestamp\nr1,o1,5,,\"ok,\ngood\",2018-01-07 00:00:00,\n")
    _write(os.path.join(root, "buyers.csv"),
           "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"
           "c1,u1,01234,springfield,SP\nc2,u2,00999,lakeside,RJ\n")
    _write(os.path.join(root, "products.csv"),
           "product_id,product_category_name,product_name_lenght,product_description_lenght,product_photos_qty,"
           "product_weight_g\np1,livros,10,100,1,500\np2,jogos,,,,\n")
    if with_categories:
        _write(os.path.join(root, "category_names.csv"),
               "product_category_name,product_category_name_english\nlivros,books\n")


def test_csv_read_by_name(spark, scratch):
    _csv_folder(scratch)
    ds = load_dataset(spark, scratch)
    assert dict(tuple(r) for r in table_row_counts(ds).collect())["shop_orders"] == 2
    o1 = ds.orders.where("order_id = 'o1'").first()
    assert o1["customer_id"] == "c1" and o1["order_delivered_customer_date"].day == 6
    assert ds.orders.schema["order_purchase_timestamp"].dataType.typeName() == "timestamp_ntz"
    assert ds.items.where("order_id = 'o2'").first()["order_item_id"] == 1
    assert ds.customers.where("customer_id = 'c2'").first()["customer_zip_code_prefix"] == "00999"
    assert ds.reviews.first()["review_comment_message"] == "ok,\ngood"
    assert [tuple(r) for r in revenue.top_categories(ds).collect()] == [("books", 100), ("jogos", 50.5)]


def test_missing_translation_is_empty(spark, scratch):
    _csv_folder(scratch, with_categories=False)
    ds = load_dataset(spark, scratch)
    assert ds.categories.count() == 0
    assert [r[0] for r in revenue.top_categories(ds).collect()] == ["livros", "jogos"]


def test_missing_required_tables_named_together(spark, scratch):
    _csv_folder(scratch)
    os.remove(os.path.join(scratch, "buyers.csv"))
    os.remove(os.path.join(scratch, "products.csv"))
    with pytest.raises(MissingTableError, match="buyers, products"):
        load_dataset(spark, scratch)


def test_parquet_round_trip_and_views(spark, scratch):
    ds = fixture.build(spark)
    for name, df in ds.tables().items():
        df.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    again = load_dataset(spark, scratch)
    assert revenue.revenue_summary(again).collect() == revenue.revenue_summary(ds).collect()
    counts = dict(tuple(r) for r in register_views(again, "t_").collect())
    assert counts["t_order_items"] == 11 and counts["t_category_names"] == 2
    assert spark.sql("SELECT count(*) FROM t_shop_orders").first()[0] == 10


def test_persisted_tables_serve_many_selections(spark):
    ds = fixture.build(spark)
    cached = persist_dataset(ds)
    try:
        assert all(df.storageLevel.useMemory for df in cached.tables().values())
        for states in (["SP"], ["RJ", "MG"]):
            assert slicing.slice_kpis(cached, states=states).collect() == slicing.slice_kpis(ds, states=states).collect()
    finally:
        unpersist_dataset(cached)
    assert not any(df.storageLevel.useMemory for df in cached.tables().values())

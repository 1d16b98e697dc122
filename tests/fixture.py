"""A ten-order marketplace, made up for the tests, built so that look-alike metrics differ.

Rows and expected answers are worked out by hand from the definitions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlens.sources.dataset import Dataset
from orderlens.sources.schemas import BUYERS, CATEGORY_NAMES, ITEMS, ORDERS, PAYMENTS, PRODUCTS, REVIEWS, ddl

AS_OF = "2018-07-01 00:00:00"


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


def money(s):
    return None if s is None else Decimal(s)


ORDER_ROWS = [
    ("o0", "c3", "canceled", "2017-11-20 10:00:00", "2017-11-25 10:00:00"),
    ("o1", "c1", "delivered", "2017-12-31 23:00:00", "2018-01-02 11:00:00"),
    ("o2", "c1", "delivered", "2018-01-01 08:00:00", "2018-01-06 08:00:00"),
    ("o3", "c1", "delivered", "2018-04-02 00:00:00", "2018-04-12 12:00:00"),
    ("o4", "c2", "delivered", "2018-01-10 12:00:00", None),
    ("o5", "c2", "delivered", "2018-04-01 23:59:59", "2018-04-01 17:59:59"),
    ("o6", "c3", "delivered", "2018-06-15 09:00:00", "2018-06-18 09:00:00"),
    ("o7", "c4", "delivered", "2017-12-05 09:00:00", "2017-12-25 09:00:00"),
    ("o8", "c5", "delivered", "2018-02-14 09:00:00", "2018-02-21 09:00:00"),
    ("o9", "c5", "delivered", "2018-06-20 09:00:00", "2018-06-22 09:00:00"),
]
ITEM_ROWS = [
    ("o0", "p1", "999.00", "1.00"),
    ("o1", "p1", "100.00", "10.00"),
    ("o1", "p2", "50.00", "5.00"),
    ("o2", "p1", "100.00", "10.00"),
    ("o3", "p3", "200.00", "25.00"),
    ("o4", "p2", "80.00", "20.00"),
    ("o5", "p4", "90.00", "10.00"),
    ("o6", "p1", "30.00", "3.00"),
    ("o6", "p1", "30.00", "3.00"),
    ("o7", "p9", "40.00", "4.00"),
    ("o8", "p3", "180.00", "19.99"),
]
BUYER_ROWS = [
    ("c1", "springfield", "SP"),
    ("c2", "springfield", "RJ"),
    ("c3", "lakeside", "SP"),
    ("c4", "hilltop", "MG"),
    ("c5", "lakeside", "SP"),
    ("c6", "farpoint", "BA"),
]
PRODUCT_ROWS = [("p1", "livros"), ("p2", "jogos"), ("p3", "raro"), ("p4", None)]
CATEGORY_ROWS = [("livros", "books"), ("jogos", "games")]
PAYMENT_ROWS = [
    ("o0", "credit_card", 1, "1000.00"),
    ("o1", "credit_card", 3, "145.00"),
    ("o1", "voucher", 1, "10.00"),
    ("o1", "voucher", 1, "10.00"),
    ("o2", "boleto", 1, "110.00"),
    ("o3", "credit_card", 6, "225.00"),
    ("o4", "credit_card", 2, "100.00"),
    ("o5", "debit_card", 1, "100.00"),
    ("o6", "boleto", 1, "66.00"),
    ("o8", "credit_card", 4, "199.99"),
]
REVIEW_ROWS = [("o0", 1), ("o1", 5), ("o1", 4), ("o2", 5), ("o3", 3), ("o4", 2), ("o5", 5), ("o7", 1), ("o8", 4)]


def build(spark, categories: bool = True, orders=None, items=None) -> Dataset:
    order_rows = ORDER_ROWS if orders is None else orders
    item_rows = ITEM_ROWS if items is None else items
    o = spark.createDataFrame(
        [(i, c, s, ts(p), None, None, ts(d), ts(p)) for i, c, s, p, d in order_rows], ddl(ORDERS)
    )
    it = spark.createDataFrame(
        [(i, n + 1, p, "s1", ts("2018-01-01 00:00:00"), money(pr), money(f)) for n, (i, p, pr, f) in enumerate(item_rows)],
        ddl(ITEMS),
    )
    b = spark.createDataFrame([(c, f"u{c}", "01000", city, st) for c, city, st in BUYER_ROWS], ddl(BUYERS))
    pr = spark.createDataFrame([(p, c, 10, 100, 1, 500) for p, c in PRODUCT_ROWS], ddl(PRODUCTS))
    cat = spark.createDataFrame(CATEGORY_ROWS if categories else [], ddl(CATEGORY_NAMES))
    pay = spark.createDataFrame(
        [(i, n + 1, t, k, money(v)) for n, (i, t, k, v) in enumerate(PAYMENT_ROWS)], ddl(PAYMENTS)
    )
    rev = spark.createDataFrame(
        [(f"r{n}", i, s, None, None, ts("2018-07-01 00:00:00"), None) for n, (i, s) in enumerate(REVIEW_ROWS)],
        ddl(REVIEWS),
    )
    return Dataset(orders=o, items=it, payments=pay, reviews=rev, customers=b, products=pr, categories=cat)

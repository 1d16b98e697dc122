"""orderlens: order analytics for an online marketplace, written as Spark DataFrame jobs.

The library reads seven raw tables (orders, their items, payments and reviews, buyers,
products and a category translation) into a :class:`~orderlens.sources.dataset.Dataset`
and answers a fixed set of business questions over it: headline revenue, monthly trends,
category and city rankings, payment mix, delivery time against review score, RFM customer
segments, repeat purchases and cohort retention, for the whole data or any slice of months
and states.

Every analysis is a plain function from a ``Dataset`` to a lazy ``DataFrame`` built from
Spark's own operators, so Catalyst plans it and the same code runs on a laptop or a cluster.
"""

from orderlens.sources.dataset import Dataset
from orderlens.sources.readers import load_dataset

__all__ = ["Dataset", "load_dataset"]

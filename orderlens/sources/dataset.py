"""The ``Dataset`` bundle: the seven tables that every analysis takes as one argument."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame

FIELDS = ("orders", "items", "payments", "reviews", "customers", "products", "categories")

TABLE_NAMES = {
    "orders": "shop_orders",
    "items": "order_items",
    "payments": "order_payments",
    "reviews": "order_reviews",
    "customers": "buyers",
    "products": "products",
    "categories": "category_names",
}

TableSource = DataFrame | Callable[[], DataFrame]


class Dataset:
    """Seven lazy DataFrames of one marketplace.

    ``orders`` keeps every status: a few analyses look at undelivered orders too. Each table
    may be given as a DataFrame or as a function that makes one; such a table is read the
    first time an analysis uses it, so an analysis of two tables never opens the other five.
    :func:`orderlens.sources.readers.load_dataset` builds one from files.
    """

    __slots__ = ("_sources", "orders_distinct")

    def __init__(
        self,
        orders: TableSource,
        items: TableSource,
        payments: TableSource,
        reviews: TableSource,
        customers: TableSource,
        products: TableSource,
        categories: TableSource,
        orders_distinct: bool = False,
    ):
        # True when identical order rows are known to be gone already, so analyses skip
        # another de-duplication shuffle.
        self.orders_distinct = orders_distinct
        self._sources = dict(
            orders=orders,
            items=items,
            payments=payments,
            reviews=reviews,
            customers=customers,
            products=products,
            categories=categories,
        )

    def _table(self, field: str) -> DataFrame:
        source = self._sources[field]
        if not isinstance(source, DataFrame):
            source = source()
            self._sources[field] = source
        return source

    orders = property(lambda self: self._table("orders"))
    items = property(lambda self: self._table("items"))
    payments = property(lambda self: self._table("payments"))
    reviews = property(lambda self: self._table("reviews"))
    customers = property(lambda self: self._table("customers"))
    products = property(lambda self: self._table("products"))
    categories = property(lambda self: self._table("categories"))

    @property
    def spark(self):
        return self.orders.sparkSession

    def tables(self) -> dict[str, DataFrame]:
        """The tables under their stored names."""
        return {TABLE_NAMES[f]: self._table(f) for f in FIELDS}

    def with_tables(self, orders_distinct: bool | None = None, **changes: TableSource) -> "Dataset":
        """A copy with some tables replaced; tables not yet read stay unread.

        Replacing ``orders`` drops the knowledge that they are distinct unless
        ``orders_distinct`` says so.
        """
        unknown = set(changes) - set(FIELDS)
        if unknown:
            raise TypeError(f"unknown tables {sorted(unknown)}")
        if orders_distinct is None:
            orders_distinct = self.orders_distinct and "orders" not in changes
        return Dataset(**{**self._sources, **changes}, orders_distinct=orders_distinct)


def persist_dataset(
    ds: Dataset, fields: Sequence[str] = FIELDS, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Dataset:
    """Marks the tables in ``fields`` for caching so that many analyses of one slice read them once.

    Cached blocks lost with an executor are recomputed from lineage. Call
    :func:`unpersist_dataset` with the same fields when done.
    """
    cached = {f: getattr(ds, f).persist(level) for f in fields}
    return ds.with_tables(orders_distinct=ds.orders_distinct, **cached)


def unpersist_dataset(ds: Dataset, fields: Sequence[str] = FIELDS) -> None:
    for f in fields:
        getattr(ds, f).unpersist()

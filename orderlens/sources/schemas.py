"""Typed schemas of the seven marketplace tables, bound by column name.

Keys are opaque: they are kept as read (strings from CSV, strings or 64-bit integers from
Parquet). Timestamps carry no time zone, money is ``decimal(18,2)`` and counts are ``int``.
"""

from __future__ import annotations

from dataclasses import dataclass

KEY = "key"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: str
    required: bool = True

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


ORDERS = TableSpec(
    "shop_orders",
    (
        ("order_id", KEY),
        ("customer_id", KEY),
        ("order_status", "string"),
        ("order_purchase_timestamp", "timestamp_ntz"),
        ("order_approved_at", "timestamp_ntz"),
        ("order_delivered_carrier_date", "timestamp_ntz"),
        ("order_delivered_customer_date", "timestamp_ntz"),
        ("order_estimated_delivery_date", "timestamp_ntz"),
    ),
    key="order_id",
)
ITEMS = TableSpec(
    "order_items",
    (
        ("order_id", KEY),
        ("order_item_id", "int"),
        ("product_id", KEY),
        ("seller_id", KEY),
        ("shipping_limit_date", "timestamp_ntz"),
        ("price", "decimal(18,2)"),
        ("freight_value", "decimal(18,2)"),
    ),
    key="order_id",
)
PAYMENTS = TableSpec(
    "order_payments",
    (
        ("order_id", KEY),
        ("payment_sequential", "int"),
        ("payment_type", "string"),
        ("payment_installments", "int"),
        ("payment_value", "decimal(18,2)"),
    ),
    key="order_id",
)
REVIEWS = TableSpec(
    "order_reviews",
    (
        ("review_id", KEY),
        ("order_id", KEY),
        ("review_score", "int"),
        ("review_comment_title", "string"),
        ("review_comment_message", "string"),
        ("review_creation_date", "timestamp_ntz"),
        ("review_answer_timestamp", "timestamp_ntz"),
    ),
    key="review_id",
)
BUYERS = TableSpec(
    "buyers",
    (
        ("customer_id", KEY),
        ("customer_unique_id", KEY),
        ("customer_zip_code_prefix", "string"),
        ("customer_city", "string"),
        ("customer_state", "string"),
    ),
    key="customer_id",
)
PRODUCTS = TableSpec(
    "products",
    (
        ("product_id", KEY),
        ("product_category_name", "string"),
        ("product_name_lenght", "int"),
        ("product_description_lenght", "int"),
        ("product_photos_qty", "int"),
        ("product_weight_g", "int"),
    ),
    key="product_id",
)
SELLERS = TableSpec(
    "sellers",
    (
        ("seller_id", KEY),
        ("seller_zip_code_prefix", "string"),
        ("seller_city", "string"),
        ("seller_state", "string"),
    ),
    key="seller_id",
)
CATEGORY_NAMES = TableSpec(
    "category_names",
    (
        ("product_category_name", "string"),
        ("product_category_name_english", "string"),
    ),
    key="product_category_name",
    required=False,
)

# The tables of a Dataset. Sellers stay outside it: only the shipping routes need them.
TABLES: tuple[TableSpec, ...] = (ORDERS, ITEMS, PAYMENTS, REVIEWS, BUYERS, PRODUCTS, CATEGORY_NAMES)
BY_NAME = {t.name: t for t in TABLES}


def ddl(spec: TableSpec, key_type: str = "string") -> str:
    """DDL schema string of a table, with keys typed as ``key_type``."""
    return ", ".join(f"{c} {key_type if t == KEY else t}" for c, t in spec.columns)

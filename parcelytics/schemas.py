"""The nine raw marketplace tables: Spark schemas and declared constraints.

Parquet and the Spark catalog cannot enforce primary keys, foreign keys or
string lengths, so the constraints live here as metadata and the jobs in
``operators.quality`` check them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STR = T.StringType()
INT = T.IntegerType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
COORD = T.DecimalType(10, 6)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_length: int | None = None   # declared character limit of a string column
    not_null: bool = False


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = field(default=())

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required_columns(self) -> list[str]:
        """Columns declared NOT NULL or part of the primary key, in column order."""
        return [c.name for c in self.columns if c.not_null or c.name in self.primary_key]

    @property
    def limited_columns(self) -> list[Column]:
        return [c for c in self.columns if c.max_length is not None]


# Declared character limits of the store's schema.
ID_LEN = 32
ZIP_LEN = 5
STATE_LEN = 2
CITY_LEN = 100
CATEGORY_LEN = 100
STATUS_LEN = 20
PAYMENT_TYPE_LEN = 20
TITLE_LEN = 255


def _id(name: str, not_null: bool = False) -> Column:
    return Column(name, STR, ID_LEN, not_null)


CUSTOMERS = TableSpec(
    "customers",
    (_id("customer_id"), _id("customer_unique_id", True),
     Column("customer_zip_code_prefix", STR, ZIP_LEN),
     Column("customer_city", STR, CITY_LEN), Column("customer_state", STR, STATE_LEN)),
    primary_key=("customer_id",),
)

SELLERS = TableSpec(
    "sellers",
    (_id("seller_id"), Column("seller_zip_code_prefix", STR, ZIP_LEN),
     Column("seller_city", STR, CITY_LEN), Column("seller_state", STR, STATE_LEN)),
    primary_key=("seller_id",),
)

CATEGORY_TRANSLATION = TableSpec(
    "category_translation",
    (Column("product_category_name", STR, CATEGORY_LEN),
     Column("product_category_name_english", STR, CATEGORY_LEN)),
    primary_key=("product_category_name",),
)

PRODUCTS = TableSpec(
    "products",
    (_id("product_id"), Column("product_category_name", STR, CATEGORY_LEN),
     Column("product_name_length", INT), Column("product_description_length", INT),
     Column("product_photos_qty", INT), Column("product_weight_g", INT),
     Column("product_length_cm", INT), Column("product_height_cm", INT),
     Column("product_width_cm", INT)),
    primary_key=("product_id",),
    foreign_keys=(ForeignKey("product_category_name", "category_translation",
                             "product_category_name"),),
)

SHOP_ORDERS = TableSpec(
    "shop_orders",
    (_id("order_id"), _id("customer_id", True), Column("order_status", STR, STATUS_LEN),
     Column("order_purchase_timestamp", TS), Column("order_approved_at", TS),
     Column("order_delivered_carrier_date", TS), Column("order_delivered_customer_date", TS),
     Column("order_estimated_delivery_date", TS)),
    primary_key=("order_id",),
    foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (_id("order_id"), Column("order_item_id", INT), _id("product_id"), _id("seller_id"),
     Column("shipping_limit_date", TS), Column("price", MONEY), Column("freight_value", MONEY)),
    primary_key=("order_id", "order_item_id"),
    foreign_keys=(ForeignKey("order_id", "shop_orders", "order_id"),
                  ForeignKey("product_id", "products", "product_id"),
                  ForeignKey("seller_id", "sellers", "seller_id")),
)

ORDER_PAYMENTS = TableSpec(
    "order_payments",
    (_id("order_id"), Column("payment_sequential", INT),
     Column("payment_type", STR, PAYMENT_TYPE_LEN), Column("payment_installments", INT),
     Column("payment_value", MONEY)),
    primary_key=("order_id", "payment_sequential"),
    foreign_keys=(ForeignKey("order_id", "shop_orders", "order_id"),),
)

ORDER_REVIEWS = TableSpec(
    "order_reviews",
    (_id("review_id"), _id("order_id", True), Column("review_score", INT),
     Column("review_comment_title", STR, TITLE_LEN), Column("review_comment_message", STR),
     Column("review_creation_date", TS), Column("review_answer_timestamp", TS)),
    primary_key=("review_id",),
    foreign_keys=(ForeignKey("order_id", "shop_orders", "order_id"),),
)

GEOLOCATION = TableSpec(
    "geolocation",
    (Column("geolocation_zip_code_prefix", STR, ZIP_LEN), Column("geolocation_lat", COORD),
     Column("geolocation_lng", COORD), Column("geolocation_city", STR, CITY_LEN),
     Column("geolocation_state", STR, STATE_LEN)),
)

# Parents before children: the order in which a load must run.
LOAD_ORDER: tuple[TableSpec, ...] = (
    CATEGORY_TRANSLATION, CUSTOMERS, SELLERS, PRODUCTS, SHOP_ORDERS,
    ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS, GEOLOCATION,
)

TABLES: dict[str, TableSpec] = {spec.name: spec for spec in LOAD_ORDER}

# The order in which reports list the tables.
REPORT_ORDER: tuple[str, ...] = (
    "shop_orders", "customers", "sellers", "products", "category_translation",
    "order_items", "order_payments", "order_reviews", "geolocation",
)

ORDER_COLUMNS = SHOP_ORDERS.column_names
REVIEW_COLUMNS = ORDER_REVIEWS.column_names

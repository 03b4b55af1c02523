"""Declared schemas of the store's raw tables and of its request logs.

Raw tables keep their JSON columns (avatar, images, sizes) as text, as they are
stored; ``mercato.sources.store`` decodes them. Schemas are never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = T.LongType()
MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 2)
TIME = T.TimestampNTZType()
TEXT = T.StringType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


IMAGE = _struct(("url", TEXT), ("public_id", TEXT))
IMAGES = T.ArrayType(IMAGE, True)
SIZES = T.ArrayType(TEXT, True)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "store_users": _struct(
        ("id", KEY), ("name", TEXT), ("email", TEXT), ("phone", TEXT), ("role", TEXT),
        ("avatar", TEXT), ("is_verified", T.BooleanType()), ("created_at", TIME)),
    "store_products": _struct(
        ("id", KEY), ("name", TEXT), ("description", TEXT), ("price", MONEY),
        ("discount_price", MONEY), ("category", TEXT), ("ratings", RATING), ("images", TEXT),
        ("sizes", TEXT), ("stock", T.IntegerType()), ("created_by", KEY), ("created_at", TIME)),
    "store_orders": _struct(
        ("id", KEY), ("buyer_id", KEY), ("total_price", MONEY), ("tax_price", MONEY),
        ("shipping_price", MONEY), ("order_status", TEXT), ("paid_at", TIME), ("created_at", TIME)),
    "order_items": _struct(
        ("id", KEY), ("order_id", KEY), ("product_id", KEY), ("quantity", T.IntegerType()),
        ("price", MONEY), ("image", TEXT), ("title", TEXT), ("size", TEXT), ("created_at", TIME)),
    "payments": _struct(
        ("id", KEY), ("order_id", KEY), ("payment_type", TEXT), ("payment_status", TEXT),
        ("payment_intent_id", TEXT), ("created_at", TIME)),
    "shipping_info": _struct(
        ("id", KEY), ("order_id", KEY), ("full_name", TEXT), ("state", TEXT), ("city", TEXT),
        ("country", TEXT), ("address", TEXT), ("pincode", TEXT), ("phone", TEXT)),
    "product_reviews": _struct(
        ("id", KEY), ("product_id", KEY), ("user_id", KEY), ("rating", RATING), ("comment", TEXT),
        ("created_at", TIME)),
    "return_requests": _struct(
        ("id", KEY), ("order_id", KEY), ("buyer_id", KEY), ("reason", TEXT), ("description", TEXT),
        ("status", TEXT), ("admin_note", TEXT), ("created_at", TIME), ("resolved_at", TIME)),
    "contact_messages": _struct(
        ("id", KEY), ("name", TEXT), ("email", TEXT), ("phone", TEXT), ("subject", TEXT),
        ("message", TEXT), ("is_read", T.BooleanType()), ("created_at", TIME)),
    "newsletter_subscribers": _struct(("id", KEY), ("email", TEXT), ("subscribed_at", TIME)),
}

STORE_TABLES = tuple(RAW_SCHEMAS)

CART_ITEM = _struct(("product_id", KEY), ("quantity", T.IntegerType()), ("image", TEXT), ("size", TEXT))

REQUEST_SCHEMAS: dict[str, T.StructType] = {
    "carts": _struct(
        ("cart_id", KEY), ("seq", KEY), ("ts", TIME), ("buyer_id", KEY), ("full_name", TEXT),
        ("state", TEXT), ("city", TEXT), ("address", TEXT), ("zip_code", TEXT),
        ("phone_number", TEXT), ("payment_method", TEXT), ("items", T.ArrayType(CART_ITEM, True))),
    "order_events": _struct(
        ("seq", KEY), ("ts", TIME), ("kind", TEXT), ("order_id", KEY), ("tran_id", TEXT),
        ("verdict", TEXT), ("status", TEXT), ("buyer_id", KEY), ("reason", TEXT),
        ("description", TEXT), ("return_id", KEY), ("admin_note", TEXT)),
    "order_log": _struct(
        ("seq", KEY), ("ts", TIME), ("kind", TEXT), ("order_id", KEY), ("buyer_id", KEY), ("amount", MONEY),
        ("tran_id", TEXT), ("verdict", TEXT), ("status", TEXT), ("return_id", KEY), ("reason", TEXT),
        ("description", TEXT), ("admin_note", TEXT)),
    "issued_codes": _struct(("id", KEY), ("purpose", TEXT), ("email", TEXT), ("code", TEXT), ("issued_at", TIME)),
    "code_attempts": _struct(("id", KEY), ("purpose", TEXT), ("email", TEXT), ("code", TEXT), ("attempted_at", TIME)),
    "model_replies": _struct(("prompt_id", KEY), ("reply", TEXT)),
}

ALL_SCHEMAS = {**RAW_SCHEMAS, **REQUEST_SCHEMAS}

# Character limits of the store schema's VARCHAR columns, by table.
VARCHAR_LIMITS: dict[str, dict[str, int]] = {
    "store_users": {"name": 100, "email": 100, "phone": 20, "role": 50},
    "store_products": {"name": 255, "category": 100},
    "store_orders": {"order_status": 50},
    "order_items": {"size": 20},
    "payments": {"payment_type": 20, "payment_status": 20, "payment_intent_id": 255},
    "shipping_info": {"full_name": 100, "state": 100, "city": 100, "country": 100,
                      "pincode": 10, "phone": 20},
    "return_requests": {"reason": 100, "status": 20},
    "contact_messages": {"name": 100, "email": 100, "phone": 20, "subject": 200},
    "newsletter_subscribers": {"email": 100},
}

# NOT NULL columns of the store schema, by table (ids included).
NOT_NULL: dict[str, tuple[str, ...]] = {
    "store_users": ("id", "name", "email"),
    "store_products": ("id", "name", "description", "price", "category", "stock", "created_by"),
    "store_orders": ("id", "buyer_id", "total_price", "tax_price", "shipping_price"),
    "order_items": ("id", "order_id", "product_id", "quantity", "price", "image", "title"),
    "payments": ("id", "order_id", "payment_type", "payment_status"),
    "shipping_info": ("id", "order_id", "full_name", "state", "city", "country", "address",
                      "pincode", "phone"),
    "product_reviews": ("id", "product_id", "user_id", "rating", "comment"),
    "return_requests": ("id", "order_id", "buyer_id", "reason"),
    "contact_messages": ("id", "name", "email", "subject", "message"),
    "newsletter_subscribers": ("id", "email"),
}

# Foreign keys: (child table, column, parent table). Parents are keyed by id.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("store_products", "created_by", "store_users"),
    ("product_reviews", "user_id", "store_users"),
    ("product_reviews", "product_id", "store_products"),
    ("store_orders", "buyer_id", "store_users"),
    ("order_items", "order_id", "store_orders"),
    ("order_items", "product_id", "store_products"),
    ("payments", "order_id", "store_orders"),
    ("shipping_info", "order_id", "store_orders"),
    ("return_requests", "order_id", "store_orders"),
    ("return_requests", "buyer_id", "store_users"),
)

# Columns that must hold distinct values besides each table's id.
UNIQUE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("store_users", "email"),
    ("newsletter_subscribers", "email"),
    ("payments", "order_id"),
    ("payments", "payment_intent_id"),
    ("shipping_info", "order_id"),
    ("return_requests", "order_id"),
)

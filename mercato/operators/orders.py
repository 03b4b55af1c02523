"""Nested order documents and return lists.

An order document carries the order's fields, its distinct lines as a sorted
array and its shipping row as a struct (seven nulls when it has none, never a
null struct). Lines are folded per order *before* the join with orders, so the
order-level joins are one-to-one and the orders table is never multiplied.
Copies of a line are identical rows, so a set of line structs removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.json import JSON_TIMES
from mercato.sources.store import Store

ORDER_FIELDS = ("buyer_id", "total_price", "tax_price", "shipping_price", "order_status", "paid_at",
                "created_at")
LINE_FIELDS = ("order_item_id", "order_id", "product_id", "quantity", "price")
FULL_LINE_FIELDS = LINE_FIELDS + ("image", "title", "size")
SHIPPING_FIELDS = ("full_name", "state", "city", "country", "address", "pincode", "phone")


def nested_lines(items: DataFrame, fields=FULL_LINE_FIELDS) -> DataFrame:
    """(order_id, order_items): the distinct lines of each order sorted by line id."""
    lines = items.withColumnRenamed("id", "order_item_id")
    element = F.struct(*[F.col(f) for f in fields])
    return lines.groupBy(F.col("order_id").alias("_oid")).agg(
        F.array_sort(F.collect_set(element)).alias("order_items"))


def order_documents(store: Store, orders: DataFrame | None = None,
                    line_fields=FULL_LINE_FIELDS, with_payment: bool = False) -> DataFrame:
    """Orders with nested lines and shipping (and payment state when asked)."""
    base = (orders if orders is not None else store.orders).select(
        F.col("id").alias("order_id"), *ORDER_FIELDS)
    items = store.items
    if orders is not None:
        items = items.join(base.select("order_id"), "order_id", "left_semi")
    lines = nested_lines(items, line_fields)
    ship = store.shipping.select(F.col("order_id").alias("_sid"), *SHIPPING_FIELDS)
    out = (base.join(lines, base.order_id == lines._oid, "left")
           .join(ship, base.order_id == ship._sid, "left"))
    empty = F.array().cast(lines.schema["order_items"].dataType)
    cols = [F.col("order_id"), *[F.col(f) for f in ORDER_FIELDS],
            F.coalesce(F.col("order_items"), empty).alias("order_items"),
            F.struct(*[F.col(f) for f in SHIPPING_FIELDS]).alias("shipping_info")]
    if with_payment:
        pay = store.payments.select(F.col("order_id").alias("_pid"), "payment_status", "payment_intent_id")
        out = out.join(pay, out.order_id == pay._pid, "left")
        cols += [F.col("payment_status"), F.col("payment_intent_id")]
    return out.select(*cols)


def order_details(store: Store, lookups: DataFrame) -> DataFrame:
    """For each (order_id, buyer_id) lookup, the order if that buyer owns it."""
    asks = lookups.select(F.col("order_id").alias("id"), "buyer_id").distinct()
    owned = store.orders.join(asks, ["id", "buyer_id"], "left_semi")
    return order_documents(store, owned, LINE_FIELDS)


def buyer_orders(store: Store, buyers: DataFrame) -> DataFrame:
    """Order history of the given buyers (a frame with ``buyer_id``)."""
    who = buyers.select("buyer_id").distinct()
    mine = store.orders.join(who, "buyer_id", "left_semi")
    return order_documents(store, mine, FULL_LINE_FIELDS)


def all_orders(store: Store) -> DataFrame:
    """Every order with lines, shipping and payment state."""
    return order_documents(store, None, FULL_LINE_FIELDS, with_payment=True)


def order_json(documents: DataFrame) -> DataFrame:
    """(order_id, document): each document as one JSON object, nulls and [] kept."""
    body = F.struct(F.col("order_id").alias("id"), *[F.col(c) for c in documents.columns
                                                     if c != "order_id"])
    return documents.select("order_id", F.to_json(body, {"ignoreNullFields": "false", **JSON_TIMES}).alias("document"))


def buyer_returns(store: Store, buyers: DataFrame) -> DataFrame:
    """Return requests of the given buyers with the returned order's total."""
    who = buyers.select("buyer_id").distinct()
    mine = store.returns.join(who, "buyer_id", "left_semi")
    totals = store.orders.select(F.col("id").alias("order_id"), "total_price")
    return mine.join(totals, "order_id").select(
        "id", "order_id", "buyer_id", "reason", "description", "status", "admin_note", "created_at",
        "resolved_at", "total_price")


def return_queue(store: Store) -> DataFrame:
    """All return requests with buyer contact, order total and shipping address."""
    users = store.users.select(F.col("id").alias("buyer_id"), F.col("name").alias("buyer_name"),
                               F.col("email").alias("buyer_email"))
    totals = store.orders.select(F.col("id").alias("order_id"), "total_price")
    ship = store.shipping.select("order_id", "full_name", "phone", "address", "city", "state", "country")
    rr = store.returns.select("id", "order_id", "buyer_id", "reason", "status", "created_at")
    return (rr.join(users, "buyer_id").join(totals, "order_id").join(ship, "order_id", "left")
            .select("id", "order_id", "reason", "status", "created_at", "buyer_name", "buyer_email",
                    "total_price", "full_name", "phone", "address", "city", "state", "country"))


def reconcile_orders(store: Store) -> DataFrame:
    """Orders whose stored total differs from what their lines, tax and shipping come to.

    Columns: order_id, total_price, expected_total, difference (positive if the buyer was charged too much), payment_status. Copies of a line
    count once and a negative quantity as none. The expected total is rounded half up to a whole unit, as at checkout.
    """
    lines = store.items.select("id", "order_id", "quantity", "price").dropDuplicates(["order_id", "id"])
    sums = lines.groupBy("order_id").agg(F.sum(F.col("price") * F.greatest("quantity", F.lit(0))).alias("_lines"))
    paid = store.payments.groupBy("order_id").agg(F.min_by("payment_status", "id").alias("payment_status"))
    orders = store.orders.select(F.col("id").alias("order_id"), "total_price", "tax_price", "shipping_price").join(sums, "order_id", "left")
    expected = F.round(F.coalesce("_lines", F.lit(0)) + F.col("tax_price") + F.col("shipping_price"), 0).cast(T.DecimalType(20, 2))
    wrong = orders.withColumn("expected_total", expected).where("total_price <> expected_total").join(paid, "order_id", "left")
    difference = (F.col("total_price") - F.col("expected_total")).cast(T.DecimalType(21, 2))
    return wrong.select("order_id", "total_price", "expected_total", difference.alias("difference"), "payment_status")


# DuckDB SQL stating the same results over the raw tables, for tests of the operators above.
def _documents_sql(line_fields, where: str, with_payment: bool = False) -> str:
    names = {"order_item_id": "id"}
    element = ", ".join(f"'{f}': {names.get(f, f)}" for f in line_fields)
    shipping = ", ".join(f"'{f}': s.{f}" for f in SHIPPING_FIELDS)
    pay_cols = ", p.payment_status, p.payment_intent_id" if with_payment else ""
    pay_join = "LEFT JOIN payments p ON p.order_id = o.id" if with_payment else ""
    return f"""
WITH li AS (SELECT order_id, list({{{element}}} ORDER BY id) AS order_items
            FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id)
SELECT o.id AS order_id, o.buyer_id, o.total_price, o.tax_price, o.shipping_price, o.order_status,
       o.paid_at, o.created_at, COALESCE(li.order_items, []) AS order_items,
       {{{shipping}}} AS shipping_info{pay_cols}
FROM store_orders o LEFT JOIN li ON li.order_id = o.id LEFT JOIN shipping_info s ON s.order_id = o.id
{pay_join}
WHERE {where}
"""


ORDER_DETAILS_SQL = _documents_sql(
    LINE_FIELDS, "EXISTS (SELECT 1 FROM return_requests r WHERE r.order_id = o.id AND r.buyer_id = o.buyer_id)")
BUYER_ORDERS_SQL = _documents_sql(FULL_LINE_FIELDS, "o.buyer_id IN (SELECT buyer_id FROM carts)")
ALL_ORDERS_SQL = _documents_sql(FULL_LINE_FIELDS, "TRUE", with_payment=True)

BUYER_RETURNS_SQL = """
SELECT r.id, r.order_id, r.buyer_id, r.reason, r.description, r.status, r.admin_note, r.created_at,
       r.resolved_at, o.total_price
FROM return_requests r JOIN store_orders o ON o.id = r.order_id
WHERE r.buyer_id IN (SELECT buyer_id FROM carts)
"""

RETURN_QUEUE_SQL = """
SELECT r.id, r.order_id, r.reason, r.status, r.created_at, u.name AS buyer_name, u.email AS buyer_email,
       o.total_price, s.full_name, s.phone, s.address, s.city, s.state, s.country
FROM return_requests r JOIN store_users u ON u.id = r.buyer_id JOIN store_orders o ON o.id = r.order_id
LEFT JOIN shipping_info s ON s.order_id = r.order_id
"""

RECONCILE_ORDERS_SQL = """
WITH sums AS (SELECT order_id, SUM(price * greatest(quantity, 0)) AS lines
              FROM (SELECT DISTINCT id, order_id, quantity, price FROM order_items) GROUP BY 1),
t AS (SELECT o.id AS order_id, o.total_price,
             CAST(ROUND(COALESCE(s.lines, 0) + o.tax_price + o.shipping_price, 0) AS DECIMAL(20,2)) AS expected_total
      FROM store_orders o LEFT JOIN sums s ON s.order_id = o.id)
SELECT t.order_id, total_price, expected_total, CAST(total_price - expected_total AS DECIMAL(21,2)) AS difference, payment_status
FROM t LEFT JOIN payments p ON p.order_id = t.order_id WHERE total_price <> expected_total
"""

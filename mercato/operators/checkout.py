"""Checkout over a table of carts: validation, pricing, order creation, payments.

Cart lines are exploded once with their position and joined once to the
catalog; validation and pricing are then one aggregation per cart, so a cart's
first bad line, its quantity check and its subtotal come from the same pass.
A cart resubmitted under the same cart_id is a duplicate: only the first
submission (lowest seq) is checked and placed.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions import exprs as X
from mercato.functions import ids
from mercato.policy import DEFAULT_POLICY, Policy
from mercato.session import materialize

ADDRESS_FIELDS = ("full_name", "state", "city", "address", "zip_code", "phone_number")
MONEY = T.DecimalType(20, 2)
OUTCOME_COLUMNS = ["seq", "cart_id", "outcome", "order_id", "subtotal", "tax_price", "shipping_price",
                   "total_price"]


def cart_lines(carts: DataFrame, products: DataFrame) -> DataFrame:
    """One row per cart line with its position and the product's stock, prices and name."""
    lines = carts.select("seq", F.posexplode("items").alias("pos", "item")).select(
        "seq", "pos", F.col("item.product_id").alias("product_id"),
        F.col("item.quantity").alias("quantity"), F.col("item.image").alias("image"),
        F.col("item.size").alias("size"))
    catalog = products.select(F.col("id").alias("product_id"), "stock", "price", "discount_price",
                              F.col("name").alias("product_name"), F.lit(True).alias("_known"))
    return lines.join(catalog, "product_id", "left")


def unit_price(policy: Policy = DEFAULT_POLICY):
    """The discount when 0 < discount < price, else the list price."""
    price, discount = F.col("price"), F.col("discount_price")
    if policy.text_price_compare:
        cheaper = discount.cast("string") < price.cast("string")
    else:
        cheaper = discount < price
    return F.when((discount > 0) & cheaper, discount).otherwise(price)


def line_summary(lines: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per cart: the first bad line's reason, whether any quantity is bad, and the subtotal."""
    reason = (F.when(F.col("product_id").isNull() | F.col("_known").isNull(), F.lit("unknown_product"))
              .when(F.col("quantity") > F.col("stock"), F.lit("insufficient_stock")))
    bad_qty = F.col("quantity").isNull() | (F.col("quantity") <= 0)
    amount = unit_price(policy) * F.col("quantity")
    return lines.groupBy("seq").agg(
        F.min(F.when(reason.isNotNull(), F.struct(F.col("pos"), reason.alias("reason")))).alias("_first"),
        F.max(bad_qty).alias("_bad_qty"),
        F.sum(amount).cast(MONEY).alias("subtotal"))


def _outcome():
    blank = None
    for f in ADDRESS_FIELDS:
        cond = X.is_blank(F.col(f))
        blank = cond if blank is None else blank | cond
    empty = F.col("items").isNull() | (F.size(F.col("items")) == 0)
    return (F.when(blank, F.lit("missing_address")).when(empty, F.lit("empty_cart"))
            .when(F.col("_first").isNotNull(), F.col("_first.reason"))
            .when(F.coalesce(F.col("_bad_qty"), F.lit(False)), F.lit("bad_quantity"))
            .otherwise(F.lit("ok")))


def price_columns(subtotal, policy: Policy = DEFAULT_POLICY) -> dict:
    """tax, shipping and total from a subtotal, rounded half up to whole units."""
    tax = F.round(subtotal * F.lit(policy.tax_rate), 0).cast(MONEY)
    shipping = F.when(subtotal > F.lit(policy.free_shipping_above), F.lit(Decimal("0"))).otherwise(
        F.lit(policy.shipping_fee)).cast(MONEY)
    total = F.round(subtotal + tax + shipping, 0).cast(MONEY)
    return {"tax_price": tax, "shipping_price": shipping, "total_price": total}


def checked_carts(carts: DataFrame, products: DataFrame, policy: Policy = DEFAULT_POLICY,
                  lines: DataFrame | None = None) -> DataFrame:
    """Every cart row with its validation outcome and, for valid carts, its prices."""
    summary = line_summary(lines if lines is not None else cart_lines(carts, products), policy)
    joined = carts.join(summary, "seq", "left").withColumn("outcome", _outcome())
    ok = F.col("outcome") == "ok"
    subtotal = F.coalesce(F.col("subtotal"), F.lit(Decimal("0")).cast(MONEY))
    prices = price_columns(subtotal, policy)
    out = joined.withColumn("subtotal", F.when(ok, subtotal))
    for name, expr in prices.items():
        out = out.withColumn(name, F.when(ok, expr))
    return out.drop("_first", "_bad_qty")


def validate_carts(carts: DataFrame, products: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """(seq, cart_id, outcome) for every cart row: the first failed check, or 'ok'."""
    return checked_carts(carts, products, policy).select("seq", "cart_id", "outcome")


def price_carts(carts: DataFrame, products: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Prices of every valid cart: subtotal, tax, shipping and total."""
    checked = checked_carts(carts, products, policy)
    return checked.where(F.col("outcome") == "ok").select("seq", "subtotal", "tax_price", "shipping_price",
                                                          "total_price")


def first_submissions(carts: DataFrame) -> DataFrame:
    """Carts with ``_duplicate`` set on every submission after a cart_id's first.

    The first seq of each cart_id is a partial aggregate, so a cart id submitted
    very many times never gathers its rows into one task.
    """
    firsts = carts.groupBy("cart_id").agg(F.min("seq").alias("_first"))
    return carts.join(firsts, "cart_id").withColumn("_duplicate", F.col("seq") > F.col("_first")).drop("_first")


@dataclass
class Checkout:
    """Per-cart outcomes and the rows that placing the valid carts creates."""

    outcomes: DataFrame
    orders: DataFrame
    lines: DataFrame
    shipping: DataFrame
    payments: DataFrame


def place_orders(carts: DataFrame, products: DataFrame, policy: Policy = DEFAULT_POLICY) -> Checkout:
    """Validate and price every cart, and create orders, lines, shipping rows and payments."""
    return place_marked(first_submissions(carts), products, policy)


def place_marked(marked: DataFrame, products: DataFrame, policy: Policy = DEFAULT_POLICY) -> Checkout:
    """``place_orders`` for carts whose ``_duplicate`` tells whether their cart_id was submitted before."""
    fresh = marked.where(~F.col("_duplicate")).drop("_duplicate")
    lines = materialize(cart_lines(fresh, products), "cart_lines")
    checked = checked_carts(fresh, products, policy, lines)
    checked = checked.withColumn("order_id", F.when(F.col("outcome") == "ok", ids.request_id(F.col("seq"))))
    dups = marked.where(F.col("_duplicate")).select(
        "seq", "cart_id", F.lit("duplicate").alias("outcome"), F.lit(None).cast("bigint").alias("order_id"),
        *[F.lit(None).cast(MONEY).alias(c) for c in ("subtotal", "tax_price", "shipping_price", "total_price")])
    outcomes = checked.select(*OUTCOME_COLUMNS).unionByName(dups)
    placed = checked.where(F.col("outcome") == "ok")
    return Checkout(outcomes, *created_rows(placed, lines, policy))


def created_rows(placed: DataFrame, cart_line_rows: DataFrame, policy: Policy = DEFAULT_POLICY):
    """(orders, lines, shipping, payments) for priced, accepted carts carrying ``order_id``.

    ``cart_line_rows`` are the carts' lines already joined to the catalog (``cart_lines``).
    """
    orders = placed.select(
        F.col("order_id").alias("id"), "buyer_id", "total_price", "tax_price", "shipping_price",
        F.lit("Processing").alias("order_status"), F.lit(None).cast("timestamp_ntz").alias("paid_at"),
        F.col("ts").alias("created_at"))
    lines = cart_line_rows.join(placed.select("seq", "order_id", "ts"), "seq").select(
        ids.line_id(F.col("order_id"), F.col("pos")).alias("id"), "order_id", "product_id", "quantity",
        unit_price(policy).alias("price"), F.coalesce(F.col("image"), F.lit("")).alias("image"),
        F.col("product_name").alias("title"), "size", F.col("ts").alias("created_at"))
    shipping = placed.select(
        F.col("order_id").alias("id"), "order_id", "full_name", "state", "city",
        F.lit(policy.default_country).alias("country"), "address", F.col("zip_code").alias("pincode"),
        F.col("phone_number").alias("phone"))
    cod = F.col("payment_method") == F.lit(policy.cod_method)
    intent = F.when(cod, F.concat(F.lit("cod_"), F.col("order_id").cast("string"))).otherwise(
        online_intent(F.col("order_id"), F.col("ts")))
    payments = placed.select(
        F.col("order_id").alias("id"), "order_id",
        F.when(cod, F.lit("Cash On Delivery")).otherwise(F.lit("Online")).alias("payment_type"),
        F.lit("Pending").alias("payment_status"), intent.alias("payment_intent_id"),
        F.col("ts").alias("created_at"))
    return orders, lines, shipping, payments


def _epoch_millis(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 of a UTC timestamp_ntz, independent of the session time zone."""
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def online_intent(order_id: Column, ts: Column) -> Column:
    """The intent id of an online payment of an order that is opened at ``ts``."""
    return F.concat(F.lit("tran_"), order_id.cast("string"), F.lit("_"), _epoch_millis(ts).cast("string"))


def open_payments(orders: DataFrame, payments: DataFrame, requests: DataFrame, order_cols: list[str],
                  key: str, as_of) -> tuple[DataFrame, DataFrame]:
    """Online payment requests handled at ``as_of``: (outcomes, new Pending payments with the intent that the gateway will name).

    ``requests`` has order_id, buyer_id, total_amount and the columns named by
    ``order_cols`` (application order) and ``key`` (a unique request key).
    """
    owned = orders.select(F.col("id").alias("order_id"), "buyer_id", F.lit(True).alias("_owner"))
    has_payment = payments.select("order_id").distinct().withColumn("_paid", F.lit(True))
    r = (requests.join(owned, ["order_id", "buyer_id"], "left").join(has_payment, "order_id", "left"))
    pre = (F.when(F.col("order_id").isNull() | F.col("total_amount").isNull(), F.lit("missing_fields"))
           .when(F.col("_owner").isNull(), F.lit("not_owner"))
           .when(F.col("_paid").isNotNull(), F.lit("payment_exists")).otherwise(F.lit("ok")))
    r = r.withColumn("_pre", pre).withColumn("_key", F.struct(*[F.col(c) for c in order_cols]))
    firsts = r.where(F.col("_pre") == "ok").groupBy("order_id").agg(F.min("_key").alias("_first"))
    r = r.join(firsts, "order_id", "left")
    r = r.withColumn("outcome", F.when((F.col("_pre") == "ok") & (F.col("_key") > F.col("_first")),
                                       F.lit("payment_exists")).otherwise(F.col("_pre")))
    new = r.where(F.col("outcome") == "ok").select(
        ids.request_id(F.col(key)).alias("id"), "order_id", F.lit("Online").alias("payment_type"),
        F.lit("Pending").alias("payment_status"), online_intent(F.col("order_id"), X.ts_lit(as_of)).alias("payment_intent_id"),
        X.ts_lit(as_of).alias("created_at"))
    return r.drop("_owner", "_paid", "_pre", "_key", "_first"), new


# DuckDB SQL stating the same results over the raw tables, for tests of the operators above.
_CHECK_SQL = """
WITH u AS (SELECT seq, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM carts),
l AS (SELECT u.seq, u.pos, u.item.product_id AS product_id, u.item.quantity AS quantity,
             p.id AS pid, p.stock, p.price, p.discount_price
      FROM u LEFT JOIN store_products p ON p.id = u.item.product_id),
s AS (SELECT seq,
             arg_min(CASE WHEN product_id IS NULL OR pid IS NULL THEN 'unknown_product'
                          WHEN quantity > stock THEN 'insufficient_stock' END, pos)
               FILTER (WHERE product_id IS NULL OR pid IS NULL OR quantity > stock) AS first_bad,
             bool_or(quantity IS NULL OR quantity <= 0) AS bad_qty,
             CAST(SUM(CASE WHEN discount_price > 0 AND discount_price < price THEN discount_price ELSE price END
                      * quantity) AS DECIMAL(20,2)) AS subtotal
      FROM l GROUP BY seq),
o AS (SELECT c.seq, c.cart_id,
        CASE WHEN COALESCE(regexp_replace(full_name, '[\\s\\pZ\\x{FEFF}]', '', 'g'), '') = ''
               OR COALESCE(regexp_replace(state, '[\\s\\pZ\\x{FEFF}]', '', 'g'), '') = ''
               OR COALESCE(regexp_replace(city, '[\\s\\pZ\\x{FEFF}]', '', 'g'), '') = ''
               OR COALESCE(regexp_replace(address, '[\\s\\pZ\\x{FEFF}]', '', 'g'), '') = ''
               OR COALESCE(regexp_replace(zip_code, '[\\s\\pZ\\x{FEFF}]', '', 'g'), '') = ''
               OR COALESCE(regexp_replace(phone_number, '[\\s\\pZ\\x{FEFF}]', '', 'g'), '') = '' THEN 'missing_address'
             WHEN c.items IS NULL OR len(c.items) = 0 THEN 'empty_cart'
             WHEN s.first_bad IS NOT NULL THEN s.first_bad
             WHEN COALESCE(s.bad_qty, FALSE) THEN 'bad_quantity' ELSE 'ok' END AS outcome,
        COALESCE(s.subtotal, 0) AS subtotal
      FROM carts c LEFT JOIN s USING (seq))
"""

VALIDATE_CARTS_SQL = _CHECK_SQL + "SELECT seq, cart_id, outcome FROM o"

PRICE_CARTS_SQL = _CHECK_SQL + """
, t AS (SELECT seq, subtotal, CAST(ROUND(subtotal * 0.05, 0) AS DECIMAL(20,2)) AS tax_price,
               CAST(CASE WHEN subtotal > 5000 THEN 0 ELSE 100 END AS DECIMAL(20,2)) AS shipping_price
        FROM o WHERE outcome = 'ok')
SELECT seq, subtotal, tax_price, shipping_price,
       CAST(ROUND(subtotal + tax_price + shipping_price, 0) AS DECIMAL(20,2)) AS total_price FROM t
"""

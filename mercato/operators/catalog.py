"""Catalog and audience reads: storefront filters, shelves, pages, product
documents, ratings, account and inbox lists.

The five storefront filters compose into one predicate (``CatalogFilters``),
which the count and the page share, so both are pushed to the product scan.
Lists that are bounded (a page, a shelf) keep only their rows per task before
a small merge; lists with no limit are numbered without gathering them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions import exprs as X
from mercato.functions.json import decode_avatar
from mercato.functions.ranking import positions, top_positions
from mercato.policy import DEFAULT_POLICY, Policy
from mercato.sources.store import Store

BANDS = ("in-stock", "limited-stock", "out-of-stock")


def availability_band(stock: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """'in-stock' above the threshold, 'limited-stock' from 1 to it, 'out-of-stock' at 0."""
    return (F.when(stock > policy.in_stock_above, F.lit("in-stock"))
            .when(stock >= 1, F.lit("limited-stock"))
            .when(stock == 0, F.lit("out-of-stock")))


def band_predicate(stock: Column, band: str, policy: Policy = DEFAULT_POLICY) -> Column:
    """The band as a range test on stock, which the Parquet scan can use."""
    if band == "in-stock":
        return stock > policy.in_stock_above
    if band == "limited-stock":
        return (stock >= 1) & (stock <= policy.in_stock_above)
    return stock == 0


@dataclass(frozen=True)
class CatalogFilters:
    """Optional storefront filters, combined with AND; an unset filter keeps everything."""

    band: str | None = None
    price_lo: Decimal | None = None
    price_hi: Decimal | None = None
    category: str | None = None
    min_rating: Decimal | None = None
    text: str | None = None

    def predicate(self, policy: Policy = DEFAULT_POLICY) -> Column:
        cond = F.lit(True)
        if self.band in BANDS:
            cond = cond & band_predicate(F.col("stock"), self.band, policy)
        if self.price_lo is not None and self.price_hi is not None:
            lo = F.lit(Decimal(str(self.price_lo)))
            hi = F.lit(Decimal(str(self.price_hi)))
            cond = cond & F.col("price").between(lo, hi)
        if self.category:
            cond = cond & F.coalesce(X.like_contains(F.col("category"), self.category), F.lit(False))
        if self.min_rating is not None:
            cond = cond & F.coalesce(F.col("ratings") >= F.lit(Decimal(str(self.min_rating))),
                                     F.lit(False))
        if self.text:
            cond = cond & text_match(self.text)
        return cond


def text_match(text: str) -> Column:
    """The phrase is a case-insensitive substring of name or description."""
    name = F.coalesce(X.like_contains(F.col("name"), text), F.lit(False))
    desc = F.coalesce(X.like_contains(F.col("description"), text), F.lit(False))
    return name | desc


def filter_availability(products: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every product with its stock band (null for negative stock)."""
    return products.select("id", "stock", availability_band(F.col("stock"), policy).alias("band"))


def filter_price(products: DataFrame, lo, hi) -> DataFrame:
    return products.where(CatalogFilters(price_lo=lo, price_hi=hi).predicate()).select("id", "price")


def filter_category(products: DataFrame, text: str) -> DataFrame:
    return products.where(CatalogFilters(category=text).predicate()).select("id", "category")


def filter_rating(products: DataFrame, minimum) -> DataFrame:
    return products.where(CatalogFilters(min_rating=minimum).predicate()).select("id", "ratings")


def filter_text(products: DataFrame, text: str) -> DataFrame:
    return products.where(CatalogFilters(text=text).predicate()).select("id")


def review_counts(reviews: DataFrame) -> DataFrame:
    """(product_id, review_count) over every review row."""
    return reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("review_count"))


def with_review_counts(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every product with the number of its reviews (0 when none).

    Reviews are aggregated before the join, so the join sees one row per product.
    """
    counts = review_counts(reviews).withColumnRenamed("product_id", "id")
    return products.join(counts, "id", "left").withColumn(
        "review_count", F.coalesce(F.col("review_count"), F.lit(0).cast("bigint")))


def catalog_count(products: DataFrame, filters: CatalogFilters) -> DataFrame:
    """One row: products matching the filters."""
    return products.where(filters.predicate()).agg(F.count(F.lit(1)).alias("matches"))


def newest_first() -> list[Column]:
    """created_at descending with nulls first, then id ascending."""
    return [F.col("created_at").desc_nulls_first(), F.col("id").asc()]


def catalog_page(store: Store, filters: CatalogFilters, page=1, limit=10,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One page of the filtered catalog, newest first, with review counts.

    Zero, negative or unparsable page and limit fall back to 1 and the page size.
    """
    page_n = _positive_int(page, 1)
    limit_n = _positive_int(limit, policy.page_size)
    cols = ["id", "name", "price", "discount_price", "category", "ratings", "stock", "created_at"]
    rows = store.products.where(filters.predicate(policy)).select(*cols)
    paged = top_positions(rows, newest_first(), limit_n, offset=(page_n - 1) * limit_n)
    counted = with_review_counts(paged, _bounded_counts(paged, store.reviews))
    return counted.select("position", *cols, "review_count").orderBy("position")


def _bounded_counts(rows: DataFrame, reviews: DataFrame) -> DataFrame:
    wanted = rows.select(F.col("id").alias("product_id"))
    return reviews.join(F.broadcast(wanted), "product_id", "left_semi")


def _positive_int(value, default: int) -> int:
    try:
        n = int(value)
    except (TypeError, ValueError):
        return default
    return n if n > 0 else default


def new_arrivals(store: Store, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The newest products added in the last 30 days (shelf of eight)."""
    since = X.to_datetime_value(as_of) - dt.timedelta(days=policy.new_arrival_days)
    rows = store.products.where(F.col("created_at") >= X.ts_lit(since)).select(
        "id", "name", "price", "created_at")
    shelf = top_positions(rows, [F.col("created_at").desc(), F.col("id").asc()], policy.shelf_size)
    counted = with_review_counts(shelf, _bounded_counts(shelf, store.reviews))
    return counted.select("position", "id", "name", "price", "created_at", "review_count").orderBy(
        "position")


def top_rated(store: Store, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Products rated at least 4.5, by rating then recency (shelf of eight)."""
    rows = store.products.where(F.col("ratings") >= F.lit(policy.top_rated_minimum)).select(
        "id", "name", "ratings", "created_at")
    order = [F.col("ratings").desc(), F.col("created_at").desc_nulls_first(), F.col("id").asc()]
    shelf = top_positions(rows, order, policy.shelf_size)
    counted = with_review_counts(shelf, _bounded_counts(shelf, store.reviews))
    return counted.select("position", "id", "name", "ratings", "created_at",
                          "review_count").orderBy("position")


def mean_rating(rating: Column) -> list[Column]:
    """Aggregates whose combination is the exact mean rounded half up to 2 places."""
    cents = (rating * F.lit(100)).cast("bigint")
    return [F.sum(cents).alias("_cents"), F.count(rating).alias("_n")]


def rounded_mean(cents: str, n: str) -> Column:
    """round(cents / n) half away from zero in integer arithmetic, as decimal(3,2)."""
    magnitude = F.expr(f"(abs({cents}) * 2 + {n}) div ({n} * 2)")
    signed = F.when(F.col(cents) < 0, -magnitude).otherwise(magnitude)
    as_decimal = signed.cast(T.DecimalType(20, 0)) / F.lit(100)
    return F.when(F.col(n) > 0, as_decimal.cast(T.DecimalType(3, 2)))


def product_ratings(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every product with the mean of its reviews to two places (null when none)."""
    agg = reviews.groupBy(F.col("product_id").alias("id")).agg(*mean_rating(F.col("rating")))
    joined = products.select("id").join(agg, "id", "left")
    return joined.select("id", rounded_mean("_cents", "_n").alias("ratings"))


def refresh_ratings(products: DataFrame, reviews: DataFrame, touched: DataFrame | None = None) -> DataFrame:
    """Products with ``ratings`` recomputed from reviews, for the touched ids (all if None)."""
    fresh = product_ratings(products, reviews).withColumnRenamed("ratings", "_fresh")
    out = products.join(fresh, "id", "left")
    if touched is None:
        return out.withColumn("ratings", F.col("_fresh")).drop("_fresh").select(*products.columns)
    marks = touched.select(F.col("product_id").alias("id")).distinct().withColumn("_touched", F.lit(True))
    out = out.join(marks, "id", "left")
    new = F.when(F.col("_touched"), F.col("_fresh")).otherwise(F.col("ratings"))
    return out.withColumn("ratings", new).drop("_fresh", "_touched").select(*products.columns)


def purchased_pairs(store: Store, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct (user_id, product_id) bought in an order whose payment passes the review gate."""
    gate = store.payments.where(F.col("payment_status").isin(*policy.review_gate_statuses)).select(
        F.col("order_id").alias("id"))
    orders = store.orders.select("id", "buyer_id").join(gate, "id", "left_semi")
    lines = store.items.select(F.col("order_id").alias("id"), "product_id")
    return lines.join(orders, "id").select(F.col("buyer_id").alias("user_id"), "product_id").distinct()


def verified_purchases(store: Store, pairs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The (user_id, product_id) pairs whose user bought the product in a paid order."""
    wanted = pairs.select("user_id", "product_id").distinct()
    return wanted.join(purchased_pairs(store, policy), ["user_id", "product_id"], "left_semi")


def product_details(store: Store) -> DataFrame:
    """Each product with its reviews and each reviewer's public profile nested inside.

    Reviews are joined to their authors and folded into one sorted array per
    product before the join with the catalog, so the catalog join is one-to-one.
    """
    users = store.users.select(F.col("id").alias("user_id"), F.col("name").alias("_uname"),
                               decode_avatar(F.col("avatar")).alias("_avatar"))
    users = users.withColumn("_matched", F.lit(True))
    reviews = store.reviews.join(users, "user_id", "left")
    known = F.coalesce(F.col("_matched"), F.lit(False))
    reviewer = F.struct(F.when(known, F.col("user_id")).alias("id"), F.col("_uname").alias("name"),
                        F.when(known, F.col("_avatar")).alias("avatar"))
    element = F.struct(F.col("id").alias("review_id"), "rating", "comment", "created_at",
                       reviewer.alias("reviewer"))
    nested = reviews.groupBy(F.col("product_id").alias("id")).agg(
        F.array_sort(F.collect_list(element)).alias("reviews"))
    cols = ["id", "name", "description", "price", "discount_price", "category", "ratings", "stock",
            "created_at"]
    out = store.products.select(*cols).join(nested, "id", "left")
    empty = F.array().cast(nested.schema["reviews"].dataType)
    return out.withColumn("reviews", F.coalesce(F.col("reviews"), empty))


def user_profiles(users: DataFrame, roles: tuple[str, ...] | None = None) -> DataFrame:
    """Credential-free view of accounts with the avatar decoded, optionally limited to roles."""
    if roles:
        users = users.where(F.col("role").isin(*roles))
    return users.select("id", "name", "email", "role", "phone",
                        decode_avatar(F.col("avatar")).alias("avatar"), "created_at")


def customer_page(store: Store, page=1, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One page of customer accounts, newest first."""
    page_n = _positive_int(page, 1)
    rows = user_profiles(store.users, ("User",))
    paged = top_positions(rows, newest_first(), policy.page_size, offset=(page_n - 1) * policy.page_size)
    return paged.select("position", "id", "name", "email", "role", "phone", "avatar",
                        "created_at").orderBy("position")


def inbox(store: Store) -> DataFrame:
    """Every contact message, newest first, numbered."""
    cols = ["id", "name", "email", "phone", "subject", "message", "is_read", "created_at"]
    return positions(store.messages.select(*cols), newest_first()).select("position", *cols)


def subscriber_list(store: Store) -> DataFrame:
    """Every newsletter row, newest first, numbered."""
    order = [F.col("subscribed_at").desc_nulls_first(), F.col("id").asc()]
    rows = store.subscribers.select("id", "email", "subscribed_at")
    return positions(rows, order).select("position", "id", "email", "subscribed_at")


def inbox_counts(store: Store) -> DataFrame:
    """One row: all messages, and those not marked read (null counts as unread)."""
    unread = ~F.coalesce(F.col("is_read"), F.lit(False))
    return store.messages.agg(F.count(F.lit(1)).alias("total"), F.count_if(unread).alias("unread"))


# DuckDB SQL stating the same results over the raw tables, for tests of the operators above.
FILTER_AVAILABILITY_SQL = """
SELECT id, stock, CASE WHEN stock > 5 THEN 'in-stock' WHEN stock >= 1 THEN 'limited-stock'
                       WHEN stock = 0 THEN 'out-of-stock' END AS band FROM store_products
"""

FILTER_PRICE_SQL = "SELECT id, price FROM store_products WHERE price BETWEEN 1000.00 AND 5000.00"

FILTER_CATEGORY_SQL = "SELECT id, category FROM store_products WHERE category ILIKE '%fashion%' ESCAPE '\\'"

FILTER_RATING_SQL = "SELECT id, ratings FROM store_products WHERE ratings >= 4.00"

FILTER_TEXT_SQL = """
SELECT id FROM store_products WHERE name ILIKE '%cotton%' ESCAPE '\\' OR description ILIKE '%cotton%' ESCAPE '\\'
"""

_STOREFRONT_FILTERS_SQL = """
stock > 5 AND price BETWEEN 1000.00 AND 5000.00 AND category ILIKE '%fashion%' ESCAPE '\\'
AND ratings >= 4.00 AND (name ILIKE '%cotton%' ESCAPE '\\' OR description ILIKE '%cotton%' ESCAPE '\\')
"""

CATALOG_COUNT_SQL = f"SELECT COUNT(*) AS matches FROM store_products WHERE {_STOREFRONT_FILTERS_SQL}"

_REVIEW_COUNTS_SQL = "(SELECT product_id, COUNT(*) AS n FROM product_reviews GROUP BY 1)"

WITH_REVIEW_COUNTS_SQL = f"""
SELECT p.id, COALESCE(c.n, 0) AS review_count FROM store_products p LEFT JOIN {_REVIEW_COUNTS_SQL} c
ON c.product_id = p.id
"""

CATALOG_PAGE_SQL = f"""
WITH r AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS INT) AS position
           FROM store_products WHERE {_STOREFRONT_FILTERS_SQL})
SELECT position, id, name, price, discount_price, category, ratings, stock, created_at,
       COALESCE(c.n, 0) AS review_count
FROM r LEFT JOIN {_REVIEW_COUNTS_SQL} c ON c.product_id = r.id WHERE position BETWEEN 11 AND 20
"""

NEW_ARRIVALS_SQL = f"""
WITH r AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC, id) AS INT) AS position
           FROM store_products WHERE created_at >= TIMESTAMP '2024-12-02 00:00:00')
SELECT position, id, name, price, created_at, COALESCE(c.n, 0) AS review_count
FROM r LEFT JOIN {_REVIEW_COUNTS_SQL} c ON c.product_id = r.id WHERE position <= 8
"""

TOP_RATED_SQL = f"""
WITH r AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY ratings DESC, created_at DESC NULLS FIRST, id) AS INT)
                  AS position FROM store_products WHERE ratings >= 4.50)
SELECT position, id, name, ratings, created_at, COALESCE(c.n, 0) AS review_count
FROM r LEFT JOIN {_REVIEW_COUNTS_SQL} c ON c.product_id = r.id WHERE position <= 8
"""

PRODUCT_RATINGS_SQL = """
SELECT p.id, CASE WHEN r.n > 0 THEN CAST(
         (CASE WHEN r.cents < 0 THEN -1 ELSE 1 END) * ((ABS(r.cents) * 2 + r.n) // (r.n * 2)) AS DECIMAL(20,0))
         / 100 END::DECIMAL(3,2) AS ratings
FROM store_products p LEFT JOIN (SELECT product_id, SUM(CAST(rating * 100 AS BIGINT)) AS cents, COUNT(rating) AS n
                                 FROM product_reviews GROUP BY 1) r ON r.product_id = p.id
"""

VERIFIED_PURCHASES_SQL = """
SELECT DISTINCT r.user_id, r.product_id FROM product_reviews r
WHERE EXISTS (SELECT 1 FROM order_items i JOIN store_orders o ON o.id = i.order_id
              JOIN payments pay ON pay.order_id = o.id
              WHERE pay.payment_status IN ('Paid', 'Completed') AND o.buyer_id = r.user_id
                AND i.product_id = r.product_id)
"""

_AVATAR_SQL = """CASE WHEN json_valid(avatar) AND json_type(avatar) = 'OBJECT'
     THEN {'url': json_extract_string(avatar, '$.url'), 'public_id': json_extract_string(avatar, '$.public_id')} END"""

USER_PROFILES_SQL = f"SELECT id, name, email, role, phone, {_AVATAR_SQL} AS avatar, created_at FROM store_users"

CUSTOMER_PAGE_SQL = f"""
SELECT * FROM (SELECT CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS INT) AS position,
                      id, name, email, role, phone, {_AVATAR_SQL} AS avatar, created_at
               FROM store_users WHERE role = 'User') WHERE position <= 10
"""

INBOX_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS INT) AS position,
       id, name, email, phone, subject, message, is_read, created_at FROM contact_messages
"""

SUBSCRIBER_LIST_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY subscribed_at DESC NULLS FIRST, id) AS INT) AS position,
       id, email, subscribed_at FROM newsletter_subscribers
"""

INBOX_COUNTS_SQL = """
SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE is_read IS NOT TRUE) AS unread FROM contact_messages
"""

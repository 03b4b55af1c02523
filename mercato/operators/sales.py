"""Sales analytics: revenue figures, series, best sellers, counts and stock alerts.

Revenue is the exact decimal sum of ``total_price`` over paid orders (orders
whose payment is ``Paid``, whatever the order status), dated by the order's
``created_at``. Figures that share one base are computed as conditional sums
in a single aggregation, so the base is scanned and joined once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions import exprs as X
from mercato.functions.json import decode_images
from mercato.functions.ranking import positions, top_positions
from mercato.policy import DEFAULT_POLICY, ORDER_STATUSES, Policy
from mercato.sources.store import Store


def paid_orders(store: Store, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Orders whose payment has status Paid, whatever the order status.

    A left-semi join keeps each order once even if payments repeated an order id.
    """
    paid = store.payments.where(F.col("payment_status").isin(*policy.paid_statuses)).select(
        F.col("order_id").alias("_paid_order"))
    orders = store.orders.select("id", "buyer_id", "total_price", "order_status", "created_at")
    return orders.join(paid, orders.id == paid._paid_order, "left_semi")


def total_revenue(store: Store) -> DataFrame:
    """One row: revenue over all paid orders."""
    return paid_orders(store).agg(X.money_sum(F.col("total_price")).alias("revenue"))


def _month_bounds(as_of) -> tuple[dt.datetime, dt.datetime, dt.datetime]:
    moment = X.to_datetime_value(as_of)
    start = dt.datetime(moment.year, moment.month, 1)
    nxt = dt.datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)
    prev = dt.datetime(start.year - (start.month == 1), (start.month - 2) % 12 + 1, 1)
    return prev, start, nxt


def revenue_summary(store: Store, as_of) -> DataFrame:
    """One row of every dated revenue figure, from one pass over the paid orders.

    Columns: total_revenue, today, yesterday, current_month, previous_month.
    """
    moment = X.to_datetime_value(as_of)
    today = moment.date()
    yesterday = today - dt.timedelta(days=1)
    prev, start, nxt = _month_bounds(moment)
    created = F.col("created_at")
    total = F.col("total_price")

    def within(lo, hi):
        return X.money_sum(F.when((created >= X.ts_lit(lo)) & (created < X.ts_lit(hi)), total))

    return paid_orders(store).agg(
        X.money_sum(total).alias("total_revenue"),
        within(today, today + dt.timedelta(days=1)).alias("today"),
        within(yesterday, today).alias("yesterday"),
        within(start, nxt).alias("current_month"),
        within(prev, start).alias("previous_month"),
    )


def recent_revenue(store: Store, as_of) -> DataFrame:
    """One row: revenue of the day of ``as_of`` and of the day before."""
    return revenue_summary(store, as_of).select("today", "yesterday")


def month_revenue(store: Store, as_of) -> DataFrame:
    """One row: revenue of the whole calendar month of ``as_of`` and of the month before."""
    return revenue_summary(store, as_of).select("current_month", "previous_month")


def growth_columns(current: F.Column, previous: F.Column) -> tuple[F.Column, F.Column]:
    """(growth, label): percent change rounded half up to two places, and '+4.42%'."""
    ratio = F.try_divide((current - previous) * F.lit(100), previous)
    growth = F.when(previous != 0, F.round(ratio, 2)).cast(T.DecimalType(20, 2))
    sign = F.when(growth < 0, F.lit("-")).otherwise(F.lit("+"))
    text = F.abs(growth).cast("string")
    label = F.when(growth.isNull(), F.lit("0%")).otherwise(F.concat(sign, text, F.lit("%")))
    return growth, label


def revenue_growth(store: Store, as_of) -> DataFrame:
    """One row: month-over-month growth and its signed label ('0%' when there is no base)."""
    months = month_revenue(store, as_of)
    growth, label = growth_columns(F.col("current_month"), F.col("previous_month"))
    return months.select(growth.alias("growth"), label.alias("label"))


def monthly_sales(store: Store) -> DataFrame:
    """Revenue per calendar month with a 'Jul 2023' label, for months with sales."""
    paid = paid_orders(store).where(F.col("created_at").isNotNull())
    month = F.trunc(F.col("created_at"), "month").alias("month_start")
    return (paid.groupBy(month).agg(X.money_sum(F.col("total_price")).alias("revenue"))
            .select("month_start", X.month_label(F.col("month_start")).alias("label"), "revenue")
            .orderBy("month_start"))


def range_revenue(store: Store, day_from, day_to) -> DataFrame:
    """One row: revenue of paid orders created in the inclusive day range."""
    paid = paid_orders(store).where(X.in_day_range(F.col("created_at"), day_from, day_to))
    return paid.agg(X.money_sum(F.col("total_price")).alias("revenue"))


def daily_sales(store: Store, day_from, day_to) -> DataFrame:
    """Revenue per day in the range with a 'Jul 4, 2024' label, for days with sales."""
    paid = paid_orders(store).where(X.in_day_range(F.col("created_at"), day_from, day_to))
    day = F.to_date(F.col("created_at")).alias("day")
    return (paid.groupBy(day).agg(X.money_sum(F.col("total_price")).alias("revenue"))
            .select("day", X.day_label(F.col("day")).alias("label"), "revenue").orderBy("day"))


def customer_count(store: Store) -> DataFrame:
    """One row: accounts whose role is exactly User."""
    return store.users.agg(F.count_if(F.col("role") == "User").alias("customers"))


def new_customers(store: Store, since, until=None) -> DataFrame:
    """One row: User accounts created at or after ``since`` (and before ``until``)."""
    cond = (F.col("role") == "User") & (F.col("created_at") >= X.ts_lit(since))
    if until is not None:
        cond = cond & (F.col("created_at") < X.ts_lit(until))
    return store.users.agg(F.count_if(cond).alias("new_customers"))


def subscriber_count(store: Store) -> DataFrame:
    """One row: newsletter rows, repeated emails each counted."""
    return store.subscribers.agg(F.count(F.lit(1)).alias("subscribers"))


def order_status_counts(store: Store, day_from=None, day_to=None) -> DataFrame:
    """Orders per status, all five statuses present with 0 filled in.

    The orders are counted with one conditional aggregate (a partial aggregate
    per task); the five statuses are then unpivoted, so no join is needed.
    """
    orders = store.orders
    if day_from is not None:
        orders = orders.where(X.in_day_range(F.col("created_at"), day_from, day_to))
    counts = orders.agg(*[F.count_if(F.col("order_status") == s).alias(f"_{i}")
                          for i, s in enumerate(ORDER_STATUSES)])
    pairs = ", ".join(f"'{s}', _{i}" for i, s in enumerate(ORDER_STATUSES))
    return counts.selectExpr(f"stack({len(ORDER_STATUSES)}, {pairs}) as (order_status, orders)")


def range_order_count(store: Store, day_from, day_to) -> DataFrame:
    """One row: orders created in the day range, paid or not."""
    orders = store.orders.where(X.in_day_range(F.col("created_at"), day_from, day_to))
    return orders.agg(F.count(F.lit(1)).alias("orders"))


def return_stats(store: Store, day_from, day_to) -> DataFrame:
    """One row: return requests in the range, and those Pending, Approved, Rejected."""
    rr = store.returns.where(X.in_day_range(F.col("created_at"), day_from, day_to))
    status = F.col("status")
    return rr.agg(F.count(F.lit(1)).alias("total"),
                  F.count_if(status == "Pending").alias("pending"),
                  F.count_if(status == "Approved").alias("approved"),
                  F.count_if(status == "Rejected").alias("rejected"))


def selling_lines(store: Store, day_from=None, day_to=None) -> DataFrame:
    """Distinct order lines of paid orders that are not Cancelled or Returned.

    Lines are joined to the qualifying orders first (a shuffle by order id,
    which spreads a hot product over all tasks); copies of a line share its
    order id, so the de-duplication by (order_id, id) reuses that partitioning.
    """
    orders = paid_orders(store).where(
        F.col("order_status").isNotNull() & ~F.col("order_status").isin("Cancelled", "Returned"))
    if day_from is not None:
        orders = orders.where(X.in_day_range(F.col("created_at"), day_from, day_to))
    eligible = orders.select(F.col("id").alias("order_id"))
    lines = store.items.select("id", "order_id", "product_id", "quantity", "price")
    return lines.join(eligible, "order_id", "left_semi").dropDuplicates(["order_id", "id"])


def _units_by_product(store: Store, day_from=None, day_to=None, with_revenue=False) -> DataFrame:
    lines = selling_lines(store, day_from, day_to)
    aggs = [F.sum(F.col("quantity").cast("bigint")).alias("total_sold")]
    if with_revenue:
        aggs.append(X.money_sum(F.col("quantity") * F.col("price")).cast(
            T.DecimalType(20, 2)).alias("total_revenue"))
    units = lines.groupBy("product_id").agg(*aggs)
    known = store.products.select(F.col("id").alias("product_id"))
    return units.join(known, "product_id", "left_semi").withColumnRenamed("product_id", "id")


def top_sellers(store: Store, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Best sellers of all time by units: position, id, name, category, ratings, image_url, total_sold."""
    units = _units_by_product(store)
    top = top_positions(units, [F.desc("total_sold"), F.asc("id")], policy.top_sellers)
    products = store.products.select("id", "name", "category", "ratings", "images")
    return (top.join(products, "id")
            .select("position", "id", "name", "category", "ratings",
                    X.first_image_url(decode_images(F.col("images"))).alias("image_url"),
                    "total_sold")
            .orderBy("position"))


def range_top_products(store: Store, day_from, day_to, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Best sellers of orders created in the range, with units and line revenue."""
    units = _units_by_product(store, day_from, day_to, with_revenue=True)
    top = top_positions(units, [F.desc("total_sold"), F.asc("id")], policy.range_top_products)
    products = store.products.select("id", "name", "category")
    return (top.join(products, "id")
            .select("position", "id", "name", "category", "total_sold", "total_revenue")
            .orderBy("position"))


def low_stock(store: Store, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every product with stock at or below the in-stock threshold, lowest first."""
    low = store.products.where(F.col("stock") <= policy.in_stock_above).select("id", "name", "stock")
    return positions(low, [F.asc("stock"), F.asc("id")]).select("position", "id", "name", "stock")


# DuckDB SQL stating the same results over the raw tables, for tests of the operators above.
PAID_ORDERS_SQL = """
SELECT o.id, o.buyer_id, o.total_price, o.order_status, o.created_at
FROM store_orders o
WHERE o.id IN (SELECT order_id FROM payments WHERE payment_status = 'Paid')
"""

TOTAL_REVENUE_SQL = f"""
SELECT CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(20,2)) AS revenue FROM ({PAID_ORDERS_SQL})
"""

MONTHLY_SALES_SQL = f"""
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month_start,
       strftime(date_trunc('month', created_at), '%b %Y') AS label,
       CAST(SUM(total_price) AS DECIMAL(20,2)) AS revenue
FROM ({PAID_ORDERS_SQL}) WHERE created_at IS NOT NULL
GROUP BY 1, 2 ORDER BY 1
"""

CUSTOMER_COUNT_SQL = "SELECT COUNT(*) FILTER (WHERE role = 'User') AS customers FROM store_users"

ORDER_STATUS_COUNTS_SQL = """
SELECT s.order_status, COALESCE(c.n, 0) AS orders
FROM (VALUES ('Processing'), ('Shipped'), ('Delivered'), ('Cancelled'), ('Returned')) s(order_status)
LEFT JOIN (SELECT order_status, COUNT(*) AS n FROM store_orders GROUP BY 1) c USING (order_status)
"""

RECENT_REVENUE_SQL = f"""
SELECT CAST(COALESCE(SUM(total_price) FILTER (WHERE created_at >= TIMESTAMP '2024-12-31'
                                             AND created_at < TIMESTAMP '2025-01-01'), 0) AS DECIMAL(20,2)) AS today,
       CAST(COALESCE(SUM(total_price) FILTER (WHERE created_at >= TIMESTAMP '2024-12-30'
                                             AND created_at < TIMESTAMP '2024-12-31'), 0) AS DECIMAL(20,2)) AS yesterday
FROM ({PAID_ORDERS_SQL})
"""

MONTH_REVENUE_SQL = f"""
SELECT CAST(COALESCE(SUM(total_price) FILTER (WHERE created_at >= TIMESTAMP '2024-12-01'
                                             AND created_at < TIMESTAMP '2025-01-01'), 0) AS DECIMAL(20,2)) AS current_month,
       CAST(COALESCE(SUM(total_price) FILTER (WHERE created_at >= TIMESTAMP '2024-11-01'
                                             AND created_at < TIMESTAMP '2024-12-01'), 0) AS DECIMAL(20,2)) AS previous_month
FROM ({PAID_ORDERS_SQL})
"""

REVENUE_GROWTH_SQL = f"""
SELECT CASE WHEN previous_month = 0 THEN NULL
            ELSE CAST(ROUND((current_month - previous_month) * 100 / previous_month, 2) AS DECIMAL(20,2)) END AS growth,
       CASE WHEN previous_month = 0 THEN '0%'
            ELSE (CASE WHEN ROUND((current_month - previous_month) * 100 / previous_month, 2) < 0 THEN '-' ELSE '+' END)
                 || printf('%.2f', ABS(ROUND((current_month - previous_month) * 100 / previous_month, 2))) || '%' END AS label
FROM ({MONTH_REVENUE_SQL})
"""

NEW_CUSTOMERS_SQL = """
SELECT COUNT(*) FILTER (WHERE role = 'User' AND created_at >= TIMESTAMP '2024-12-01') AS new_customers
FROM store_users
"""

SUBSCRIBER_COUNT_SQL = "SELECT COUNT(*) AS subscribers FROM newsletter_subscribers"

RANGE_REVENUE_SQL = f"""
SELECT CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(20,2)) AS revenue FROM ({PAID_ORDERS_SQL})
WHERE created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01'
"""

RANGE_ORDER_COUNT_SQL = """
SELECT COUNT(*) AS orders FROM store_orders
WHERE created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01'
"""

DAILY_SALES_SQL = f"""
SELECT CAST(created_at AS DATE) AS day, strftime(CAST(created_at AS DATE), '%b ') ||
       CAST(day(created_at) AS VARCHAR) || strftime(CAST(created_at AS DATE), ', %Y') AS label,
       CAST(SUM(total_price) AS DECIMAL(20,2)) AS revenue
FROM ({PAID_ORDERS_SQL})
WHERE created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01'
GROUP BY 1, 2 ORDER BY 1
"""

RETURN_STATS_SQL = """
SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE status = 'Pending') AS pending,
       COUNT(*) FILTER (WHERE status = 'Approved') AS approved,
       COUNT(*) FILTER (WHERE status = 'Rejected') AS rejected
FROM return_requests
WHERE created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01'
"""

_SELLING_LINES_SQL = """
SELECT DISTINCT i.* FROM order_items i
JOIN store_orders o ON o.id = i.order_id
WHERE o.id IN (SELECT order_id FROM payments WHERE payment_status = 'Paid')
  AND o.order_status IS NOT NULL AND o.order_status NOT IN ('Cancelled', 'Returned')
  AND i.product_id IN (SELECT id FROM store_products)
"""

TOP_SELLERS_SQL = f"""
WITH u AS (SELECT product_id AS id, SUM(quantity)::BIGINT AS total_sold FROM ({_SELLING_LINES_SQL}) GROUP BY 1),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY total_sold DESC, id) AS INT) AS position FROM u)
SELECT r.position, r.id, p.name, p.category, p.ratings,
       CASE WHEN json_valid(p.images) AND json_type(p.images) = 'ARRAY'
            THEN json_extract_string(p.images, '$[0].url') END AS image_url, r.total_sold
FROM r JOIN store_products p ON p.id = r.id WHERE r.position <= 5 ORDER BY r.position
"""

RANGE_TOP_PRODUCTS_SQL = f"""
WITH l AS (SELECT DISTINCT i.* FROM order_items i JOIN store_orders o ON o.id = i.order_id
           WHERE o.id IN (SELECT order_id FROM payments WHERE payment_status = 'Paid')
             AND o.order_status IS NOT NULL AND o.order_status NOT IN ('Cancelled', 'Returned')
             AND o.created_at >= TIMESTAMP '2024-01-01' AND o.created_at < TIMESTAMP '2025-01-01'
             AND i.product_id IN (SELECT id FROM store_products)),
u AS (SELECT product_id AS id, SUM(quantity)::BIGINT AS total_sold,
             CAST(SUM(quantity * price) AS DECIMAL(20,2)) AS total_revenue FROM l GROUP BY 1),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY total_sold DESC, id) AS INT) AS position FROM u)
SELECT r.position, r.id, p.name, p.category, r.total_sold, r.total_revenue
FROM r JOIN store_products p ON p.id = r.id WHERE r.position <= 10 ORDER BY r.position
"""

LOW_STOCK_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY stock, id) AS INT) AS position, id, name, stock
FROM store_products WHERE stock <= 5
"""


def category_monthly_sales(store: Store, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Units and line revenue per calendar month and category, over paid, not cancelled or returned orders.

    Categories are compared trimmed and lower-cased, so ' Men's Fashion' and
    'men's fashion' are one category; lines of unknown products are left out.
    """
    orders = paid_orders(store).where(
        F.col("order_status").isNotNull() & ~F.col("order_status").isin("Cancelled", "Returned")
        & F.col("created_at").isNotNull()).select(F.col("id").alias("order_id"), "created_at")
    lines = store.items.select("id", "order_id", "product_id", "quantity", "price").join(
        orders, "order_id").dropDuplicates(["order_id", "id"])
    per_product = lines.groupBy(F.trunc("created_at", "month").alias("month_start"), "product_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum(F.col("quantity") * F.col("price")).alias("revenue"))
    cats = store.products.select(F.col("id").alias("product_id"),
                                 F.lower(F.trim(F.col("category"))).alias("category"))
    return per_product.join(cats, "product_id").groupBy("month_start", "category").agg(
        F.sum("units").alias("units"), X.money_sum(F.col("revenue")).cast(T.DecimalType(20, 2)).alias("revenue"))


def buyer_lifetime_value(store: Store) -> DataFrame:
    """Per buyer with a paid order: paid orders, their revenue, and the first and last paid order time."""
    return paid_orders(store).groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("paid_orders"), X.money_sum(F.col("total_price")).alias("revenue"),
        F.min("created_at").alias("first_order_at"), F.max("created_at").alias("last_order_at"))


CATEGORY_MONTHLY_SALES_SQL = """
WITH l AS (SELECT DISTINCT i.id, i.order_id, i.product_id, i.quantity, i.price, o.created_at
           FROM order_items i JOIN store_orders o ON o.id = i.order_id
           WHERE o.id IN (SELECT order_id FROM payments WHERE payment_status = 'Paid')
             AND o.order_status IS NOT NULL AND o.order_status NOT IN ('Cancelled', 'Returned')
             AND o.created_at IS NOT NULL)
SELECT CAST(date_trunc('month', l.created_at) AS DATE) AS month_start, lower(trim(p.category)) AS category,
       SUM(l.quantity)::BIGINT AS units, CAST(SUM(l.quantity * l.price) AS DECIMAL(20,2)) AS revenue
FROM l JOIN store_products p ON p.id = l.product_id GROUP BY 1, 2
"""

BUYER_LIFETIME_VALUE_SQL = f"""
SELECT buyer_id, COUNT(*) AS paid_orders, CAST(SUM(total_price) AS DECIMAL(20,2)) AS revenue,
       MIN(created_at) AS first_order_at, MAX(created_at) AS last_order_at
FROM ({PAID_ORDERS_SQL}) GROUP BY buyer_id
"""

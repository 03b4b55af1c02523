"""One-row admin reports built over a single snapshot.

Each report is one lazy plan: the paid-order base is aggregated once into all
its dated figures, each list is built as a sorted array, and the one-row parts
are joined (every part has exactly one row, so the joins cannot multiply).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions import exprs as X
from mercato.operators import sales as S
from mercato.policy import DEFAULT_POLICY, ORDER_STATUSES, Policy
from mercato.sources.store import Store


def _one_row(*parts: DataFrame) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.crossJoin(F.broadcast(part))
    return out


def _sorted_array(df: DataFrame, name: str, *fields: str) -> DataFrame:
    """All rows of a small list as one sorted array of structs (sorted by the first field)."""
    structs = F.struct(*[F.col(f) for f in fields])
    return df.agg(F.coalesce(F.array_sort(F.collect_list(structs)), F.array()).alias(name))


def _status_array(counts: DataFrame, name: str) -> DataFrame:
    rank = F.expr("CASE order_status " + " ".join(
        f"WHEN '{s}' THEN {i}" for i, s in enumerate(ORDER_STATUSES)) + " END")
    ranked = counts.withColumn("_rank", rank)
    arr = F.array_sort(F.collect_list(F.struct("_rank", "order_status", "orders")))
    return ranked.agg(F.transform(arr, lambda x: F.struct(
        x["order_status"].alias("order_status"), x["orders"].alias("orders"))).alias(name))


def _numbered(arr: Column, *fields: str) -> Column:
    return F.transform(arr, lambda x, i: F.struct(
        (i + 1).cast("int").alias("position"), *[x[f].alias(f) for f in fields]))


def dashboard(store: Store, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The admin dashboard: revenue figures, customers, statuses, trends, best sellers, stock alerts."""
    moment = X.to_datetime_value(as_of)
    month_start = dt.datetime(moment.year, moment.month, 1)
    summary = S.revenue_summary(store, moment)
    growth, label = S.growth_columns(F.col("current_month"), F.col("previous_month"))
    summary = summary.withColumn("growth_label", label)
    monthly = _sorted_array(S.monthly_sales(store), "monthly", "month_start", "label", "revenue")
    top = _sorted_array(S.top_sellers(store, policy), "top_sellers", "position", "id", "name",
                        "category", "ratings", "image_url", "total_sold")
    low = store.products.where(F.col("stock") <= policy.in_stock_above)
    low_arr = low.agg(F.array_sort(F.collect_list(F.struct("stock", "id", "name"))).alias("_low"))
    low_arr = low_arr.select(_numbered(F.coalesce(F.col("_low"), F.array()), "id", "name",
                                       "stock").alias("low_stock"))
    statuses = _status_array(S.order_status_counts(store), "status_counts")
    parts = _one_row(summary, S.customer_count(store), statuses, monthly, top, low_arr,
                     S.new_customers(store, month_start), S.subscriber_count(store))
    return parts.select(
        "total_revenue", "customers", "status_counts", "today", "yesterday", "monthly",
        "top_sellers", "current_month", "low_stock", "growth_label", "new_customers",
        "subscribers")


def parse_day(value) -> dt.date:
    """A calendar day from a date or 'YYYY-MM-DD' text; raises ValueError otherwise."""
    if value is None or value == "":
        raise ValueError("a report bound is missing")
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def sales_report(store: Store, day_from, day_to, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The range report: revenue, orders, sign-ups, statuses, daily series, top products, returns.

    Raises ValueError when a bound is missing or invalid, or when from is after to.
    """
    lo, hi = parse_day(day_from), parse_day(day_to)
    if lo > hi:
        raise ValueError("the report range starts after it ends")
    end = hi + dt.timedelta(days=1)
    bounds = store.orders.sparkSession.range(1).select(
        X.date_lit(lo).alias("from_day"), X.date_lit(hi).alias("to_day"))
    daily = _sorted_array(S.daily_sales(store, lo, hi), "daily", "day", "label", "revenue")
    top = _sorted_array(S.range_top_products(store, lo, hi, policy), "top_products", "position",
                        "id", "name", "category", "total_sold", "total_revenue")
    statuses = _status_array(S.order_status_counts(store, lo, hi), "status_counts")
    returns = S.return_stats(store, lo, hi).select(
        F.col("total").alias("returns_total"), F.col("pending").alias("returns_pending"),
        F.col("approved").alias("returns_approved"), F.col("rejected").alias("returns_rejected"))
    parts = _one_row(bounds, S.range_revenue(store, lo, hi), S.range_order_count(store, lo, hi),
                     S.new_customers(store, lo, end), statuses, daily, top, returns)
    return parts.select(
        "from_day", "to_day", "revenue", "orders", "new_customers", "status_counts", "daily",
        "top_products", "returns_total", "returns_pending", "returns_approved",
        "returns_rejected")

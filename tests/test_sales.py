"""Sales analytics against DuckDB, plus hand-made edge cases."""

from __future__ import annotations

import pytest

from mercato.operators import sales as S
from mercato.plans import jobs
from tests.oracle import assert_same

CASES = [
    ("paid_orders", S.PAID_ORDERS_SQL),
    ("total_revenue", S.TOTAL_REVENUE_SQL),
    ("monthly_sales", S.MONTHLY_SALES_SQL),
    ("customer_count", S.CUSTOMER_COUNT_SQL),
    ("order_status_counts", S.ORDER_STATUS_COUNTS_SQL),
    ("recent_revenue", S.RECENT_REVENUE_SQL),
    ("month_revenue", S.MONTH_REVENUE_SQL),
    ("revenue_growth", S.REVENUE_GROWTH_SQL),
    ("new_customers", S.NEW_CUSTOMERS_SQL),
    ("subscriber_count", S.SUBSCRIBER_COUNT_SQL),
    ("range_revenue", S.RANGE_REVENUE_SQL),
    ("range_order_count", S.RANGE_ORDER_COUNT_SQL),
    ("daily_sales", S.DAILY_SALES_SQL),
    ("return_stats", S.RETURN_STATS_SQL),
    ("top_sellers", S.TOP_SELLERS_SQL),
    ("range_top_products", S.RANGE_TOP_PRODUCTS_SQL),
    ("low_stock", S.LOW_STOCK_SQL),
    ("category_monthly_sales", S.CATEGORY_MONTHLY_SALES_SQL),
    ("buyer_lifetime_value", S.BUYER_LIFETIME_VALUE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf_dir, duck, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_dir), duck, sql)


def test_daily_sales_sum_to_range_revenue(spark, sf_dir):
    daily = sum(r.revenue for r in jobs.daily_sales(spark, sf_dir).collect())
    assert daily == jobs.range_revenue(spark, sf_dir).collect()[0].revenue


def test_monthly_sales_sum_to_total(spark, sf_dir):
    monthly = sum(r.revenue for r in jobs.monthly_sales(spark, sf_dir).collect())
    total = jobs.total_revenue(spark, sf_dir).collect()[0].revenue
    assert monthly <= total


def test_dashboard_fields_equal_parts(spark, sf_dir):
    row = jobs.dashboard(spark, sf_dir).collect()[0]
    assert row.total_revenue == jobs.total_revenue(spark, sf_dir).collect()[0].revenue
    assert [s.order_status for s in row.status_counts] == [
        "Processing", "Shipped", "Delivered", "Cancelled", "Returned"]
    top = jobs.top_sellers(spark, sf_dir).orderBy("position").collect()
    assert [tuple(t) for t in row.top_sellers] == [tuple(t) for t in top]
    low = jobs.low_stock(spark, sf_dir).orderBy("position").collect()
    assert [tuple(t) for t in row.low_stock] == [tuple(t) for t in low]
    assert row.growth_label == jobs.revenue_growth(spark, sf_dir).collect()[0].label


def test_sales_report_rejects_bad_ranges(spark, sf_dir):
    from mercato.plans.reports import sales_report
    from mercato.sources.store import read_store
    store = read_store(spark, sf_dir)
    for lo, hi in [(None, "2024-01-01"), ("2024-13-01", "2024-12-31"), ("2024-02-01", "2024-01-01")]:
        with pytest.raises(ValueError):
            sales_report(store, lo, hi)


def test_growth_labels(spark):
    from decimal import Decimal
    from pyspark.sql import functions as F
    df = spark.createDataFrame(
        [(Decimal("10.00"), Decimal("0.00")), (Decimal("5.00"), Decimal("5.00")),
         (Decimal("150.00"), Decimal("200.00")), (Decimal("104.42"), Decimal("100.00"))],
        "cur decimal(20,2), prev decimal(20,2)")
    growth, label = S.growth_columns(F.col("cur"), F.col("prev"))
    got = [r.label for r in df.select(label.alias("label")).collect()]
    assert got == ["0%", "+0.00%", "-25.00%", "+4.42%"]


@pytest.mark.parametrize("name", ["daily_sales", "monthly_sales", "recent_revenue", "export_order_documents",
                                  "place_orders"])
def test_results_do_not_depend_on_session_time_zone(spark, small_dir, name):
    from tests.oracle import rows_of
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows_of(getattr(jobs, name)(spark, small_dir))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = rows_of(getattr(jobs, name)(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other

"""Runnable jobs: each takes a session and the folder holding the store tables.

These are the entry points a scheduler calls. Each reads the tables it needs
with their declared schemas and runs one operator with the store's standard
parameters: reports are as of the extract's last second (2024-12-31 23:59:59
UTC), and range reports cover the calendar year 2024.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.json import JSON_TIMES
from mercato.operators import baskets, customers, demand
from mercato.operators import catalog as C
from mercato.operators import changes as M
from mercato.operators import checkout as K
from mercato.operators import lifecycle as L
from mercato.operators import orders as O
from mercato.operators import sales as S
from mercato.plans import reports as R
from mercato.session import run_folder
from mercato.sources.schema import REQUEST_SCHEMAS
from mercato.sources.snapshot import export_documents, run_concurrently, write_snapshot, write_table
from mercato.sources.store import read_store, read_table, table_path
from mercato.streaming import carts as SC
from mercato.streaming import orders as SO

AS_OF = "2024-12-31 23:59:59"
MONTH_START = "2024-12-01 00:00:00"
RANGE_FROM = "2024-01-01"
RANGE_TO = "2024-12-31"


def paid_orders(spark: SparkSession, folder: str) -> DataFrame:
    return S.paid_orders(read_store(spark, folder))


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return S.total_revenue(read_store(spark, folder))


def customer_count(spark: SparkSession, folder: str) -> DataFrame:
    return S.customer_count(read_store(spark, folder))


def order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return S.order_status_counts(read_store(spark, folder))


def recent_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return S.recent_revenue(read_store(spark, folder), AS_OF)


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return S.monthly_sales(read_store(spark, folder))


def month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return S.month_revenue(read_store(spark, folder), AS_OF)


def revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return S.revenue_growth(read_store(spark, folder), AS_OF)


def new_customers(spark: SparkSession, folder: str) -> DataFrame:
    return S.new_customers(read_store(spark, folder), MONTH_START)


def subscriber_count(spark: SparkSession, folder: str) -> DataFrame:
    return S.subscriber_count(read_store(spark, folder))


def range_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return S.range_revenue(read_store(spark, folder), RANGE_FROM, RANGE_TO)


def range_order_count(spark: SparkSession, folder: str) -> DataFrame:
    return S.range_order_count(read_store(spark, folder), RANGE_FROM, RANGE_TO)


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return S.daily_sales(read_store(spark, folder), RANGE_FROM, RANGE_TO)


def return_stats(spark: SparkSession, folder: str) -> DataFrame:
    return S.return_stats(read_store(spark, folder), RANGE_FROM, RANGE_TO)


def top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return S.top_sellers(read_store(spark, folder))


def range_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return S.range_top_products(read_store(spark, folder), RANGE_FROM, RANGE_TO)


def low_stock(spark: SparkSession, folder: str) -> DataFrame:
    return S.low_stock(read_store(spark, folder))


def dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return R.dashboard(read_store(spark, folder), AS_OF)


def sales_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.sales_report(read_store(spark, folder), RANGE_FROM, RANGE_TO)


# Catalog and audience reads. The storefront query is the one a shopper sends
# for in-stock cotton fashion between 1,000 and 5,000 rated 4 or more.
STOREFRONT = C.CatalogFilters(band="in-stock", price_lo=Decimal("1000.00"), price_hi=Decimal("5000.00"),
                              category="fashion", min_rating=Decimal("4.00"), text="cotton")
SHELF_AS_OF = "2025-01-01 00:00:00"


def filter_availability(spark: SparkSession, folder: str) -> DataFrame:
    return C.filter_availability(read_store(spark, folder).products)


def filter_price(spark: SparkSession, folder: str) -> DataFrame:
    return C.filter_price(read_store(spark, folder).products, STOREFRONT.price_lo, STOREFRONT.price_hi)


def filter_category(spark: SparkSession, folder: str) -> DataFrame:
    return C.filter_category(read_store(spark, folder).products, STOREFRONT.category)


def filter_rating(spark: SparkSession, folder: str) -> DataFrame:
    return C.filter_rating(read_store(spark, folder).products, STOREFRONT.min_rating)


def filter_text(spark: SparkSession, folder: str) -> DataFrame:
    return C.filter_text(read_store(spark, folder).products, STOREFRONT.text)


def catalog_count(spark: SparkSession, folder: str) -> DataFrame:
    return C.catalog_count(read_store(spark, folder).products, STOREFRONT)


def catalog_page(spark: SparkSession, folder: str) -> DataFrame:
    return C.catalog_page(read_store(spark, folder), STOREFRONT, page=2, limit=10)


def with_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    store = read_store(spark, folder)
    return C.with_review_counts(store.products.select("id"), store.reviews)


def new_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return C.new_arrivals(read_store(spark, folder), SHELF_AS_OF)


def top_rated(spark: SparkSession, folder: str) -> DataFrame:
    return C.top_rated(read_store(spark, folder))


def product_details(spark: SparkSession, folder: str) -> DataFrame:
    return C.product_details(read_store(spark, folder))


def product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute every rating and write the refreshed catalog; returns (id, ratings)."""
    store = read_store(spark, folder)
    out = run_folder(spark, "product_ratings")
    refreshed = C.refresh_ratings(store.products, store.reviews)
    written = write_snapshot(spark, out, {"store_products": refreshed})
    return spark.read.parquet(written["store_products"]).select("id", "ratings")


def verified_purchases(spark: SparkSession, folder: str) -> DataFrame:
    store = read_store(spark, folder)
    return C.verified_purchases(store, store.reviews.select("user_id", "product_id"))


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return C.user_profiles(read_store(spark, folder).users)


def customer_page(spark: SparkSession, folder: str) -> DataFrame:
    return C.customer_page(read_store(spark, folder), page=1)


def inbox(spark: SparkSession, folder: str) -> DataFrame:
    return C.inbox(read_store(spark, folder))


def subscriber_list(spark: SparkSession, folder: str) -> DataFrame:
    return C.subscriber_list(read_store(spark, folder))


def inbox_counts(spark: SparkSession, folder: str) -> DataFrame:
    return C.inbox_counts(read_store(spark, folder))


# Order documents and return lists. The buyers asking are those with checkout
# carts; the order lookups are the (order, buyer) pairs of return requests.


def order_details(spark: SparkSession, folder: str) -> DataFrame:
    store = read_store(spark, folder)
    return O.order_details(store, store.returns.select("order_id", "buyer_id"))


def buyer_orders(spark: SparkSession, folder: str) -> DataFrame:
    return O.buyer_orders(read_store(spark, folder), read_table(spark, folder, "carts"))


def all_orders(spark: SparkSession, folder: str) -> DataFrame:
    return O.all_orders(read_store(spark, folder))


def buyer_returns(spark: SparkSession, folder: str) -> DataFrame:
    return O.buyer_returns(read_store(spark, folder), read_table(spark, folder, "carts"))


def return_queue(spark: SparkSession, folder: str) -> DataFrame:
    return O.return_queue(read_store(spark, folder))


def export_order_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every order as a JSON document (nulls and [] kept); returns (order_id, document)."""
    out = run_folder(spark, "order_documents")
    docs = O.all_orders(read_store(spark, folder))
    body = docs.withColumnRenamed("order_id", "id")
    export_documents(body, f"{out}/documents")
    written = spark.read.schema(body.schema).options(**JSON_TIMES).json(f"{out}/documents")
    return O.order_json(written.withColumnRenamed("id", "order_id"))


# Checkout over the carts table.


def validate_carts(spark: SparkSession, folder: str) -> DataFrame:
    return K.validate_carts(read_table(spark, folder, "carts"), read_store(spark, folder).products)


def price_carts(spark: SparkSession, folder: str) -> DataFrame:
    return K.price_carts(read_table(spark, folder, "carts"), read_store(spark, folder).products)


def place_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Place every valid cart: write new orders, lines, shipping rows and Pending payments."""
    store = read_store(spark, folder)
    result = K.place_orders(read_table(spark, folder, "carts"), store.products)
    out = run_folder(spark, "place_orders")
    run_concurrently({
        "outcomes": lambda: write_table(result.outcomes, out, "outcomes"),
        "created": lambda: write_snapshot(spark, f"{out}/created", {
            "store_orders": result.orders, "order_items": result.lines,
            "shipping_info": result.shipping, "payments": result.payments}),
    })
    return spark.read.parquet(table_path(out, "outcomes"))


# Order lifecycle over the callback and action log.


def _replay_staged(spark: SparkSession, store, events: DataFrame, kinds, out: str, arrival_order: bool = False):
    """Fold once into the run folder, then derive every result from the written fold."""
    tied, folded = L.fold_events(store, events, kinds, arrival_order)
    write_table(tied, out, "tied_events")
    write_table(folded, out, "folded_orders")
    return L.replay_result(store, spark.read.parquet(table_path(out, "tied_events")),
                           spark.read.parquet(table_path(out, "folded_orders")))


def _lifecycle(spark: SparkSession, folder: str, kinds, job: str):
    store = read_store(spark, folder)
    out = run_folder(spark, job)
    result = _replay_staged(spark, store, read_table(spark, folder, "order_events"), kinds, out)
    after = L.next_snapshot(store, result)
    run_concurrently({
        "outcomes": lambda: write_table(result.outcomes, out, "outcomes"),
        "store": lambda: write_snapshot(spark, f"{out}/store", {
            t: after[t] for t in ("store_orders", "payments", "return_requests")}),
        "movements": lambda: write_table(result.movements, out, "stock_movements"),
    })
    return spark.read.parquet(table_path(out, "outcomes")), out


def settle_payments(spark: SparkSession, folder: str) -> DataFrame:
    outcomes, _ = _lifecycle(spark, folder, ("success",), "settle_payments")
    return outcomes.select("seq", "order_id", "outcome")


def abort_payments(spark: SparkSession, folder: str) -> DataFrame:
    outcomes, _ = _lifecycle(spark, folder, ("fail", "cancel"), "abort_payments")
    return outcomes.select("seq", "order_id", "outcome", "payment_status")


def apply_payment_notices(spark: SparkSession, folder: str) -> DataFrame:
    outcomes, _ = _lifecycle(spark, folder, ("ipn",), "apply_payment_notices")
    return outcomes.select("seq", "order_id", "outcome")


def change_order_status(spark: SparkSession, folder: str) -> DataFrame:
    outcomes, _ = _lifecycle(spark, folder, ("set_status",), "change_order_status")
    return outcomes.select("seq", F.col("event_order_id").alias("order_id"), "outcome", "order_status",
                           "payment_status")


def request_returns(spark: SparkSession, folder: str) -> DataFrame:
    outcomes, _ = _lifecycle(spark, folder, ("return_request",), "request_returns")
    return outcomes.select("seq", F.col("event_order_id").alias("order_id"), "outcome")


def resolve_returns(spark: SparkSession, folder: str) -> DataFrame:
    outcomes, _ = _lifecycle(spark, folder, ("return_approve", "return_reject"), "resolve_returns")
    return outcomes.select("seq", "return_id", "outcome", F.col("return_status").alias("status"))


def replay_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the whole log; write outcomes, movements, the next snapshot and the catalog's new stock."""
    store = read_store(spark, folder)
    out = run_folder(spark, "replay_order_events")
    result = _replay_staged(spark, store, read_table(spark, folder, "order_events"), L.ALL_KINDS, out)
    run_concurrently({
        "outcomes": lambda: write_table(result.outcomes, out, "outcomes"),
        "movements": lambda: write_table(result.movements, out, "stock_movements"),
        "final": lambda: write_table(result.final, out, "final_state"),
    })
    moves = spark.read.parquet(table_path(out, "stock_movements"))
    replay_order = [F.col("ts"), F.col("seq"), F.col("line_id")]
    ledger = L.stock_ledger(store.products, moves, replay_order)
    after = L.next_snapshot(store, result).replace(
        store_products=L.final_stock(store.products, ledger, replay_order))
    write_snapshot(spark, f"{out}/store", {t: after[t] for t in (
        "store_orders", "payments", "return_requests", "store_products")})
    return spark.read.parquet(table_path(out, "final_state")).select(
        "order_id", "order_status", "payment_status", "paid_at", "return_status")


# Continuous jobs, run over every file available now.


def _file_or_folder(folder: str, name: str) -> str:
    """A table's path for a stream. As a pattern, it finds both a single file and a folder of part files."""
    return table_path(folder, name)[:-1] + "[t]"


def _write_next_store(spark: SparkSession, store, results: DataFrame, out: str) -> None:
    after = SO.next_store(store, results)
    write_snapshot(spark, f"{out}/store", {t: after[t] for t in ("store_orders", "payments", "return_requests", "store_products")})


def stream_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the event log as a stream and write the next snapshot; returns each touched order's state after its last event."""
    store = read_store(spark, folder)
    out = run_folder(spark, "stream_order_events")
    events = spark.readStream.schema(REQUEST_SCHEMAS["order_events"]).parquet(_file_or_folder(folder, "order_events"))
    results = SO.apply_log(spark, SO.as_order_log(events), store, out)
    _write_next_store(spark, store, results, out)
    return SO.final_states(results)


def run_order_log(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the order log as a stream, with the payments and returns that it opens, and write the next snapshot; returns every event's outcome."""
    store = read_store(spark, folder)
    out = run_folder(spark, "run_order_log")
    events = spark.readStream.schema(REQUEST_SCHEMAS["order_log"]).parquet(_file_or_folder(folder, "order_log"))
    results = SO.apply_log(spark, events, store, out)
    _write_next_store(spark, store, results, out)
    return SO.outcomes(results)


def stream_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Place carts as a stream against the catalog read at start; returns every cart's outcome."""
    products = read_store(spark, folder).products
    out = run_folder(spark, "stream_carts")
    carts = spark.readStream.schema(REQUEST_SCHEMAS["carts"]).parquet(_file_or_folder(folder, "carts"))
    return SC.place_arriving(spark, carts, products, out)["outcomes"]


def category_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return S.category_monthly_sales(read_store(spark, folder))


def buyer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return S.buyer_lifetime_value(read_store(spark, folder))


def match_verifications(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of every one-time code and reset token that came back."""
    issued, attempts = M.name_accounts(read_table(spark, folder, "issued_codes"), read_table(spark, folder, "code_attempts"))
    return M.match_verifications(issued, attempts)


def also_bought(spark: SparkSession, folder: str) -> DataFrame:
    """The "customers also bought" shelf of every product."""
    return baskets.also_bought(read_store(spark, folder))


def resolve_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Which accounts belong to the same person."""
    return customers.resolve_customers(read_store(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cohort_retention(read_store(spark, folder))


def reconcile_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly money check of all stored order totals."""
    return O.reconcile_orders(read_store(spark, folder))


def restock_plan(spark: SparkSession, folder: str) -> DataFrame:
    """What to order for the month after the extract, with the forecasts of the six months before it."""
    return demand.restock_plan(read_store(spark, folder), "2025-01-01")

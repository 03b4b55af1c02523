"""Catalog and audience reads against DuckDB, plus hand-made edge cases."""

from __future__ import annotations

from decimal import Decimal

import pytest

from mercato.operators import catalog as C
from mercato.plans import jobs
from tests.oracle import assert_same

CASES = [
    ("filter_availability", C.FILTER_AVAILABILITY_SQL),
    ("filter_price", C.FILTER_PRICE_SQL),
    ("filter_category", C.FILTER_CATEGORY_SQL),
    ("filter_rating", C.FILTER_RATING_SQL),
    ("filter_text", C.FILTER_TEXT_SQL),
    ("catalog_count", C.CATALOG_COUNT_SQL),
    ("catalog_page", C.CATALOG_PAGE_SQL),
    ("with_review_counts", C.WITH_REVIEW_COUNTS_SQL),
    ("new_arrivals", C.NEW_ARRIVALS_SQL),
    ("top_rated", C.TOP_RATED_SQL),
    ("product_ratings", C.PRODUCT_RATINGS_SQL),
    ("verified_purchases", C.VERIFIED_PURCHASES_SQL),
    ("user_profiles", C.USER_PROFILES_SQL),
    ("customer_page", C.CUSTOMER_PAGE_SQL),
    ("inbox", C.INBOX_SQL),
    ("subscriber_list", C.SUBSCRIBER_LIST_SQL),
    ("inbox_counts", C.INBOX_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf_dir, duck, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_dir), duck, sql)


def test_bands_and_low_stock_edges(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 5), (4, 6), (5, -1)], "id bigint, stock int")
    got = {r.id: r.band for r in C.filter_availability(df).collect()}
    assert got == {1: "out-of-stock", 2: "limited-stock", 3: "limited-stock", 4: "in-stock", 5: None}


def test_mean_rounds_half_up(spark):
    products = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    reviews = spark.createDataFrame(
        [(1, Decimal("4")), (1, Decimal("5")), (1, Decimal("5")), (2, Decimal("4.125")),
         (2, Decimal("4.125"))], "product_id bigint, rating decimal(3,2)")
    got = {r.id: r.ratings for r in C.product_ratings(products, reviews).collect()}
    assert got == {1: Decimal("4.67"), 2: Decimal("4.13"), 3: None}


def test_wildcards_in_filters(spark):
    df = spark.createDataFrame([(1, " Men's Fashion"), (2, "fa_hion"), (3, "toys"), (4, None)],
                               "id bigint, category string")
    assert sorted(r.id for r in C.filter_category(df, "FASHION").collect()) == [1]
    assert sorted(r.id for r in C.filter_category(df, "fa_hion").collect()) == [1, 2]
    assert sorted(r.id for r in C.filter_category(df, "%").collect()) == [1, 2, 3]


def test_product_details_nesting(spark, sf_dir, duck):
    rows = {r.id: r for r in jobs.product_details(spark, sf_dir).collect()}
    products = duck.execute("SELECT COUNT(*) FROM store_products").fetchall()[0][0]
    assert len(rows) == products
    counts = dict(duck.execute("SELECT product_id, COUNT(*) FROM product_reviews GROUP BY 1").fetchall())
    for pid, row in rows.items():
        assert len(row.reviews) == counts.get(pid, 0)
        ids = [r.review_id for r in row.reviews]
        assert ids == sorted(ids)
    users = dict(duck.execute("SELECT id, name FROM store_users").fetchall())
    for row in rows.values():
        for review in row.reviews:
            assert review.reviewer.name == users.get(review.reviewer.id) or review.reviewer.id is None


def test_page_fallbacks(spark, sf_dir):
    from mercato.sources.store import read_store
    store = read_store(spark, sf_dir)
    first = C.catalog_page(store, C.CatalogFilters(), page="x", limit=0).collect()
    assert [r.position for r in first] == list(range(1, 11))


def test_positions_across_partitions(spark):
    import random
    from pyspark.sql import functions as F
    from mercato.functions.ranking import positions
    rng = random.Random(3)
    rows = [(i, rng.choice([None, rng.randint(0, 50)])) for i in range(5000)]
    df = spark.createDataFrame(rows, "id bigint, k int").repartition(13)
    got = {r.id: r.position for r in positions(df, [F.col("k").desc_nulls_first(), F.col("id").asc()]).collect()}
    order = sorted(rows, key=lambda r: (r[1] is not None, -(r[1] or 0), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}

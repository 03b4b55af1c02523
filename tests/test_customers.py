"""People behind accounts, cohorts, companions of products, order totals and forecasts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from mercato.operators import baskets, customers, demand, orders
from mercato.sources.store import Store, read_store
from tests.made import made_store
from tests.oracle import assert_same


def people(store: Store) -> dict[int, tuple[int, int]]:
    return {r.user_id: (r.person_id, r.accounts) for r in customers.resolve_customers(store).collect()}


def test_contacts_that_link_accounts(spark):
    # Made-up accounts: one address in two forms, one phone with and without a country code, a phone known from shipping, and short numbers.
    users = [dict(id=1, email=" Ann@X.io ", phone="+88 01712-345678"), dict(id=2, email="ann@x.io"), dict(id=3, email="c@x.io", phone="01712345678"),
             dict(id=4, email="d@x.io"), dict(id=5, email="", phone="12345"), dict(id=6, email=" ", phone="12345"), dict(id=7, email="g@x.io", phone="٠١٧١٢٣٤٥٦٧٨")]
    sold = [dict(id=10, buyer_id=4), dict(id=11, buyer_id=99), dict(id=12, buyer_id=4)]
    shipped = [dict(id=i, order_id=i, phone="8801712345678") for i in (10, 11, 12)]
    found = people(made_store(spark, store_users=users, store_orders=sold, shipping_info=shipped))
    assert found == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 1), 7: (7, 1)}


def test_a_long_chain_and_a_shared_phone(spark):
    rng = random.Random(1)
    ids = rng.sample(range(1, 100_000), 1000)
    phone = lambda i: f"017{i:08d}"
    # Each made-up account shares its phone with the one before and its address with the one after.
    chain = [dict(id=user, email=f"{(i + 1) // 2}@x.io", phone=phone(i // 2)) for i, user in enumerate(ids)]
    crowd = [dict(id=200_000 + i, email=f"crowd{i}@x.io", phone="01999999999") for i in range(3000)]
    found = people(made_store(spark, store_users=chain + crowd))
    assert all(found[user] == (min(ids), 1000) for user in ids)
    assert all(found[user["id"]] == (200_000, 3000) for user in crowd)


def test_people_match_a_plain_union(spark, sf_dir, duck):
    found = people(read_store(spark, sf_dir))
    rows = duck.execute("""SELECT id, email, phone FROM store_users UNION ALL
                           SELECT o.buyer_id, NULL, s.phone FROM shipping_info s JOIN store_orders o ON o.id = s.order_id""").fetchall()
    parent = {user: user for user in found}

    def root(user):
        while parent[user] != user:
            user = parent[user] = parent[parent[user]]
        return user

    seen: dict = {}
    for user, email, phone in rows:
        digits = "".join(c for c in phone or "" if c in "0123456789")
        for key in ((email or "").strip("\ufeff\xa0 \t\r\n\x0b\x0c").lower(), digits[-11:] if len(digits) >= 11 else ""):
            if key and user in parent:
                a, b = sorted((root(user), root(seen.setdefault(key, user))))
                parent[b] = a
    sizes = Counter(map(root, parent))
    assert found == {user: (root(user), sizes[root(user)]) for user in parent}


def test_cohorts(spark, sf_dir, duck):
    store = read_store(spark, sf_dir)
    assert_same(customers.cohort_retention(store), duck, customers.COHORT_RETENTION_SQL)
    grid = customers.cohort_retention(store).collect()
    assert all(r.buyers == r.cohort_size for r in grid if r.months_since == 0)
    total = duck.execute("SELECT SUM(total_price) FROM store_orders WHERE created_at IS NOT NULL AND id IN (SELECT order_id FROM payments WHERE payment_status = 'Paid')").fetchone()[0]
    assert sum(r.revenue for r in grid) == total


def test_companions(spark, sf_dir, duck):
    assert_same(baskets.also_bought(read_store(spark, sf_dir)), duck, baskets.ALSO_BOUGHT_SQL)


def test_pairs_of_large_orders_are_shared_out(spark):
    rng = random.Random(2)
    held = {(order, product) for order, size in enumerate([60, 1, 2, 45, 30]) for product in rng.sample(range(80), size)}
    pairs = baskets.pair_counts(spark.createDataFrame(sorted(held), "order_id long, product_id long"), block=7)
    expected = Counter(pair for order in range(5) for pair in combinations(sorted(p for o, p in held if o == order), 2))
    assert {(r.a, r.b): r.n for r in pairs.collect()} == expected


def test_order_totals(spark, sf_dir, duck):
    assert_same(orders.reconcile_orders(read_store(spark, sf_dir)), duck, orders.RECONCILE_ORDERS_SQL)
    money = Decimal
    made = [dict(id=i, total_price=money(total), tax_price=money("1.00"), shipping_price=money("0.50")) for i, total in enumerate(["22.00", "21.00", "2.00", "3.00"])]
    # Order 0 has a line twice and one of negative quantity, 1 the same lines and a wrong total; 2 and 3 have no lines.
    lines = [dict(id=order * 10 + line, order_id=order, quantity=quantity, price=money("10.00")) for order in (0, 1) for line, quantity in ((1, 2), (1, 2), (2, -4))]
    store = made_store(spark, store_orders=made, order_items=lines, payments=[dict(id=1, order_id=1, payment_status="Paid")])
    assert sorted(tuple(r) for r in orders.reconcile_orders(store).collect()) == [
        (1, money("21.00"), money("22.00"), money("-1.00"), "Paid"), (3, money("3.00"), money("2.00"), money("1.00"), None)]


@pytest.fixture(scope="module")
def plan(spark, sf_dir):
    return demand.restock_plan(read_store(spark, sf_dir), "2025-01-01").collect()


def test_forecasts_beat_the_mean_of_three_months(plan, duck):
    sold = Counter()
    for product, month, units in duck.execute("""
            SELECT product_id, CAST(date_trunc('month', o.created_at) AS DATE), SUM(quantity)::BIGINT FROM (SELECT DISTINCT * FROM order_items WHERE quantity > 0) i
            JOIN store_orders o ON o.id = i.order_id WHERE o.order_status NOT IN ('Cancelled', 'Returned')
            AND o.id IN (SELECT order_id FROM payments WHERE payment_status = 'Paid') GROUP BY 1, 2""").fetchall():
        sold[product, month.year * 12 + month.month] = units
    own = plain = 0
    for r in plan:
        at = r.month.year * 12 + r.month.month
        if r.month < dt.date(2025, 1, 1):
            assert r.units == sold[r.product_id, at] and r.to_order is None
            own += abs(r.forecast - r.units)
            plain += abs(sum(sold[r.product_id, at - back] for back in (1, 2, 3)) / 3 - r.units)
    assert own < plain
    assert len(plan) == 7 * duck.execute("SELECT COUNT(*) FROM store_products").fetchone()[0]


def test_orders_cover_the_forecast(plan, duck):
    stock = dict(duck.execute("SELECT id, stock FROM store_products").fetchall())
    ahead = [r for r in plan if r.month == dt.date(2025, 1, 1)]
    assert all(r.units is None and max(stock[r.product_id], 0) + r.to_order >= r.forecast - 1e-6 for r in ahead)
    assert all(r.to_order == 0 or r.to_order - 1 + max(stock[r.product_id], 0) < r.forecast for r in ahead)


def test_forecasts_use_earlier_months_only(spark):
    sales = spark.createDataFrame([(1, dt.date(2024, month, 1), month) for month in range(1, 9)], "product_id long, month date, units long")
    cut = lambda last: {r.month: r.forecast for r in demand.forecast_units(sales.where(F.col("month") < F.lit(last)), dt.date(2024, 5, 1), last).collect()}
    assert cut(dt.date(2024, 9, 1))[dt.date(2024, 6, 1)] == cut(dt.date(2024, 6, 1))[dt.date(2024, 6, 1)]

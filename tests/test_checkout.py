"""Checkout: validation and pricing against DuckDB, placement invariants, edge cases."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.operators import checkout as K
from mercato.plans import jobs
from mercato.sources.schema import RAW_SCHEMAS, REQUEST_SCHEMAS
from mercato.sources.store import read_store, read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("name,sql", [("validate_carts", K.VALIDATE_CARTS_SQL),
                                      ("price_carts", K.PRICE_CARTS_SQL)])
def test_matches_duckdb(spark, sf_dir, duck, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_dir), duck, sql)


def test_price_thresholds(spark):
    df = spark.createDataFrame([(Decimal("5000.00"),), (Decimal("5000.01"),), (Decimal("10.00"),)],
                               "subtotal decimal(20,2)")
    cols = K.price_columns(F.col("subtotal"))
    got = [r.total_price for r in df.select(cols["total_price"].alias("total_price")).collect()]
    assert got == [Decimal("5350.00"), Decimal("5250.00"), Decimal("111.00")]


def _products(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["store_products"])


def _cart(seq, cart_id, items, **kw):
    base = dict(full_name="A B", state="S", city="C", address="1 Road", zip_code="1200", phone_number="01711111111",
                payment_method="COD")
    base.update(kw)
    return (cart_id, seq, None, 7, base["full_name"], base["state"], base["city"], base["address"],
            base["zip_code"], base["phone_number"], base["payment_method"], items)


def test_outcome_order_and_unit_prices(spark):
    products = _products(spark, [
        (1, "Bolt", "d", Decimal("1000.00"), Decimal("900.00"), "c", None, None, None, 5, 1, None),
        (2, "Nut", "d", Decimal("900.00"), Decimal("1200.00"), "c", None, None, None, 5, 1, None)])
    carts = spark.createDataFrame([
        _cart(1, 1, [(1, 3, None, None), (1, 3, None, None)]),
        _cart(2, 2, [(1, 1, None, None)], address="  "),
        _cart(3, 3, []),
        _cart(4, 4, [(1, 0, None, None), (9, 1, None, None)]),
        _cart(5, 5, [(1, 0, None, None)]),
        _cart(6, 6, [(2, 9, None, None), (9, 1, None, None)]),
        _cart(7, 7, [(2, 1, None, None)]),
    ], REQUEST_SCHEMAS["carts"])
    got = {r.seq: r.outcome for r in K.validate_carts(carts, products).collect()}
    assert got == {1: "ok", 2: "missing_address", 3: "empty_cart", 4: "unknown_product", 5: "bad_quantity",
                   6: "insufficient_stock", 7: "ok"}
    prices = {r.seq: r.subtotal for r in K.price_carts(carts, products).collect()}
    assert prices == {1: Decimal("5400.00"), 7: Decimal("900.00")}


def test_placement_is_stable_and_consistent(spark, sf_dir):
    store = read_store(spark, sf_dir)
    carts = read_table(spark, sf_dir, "carts")
    first = K.place_orders(carts, store.products)
    second = K.place_orders(carts, store.products)
    a = {r.seq: r.order_id for r in first.outcomes.collect()}
    b = {r.seq: r.order_id for r in second.outcomes.collect()}
    assert a == b
    ok = [r for r in first.outcomes.collect() if r.outcome == "ok"]
    assert len({r.order_id for r in ok}) == len(ok) == first.orders.count()
    dups = carts.groupBy("cart_id").count().where("count > 1").agg(F.sum(F.col("count") - 1)).collect()[0][0]
    assert sum(1 for r in first.outcomes.collect() if r.outcome == "duplicate") == dups
    lines = first.lines.count()
    expected_lines = carts.join(first.outcomes.where("outcome = 'ok'").select("seq"), "seq").select(
        F.sum(F.size("items"))).collect()[0][0]
    assert lines == expected_lines
    assert first.lines.select("id").distinct().count() == lines
    for p in first.payments.collect():
        if p.payment_type == "Cash On Delivery":
            assert p.payment_intent_id == f"cod_{p.order_id}"
        else:
            assert p.payment_intent_id.startswith(f"tran_{p.order_id}_")


def test_lines_of_large_cart_numbers_get_their_own_ids(spark):
    products = _products(spark, [(1, "Bolt", "d", Decimal("1000.00"), None, "c", None, None, None, 5, 1, None)])
    seqs = [1, 2, 7 * 2**40 - 1, 7 * 2**40, 10**14, 10**14 + 1, 2**52]
    carts = spark.createDataFrame([_cart(seq, seq, [(1, 1, None, None)] * 17) for seq in seqs], REQUEST_SCHEMAS["carts"])
    placed = K.place_orders(carts, products)
    assert placed.orders.count() == len(seqs)
    assert placed.lines.select("id").distinct().count() == placed.lines.count() == 17 * len(seqs)

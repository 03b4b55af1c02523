"""Requests of rows made up for the tests: reviews, large carts, payments, codes and failing model calls."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from mercato.operators import checkout
from mercato.sources.schema import REQUEST_SCHEMAS
from mercato.sources.store import read_table
from tests.made import made_store

DAY = dt.datetime(2024, 5, 1)


def test_large_orders_keep_their_totals_and_line_ids(spark):
    store = made_store(spark, store_products=[dict(id=5, name="Ring", price=Decimal("90000000.00"), stock=10)])
    address = ["a"] * 6
    carts = [(1, 1, DAY, 7, *address, "Online", [(5, 2, None, None)]), (2, 2, DAY, 7, *address, "COD", [(5, 1, None, None)] * 70_000)]
    placed = checkout.place_orders(spark.createDataFrame(carts, REQUEST_SCHEMAS["carts"]), store.products)
    totals = {r.seq: (r.order_id, r.total_price) for r in placed.outcomes.collect()}
    assert totals[1][1] == 189_000_000 and {r.id: r.total_price for r in placed.orders.collect()} == dict(totals.values())
    assert placed.lines.select("id").distinct().count() == 70_001


def test_opened_payments_name_the_intent_that_the_gateway_sends_back(spark):
    store = made_store(spark, store_orders=[dict(id=3, buyer_id=7)])
    asked = spark.createDataFrame([(1, 3, 7, Decimal(5))], "seq long, order_id long, buyer_id long, total_amount decimal(10,2)")
    _, new = checkout.open_payments(store.orders, store.payments, asked, ["seq"], "seq", DAY)
    assert [(r.payment_intent_id, r.created_at) for r in new.collect()] == [("tran_3_1714521600000", DAY)]

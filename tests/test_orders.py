"""Nested order documents and return lists against DuckDB."""

from __future__ import annotations

import json

import pytest

from mercato.operators import orders as O
from mercato.plans import jobs
from tests.oracle import assert_same

CASES = [
    ("order_details", O.ORDER_DETAILS_SQL),
    ("buyer_orders", O.BUYER_ORDERS_SQL),
    ("all_orders", O.ALL_ORDERS_SQL),
    ("buyer_returns", O.BUYER_RETURNS_SQL),
    ("return_queue", O.RETURN_QUEUE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf_dir, duck, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_dir), duck, sql)


def test_documents_keep_nulls_and_empty_lists(spark, sf_dir, duck):
    docs = {r.order_id: json.loads(r.document) for r in jobs.export_order_documents(spark, sf_dir).collect()}
    assert len(docs) == duck.execute("SELECT COUNT(DISTINCT id) FROM store_orders").fetchall()[0][0]
    keys = {"id", "buyer_id", "total_price", "tax_price", "shipping_price", "order_status", "paid_at",
            "created_at", "order_items", "shipping_info", "payment_status", "payment_intent_id"}
    for doc in docs.values():
        assert set(doc) == keys
        assert len(doc["shipping_info"]) == 7
    bare = duck.execute("SELECT id FROM store_orders WHERE id NOT IN (SELECT order_id FROM order_items)"
                        " AND id NOT IN (SELECT order_id FROM shipping_info) LIMIT 3").fetchall()
    for (oid,) in bare:
        assert docs[oid]["order_items"] == []
        assert all(v is None for v in docs[oid]["shipping_info"].values())


def test_lookup_hides_orders_of_other_buyers(spark):
    from mercato.sources.schema import RAW_SCHEMAS
    from mercato.sources.store import Store
    empty = {n: spark.createDataFrame([], s) for n, s in RAW_SCHEMAS.items()}
    orders = spark.createDataFrame([(1, 10, None, None, None, "Processing", None, None)], RAW_SCHEMAS["store_orders"])
    store = Store({**empty, "store_orders": orders})
    asks = spark.createDataFrame([(1, 10), (1, 11)], "order_id bigint, buyer_id bigint")
    rows = O.order_details(store, asks).collect()
    assert len(rows) == 1 and rows[0].order_items == []
    assert tuple(rows[0].shipping_info) == (None,) * 7


def test_exported_times_keep_microseconds(spark, small_dir):
    from mercato.plans import jobs

    documents = jobs.export_order_documents(spark, small_dir).selectExpr("order_id AS id", "get_json_object(document, '$.created_at') AS written")
    orders = spark.read.parquet(f"{small_dir}/store_orders.parquet").selectExpr("id", "date_format(created_at, \"yyyy-MM-dd'T'HH:mm:ss.SSSSSS\") AS expected")
    assert documents.count() == orders.count()
    assert documents.join(orders, "id").where("NOT written <=> expected").count() == 0

"""Streams over split files: one batch, many batches and a restart give what a sequential store would."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from mercato.operators import checkout as K
from mercato.plans import jobs
from mercato.sources.schema import REQUEST_SCHEMAS
from mercato.sources.store import STORE_TABLES, read_store, read_table
from mercato.streaming import carts as SC
from mercato.streaming import orders as SO
from tests import order_log_model
from tests.made import made_store


def feed(folder, table, name: str, parts: int, only=None) -> str:
    """Write a table's rows in seq order as ``parts`` files, oldest first; copies stay together."""
    folder.mkdir(exist_ok=True)
    table = table.sort_by("seq")
    seqs = table.column("seq").to_pylist()
    cuts = [seqs.index(seqs[len(seqs) * i // parts]) for i in range(parts)] + [len(seqs)]
    for i in range(parts) if only is None else only:
        path = folder / f"{name}-{i}.parquet"
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return str(folder)


def stream(spark, folder: str, name: str):
    return spark.readStream.schema(REQUEST_SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.mark.parametrize(("parts", "first"), [(1, None), (2, None), (5, range(2))])
def test_order_log_in_any_batches_and_after_a_restart(spark, sf_dir, duck, tmp_path, parts, first):
    log, store, out = pq.read_table(f"{sf_dir}/order_log.parquet"), read_store(spark, sf_dir), str(tmp_path / "out")
    if first is not None:
        SO.apply_log(spark, stream(spark, feed(tmp_path / "log", log, "log", parts, first), "order_log"), store, out)
    results = SO.apply_log(spark, stream(spark, feed(tmp_path / "log", log, "log", parts), "order_log"), store, out)
    expected, orders, payments, returns, stock = order_log_model.run(duck)
    assert {r.seq: tuple(r)[1:] for r in SO.outcomes(results).collect()} == expected
    assert results.count() == len(expected)
    if parts == 5:
        after = SO.next_store(store, results)
        assert {r.id: (r.order_status, r.paid_at) for r in after.orders.collect()} == {i: (o["status"], o["paid_at"]) for i, o in orders.items()}
        assert {r.order_id: (r.payment_type, r.payment_status) for r in after.payments.collect()} == {i: (p["type"], p["status"]) for i, p in payments.items()}
        assert {r.id: (r.order_id, r.status) for r in after.returns.collect()} == {i: (r["order"], r["status"]) for i, r in returns.items()}
        assert {r.id: r.stock for r in after.products.collect()} == stock


def test_events_that_name_what_the_log_opened(spark, tmp_path):
    """Made-up events on three orders: a payment opened, settled twice and aborted by its order's id, and a return that is asked for, taken and decided twice."""
    day = dt.datetime(2024, 5, 1, 12, 0, 0, 123456)
    orders = [dict(id=i, buyer_id=7, order_status="Delivered", created_at=day) for i in (1, 2, 3)]
    store = made_store(spark, store_orders=orders, payments=[dict(id=1, order_id=3, payment_type="Online", payment_status="Paid", payment_intent_id="odd name")])
    intent = "tran_1_1714564800123"
    events = [dict(kind="initiate", order_id=1, buyer_id=7), dict(kind="initiate", order_id=1, buyer_id=7, amount=5), dict(kind="success", tran_id=intent, verdict="VALID"),
              dict(kind="success", tran_id=intent, verdict="VALID"), dict(kind="fail", tran_id="1"), dict(kind="cancel", tran_id="odd name"),
              dict(kind="return_approve", return_id=50), dict(kind="return_request", order_id=2, buyer_id=7, reason="r", return_id=50),
              dict(kind="return_request", order_id=3, buyer_id=7, reason="r", return_id=50), dict(kind="return_request", order_id=3, buyer_id=7, reason="r"),
              dict(kind="return_approve", return_id=50), dict(kind="return_reject", return_id=50), dict(kind="other", order_id=1)]
    schema = REQUEST_SCHEMAS["order_log"]
    rows = [tuple({"seq": i, "ts": day, **event}.get(c) for c in schema.names) for i, event in enumerate(events)]
    log = spark.createDataFrame([(*r[:5], None if r[5] is None else Decimal(r[5]), *r[6:]) for r in rows], schema)
    log.coalesce(1).write.parquet(str(tmp_path / "log"))
    found = sorted(tuple(r)[1:] for r in SO.outcomes(SO.apply_log(spark, stream(spark, str(tmp_path / "log"), "order_log"), store, str(tmp_path / "out"))).select("seq", "seq", "order_id", "outcome").collect())
    assert found == [(0, 1, "missing_fields"), (1, 1, "ok"), (2, 1, "ok"), (3, 1, "not_pending"), (4, 1, "ok"), (5, 3, "ok"), (6, None, "not_found"), (7, 2, "ok"),
                     (8, 3, "constraint"), (9, 3, "constraint"), (10, 2, "ok"), (11, 2, "not_pending"), (12, None, "ignored")]


def test_cart_stream_equals_batch_checkout(spark, sf_dir, tmp_path):
    carts, products = pq.read_table(f"{sf_dir}/carts.parquet"), read_store(spark, sf_dir).products
    out = str(tmp_path / "out")
    SC.place_arriving(spark, stream(spark, feed(tmp_path / "carts", carts, "carts", 4, range(2)), "carts"), products, out)
    got = SC.place_arriving(spark, stream(spark, feed(tmp_path / "carts", carts, "carts", 4), "carts"), products, out)
    batch = K.place_orders(read_table(spark, sf_dir, "carts"), products)
    for name, expected in (("outcomes", batch.outcomes), ("store_orders", batch.orders), ("order_items", batch.lines), ("payments", batch.payments)):
        assert sorted(map(str, got[name].collect())) == sorted(map(str, expected.select(got[name].columns).collect()))


class HeldValue:
    """A value of keyed state."""

    value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_consecutive_carts_share_a_call_and_keep_their_own_submissions():
    names = REQUEST_SCHEMAS["carts"].names
    cart = lambda seq, cart_id: Row(*names, "group")(*[{"seq": seq, "cart_id": cart_id}.get(name) for name in names], 0)
    step = SC.FirstSubmissions()
    step.seen = HeldValue()
    marks = lambda *carts: [(row["seq"], row["_duplicate"]) for row in step.handleInputRows((0,), iter(carts), None)]
    assert marks(cart(3, 1), cart(1, 1), cart(2, 2)) == [(1, False), (2, False), (3, True)]
    assert marks(cart(4, 2), cart(5, 3)) == [(4, True), (5, False)]


def test_cart_stream_with_large_cart_numbers(spark, small_dir, tmp_path):
    carts = read_table(spark, small_dir, "carts").withColumn("seq", F.col("seq") + 10**14)
    carts.coalesce(1).write.parquet(str(tmp_path / "carts"))
    placed = SC.place_arriving(spark, stream(spark, str(tmp_path / "carts"), "carts"), read_store(spark, small_dir).products, str(tmp_path / "out"))
    lines = placed["order_items"]
    assert lines.select("id").distinct().count() == lines.count() > placed["store_orders"].count() > 0


def test_streams_read_tables_stored_as_folders(spark, small_dir, tmp_path):
    """A table gives the same rows from one file and from a folder of part files."""
    for table in ("carts", *STORE_TABLES):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    one, many = (sorted(map(str, jobs.stream_carts(spark, folder).select("cart_id").collect())) for folder in (small_dir, str(tmp_path)))
    assert one and one == many

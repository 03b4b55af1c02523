"""Lifecycle jobs against a sequential model, and the stock ledger against a loop."""

from __future__ import annotations

import random

import pytest
from mercato.plans import jobs
from tests import lifecycle_model as model


@pytest.mark.parametrize("name,kinds", [
    ("settle_payments", ("success",)), ("abort_payments", ("fail", "cancel")),
    ("apply_payment_notices", ("ipn",)), ("change_order_status", ("set_status",)),
    ("request_returns", ("return_request",)), ("resolve_returns", ("return_approve", "return_reject"))])
def test_single_kind_jobs(spark, sf_dir, duck, name, kinds):
    expected, _ = model.run(duck, set(kinds))
    rows = getattr(jobs, name)(spark, sf_dir).collect()
    assert {r.seq for r in rows} == set(expected)
    for r in rows:
        oid, outcome, os_, ps, rs = expected[r.seq]
        assert r.outcome == outcome, (name, r)
        if name in ("settle_payments", "abort_payments", "apply_payment_notices"):
            assert r.order_id == oid
        if name == "abort_payments":
            assert r.payment_status == ps
        if name == "change_order_status" and outcome != "not_found":
            assert (r.order_status, r.payment_status) == (os_, ps)
        if name == "resolve_returns":
            assert r.status == (rs if outcome != "not_found" else None)


def _loop(opening, moves):
    out, stock = [], opening
    for kind, qty in moves:
        stock = max(stock - qty, 0) if kind == "deduct" else stock + qty
        out.append(stock)
    return out

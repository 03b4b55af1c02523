"""A plain sequential model of a store that runs its order log, for tests.

Unlike the model of the event log, events here open payments and returns that later events name. Everything is one dictionary per table.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from tests import lifecycle_model

EPOCH = dt.datetime(1970, 1, 1)


def run(con):
    """Per seq (order_id, outcome, order_status, payment_status, return_status), the tables after the log, and each product's stock."""
    orders, payments, by_intent, _, _, _ = lifecycle_model.load(con)
    returns = {r[0]: {"order": r[1], "status": r[2]} for r in con.execute("SELECT id, order_id, status FROM return_requests").fetchall()}
    stock = dict(con.execute("SELECT id, stock FROM store_products").fetchall())
    lines = defaultdict(list)
    for order, line, product, quantity in con.execute("SELECT DISTINCT order_id, id, product_id, quantity FROM order_items ORDER BY id").fetchall():
        lines[order].append((product, quantity))
    log = con.execute("SELECT DISTINCT seq, ts, kind, order_id, buyer_id, amount, tran_id, verdict, status, return_id, reason FROM order_log ORDER BY seq").fetchall()
    results = {}

    def move(order, restore):
        for product, quantity in lines[order]:
            if product in stock:
                stock[product] = stock[product] + quantity if restore else max(stock[product] - quantity, 0)

    def one(ts, kind, order, buyer, amount, tran, verdict, status, rid, reason):
        """The outcome, and the order that it is about."""
        if kind == "initiate":
            if order is None or amount is None:
                return "missing_fields", order
            if order not in orders or buyer != orders[order]["buyer"]:
                return "not_owner", order
            if order in payments:
                return "payment_exists", order
            payments[order] = {"type": "Online", "status": "Pending"}
            by_intent[f"tran_{order}_{(ts - EPOCH) // dt.timedelta(milliseconds=1)}"] = order
            return "ok", order
        if kind in ("success", "fail", "cancel", "ipn"):
            found = by_intent.get(tran)
            others = {"fail": payments, "cancel": payments, "ipn": orders, "success": {}}[kind]
            found = found if found is not None else next((o for o in others if str(o) == tran), None)
            if kind == "ipn" and verdict != "VALID":
                return "ignored", found
            if found is None:
                return "unknown_intent" if kind == "success" else "unknown", None
            payment = payments.get(found)
            if kind in ("fail", "cancel"):
                payment["status"] = {"fail": "Failed", "cancel": "Cancelled"}[kind]
                return "ok", found
            if kind == "success":
                if payment["status"] != "Pending":
                    return "not_pending", found
                if verdict not in ("VALID", "VALIDATED"):
                    return "invalid", found
                move(found, restore=False)
            if payment:
                payment["status"] = "Paid"
            orders[found].update(status="Processing", paid_at=ts)
            return "ok", found
        if kind == "set_status":
            if order not in orders:
                return "not_found", order
            if status not in lifecycle_model.STATUSES:
                return "invalid_status", order
            payment, changed = payments.get(order, {"type": None, "status": None}), status != orders[order]["status"]
            state = (payment["type"], payment["status"])
            if changed and status == "Cancelled" and state == ("Online", "Paid"):
                payment["status"] = "Refunded"
                move(order, restore=True)
            elif changed and status == "Cancelled" and state == (lifecycle_model.COD, "Pending"):
                payment["status"] = "Cancelled"
            elif changed and status == "Delivered" and state == (lifecycle_model.COD, "Pending"):
                payment["status"], orders[order]["paid_at"] = "Paid", ts
                move(order, restore=False)
            orders[order]["status"] = status
            return "ok", order
        if kind == "return_request":
            if not reason:
                return "missing_reason", order
            if order not in orders or buyer != orders[order]["buyer"]:
                return "not_owner", order
            if orders[order]["status"] != "Delivered":
                return "not_delivered", order
            if ts > (orders[order]["paid_at"] or orders[order]["created_at"]) + dt.timedelta(days=7):
                return "window_expired", order
            if any(r["order"] == order for r in returns.values()):
                return "already_requested", order
            if rid is None or rid in returns:
                return "constraint", order
            returns[rid] = {"order": order, "status": "Pending"}
            return "ok", order
        if kind not in ("return_approve", "return_reject"):
            return "ignored", None
        if rid not in returns:
            return "not_found", None
        order = returns[rid]["order"]
        if returns[rid]["status"] != "Pending":
            return "not_pending", order
        returns[rid]["status"] = "Approved" if kind == "return_approve" else "Rejected"
        if kind == "return_approve":
            orders[order]["status"] = "Returned"
            if order in payments:
                payments[order]["status"] = "Refunded"
            move(order, restore=True)
        return "ok", order

    for seq, *event in log:
        outcome, order = one(*event)
        named = returns.get(event[8])
        results[seq] = (order, outcome, orders.get(order, {}).get("status"), payments.get(order, {}).get("status"), named and named["status"])
    return results, orders, payments, returns, stock

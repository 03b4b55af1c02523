"""A plain sequential model of the order state machine, for tests.

It reads the same tables through DuckDB and applies events one at a time in
Python, in (ts, seq) order or in seq order, exactly as a single store process
would handle callbacks and admin actions.
"""

from __future__ import annotations

import datetime as dt

STATUSES = {"Processing", "Shipped", "Delivered", "Cancelled", "Returned"}
COD = "Cash On Delivery"


def load(con, log="order_events"):
    orders = {r[0]: {"status": r[1], "paid_at": r[2], "created_at": r[3], "buyer": r[4]}
              for r in con.execute("SELECT id, order_status, paid_at, created_at, buyer_id FROM store_orders").fetchall()}
    pays = {}
    by_intent = {}
    for pid, oid, ptype, pstatus, intent in con.execute(
            "SELECT id, order_id, payment_type, payment_status, payment_intent_id FROM payments ORDER BY id").fetchall():
        pays.setdefault(oid, {"type": ptype, "status": pstatus})
        if intent is not None:
            by_intent.setdefault(intent, oid)
    rets = {}
    ret_order = {}
    for rid, oid, status, note, resolved in con.execute(
            "SELECT id, order_id, status, admin_note, resolved_at FROM return_requests ORDER BY id").fetchall():
        ret_order[rid] = oid
        rets.setdefault(oid, {"id": rid, "status": status, "note": note, "resolved": resolved})
    events = con.execute(f"""SELECT DISTINCT seq, ts, kind, order_id, tran_id, verdict, status, buyer_id, reason,
                                    description, return_id, admin_note FROM {log}""").fetchall()
    return orders, pays, by_intent, rets, ret_order, events


def tie(ev, orders, pays, by_intent, ret_order):
    seq, ts, kind, order_id, tran_id, *_rest = ev
    return_id = ev[10]
    if kind == "success":
        return by_intent.get(tran_id)
    if kind in ("fail", "cancel"):
        found = [by_intent[tran_id]] if tran_id in by_intent else []
        found += [o for o in pays if str(o) == tran_id]
        return min(found) if found else None
    if kind == "ipn":
        found = [by_intent[tran_id]] if tran_id in by_intent else []
        found += [o for o in orders if str(o) == tran_id]
        return min(found) if found else None
    if kind in ("set_status", "return_request"):
        return order_id if order_id in orders else None
    return ret_order.get(return_id)


def run(con, kinds, arrival_order: bool = False):
    """Per-event (seq -> (order_id, outcome, order_status, payment_status, return_status)) and final states."""
    orders, pays, by_intent, rets, ret_order, events = load(con)
    events = [e for e in events if e[2] in kinds]
    events.sort(key=(lambda e: e[0]) if arrival_order else (lambda e: (e[1], e[0])))
    out, touched = {}, set()
    for ev in events:
        seq, ts, kind, ev_order, tran_id, verdict, status, buyer, reason, desc, return_id, note = ev
        oid = tie(ev, orders, pays, by_intent, ret_order)
        if oid is None:
            if kind == "success":
                outcome = "unknown_intent"
            elif kind == "ipn":
                outcome = "unknown" if verdict == "VALID" else "ignored"
            elif kind in ("fail", "cancel"):
                outcome = "unknown"
            elif kind == "return_request":
                outcome = "missing_reason" if not reason else "not_owner"
            else:
                outcome = "not_found"
            out[seq] = (None, outcome, None, None, None)
            continue
        touched.add(oid)
        o = orders.get(oid)
        p = pays.get(oid)
        r = rets.get(oid)
        outcome = "ok"
        if kind == "success":
            if p is None or p["status"] != "Pending":
                outcome = "not_pending"
            elif verdict not in ("VALID", "VALIDATED"):
                outcome = "invalid"
            else:
                p["status"] = "Paid"
                if o:
                    o["status"], o["paid_at"] = "Processing", ts
        elif kind in ("fail", "cancel"):
            if p is not None:
                p["status"] = "Failed" if kind == "fail" else "Cancelled"
        elif kind == "ipn":
            if verdict != "VALID":
                outcome = "ignored"
            else:
                if p is not None:
                    p["status"] = "Paid"
                if o:
                    o["status"], o["paid_at"] = "Processing", ts
        elif kind == "set_status":
            if status not in STATUSES:
                outcome = "invalid_status"
            else:
                ptype = p["type"] if p else None
                pstat = p["status"] if p else None
                if status == "Cancelled" and o["status"] != "Cancelled":
                    if ptype == "Online" and pstat == "Paid":
                        p["status"] = "Refunded"
                    elif ptype == COD and pstat == "Pending":
                        p["status"] = "Cancelled"
                if status == "Delivered" and o["status"] != "Delivered":
                    if ptype == COD and pstat == "Pending":
                        p["status"] = "Paid"
                        o["paid_at"] = ts
                o["status"] = status
        elif kind == "return_request":
            since = o["paid_at"] or o["created_at"]
            if not reason:
                outcome = "missing_reason"
            elif buyer is None or buyer != o["buyer"]:
                outcome = "not_owner"
            elif o["status"] != "Delivered":
                outcome = "not_delivered"
            elif since is not None and ts > since + dt.timedelta(days=7):
                outcome = "window_expired"
            elif r is not None:
                outcome = "already_requested"
            else:
                rets[oid] = {"id": None, "status": "Pending", "note": None, "resolved": None}
        else:
            if r is None or r["status"] != "Pending":
                outcome = "not_pending"
            else:
                r["status"] = "Approved" if kind == "return_approve" else "Rejected"
                r["note"] = note or None
                r["resolved"] = ts
                if kind == "return_approve":
                    if o:
                        o["status"] = "Returned"
                    if p is not None:
                        p["status"] = "Refunded"
        r = rets.get(oid)
        out[seq] = (oid, outcome, o["status"] if o else None, p["status"] if p else None, r["status"] if r else None)
    final = {oid: (orders[oid]["status"], pays[oid]["status"] if oid in pays else None, orders[oid]["paid_at"],
                   rets[oid]["status"] if oid in rets else None) for oid in touched if oid in orders}
    return out, final

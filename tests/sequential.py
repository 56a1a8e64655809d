"""A call-at-a-time model of the procedures, for checking the set-based jobs.

It reads the tables with pyarrow and applies each call in request order with
plain Python, exactly as the procedures describe; it is only practical for small
tables.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq

LIMIT = Decimal("100000000.00")
ONE_DAY = dt.timedelta(days=1)


def _rows(data_dir, name):
    import os

    path = f"{data_dir}/{name}.parquet"
    if not os.path.exists(path):
        return []
    return pq.read_table(path).to_pylist()


def _client_code(r):
    if r.get("client_code") is not None:
        return r["client_code"]
    return {1: "IvanovII", 2: "PetrovAA"}.get(r["id"], f"Client_{r['id']}")


def _order_number(r):
    if r.get("order_number") is not None:
        return r["order_number"]
    return "ЗКЗ-" + str(r["id"]).rjust(9, "0")[:9] + "-23"


def _first_by_id(rows, key, value=lambda r: r):
    out = {}
    for r in sorted(rows, key=lambda r: r["id"]):
        k = key(r)
        if k is not None and k not in out:
            out[k] = value(r)
    return out


def _tod(ts):
    return ((ts.hour * 60 + ts.minute) * 60 + ts.second) * 1_000_000 + ts.microsecond


def replay(data_dir, order=lambda call: call["request_id"]):
    """Outcomes {request_id: (procedure, outcome, reservation_number, order_total)}
    and final row counts of the state tables.  Calls act by the key ``order``."""
    clients = _first_by_id(_rows(data_dir, "client"), _client_code, lambda r: r["id"])
    waiter_rows = _rows(data_dir, "waiter")
    waiters = {}
    for r in sorted(waiter_rows, key=lambda r: r["id"]):
        if r["full_name"] is not None:
            waiters.setdefault(r["full_name"], []).append(r["id"])
    table_rows = _rows(data_dir, "restaurant_table")
    tables = _first_by_id(table_rows, lambda r: r["table_number"], lambda r: (r["id"], r["seats_count"]))
    next_table = max([r["id"] for r in table_rows], default=0)
    menu = _first_by_id(_rows(data_dir, "menu"), lambda r: r["name"], lambda r: (r["id"], r["price"]))
    ing_rows = _rows(data_dir, "ingredient")
    ingredients = _first_by_id(ing_rows, lambda r: r["name"], lambda r: r["id"])
    deleted = set()
    link_rows = _rows(data_dir, "menu_ingredient")
    links = {(r["menu_id"], r["ingredient_id"]) for r in link_rows}
    used = {r["ingredient_id"] for r in link_rows}
    order_rows = _rows(data_dir, "guest_orders")
    orders = _first_by_id(order_rows, _order_number, lambda r: r["id"])
    next_order = max([r["id"] for r in order_rows], default=0)
    lines = {}
    for r in _rows(data_dir, "order_items"):
        amount = Decimal(r["quantity"]) * r["item_price"] if r["quantity"] is not None and r["item_price"] is not None else Decimal(0)
        lines.setdefault(r["order_id"], []).append(amount)
    res_rows = _rows(data_dir, "reservation")
    reservations = _first_by_id(res_rows, lambda r: r["reservation_number"], lambda r: (r["id"], r["planned_visit_at"]))
    next_res = max([r["id"] for r in res_rows], default=0)
    counters, bad = {}, {}
    for r in res_rows:
        n = r["reservation_number"]
        if n is None or not n.startswith("БР/"):
            continue
        prefix, part = n[:6], n[6:16]
        if part.isdigit() and part.isascii():
            counters[prefix] = max(counters.get(prefix, 0), int(part))
        else:
            bad[prefix] = bad.get(prefix, 0) + 1
    counts = {"reservation_tables": len(_rows(data_dir, "reservation_tables")),
              "reservation_items": len(_rows(data_dir, "reservation_items"))}
    calls = {}
    for c in _rows(data_dir, "service_calls"):
        calls.setdefault(c["request_id"], c)
    out = {}
    for c in sorted(calls.values(), key=order):
        rid = c["request_id"]
        p = c["procedure"]
        number, total, outcome = None, None, None
        if p == "restaurant_table_insert":
            if c["table_number"] is not None and c["table_number"] in tables:
                outcome = "TABLE_EXISTS"
            else:
                next_table += 1
                if c["table_number"] is not None:
                    tables[c["table_number"]] = (next_table, c["seats_count"])
                outcome = "OK"
        elif p == "reservation_insert_auto":
            client = clients.get(c["client_code"])
            table = tables.get(c["table_number"])
            g = c["guests_count"]
            if client is None:
                outcome = "CLIENT_NOT_FOUND"
            elif table is None:
                outcome = "TABLE_NOT_FOUND"
            elif g is not None and g < 1:
                outcome = "GUESTS_BELOW_ONE"
            elif g is not None and table[1] is not None and g > table[1]:
                outcome = "OVER_CAPACITY"
            elif c["planned_visit_at"] is not None and c["created_at"] is not None and c["planned_visit_at"] < c["created_at"]:
                outcome = "VISIT_BEFORE_CREATION"
            else:
                outcome = "OK"
                if c["created_at"] is not None:
                    prefix = "БР/" + str(c["created_at"].year % 100).rjust(2, "0") + "/"
                    if bad.get(prefix):
                        raise ValueError("malformed counter in a booked year")
                    counters[prefix] = counters.get(prefix, 0) + 1
                    number = prefix + str(counters[prefix]).rjust(10, "0")
                next_res += 1
                counts["reservation_tables"] += 1
                if number is not None:
                    reservations[number] = (next_res, c["planned_visit_at"])
        elif p == "ingredient_delete":
            iid = ingredients.get(c["ingredient_name"])
            if iid is None or iid in deleted:
                outcome = "INGREDIENT_NOT_FOUND"
            elif iid in used:
                outcome = "INGREDIENT_IN_USE"
            else:
                deleted.add(iid)
                outcome = "OK"
        elif p == "menu_ingredient_insert":
            dish = menu.get(c["menu_name"])
            iid = ingredients.get(c["ingredient_name"])
            if dish is None:
                outcome = "DISH_NOT_FOUND"
            elif iid is None or iid in deleted:
                outcome = "INGREDIENT_NOT_FOUND"
            elif (dish[0], iid) in links:
                outcome = "ALREADY_LINKED"
            else:
                links.add((dish[0], iid))
                used.add(iid)
                outcome = "OK"
        elif p == "order_add_item_recalc":
            oid = orders.get(c["order_number"])
            dish = menu.get(c["menu_name"])
            q = c["quantity"]
            if oid is None:
                outcome = "ORDER_NOT_FOUND"
            elif dish is None:
                outcome = "DISH_NOT_FOUND"
            elif q is not None and q < 1:
                outcome = "QUANTITY_BELOW_ONE"
            else:
                amount = Decimal(q) * dish[1] if q is not None and dish[1] is not None else Decimal(0)
                lines.setdefault(oid, []).append(amount)
                total = sum(lines[oid], Decimal(0))
                if total >= LIMIT:
                    raise ValueError("order total overflows")
                outcome = "OK"
        elif p == "reservation_cancel":
            r = reservations.get(c["reservation_number"])
            if r is None or r[1] is None:
                outcome = "RESERVATION_NOT_FOUND"
            elif c["cancelled_at"] is not None and c["cancelled_at"] > r[1] - ONE_DAY:
                outcome = "TOO_LATE"
            else:
                outcome = "OK"
        elif p == "reservation_item_insert":
            r = reservations.get(c["reservation_number"])
            dish = menu.get(c["menu_name"])
            q = c["quantity"]
            if r is None:
                outcome = "RESERVATION_NOT_FOUND"
            elif dish is None:
                outcome = "DISH_NOT_FOUND"
            elif q is not None and q < 1:
                outcome = "QUANTITY_BELOW_ONE"
            elif c["serve_time"] is not None and r[1] is not None and c["serve_time"] < _tod(r[1]):
                outcome = "SERVE_BEFORE_VISIT"
            else:
                counts["reservation_items"] += 1
                outcome = "OK"
        elif p == "open_order":
            client = clients.get(c["client_code"])
            w = waiters.get(c["waiter_name"])
            if client is None:
                outcome = "CLIENT_NOT_FOUND"
            elif w is None:
                outcome = "WAITER_NOT_FOUND"
            elif c["order_number"] in orders:
                outcome = "ORDER_EXISTS"
            else:
                if c["order_number"] is None or len(w) > 1:
                    raise ValueError("order cannot be opened")
                next_order += 1
                orders[c["order_number"]] = next_order
                outcome = "OK"
        elif p == "reset_order":
            oid = orders.get(c["order_number"])
            if oid is None:
                outcome = "ORDER_NOT_FOUND"
            else:
                lines[oid] = []
                outcome = "OK"
        out[rid] = (p, outcome, number, total)
    counts.update({
        "restaurant_table": len(table_rows) + sum(1 for v in out.values() if v[:2] == ("restaurant_table_insert", "OK")),
        "ingredient": len([r for r in ing_rows if r["id"] not in deleted]),
        "menu_ingredient": len(link_rows) + sum(1 for v in out.values() if v[:2] == ("menu_ingredient_insert", "OK")),
        "guest_orders": len(order_rows) + sum(1 for v in out.values() if v[:2] == ("open_order", "OK")),
        "order_items": sum(len(v) for v in lines.values()),
        "reservation": len(res_rows) + sum(1 for v in out.values() if v[:2] == ("reservation_insert_auto", "OK")),
        "client": len(_rows(data_dir, "client")),
        "waiter": len(waiter_rows),
        "menu": len(_rows(data_dir, "menu")),
    })
    return out, counts

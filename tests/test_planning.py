"""Planning jobs, guest retention and denial bursts, against plain loops or rows written by hand."""

from __future__ import annotations

import datetime as dt
import random
import re

import pyarrow.parquet as pq
from dinerops.plans import clients, planning
from dinerops.sources import schemas
from tests.tables import ts, write


def _frame(spark, name, rows):
    schema = schemas.ALL[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_purchases(spark):
    """Made-up bookings: 3 is cancelled, 4 has no time, dish 9 no ingredients, one link is stored twice."""
    day = lambda text: {"planned_visit_at": ts(text)}
    bookings = [{"id": 1, "status": "active", **day("2024-03-01 23:30")}, {"id": 2, "status": "active", **day("2024-03-01 10:00")},
                {"id": 3, "status": "cancelled", **day("2024-03-01 10:00")}, {"id": 4, "status": "active"}]
    dishes = [(1, 1, 2), (1, 1, 3), (1, 2, None), (2, 2, 4), (3, 1, 50), (4, 1, 50), (2, 9, 7), (77, 1, 1)]
    plan = planning.purchase_plan(
        _frame(spark, "reservation", bookings),
        _frame(spark, "reservation_items", [dict(reservation_id=r, menu_id=m, quantity=q) for r, m, q in dishes]),
        _frame(spark, "menu_ingredient", [dict(menu_id=m, ingredient_id=i) for m, i in [(1, 10), (1, 10), (2, 10), (2, 20)]]),
        _frame(spark, "ingredient", [{"id": 10, "name": "Соль"}]))
    date = dt.date(2024, 3, 1)
    assert set(map(tuple, plan.collect())) == {(date, 10, "Соль", 9, 2), (date, 20, None, 4, 2)}


def test_more_purchases_take_more_tasks(spark, monkeypatch):
    """A made-up booking for each of 40 dates, summed by one task for every ten."""
    monkeypatch.setattr(planning, "PREORDERS", 10)
    days = [dt.datetime(2024, 3, 1) + dt.timedelta(days=k) for k in range(40)]
    plan = planning.purchase_plan(
        _frame(spark, "reservation", [{"id": k, "status": "active", "planned_visit_at": day} for k, day in enumerate(days)]),
        _frame(spark, "reservation_items", [dict(reservation_id=k, menu_id=1, quantity=k) for k in range(40)]),
        _frame(spark, "menu_ingredient", [dict(menu_id=1, ingredient_id=10)]),
        _frame(spark, "ingredient", [{"id": 10, "name": "Соль"}]))
    assert set(map(tuple, plan.collect())) == {(day.date(), 10, "Соль", k, 1) for k, day in enumerate(days)}
    assert re.search(r"hashpartitioning\(visit_date#\d+, ingredient_id#\d+L, 5\)", plan._jdf.queryExecution().toString())


def test_free_tables_equal_a_full_search(spark):
    r = random.Random(8)
    at = lambda: ts("2024-03-01 00:00") + dt.timedelta(minutes=30 * r.randint(0, 40))
    tables = [(k, None if k == 4 else f"T{k}", r.choice([None, 2, 2, 4, 6])) for k in range(1, 15)]
    busy = [(r.randint(1, 14), at()) for _ in range(60)]
    wanted = [(k, at(), r.randint(1, 8)) for k in range(80)]
    found = planning.free_tables(
        spark.createDataFrame(wanted, "request_id long, planned_visit_at timestamp_ntz, guests_count int"),
        spark.createDataFrame(tables, "id long, table_number string, seats_count int"),
        spark.createDataFrame(busy, "table_id long, planned_visit_at timestamp_ntz"))
    want = set()
    for request, when, guests in wanted:
        free = [(seats, k, number) for k, number, seats in tables if number and seats and seats >= guests
                and all(t != k or abs(when - held) >= dt.timedelta(hours=2) for t, held in busy)]
        seats, k, number = min(free, default=(None, None, None))
        want.add((request, k, number, seats))
    assert set(map(tuple, found.collect())) == want


def test_retention(spark, scratch):
    """Clients 1 and 2 are one person; 50 is unknown and counts as a guest of its own."""
    orders = [(1, "2024-01-05"), (2, "2024-03-31"), (2, "2024-03-01"), (3, "2024-01-31"), (50, "2023-12-31"), (50, "2025-01-01"), (None, "2024-01-01")]
    d = write(spark, scratch, {
        "client": [{"id": 1, "passport": "p"}, {"id": 2, "passport": "p"}, {"id": 3}],
        "guest_orders": [{"id": k, "client_id": c, "order_time": ts(t)} for k, (c, t) in enumerate(orders)] + [{"id": 99, "client_id": 3}]})
    jan, dec = dt.date(2024, 1, 1), dt.date(2023, 12, 1)
    assert set(map(tuple, clients.client_retention(spark, d).collect())) == {(jan, 0, 2, 2), (jan, 2, 1, 2), (dec, 0, 1, 1), (dec, 13, 1, 1)}

"""States written by single procedures, repairs and merges, against rows written by hand.

All names, codes and documents are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from dinerops.plans import clients, repair, replay
from dinerops.sources.tables import read_full
from tests.tables import call, ts, write
from tests.test_scenarios import SEED, setup

ORDER = "ЗКЗ-000000001-23"


def _changes(df) -> list[dict]:
    """Rows without their nulls and without the procedure."""
    rows = [{k: v for k, v in r.asDict().items() if v is not None and k != "procedure"} for r in df.collect()]
    return sorted(rows, key=lambda r: (r["table_name"], r["change"], str(r)))


def _row(change: str, table: str, **values) -> dict:
    return {"change": change, "table_name": table, **values}


@pytest.fixture(scope="module")
def service_day(spark, tmp_path_factory):
    """Calls of all nine procedures; some are refused."""
    at = ts("2024-03-01 10:00:00")
    book = dict(created_at=at, client_code="IvanovII", guests_count=2)
    return setup(spark, str(tmp_path_factory.mktemp("day")), [
        call("restaurant_table_insert", 1, table_number="Н1", seats_count=6),
        call("restaurant_table_insert", 2, table_number="Н1", seats_count=8),
        call("reservation_insert_auto", 3, table_number="Д2", planned_visit_at=ts("2024-03-05 19:00:00"), **book),
        call("reservation_insert_auto", 4, table_number="Н1", planned_visit_at=ts("2024-03-05 19:00:00"), **book),
        call("ingredient_delete", 5, ingredient_name="Соль"),
        call("ingredient_delete", 6, ingredient_name="Перец"),
        call("menu_ingredient_insert", 7, menu_name="Суп мечты", ingredient_name="Соль"),
        call("order_add_item_recalc", 8, order_number=ORDER, menu_name="Суп мечты", quantity=2),
        call("order_add_item_recalc", 9, order_number=ORDER, menu_name="Суп мечты", quantity=2),
        call("order_add_item_recalc", 10, order_number=ORDER, menu_name="Суп мечты", quantity=0),
        call("reservation_cancel", 11, reservation_number="БР/24/0000000007", cancelled_at=at),
        call("reservation_item_insert", 12, reservation_number="БР/24/0000000007", menu_name="Суп мечты", quantity=3, serve_time=0),
        call("reservation_item_insert", 13, reservation_number="БР/24/0000000007", menu_name="Суп мечты", quantity=3,
             serve_time=72_000_000_000),
        call("open_order", 14, order_number="Н-1", client_code="PetrovAA", waiter_name="Сидоров Алексей"),
        call("open_order", 15, order_number=ORDER, client_code="PetrovAA", waiter_name="Сидоров Алексей"),
        call("reset_order", 16, order_number=ORDER),
    ], ingredient=[*SEED["ingredient"], {"id": 3, "name": "Соль"}],
        order_items=[{"order_id": 1, "menu_id": 2, "quantity": 1, "item_price": Decimal("5.00")}] * 2,
        reservation=[{"id": 4, "reservation_number": "БР/24/0000000007", "client_id": 1, "status": "active",
                      "planned_visit_at": ts("2024-03-09 20:00:00")}])


LINE = dict(order_id=1, menu_id=1, quantity=2, item_price=Decimal("8.50"))
ORDER_ROW = dict(id=1, order_number=ORDER, client_id=1, waiter_id=1, order_time=ts("2024-03-01 12:00:00"))
WANT = {
    "restaurant_table_insert": [_row("ADDED", "restaurant_table", id=3, table_number="Н1", seats_count=6)],
    # The table Н1 does not exist if only bookings are applied.
    "reservation_insert_auto": [
        _row("ADDED", "reservation", id=5, reservation_number="БР/24/0000000008", client_id=1, guests_count=2, status="active",
             created_at=ts("2024-03-01 10:00:00"), planned_visit_at=ts("2024-03-05 19:00:00")),
        _row("ADDED", "reservation_tables", reservation_id=5, table_id=1)],
    "ingredient_delete": [_row("REMOVED", "ingredient", id=3, name="Соль")],
    "menu_ingredient_insert": [_row("ADDED", "menu_ingredient", menu_id=1, ingredient_id=3)],
    "order_add_item_recalc": [
        _row("CHANGED", "guest_orders", total_price=Decimal("44.00"), **ORDER_ROW),
        _row("ADDED", "order_items", **LINE), _row("ADDED", "order_items", **LINE)],
    "reservation_cancel": [_row("CHANGED", "reservation", id=4, reservation_number="БР/24/0000000007", client_id=1,
                                status="cancelled", planned_visit_at=ts("2024-03-09 20:00:00"), cancelled_at=ts("2024-03-01 10:00:00"))],
    "reservation_item_insert": [_row("ADDED", "reservation_items", reservation_id=4, menu_id=1, quantity=3, serve_time=72_000_000_000)],
    "open_order": [_row("ADDED", "guest_orders", id=2, order_number="Н-1", client_id=2, waiter_id=1, total_price=Decimal("0.00"),
                        order_time=ts("2024-03-01 09:00:14"))],
    "reset_order": [_row("REMOVED", "order_items", order_id=1, menu_id=2, quantity=1, item_price=Decimal("5.00"))] * 2,
}


@pytest.mark.parametrize("procedure", replay.PROCEDURES)
def test_one_procedure_lists_exactly_its_changes(spark, service_day, procedure):
    assert _changes(replay.apply_procedure(spark, service_day, procedure)) == sorted(
        WANT[procedure], key=lambda r: (r["table_name"], r["change"], str(r)))


def test_load_and_repair(spark, scratch):
    people = lambda k: dict(full_name=f"Гость {k}", passport=f"p{k}", card_number=f"c{k}")
    at = ts("2024-01-01 00:00:00")
    d = write(spark, f"{scratch}/in", {
        **SEED,
        "client": [{"id": 7, "client_code": None, "full_name": "Старый"}],
        "menu": [*SEED["menu"], {"id": 10, "name": "Снято", "price": Decimal("1.00")}],
        "menu_ingredient": [{"menu_id": 1, "ingredient_id": 1}, {"menu_id": 10, "ingredient_id": 1}, {"menu_id": 10, "ingredient_id": 1}],
        "guest_orders": [{"id": 1, "total_price": Decimal("9.00")}, {"id": 2, "total_price": Decimal("2.00")}, {"id": 3}],
        "order_items": [{"order_id": 2, "menu_id": 10, "quantity": 2, "item_price": Decimal("1.00")},
                        {"order_id": 1, "menu_id": 1, "quantity": None, "item_price": Decimal("1.00")}],
        "client_feed": [{"feed_id": k, "received_at": at, "client_code": code, **people(k)}
                        for k, code in [(1, "Client_7"), (2, "Новый"), (2, "Новый"), (3, "Новый"), (4, None), (5, "новый")]],
        "service_calls": [call("menu_ingredient_insert", 1, menu_name="Суп мечты", ingredient_name="Огурцы"),
                          call("menu_ingredient_insert", 2, menu_name="Снято", ingredient_name="Огурцы"),
                          call("menu_ingredient_insert", 3, menu_name="Нет", ingredient_name="Огурцы")],
    })
    found = _changes(repair.load_and_repair_state(spark, d, folder=f"{scratch}/one"))
    rejected = _row("ADDED", "client_rejects", feed_id=4, **people(4))
    want = [
        _row("ADDED", "client", feed_id=2, client_code="Новый", **people(2)), _row("ADDED", "client", feed_id=5, client_code="новый", **people(5)),
        rejected, _row("REMOVED", "menu", id=10), _row("ADDED", "menu_ingredient", menu_id=1, ingredient_id=2),
        _row("REMOVED", "menu_ingredient", menu_id=10, ingredient_id=1), _row("REMOVED", "menu_ingredient", menu_id=10, ingredient_id=1),
        _row("CHANGED", "guest_orders", id=1, total_price=Decimal("0.00")), _row("CHANGED", "guest_orders", id=3, total_price=Decimal("0.00")),
    ]
    assert found == sorted(want, key=lambda r: (r["table_name"], r["change"], str(r)))
    written = {(r.id, r.client_code) for r in read_full(spark, f"{scratch}/one", "client").collect()}
    assert written == {(7, "Client_7"), (8, "Новый"), (9, "новый")}
    # A second run on the new state changes nothing else.
    assert _changes(repair.load_and_repair_state(spark, d, f"{scratch}/one", f"{scratch}/two")) == [rejected]


def test_merged_clients(spark, scratch):
    rows = [{"id": 5, "client_code": "E", "passport": "p1"}, {"id": 3, "full_name": " Анна", "passport": "p1", "card_number": "c1"},
            {"id": 9, "client_code": "I", "full_name": "Анна", "card_number": "c1"}, {"id": 4, "passport": "p9"}]
    d = write(spark, f"{scratch}/in", {
        "client": rows, "guest_orders": [{"id": k, "client_id": c} for k, c in enumerate([9, 5, 4, None, 77])],
        "reservation": [{"id": 1, "client_id": 9}, {"id": 2, "client_id": 3}]})
    want = {(3, "E", " Анна", "p1", "c1", 3, 2, 2), (4, None, None, "p9", None, 1, 1, 0)}
    assert set(map(tuple, clients.merge_duplicate_clients(spark, d, f"{scratch}/one").collect())) == want
    moved = {(r.id, r.client_id) for r in read_full(spark, f"{scratch}/one", "guest_orders").collect()}
    assert moved == {(0, 3), (1, 3), (2, 4), (3, None), (4, 77)}
    clients.merge_duplicate_clients(spark, f"{scratch}/one", f"{scratch}/two")
    for name in ("client", "guest_orders", "reservation"):
        one, two = (read_full(spark, f"{scratch}/{k}", name) for k in ("one", "two"))
        assert one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()

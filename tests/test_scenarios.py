"""The five calls the procedures were demonstrated with, on the seed rows, and
edge cases of every rule.  Names and codes below are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from dinerops.plans import catalog, integrity, orders, reservations
from tests.tables import call, ts, write

SEED = {
    "client": [{"id": 1, "client_code": "IvanovII", "full_name": "Иванов И. И."},
               {"id": 2, "client_code": "PetrovAA", "full_name": "Петров А. А."}],
    "waiter": [{"id": 1, "full_name": "Сидоров Алексей"}],
    "restaurant_table": [{"id": 1, "table_number": "Д2", "seats_count": 4},
                         {"id": 2, "table_number": "ОБ2", "seats_count": 4}],
    "menu": [{"id": 1, "name": "Суп мечты", "price": Decimal("8.50")},
             {"id": 2, "name": "Как бы здоровое питание", "price": Decimal("3990.00")}],
    "ingredient": [{"id": 1, "name": "Перец"}, {"id": 2, "name": "Огурцы"}],
    "menu_ingredient": [{"menu_id": 1, "ingredient_id": 1}, {"menu_id": 1, "ingredient_id": 2}],
    "guest_orders": [{"id": 1, "order_number": "ЗКЗ-000000001-23", "client_id": 1, "waiter_id": 1,
                      "order_time": ts("2024-03-01 12:00:00"), "total_price": Decimal("0.00")}],
    "order_items": [],
    "reservation": [],
}


def setup(spark, scratch, calls, **overrides):
    return write(spark, scratch, {**SEED, **overrides, "service_calls": calls})


def outcomes(df, *cols):
    return [tuple(r[c] for c in ("outcome",) + cols) for r in df.orderBy("request_id").collect()]


def test_reference_scenarios(spark, scratch):
    d = setup(spark, scratch, [
        call("restaurant_table_insert", 1, table_number="Д2", seats_count=4),
        call("reservation_insert_auto", 2, created_at=ts("2024-03-01 10:10:10"), table_number="ОБ2",
             client_code="IvanovII", planned_visit_at=ts("2024-03-02 11:11:00"), guests_count=1),
        call("ingredient_delete", 3, ingredient_name="Перец"),
        call("menu_ingredient_insert", 4, menu_name="Суп мечты", ingredient_name="Огурцы"),
        call("order_add_item_recalc", 5, order_number="ЗКЗ-000000001-23", menu_name="Как бы здоровое питание",
             quantity=1),
    ])
    assert outcomes(catalog.add_dining_tables(spark, d)) == [("TABLE_EXISTS",)]
    assert outcomes(reservations.book_reservations(spark, d), "reservation_number") == [("OK", "БР/24/0000000001")]
    assert outcomes(catalog.delete_unused_ingredients(spark, d)) == [("INGREDIENT_IN_USE",)]
    assert outcomes(catalog.link_dish_ingredients(spark, d)) == [("ALREADY_LINKED",)]
    assert outcomes(orders.add_order_lines(spark, d), "order_total") == [("OK", Decimal("3990.00"))]


def test_table_numbers_first_wins_and_nulls_never_clash(spark, scratch):
    d = setup(spark, scratch, [
        call("restaurant_table_insert", 1, table_number="Н1", seats_count=2),
        call("restaurant_table_insert", 2, table_number="Н1", seats_count=6),
        call("restaurant_table_insert", 3, table_number=None, seats_count=2),
        call("restaurant_table_insert", 4, table_number=None, seats_count=-3),
        call("restaurant_table_insert", 5, table_number="H1", seats_count=0),  # Latin H, a different number
        call("restaurant_table_insert", 5, table_number="H1", seats_count=0),  # delivered twice
    ])
    assert outcomes(catalog.add_dining_tables(spark, d)) == [("OK",), ("TABLE_EXISTS",), ("OK",), ("OK",), ("OK",)]
    rows = catalog.dining_tables_after_insert(spark, d).orderBy("request_id").collect()
    assert [(r.table_number, r.seats_count) for r in rows] == [("Н1", 2), (None, 2), (None, -3), ("H1", 0)]


def test_booking_rules_and_numbering(spark, scratch):
    base = dict(table_number="Д2", client_code="IvanovII")
    d = setup(spark, scratch, [
        call("reservation_insert_auto", 1, created_at=ts("2024-05-01 10:00:00"), table_number="??",
             client_code="nobody", planned_visit_at=ts("2024-05-02 10:00:00"), guests_count=0),
        call("reservation_insert_auto", 2, created_at=ts("2024-05-01 10:00:00"),
             planned_visit_at=ts("2024-05-02 10:00:00"), guests_count=0, **base),
        call("reservation_insert_auto", 3, created_at=ts("2024-05-01 10:00:00"),
             planned_visit_at=ts("2024-05-02 10:00:00"), guests_count=4, **base),
        call("reservation_insert_auto", 4, created_at=ts("2024-05-01 10:00:00"),
             planned_visit_at=ts("2024-05-02 10:00:00"), guests_count=5, **base),
        call("reservation_insert_auto", 5, created_at=ts("2024-05-01 10:00:00"),
             planned_visit_at=ts("2024-05-02 10:00:00"), guests_count=None, **base),
        call("reservation_insert_auto", 6, created_at=ts("2024-05-01 10:00:00"),
             planned_visit_at=ts("2024-05-01 10:00:00"), guests_count=1, **base),
        call("reservation_insert_auto", 7, created_at=ts("2024-05-01 10:00:00"),
             planned_visit_at=ts("2024-05-01 09:59:59.999999"), guests_count=1, **base),
        call("reservation_insert_auto", 8, created_at=ts("2025-12-31 10:00:00"),
             planned_visit_at=ts("2026-01-02 10:00:00"), guests_count=1, **base),
        call("reservation_insert_auto", 9, created_at=None, planned_visit_at=ts("2026-01-02 10:00:00"),
             guests_count=1, **base),
    ], reservation=[{"id": 7, "reservation_number": "БР/24/0000000041", "status": "cancelled"},
                    {"id": 8, "reservation_number": "БР/19/00000A0001", "status": "active"}])
    assert outcomes(reservations.book_reservations(spark, d), "reservation_number") == [
        ("CLIENT_NOT_FOUND", None), ("GUESTS_BELOW_ONE", None), ("OK", "БР/24/0000000042"),
        ("OVER_CAPACITY", None), ("OK", "БР/24/0000000043"), ("OK", "БР/24/0000000044"),
        ("VISIT_BEFORE_CREATION", None), ("OK", "БР/25/0000000001"), ("OK", None),
    ]


def test_malformed_counter_fails_only_a_booked_year(spark, scratch):
    booking = dict(table_number="Д2", client_code="IvanovII", planned_visit_at=ts("2025-05-02 10:00:00"),
                   guests_count=1)
    bad = [{"id": 8, "reservation_number": "БР/24/00000A0001", "status": "active"}]
    d = setup(spark, f"{scratch}/a", [call("reservation_insert_auto", 1, created_at=ts("2024-05-01 10:00:00"),
                                           **booking)], reservation=bad)
    with pytest.raises(Exception):
        reservations.book_reservations(spark, d).collect()
    d = setup(spark, f"{scratch}/b", [call("reservation_insert_auto", 1, created_at=ts("2025-05-01 10:00:00"),
                                           **booking)], reservation=bad)
    assert outcomes(reservations.book_reservations(spark, d), "reservation_number") == [("OK", "БР/25/0000000001")]


def test_ingredient_deletion_and_links(spark, scratch):
    extra = SEED["ingredient"] + [{"id": 3, "name": "Соль"}, {"id": 4, "name": "Укроп"}]
    d = setup(spark, scratch, [
        call("ingredient_delete", 1, ingredient_name="Соль"),
        call("ingredient_delete", 2, ingredient_name="Соль"),
        call("menu_ingredient_insert", 3, menu_name="нет такого", ingredient_name="тоже нет"),
        call("menu_ingredient_insert", 4, menu_name="Суп мечты", ingredient_name="Укроп"),
        call("menu_ingredient_insert", 5, menu_name="Суп мечты", ingredient_name="Укроп"),
    ], ingredient=extra)
    assert outcomes(catalog.delete_unused_ingredients(spark, d)) == [("OK",), ("INGREDIENT_NOT_FOUND",)]
    assert outcomes(catalog.link_dish_ingredients(spark, d)) == [
        ("DISH_NOT_FOUND",), ("OK",), ("ALREADY_LINKED",)]


def test_order_lines_totals(spark, scratch):
    number = "ЗКЗ-000000001-23"
    lines = [{"order_id": 1, "menu_id": 2, "quantity": 1, "item_price": Decimal("3990.00")}]
    d = setup(spark, scratch, [
        call("order_add_item_recalc", 1, order_number=number, menu_name="Суп мечты", quantity=2),
        call("order_add_item_recalc", 2, order_number=number, menu_name="Суп мечты", quantity=0),
        call("order_add_item_recalc", 3, order_number=number, menu_name="Суп мечты", quantity=1),
        call("order_add_item_recalc", 4, order_number=number, menu_name="Суп мечты", quantity=None),
        call("order_add_item_recalc", 5, order_number="нет", menu_name="Суп мечты", quantity=1),
    ], order_items=lines)
    assert outcomes(orders.add_order_lines(spark, d), "order_total") == [
        ("OK", Decimal("4007.00")), ("QUANTITY_BELOW_ONE", None), ("OK", Decimal("4015.50")),
        ("OK", Decimal("4015.50")), ("ORDER_NOT_FOUND", None)]
    assert [tuple(r) for r in orders.order_totals_after_lines(spark, d).collect()] == [(1, Decimal("4015.50"))]


def test_order_total_overflow_fails_the_job(spark, scratch):
    d = setup(spark, scratch, [call("order_add_item_recalc", 1, order_number="ЗКЗ-000000001-23",
                                    menu_name="Как бы здоровое питание", quantity=25_062)],
              order_items=[{"order_id": 1, "menu_id": 2, "quantity": 1, "item_price": Decimal("3990.00")}])
    with pytest.raises(Exception):
        orders.add_order_lines(spark, d).collect()


def test_cancellation_notice_and_last_accepted_wins(spark, scratch):
    booking = [{"id": 1, "reservation_number": "БР/24/0000000001", "client_id": 1,
                "created_at": ts("2024-03-01 10:10:10"), "planned_visit_at": ts("2024-03-02 11:11:00"),
                "guests_count": 1, "status": "active"},
               {"id": 2, "reservation_number": "БР/24/0000000002", "status": "active"}]
    num = "БР/24/0000000001"
    d = setup(spark, scratch, [
        call("reservation_cancel", 1, reservation_number=num, cancelled_at=ts("2024-03-01 11:11:00")),
        call("reservation_cancel", 2, reservation_number=num, cancelled_at=ts("2024-03-01 11:11:00.000001")),
        call("reservation_cancel", 3, reservation_number=num, cancelled_at=ts("2024-03-01 10:30:00")),
        call("reservation_cancel", 4, reservation_number=num, cancelled_at=None),
        call("reservation_cancel", 5, reservation_number="БР/24/0000000002", cancelled_at=ts("2024-01-01 00:00:00")),
    ], reservation=booking)
    assert outcomes(reservations.cancel_reservations(spark, d)) == [
        ("OK",), ("TOO_LATE",), ("OK",), ("OK",), ("RESERVATION_NOT_FOUND",)]
    assert [tuple(r) for r in reservations.reservation_state_after_cancel(spark, d).collect()] == [
        (1, num, "cancelled", None)]


def test_preorder_compares_time_of_day_only(spark, scratch):
    res = [{"id": 1, "reservation_number": "A", "planned_visit_at": ts("2024-03-02 11:11:00"), "status": "active"},
           {"id": 2, "reservation_number": "B", "planned_visit_at": ts("2024-03-02 23:30:00"), "status": "cancelled"}]
    def micros(h, m, s=0):
        return ((h * 60 + m) * 60 + s) * 1_000_000
    d = setup(spark, scratch, [
        call("reservation_item_insert", 1, reservation_number="A", menu_name="Суп мечты", quantity=1,
             serve_time=micros(11, 11)),
        call("reservation_item_insert", 2, reservation_number="A", menu_name="Суп мечты", quantity=1,
             serve_time=micros(11, 10, 59)),
        call("reservation_item_insert", 3, reservation_number="B", menu_name="Суп мечты", quantity=1,
             serve_time=micros(0, 15)),
        call("reservation_item_insert", 4, reservation_number="B", menu_name="Суп мечты", quantity=2,
             serve_time=micros(23, 45)),
    ], reservation=res)
    assert outcomes(reservations.add_preorder_items(spark, d)) == [
        ("OK",), ("SERVE_BEFORE_VISIT",), ("SERVE_BEFORE_VISIT",), ("OK",)]


def test_migration_fills_and_reports(spark, scratch):
    clients = [{"id": 1}, {"id": 2}, {"id": 3}, {"id": 4, "client_code": "Client_3"}]
    order_rows = [{"id": 1234567890}, {"id": 1234567891}, {"id": 5, "order_number": "keep-me"}]
    d = write(spark, scratch, {"client": clients, "guest_orders": order_rows, "ingredient": [],
                               "menu_ingredient": [], "restaurant_table": [], "menu": [], "reservation": []})
    codes = dict((r.id, r.client_code) for r in integrity.migrate_client_codes(spark, d).collect())
    assert codes == {1: "IvanovII", 2: "PetrovAA", 3: "Client_3", 4: "Client_3"}
    numbers = dict((r.id, r.order_number) for r in integrity.migrate_order_numbers(spark, d).collect())
    assert numbers[1234567890] == numbers[1234567891] == "ЗКЗ-123456789-23" and numbers[5] == "keep-me"
    dup = {(r.table_name, r.key_value) for r in integrity.duplicate_business_keys(spark, d).collect()}
    assert dup == {("client", "Client_3"), ("guest_orders", "ЗКЗ-123456789-23")}


def test_migration_adds_missing_key_column_once(spark, scratch):
    from dinerops.sources import schemas

    folder = f"{scratch}/raw"
    spark.createDataFrame([(1, "Имя", None, None)], schemas.without(schemas.STATE["client"], "client_code")) \
        .write.parquet(f"{folder}/client.parquet")
    spark.createDataFrame([], schemas.STATE["guest_orders"]).write.parquet(f"{folder}/guest_orders.parquet")
    layout = [(r.table_name, r.column_name, r.data_type, r.position)
              for r in integrity.migrated_schemas(spark, folder).orderBy("table_name", "position").collect()]
    assert layout[:5] == [("client", "id", "long", 1), ("client", "full_name", "string", 2),
                          ("client", "passport", "string", 3), ("client", "card_number", "string", 4),
                          ("client", "client_code", "string", 5)]
    assert [c for t, c, _, _ in layout if t == "guest_orders"] == [
        "id", "order_number", "client_id", "waiter_id", "order_time", "total_price"]

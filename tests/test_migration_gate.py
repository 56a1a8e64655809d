"""The key migration publishes clean tables only, and keeps columns it does not know."""

from __future__ import annotations

import pytest

from dinerops.operators.integrity import IntegrityError
from dinerops.plans import clients, integrity
from tests.tables import write

ORDERS = "id long, client_id long, waiter_id long, order_time timestamp_ntz, total_price decimal(10,2)"


def _tables(spark, folder, client):
    schema = "id long, client_code string, full_name string, passport string, card_number string, note string"
    spark.createDataFrame(client, schema).write.parquet(f"{folder}/client.parquet")
    spark.createDataFrame([(7, 1, 1, None, None)], ORDERS).write.parquet(f"{folder}/guest_orders.parquet")


def test_faulty_rows_are_listed_and_only_the_clean_table_is_published(spark, scratch):
    # Made-up clients: 3 holds the code that 4 gets filled in, 5 has a code of 21 characters.
    write(spark, f"{scratch}/faulty", {
        "client": [{"id": 5, "client_code": "x" * 21}], "guest_orders": [], "ingredient": [], "menu_ingredient": []})
    _tables(spark, f"{scratch}/in", [
        (3, "Client_4", None, None, None, "a"), (4, None, None, None, None, "b"), (5, "x" * 21, None, None, None, "c"),
    ])
    faults = integrity.key_migration_gate(spark, f"{scratch}/in", f"{scratch}/out")
    assert sorted(map(tuple, faults.collect())) == [
        ("client", 3, "Client_4", "REPEATED"), ("client", 4, "Client_4", "REPEATED"), ("client", 5, "x" * 21, "TOO_LONG"),
    ]
    assert integrity.published(spark, f"{scratch}/out", "client") is None
    assert integrity.published(spark, f"{scratch}/out", "guest_orders").first().order_number == "ЗКЗ-000000007-23"
    assert integrity.published(spark, f"{scratch}/out", "key_faults").count() == 3
    with pytest.raises(IntegrityError):
        integrity.require_clean_keys(spark, f"{scratch}/faulty")


def test_undeclared_columns_are_published(spark, scratch):
    _tables(spark, f"{scratch}/in", [(1, None, None, None, None, "kept")])
    assert integrity.key_migration_gate(spark, f"{scratch}/in", f"{scratch}/out").isEmpty()
    row = integrity.published(spark, f"{scratch}/out", "client").first()
    assert (row.client_code, row.note) == ("IvanovII", "kept")


def test_a_later_run_replaces_clean_tables_only(spark, scratch):
    out = f"{scratch}/out"
    for k, code in enumerate(["first", "x" * 21, "third"]):
        _tables(spark, f"{scratch}/in{k}", [(1, code, None, None, None, None)])
        integrity.key_migration_gate(spark, f"{scratch}/in{k}", out)
        assert integrity.published(spark, out, "client").first().client_code == ("third" if k == 2 else "first")


def test_identity_groups_follow_long_chains(spark, scratch):
    # Client k shares its passport with k - 1 or its card with k + 1: one chain of 200.
    rows = [(k, None, None, f"p{k // 2}", f"c{(k + 1) // 2}", None) for k in range(200)] + [(999, None, None, None, None, None)]
    _tables(spark, scratch, rows)
    found = {r.id: (r.group_id, r.group_size) for r in clients.client_identity_groups(spark, scratch).collect()}
    assert set(found[k] for k in range(200)) == {(0, 200)} and found[999] == (999, 1)

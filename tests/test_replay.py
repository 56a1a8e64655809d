"""The whole-feed replay against the call-at-a-time model, and restarts."""

from __future__ import annotations

import threading
from decimal import Decimal

import pytest

from dinerops.plans import replay
from dinerops.sources import snapshot
from dinerops.sources.schemas import STATE_TABLES
from dinerops.sources.tables import read_full, unique_feed
from tests import sequential
from tests.tables import call
from tests.test_scenarios import setup


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_replay_matches_sequential_model(spark, data_root, scratch, data):
    data_dir = f"{data_root}/{data}"
    try:
        want, want_counts = sequential.replay(data_dir)
    except ValueError:
        # A call the rules say must fail the job: the Spark job fails as well.
        with pytest.raises(Exception):
            replay.run_replay(spark, data_dir, f"{scratch}/snap")
        return
    folder = replay.run_replay(spark, data_dir, f"{scratch}/snap")
    got = {
        r["request_id"]: (r["procedure"], r["outcome"], r["reservation_number"], r["order_total"])
        for r in spark.read.parquet(f"{folder}/outcomes.parquet").collect()
    }
    assert got == want
    assert snapshot.manifest(spark, folder) == want_counts


def test_restart_after_stop_equals_one_run(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    whole = replay.run_replay(spark, data_dir, f"{scratch}/whole")
    parts = f"{scratch}/parts"
    for stop in (1, 2, 4):
        with pytest.raises(replay.ReplayStopped):
            replay.run_replay(spark, data_dir, parts, stop_after=stop)
        assert not snapshot.is_complete(spark, parts)
    replay.run_replay(spark, data_dir, parts)
    assert snapshot.is_complete(spark, parts)
    for name in ["outcomes"] + STATE_TABLES:
        a = spark.read.parquet(f"{whole}/{name}.parquet")
        b = spark.read.parquet(f"{parts}/{name}.parquet")
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name


def test_replay_never_writes_its_input(spark, data_root):
    with pytest.raises(ValueError):
        replay.run_replay(spark, f"{data_root}/sf0.001", f"{data_root}/sf0.001")


def test_one_procedure_changes_only_its_tables(spark, scratch):
    """Order lines are added and the total is written; the new dining table is left out."""
    data_dir = setup(spark, scratch, [
        call("restaurant_table_insert", 1, table_number="Н7", seats_count=2),
        call("order_add_item_recalc", 2, order_number="ЗКЗ-000000001-23", menu_name="Суп мечты", quantity=2),
        call("order_add_item_recalc", 3, order_number="ЗКЗ-000000001-23", menu_name="Нет такого", quantity=1),
    ])
    folder = replay.run_replay(spark, data_dir, f"{scratch}/lines", procedures=["order_add_item_recalc"])
    rows = lambda name, *cols: sorted(tuple(r) for r in read_full(spark, folder, name).select(*cols).collect())
    assert rows("order_items", "order_id", "menu_id", "quantity") == [(1, 1, 2)]
    assert rows("guest_orders", "id", "total_price") == [(1, Decimal("17.00"))]
    assert rows("restaurant_table", "id", "table_number") == [(1, "Д2"), (2, "ОБ2")]
    outcomes = spark.read.parquet(f"{folder}/outcomes.parquet").select("request_id").collect()
    assert sorted(r[0] for r in outcomes) == [2, 3]
    with pytest.raises(ValueError):
        replay.run_replay(spark, data_dir, f"{scratch}/other", procedures=["order_add_item"])


def test_runs_copy_no_table_that_stays_as_it_is(spark, scratch):
    """Once keys are filled, a run writes only the tables that its calls can change.  The calls are made up."""
    data_dir = setup(spark, scratch, [call("restaurant_table_insert", 1, table_number="Н1", seats_count=6)] * 3)
    filled = replay.run_replay(spark, data_dir, f"{scratch}/filled", procedures=[])
    calls = unique_feed(spark, data_dir)
    assert calls.count() == 1
    folder = replay.run_replay(spark, filled, f"{scratch}/tables", procedures=["restaurant_table_insert"], calls=calls)
    written = {name for name in STATE_TABLES if snapshot.exists(spark, f"{folder}/{name}.parquet")}
    assert written == {"restaurant_table"}
    assert snapshot.manifest(spark, folder)["restaurant_table"] == snapshot.manifest(spark, filled)["restaurant_table"] + 1


def test_tables_are_written_at_the_same_time(spark, scratch, monkeypatch):
    """The first two tables wait for each other; written one by one, neither would begin.  The call is made up."""
    data_dir = setup(spark, scratch, [call("restaurant_table_insert", 1, table_number="Н1", seats_count=6)])
    both, write = threading.Barrier(2, timeout=60), snapshot.write_table

    def meet(spark, folder, name, df):
        if name in ("outcomes", "client"):
            both.wait()
        write(spark, folder, name, df)

    monkeypatch.setattr(snapshot, "write_table", meet)
    assert snapshot.is_complete(spark, replay.run_replay(spark, data_dir, f"{scratch}/whole"))

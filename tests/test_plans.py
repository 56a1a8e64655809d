"""Plan shape: filters reach the scan, no Python in the procedure plans, no
Cartesian products."""

from __future__ import annotations

import pytest

from dinerops.plans import catalog, orders, replay, reservations


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [orders.add_order_lines, reservations.book_reservations,
                                 reservations.cancel_reservations, reservations.add_preorder_items,
                                 catalog.add_dining_tables, catalog.link_dish_ingredients,
                                 catalog.delete_unused_ingredients, orders.open_orders, orders.reset_orders])
def test_procedure_plans(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters: [IsNotNull(procedure), EqualTo(procedure," in plan


def test_outcome_summary_has_every_call(spark, data_root):
    d = f"{data_root}/sf0.001"
    total = spark.read.parquet(f"{d}/service_calls.parquet").select("request_id").distinct().count()
    summary = replay.call_outcome_summary(spark, d)
    assert summary.groupBy().sum("calls").first()[0] == total

"""Approximate summaries within their tolerance, identity groups against a
union-find, and the learned jobs on held-out data."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dinerops.plans import clients, reports


def test_distinct_clients_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.month: r.distinct_clients for r in reports.approx_distinct_clients_per_month(spark, d).collect()}
    orders = spark.read.parquet(f"{d}/guest_orders.parquet").filter(F.col("order_time").isNotNull())
    exact = {r.month: r.n for r in orders.groupBy(F.trunc(F.to_date("order_time"), "month").alias("month")).agg(
        F.count_distinct("client_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_line_amount_quantiles_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    items = pq.read_table(f"{d}/order_items.parquet").to_pandas().dropna(subset=["quantity", "item_price"])
    amounts = sorted(float(q) * float(p) for q, p in zip(items.quantity, items.item_price))
    import math

    for r in reports.approx_line_amount_quantiles(spark, d).collect():
        exact = amounts[max(0, math.ceil(r.p * len(amounts)) - 1)]
        assert abs(r.amount - exact) <= 0.05 * abs(exact)


def _groups(rows):
    parent = {r["id"]: r["id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for col in ("passport", "card_number"):
        first = {}
        for r in rows:
            v = r[col]
            if v is None:
                continue
            if v in first:
                a, b = find(first[v]), find(r["id"])
                parent[max(a, b)] = min(a, b)
            else:
                first[v] = r["id"]
    members = {}
    for i in parent:
        members.setdefault(find(i), []).append(i)
    return {i: (min(m), len(m)) for m in members.values() for i in m}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_identity_groups_equal_union_find(spark, data_root, data):
    d = f"{data_root}/{data}"
    want = _groups(pq.read_table(f"{d}/client.parquet").to_pylist())
    got = {r.id: (r.group_id, r.group_size) for r in clients.client_identity_groups(spark, d).collect()}
    assert got == want


def test_identity_groups_follow_chains(spark, scratch):
    from tests.tables import write

    # Made-up passports and cards: 1-2 share a passport, 2-3 a card, 3-4 a passport.
    rows = [{"id": 1, "passport": "P1"}, {"id": 2, "passport": "P1", "card_number": "C1"},
            {"id": 3, "card_number": "C1", "passport": "P2"}, {"id": 4, "passport": "P2"}, {"id": 5}]
    d = write(spark, scratch, {"client": rows})
    got = {r.id: (r.group_id, r.group_size) for r in clients.client_identity_groups(spark, d).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1)}

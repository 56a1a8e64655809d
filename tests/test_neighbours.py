"""Events at nearby times and items that occur together, against plain counts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from dinerops.operators.overlaps import count_near
from dinerops.operators.pairs import frequent_pairs
from dinerops.plans import reservations
from pyspark.sql import functions as F
from tests.tables import ts


@pytest.mark.parametrize("within", [1, 7, 40])
def test_near_events_equal_a_full_comparison(spark, within):
    r = random.Random(within)
    rows = [(k, r.choice(["hot"] * 5 + ["b"]), r.randint(-300, 300)) for k in range(500)]
    found = count_near(spark.createDataFrame(rows, "id int, k string, t long"), ["k"], F.col("t"), within).collect()
    want = {i: sum(k == k2 and abs(t - t2) < within for _, k2, t2 in rows) - 1 for i, k, t in rows}
    assert {r.id: r.near for r in found} == want


def test_bookings_exactly_a_sitting_apart_do_not_clash(spark):
    """Made-up bookings of table 1, but for the last one."""
    times = ["18:00:00", "20:00:00", "20:00:00", "21:59:59.999999", "23:59:59.999999", None, "20:00:00", "20:00:00"]
    booked = [(k, f"N{k}", t and ts(f"2024-03-01 {t}"), "cancelled" if k == 6 else "active") for k, t in enumerate(times)]
    bookings = spark.createDataFrame(booked, "id long, reservation_number string, planned_visit_at timestamp_ntz, status string")
    held = spark.createDataFrame([(k, 2 if k == 7 else 1) for k in range(8)], "reservation_id long, table_id long")
    found = reservations.clashing_bookings(bookings, held).collect()
    assert {r.reservation_id: r.clashes for r in found} == {1: 2, 2: 2, 3: 2}


def _pairs(rows: list[tuple], least: int) -> dict:
    orders = defaultdict(set)
    for order, dish, _ in rows:
        if order is not None and dish is not None:
            orders[order].add(dish)
    single = Counter(d for own in orders.values() for d in own)
    common = {d for d, n in single.items() if n >= least}
    pairs = Counter(p for own in orders.values() for p in combinations(sorted(own & common), 2))
    return {p: (n, round(n * len(orders) / (single[p[0]] * single[p[1]]), 9)) for p, n in pairs.items() if n >= least}


@pytest.mark.parametrize("part", [128, 3])
def test_pairs_equal_a_full_count(spark, part):
    r = random.Random(part)
    rows = [(r.randint(0, 99), int(r.paretovariate(0.6)), r.randint(0, 1)) for _ in range(1500)] + [(None, 1, 0), (1, None, 0)]
    found = frequent_pairs(spark.createDataFrame(rows, "o long, d long, n int"), "o", "d", "0.05", part).collect()
    assert {(r.d_a, r.d_b): (r.groups, round(r.lift, 9)) for r in found} == _pairs(rows, 5)


def test_one_huge_order(spark):
    """Three orders of 600 dishes and one of 10,000: exactly the shared dishes are paired."""
    rows = [(o, d) for o in range(3) for d in range(600)] + [(3, d) for d in range(10_000)]
    found = frequent_pairs(spark.createDataFrame(rows, "o long, d long"), "o", "d", "0.75")
    got = found.agg(F.count("*"), F.min("groups"), F.max("groups"), F.max("lift")).first()
    assert tuple(got) == (600 * 599 // 2, 4, 4, 1.0)

"""All subtotals against counts of their own, and rows shuffled before they are repeated for the levels."""

from __future__ import annotations

import re
from decimal import Decimal
from itertools import product

from pyspark.sql import functions as F

from emporium.operators.cube import subtotals

# Made up for the test: (months, states, amount, order, people), with several
# values, missing ones, repeated rows, an order in two groups and one without an id.
ROWS = [
    (["1"], ["A"], Decimal("1.00"), "o1", ["p1"]),
    (["1"], ["A"], Decimal("1.00"), "o1", ["p1"]),
    (["1"], ["A", "B"], Decimal("2.50"), "o2", ["p1", "p2"]),
    (["1"], ["B", "A"], None, "o2", []),
    (["2"], [None], Decimal("4.00"), "o1", ["p1"]),
    ([None], [None, "B"], None, "o3", ["p3"]),
    (["2"], ["B"], Decimal("8.00"), None, ["p2"]),
]


def _cube(spark):
    rows = spark.createDataFrame(ROWS, "month array<string>, state array<string>, amount decimal(10,2), id string, people array<string>")
    return subtotals(rows, ["month", "state"], ["by_month", "by_state"], "amount", {"orders": F.array("id"), "buyers": F.col("people")})


def test_every_level_is_a_count_of_its_own(spark):
    expected = {}
    for months, states, amount, order, people in ROWS:
        for month, state in product([(True, m) for m in months] + [(False, None)], [(True, s) for s in states] + [(False, None)]):
            amounts, orders, buyers = expected.setdefault((month[0], state[0], month[1], state[1]), ([], set(), set()))
            amounts += [amount] if amount is not None else []
            orders.add(order)
            buyers.update(people)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in _cube(spark).select("by_month", "by_state", "month", "state", "amount", "orders", "buyers").collect()}
    assert found == {k: (sum(a) if a else None, len(o), len(b)) for k, (a, o, b) in expected.items()}


def test_rows_repeated_for_the_levels_are_not_shuffled_by_id(spark):
    plan = _cube(spark)._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert any("id#" in keys for keys in shuffles)
    assert not any("id#" in keys and "by_month#" in keys for keys in shuffles), plan

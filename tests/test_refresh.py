"""Stored tables that switch versions in one step, and updates of single dates."""

from __future__ import annotations

import datetime
from collections import Counter

import pytest

from emporium.operators.changes import changed_groups, count_changes
from emporium.plans.refresh import refresh_changed_dates
from emporium.sources.versions import DatedTable
from tests.helpers import as_bag

SCHEMA = "order_id string, purchase_date date, price decimal(10,2)"
DAYS = [datetime.date(2021, 1, d) for d in range(1, 6)]
BEFORE = [("a", DAYS[0], 1), ("a", DAYS[0], 1), ("b", DAYS[1], None), ("c", None, 3), ("d", DAYS[2], 4), ("e", DAYS[3], 5)]
# One of the repeated rows is gone, a row moved to another day, one lost its NULL, one is new.
AFTER = [("a", DAYS[0], 1), ("b", DAYS[1], 2), ("c", None, 3), ("d", DAYS[4], 4), ("e", DAYS[3], 5), ("f", None, 1)]


def _frame(spark, rows):
    from decimal import Decimal

    return spark.createDataFrame([(o, d, None if p is None else Decimal(p)) for o, d, p in rows], SCHEMA)


def _expected(before, after):
    added, removed = Counter(after) - Counter(before), Counter(before) - Counter(after)
    days = {row[1] for row in [*added, *removed]}
    count = lambda bag, day: sum(n for row, n in bag.items() if row[1] == day)
    return [(day, count(added, day), count(removed, day), count(Counter(after), day)) for day in days]


def test_only_changed_dates_are_rewritten(spark, scratch):
    table = DatedTable(spark, scratch, "purchase_date")
    table.replace(_frame(spark, BEFORE))
    old = table.read()
    files = set(old.inputFiles())
    found = refresh_changed_dates(table, _frame(spark, AFTER))
    assert found.columns == ["purchase_date", "rows_added", "rows_removed", "row_count"]
    assert as_bag(found.collect()) == as_bag(_expected(BEFORE, AFTER))
    new = table.read()
    assert as_bag(new.collect()) == as_bag(_frame(spark, AFTER).collect())
    # The untouched day is read from the file it was in; who read the old table still does.
    assert [f for f in new.inputFiles() if "2021-01-04" in f] == [f for f in files if "2021-01-04" in f]
    assert as_bag(old.collect()) == as_bag(_frame(spark, BEFORE).collect())
    assert refresh_changed_dates(table, _frame(spark, AFTER)).count() == 0


def test_stopped_run_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    table = DatedTable(spark, scratch, "purchase_date")
    table.replace(_frame(spark, BEFORE))
    with monkeypatch.context() as broken:
        # Rows are written, but the run stops before its commit.
        broken.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            table.replace(spark.sql("SELECT 'x' AS order_id, DATE'2021-01-01' AS purchase_date, CAST(1 AS DECIMAL(10,2)) AS price"))
    assert as_bag(table.read().collect()) == as_bag(_frame(spark, BEFORE).collect())
    refresh_changed_dates(table, _frame(spark, AFTER))
    assert as_bag(table.read().collect()) == as_bag(_frame(spark, AFTER).collect())


def test_slots_are_used_again(spark, scratch):
    import os

    table = DatedTable(spark, scratch, "purchase_date")
    for _ in range(5):
        table.replace(_frame(spark, BEFORE))
    assert len(os.listdir(f"{scratch}/rows")) <= 3
    table.replace(_frame(spark, []))
    assert table.read().count() == 0 and table.read().columns == ["order_id", "purchase_date", "price"]
    with pytest.raises(FileNotFoundError):
        DatedTable(spark, f"{scratch}/none", "purchase_date").read()


def test_changes_count_repeated_rows(spark):
    before, after = _frame(spark, BEFORE), _frame(spark, AFTER)
    assert {r[0] for r in changed_groups(before, after, "purchase_date").collect()} == {d for d, *_ in _expected(BEFORE, AFTER)}
    assert as_bag(count_changes(before, after, "purchase_date").collect()) == as_bag(_expected(BEFORE, AFTER))
    assert count_changes(before, before, "purchase_date").count() == 0

"""Column profiles against counting each column in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest

from emporium.plans.catalog import profile_raw_columns
from emporium.plans.profile import profile_columns
from emporium.sources.raw import read_source
from emporium.sources.schemas import SOURCE_TABLES
from tests.conftest import data_dir


def _expected(name, table):
    rows = table.collect()
    for column, kind in table.dtypes:
        filled = [row[column] for row in rows if row[column] is not None]
        cleaned = len({v.strip(" ").lower() for v in filled}) if kind == "string" else None
        top = max(Counter(filled).values(), default=0)
        ends = (min(filled), max(filled)) if filled else (None, None)
        yield (name, column), (len(rows), len(rows) - len(filled), len(set(filled)), cleaned, top), ends


def _check(found, tables):
    rows = {(r.table_name, r.column_name): r for r in found.collect()}
    expected = [line for name, table in tables.items() for line in _expected(name, table)]
    assert set(rows) == {key for key, _, _ in expected}
    for key, counts, ends in expected:
        row = rows[key]
        assert (row.row_count, row.null_rows, row.distinct_values, row.cleaned_values, row.top_value_rows) == counts, key
        if all(isinstance(v, str | int | None) for v in ends):
            assert (row.lowest_value, row.highest_value) == tuple(None if v is None else str(v) for v in ends), key


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_raw_tables(spark, sample):
    if not (data_dir() / sample).exists():
        pytest.skip("no such sample")
    source = str(data_dir() / sample)
    _check(profile_raw_columns(spark, source), {t: read_source(spark, source, t) for t in SOURCE_TABLES})


def test_odd_spellings_and_empty_tables(spark):
    table = spark.createDataFrame([("A", 10), (" a ", 9), ("É", 9), ("é", None), ("é", None), ("", None), (None, None)], "name string, size int")
    nothing = table.where("size < 0")
    found = profile_columns({"t": table, "none": nothing})
    _check(found, {"t": table, "none": nothing})
    assert found.where("column_name = 'name' and table_name = 't'").first().cleaned_values == 4

"""Bring a stored sales fact up to date by rewriting only the days that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.changes import changed_groups, count_changes
from emporium.sources.versions import DatedTable


def refresh_changed_dates(table: DatedTable, facts: DataFrame) -> DataFrame:
    """Make ``table`` equal to ``facts``, rewriting only the dates whose rows differ.

    Returns each such date with the rows added and removed and all its rows
    after; a changed row is one removed and one added.  The dates switch
    together, so readers see the old table or the new one.  Applying the same
    facts again changes and returns nothing.
    """
    stored, day = table.read(), table.column
    # At most one row a day: the driver may hold them.
    suspects = [row[0] for row in changed_groups(stored, facts, day).collect()]

    def on_suspect_dates(rows: DataFrame) -> DataFrame:
        known = [value for value in suspects if value is not None]
        found = F.col(day).isin(known) if known else F.lit(False)
        return rows.where(found | F.col(day).isNull() if None in suspects else found)

    changes = count_changes(on_suspect_dates(stored), on_suspect_dates(facts), day)
    result = table.spark.createDataFrame(changes.collect(), changes.schema)
    if suspects:
        table.replace_dates(on_suspect_dates(facts), suspects)
    return result

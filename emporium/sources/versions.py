"""A stored table whose partitions are replaced together, in one step.

Rows lie in *slots*, partitioned by one column.  A commit is a single small
file that names the slot of every partition value, and the latest commit is the
table.  New rows go to a slot that no reader uses, so until their commit
appears the table is the old one, and a run that was stopped leaves no trace:
the next one overwrites its slot.  There may be one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

COMMIT = "number long, slots map<string,int>, columns string"
NULL_DATE = "none"


class DatedTable:
    """Rows stored by a date column under ``root`` (any Hadoop-compatible URI)."""

    def __init__(self, spark: SparkSession, root: str, column: str):
        self.spark, self.root, self.column = spark, root.rstrip("/"), column

    def _commits(self) -> list:
        """The last two commits, latest first.  The older one may still be being read."""
        try:
            stored = self.spark.read.schema(COMMIT).parquet(f"{self.root}/commits/*")
        except AnalysisException:
            return []
        return stored.orderBy(F.desc("number")).limit(2).collect()

    def _slot_of(self) -> Column:
        return F.coalesce(F.date_format(self.column, "yyyy-MM-dd"), F.lit(NULL_DATE))

    def read(self) -> DataFrame:
        """The table as of now; later commits don't change what was returned."""
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"no table at {self.root}")
        columns = StructType.fromJson(json.loads(commits[0]["columns"]))
        if not commits[0]["slots"]:
            return self.spark.createDataFrame([], columns)
        stored = self.spark.read.schema(StructType([*columns.fields, StructField("slot", IntegerType())])).option("basePath", f"{self.root}/rows")
        rows = stored.parquet(*[f"{self.root}/rows/slot={slot}" for slot in sorted(set(commits[0]["slots"].values()))])
        # Both sides are partition columns, so other folders are never opened.
        slots = F.create_map(*[F.lit(part) for item in sorted(commits[0]["slots"].items()) for part in item])
        return rows.where(F.col("slot") == slots[self._slot_of()]).select(*columns.names)

    def replace(self, rows: DataFrame) -> None:
        """Replace the whole table."""
        self._write(rows, {})

    def replace_dates(self, rows: DataFrame, dates: Iterable[date | None]) -> None:
        """Replace the rows of ``dates`` by ``rows``, which has no others; all else stays as it is."""
        commits = self._commits()
        gone = {NULL_DATE if day is None else day.isoformat() for day in dates}
        self._write(rows, {day: slot for day, slot in commits[0]["slots"].items() if day not in gone} if commits else {})

    def _write(self, rows: DataFrame, kept: dict[str, int]) -> None:
        commits = self._commits()
        used = {slot for commit in commits for slot in commit["slots"].values()}
        slot = next(number for number in range(len(used) + 1) if number not in used)
        path = f"{self.root}/rows/slot={slot}"
        rows.hint("rebalance", F.col(self.column)).write.mode("overwrite").partitionBy(self.column).parquet(path)
        written = self.spark.read.schema(rows.schema).parquet(path).select(self._slot_of()).distinct()
        slots = kept | {row[0]: slot for row in written.collect()}
        number = commits[0]["number"] + 1 if commits else 0
        commit = self.spark.createDataFrame([(number, slots, rows.schema.json())], COMMIT)
        commit.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/commits/{number}")

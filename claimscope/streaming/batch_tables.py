"""Tables that grow by a folder a micro-batch and are merged as they go.

A live feed cut every two seconds leaves 43,200 small folders a day. A
:class:`BatchTable` merges them into one current table every ``merge_every``
micro-batches, so that a read touches that table and the later folders only.

* ``batches/since=M/batch_id=N`` holds what micro-batch N gave. ``M`` is the
  first micro-batch after the last merge.
* ``tables/<folder>/day=D`` holds the merged rows of a day. A merge writes only
  the days on which its micro-batches have rows.
* ``merges`` has a line for every day and merge, written last, as one file. It
  makes the merge valid.

A run that dies during a merge leaves a folder that no line names. The restart
reads the same micro-batches again and merges them anew, so nothing is lost or
counted twice. Merged folders stay on disk for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGE_EVERY = 1800
MERGES = "through long, day date, folder string"


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet files under ``path``; no rows if nothing was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass
class BatchTable:
    """A table under ``path`` with the columns ``schema``, filed by the day of
    the timestamp ``time``. ``combine`` turns the rows of several micro-batches
    (with their ``batch_id``) into current ones, and may run on its own results."""

    path: str
    schema: str
    time: str
    combine: Callable[[DataFrame], DataFrame]
    merge_every: int = MERGE_EVERY
    since: int | None = None

    def _merges(self, spark: SparkSession) -> tuple[int, dict[date, str]]:
        """The first micro-batch not merged yet, and the folder of each day."""
        lines = read_if_there(spark, f"{self.path}/merges", MERGES)
        newest = lines.groupBy("day").agg(F.max("through"), F.max_by("folder", "through")).collect()
        return (max((through for _, through, _ in newest), default=-1) + 1,
                {day: folder for day, _, folder in newest if day is not None})

    def _rows(self, spark: SparkSession, since: int, folders: dict[date, str]) -> DataFrame:
        schema = f"{self.schema}, batch_id long"
        parts = [read_if_there(spark, f"{self.path}/batches/since={since}", schema)]
        if folders:
            parts.append(spark.read.schema(schema).parquet(
                *(f"{self.path}/tables/{folder}/day={day}" for day, folder in folders.items())))
        return reduce(DataFrame.unionByName, parts)

    def merge(self, spark: SparkSession, through: int) -> None:
        """Merge the micro-batches up to ``through`` into the current table."""
        since, folders = self._merges(spark)
        if since > through:
            return
        later = self._rows(spark, since, {}).where(F.col("batch_id") <= through)
        day = F.to_date(self.time)
        days = [row[0] for row in later.select(day).distinct().collect()]
        before = self._rows(spark, since, {d: f for d, f in folders.items() if d in days})
        folder = uuid.uuid4().hex
        (self.combine(before.where(F.col("batch_id") <= through)).withColumn("day", day)
         .write.partitionBy("day").parquet(f"{self.path}/tables/{folder}"))
        (spark.createDataFrame([(through, d, folder) for d in days or [None]], MERGES)
         .coalesce(1).write.mode("append").parquet(f"{self.path}/merges"))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store what micro-batch ``batch_id`` gave; a replay replaces it."""
        spark = rows.sparkSession
        if self.since is None:
            self.since, _ = self._merges(spark)
        if batch_id - self.since >= self.merge_every:
            self.merge(spark, batch_id - 1)
            self.since = batch_id
        rows.write.mode("overwrite").parquet(f"{self.path}/batches/since={self.since}/batch_id={batch_id}")

    def read(self, spark: SparkSession, days: Iterable[date] | None = None) -> DataFrame:
        """The current rows, with the ``batch_id`` that ``combine`` leaves them;
        with ``days``, those of other days may be missing."""
        since, folders = self._merges(spark)
        if days is not None:
            folders = {d: f for d, f in folders.items() if d in set(days)}
        return self.combine(self._rows(spark, since, folders))

"""Merged snapshots of a sink's writes, so that reads don't slow down as history grows.

Writes lie under ``writes/writer=W/SEQ=N``. Snapshot K has its rows under ``snapshots/id=K/rows`` and,
written after them, the last write of each job that it covers. That list makes the snapshot valid:
readers then take the snapshot and the writes after it, and before that nothing of it. A compaction that
was broken off is simply run again. Covered writes are no longer read, not even when a retry
repeats one, so a job must give new content a new number. They stay on disk for readers that began earlier.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.sinks.storage import child_folders, has_data, path_exists

_COVERED = "writer string, last bigint"


class CompactedWrites:
    """Reads and merges what several jobs wrote; run one compaction at a time."""

    def __init__(self, spark: SparkSession, writes: str, snapshots: str, schema: str, seq: str):
        self.spark = spark
        self.writes = writes
        self.snapshots = snapshots
        self.schema = schema
        self.seq = seq

    def _ids(self) -> list[int]:
        return sorted(int(name.removeprefix("id=")) for name in child_folders(self.spark, self.snapshots))

    def _latest(self) -> int | None:
        valid = (i for i in reversed(self._ids()) if path_exists(self.spark, f"{self.snapshots}/id={i}/covered/_SUCCESS"))
        return next(valid, None)

    def _complete(self) -> dict[str, int]:
        """The last finished write of each job."""
        last = {}
        for folder in child_folders(self.spark, self.writes):
            if folder.startswith("writer="):
                numbers = (int(name.removeprefix(f"{self.seq}=")) for name in child_folders(self.spark, f"{self.writes}/{folder}"))
                done = next((n for n in sorted(numbers, reverse=True) if path_exists(self.spark, f"{self.writes}/{folder}/{self.seq}={n}/_SUCCESS")), None)
                if done is not None:
                    last[folder.removeprefix("writer=")] = done
        return last

    def _up_to(self, last: dict[str, int]) -> Column:
        return reduce(Column.__or__, ((F.col("writer") == writer) & (F.col(self.seq) <= n) for writer, n in last.items()), F.lit(False))

    def rows(self, until: dict[str, int] | None = None) -> DataFrame:
        """The latest snapshot and all writes after it, or those ``until`` the given ones."""
        latest = self._latest()
        if not has_data(self.spark, self.writes):
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", self.writes).parquet(f"{self.writes}/writer=*/{self.seq}=*")
        if until is not None:
            rows = rows.filter(self._up_to(until))
        if latest is None:
            return rows
        folder = f"{self.snapshots}/id={latest}"
        covered = dict(map(tuple, self.spark.read.schema(_COVERED).json(f"{folder}/covered").collect()))
        return self.spark.read.schema(self.schema).parquet(f"{folder}/rows").unionByName(rows.filter(~self._up_to(covered)))

    def compact(self, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Write a new snapshot: ``merge`` of all rows whose writes are finished. Jobs may go on writing."""
        last = self._complete()
        if not last:
            return
        folder = f"{self.snapshots}/id={max(self._ids(), default=0) + 1}"
        merge(self.rows(last)).write.parquet(f"{folder}/rows")
        self.spark.createDataFrame(list(last.items()), _COVERED).coalesce(1).write.json(f"{folder}/covered")

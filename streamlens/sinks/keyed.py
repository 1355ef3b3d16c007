"""A wide-column keyed table kept as versioned cells in a folder.

Layout: ``path/_families`` names the column families; ``path/cells/writer=W/write_seq=N``
holds the cells of write N of one job. Write 0 is the content the table was created
with; micro-batch ``b`` of a job writes ``b + 1``. Rewriting a write replaces its
folder, so a replayed batch changes nothing, and jobs never touch each other's. The
current value of a coordinate (row_key, family, qualifier) is its newest cell by
version_ts and message coordinates, whatever the order of writes; the content that
the table was created with only stands where no job has written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.documents import PERSONAL_FAMILY, POST_FAMILY
from streamlens.schemas import CELL, CELL_COORDINATES
from streamlens.sinks.compaction import CompactedWrites
from streamlens.sinks.deletions import Deletions
from streamlens.sinks.storage import path_exists

_CELL_COLUMNS = [f.name for f in CELL.fields]
_ORDER_COLUMNS = ["topic", "partition_id", "msg_offset"]
_STORED = "row_key string, family string, qualifier string, cell_value string, version_ts timestamp, topic string, partition_id int, msg_offset bigint, status_id bigint, writer string, write_seq bigint"


def _newest() -> Column:
    """Order of a cell's versions: those of jobs after the content the table was created with."""
    return F.struct(F.col("write_seq") > 0, "version_ts", *_ORDER_COLUMNS)


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str,
                 families: Sequence[str] = (PERSONAL_FAMILY, POST_FAMILY)):
        self.spark = spark
        self.path = path
        self.families = list(families)
        self.writes = CompactedWrites(spark, path + "/cells", path + "/_snapshots", _STORED, "write_seq")
        self.deletions = Deletions(spark, path + "/_deleted_statuses")

    def exists(self) -> bool:
        return path_exists(self.spark, self.path + "/_families")

    def create_if_absent(self, initial: DataFrame | None = None) -> None:
        """Create the table with its families unless it exists; existing cells are kept."""
        if self.exists():
            return
        if initial is not None:
            self._write(initial, 0)
        (self.spark.createDataFrame([(f,) for f in self.families], "family string")
         .write.mode("overwrite").json(self.path + "/_families"))

    def _write(self, cells: DataFrame, seq: int, writer: str = "initial") -> None:
        cols = [F.col(c) for c in _CELL_COLUMNS]
        extra = [F.col(c) if c in cells.columns else F.lit(None).cast(t).alias(c)
                 for c, t in zip([*_ORDER_COLUMNS, "status_id"], ["string", "int", "bigint", "bigint"])]
        (cells.select(*cols, *extra).write.mode("overwrite")
         .parquet(f"{self.path}/cells/writer={writer}/write_seq={int(seq)}"))

    def upsert(self, cells: DataFrame, batch_id: int, writer: str = "default") -> None:
        """Write one batch of cells; unknown families fail the batch instead of being skipped."""
        if not self.exists():
            raise RuntimeError(f"keyed table {self.path} does not exist")
        unknown = F.raise_error(F.concat(F.lit("the table has no column family "), F.col("family")))
        known = F.when(F.col("family").isin(self.families), F.col("family")).otherwise(unknown.cast("string"))
        self._write(cells.withColumn("family", known), int(batch_id) + 1, writer)

    def cells(self) -> DataFrame:
        """All versions of all cells, without those that deleted statuses wrote."""
        return self.deletions.remaining(self.writes.rows())

    def compact(self, per_status: bool = False) -> None:
        """Keep the current version of each cell only, while jobs go on writing.

        With ``per_status`` every status keeps its version, which tables that honour delete
        notices need: without the latest status the one before it counts again.
        """
        keys = [*CELL_COORDINATES, *(["status_id"] if per_status else [])]

        def merge(cells: DataFrame) -> DataFrame:
            return self.deletions.remaining(cells).groupBy(*keys).agg(F.max_by(F.struct(*cells.columns), _newest()).alias("c")).select("c.*")

        self.writes.compact(merge)

    def current(self) -> DataFrame:
        """Latest cell per coordinate, with source = existing (write 0) or new."""
        return (self.cells().groupBy(*CELL_COORDINATES)
                .agg(F.max_by(F.struct("cell_value", "version_ts", "write_seq"), _newest()).alias("c"))
                .select(*CELL_COORDINATES, "c.cell_value", "c.version_ts",
                        F.when(F.col("c.write_seq") == 0, "existing").otherwise("new").alias("source")))

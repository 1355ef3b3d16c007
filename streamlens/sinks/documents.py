"""A document index folder: append documents per batch, read back one per doc_id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.sinks.compaction import CompactedWrites
from streamlens.sinks.deletions import Deletions
from streamlens.sinks.storage import has_data, path_exists

_ARRIVAL = {"received_at": "timestamp", "topic": "string", "partition_id": "int", "msg_offset": "bigint"}
_STORED = ", ".join(f"{name} {kind}" for name, kind in {"doc_id": "string", "json": "string", **_ARRIVAL, "status_id": "bigint", "writer": "string", "batch_id": "bigint"}.items())


class DocumentIndex:
    """Documents (doc_id, json) stored as Parquet under ``path/writer=W/batch_id=N``.

    Several jobs may write to one index, each under its own writer name. Batch N
    of a writer replaces only that batch's folder, so a retried batch leaves no
    duplicate. Where several jobs wrote a doc_id, the job that joined the index last
    wins, however often an earlier one is restarted; of one job's versions, that of the message that
    arrived last, in whatever order the batches were written. Deleted statuses are remembered:
    what only they wrote is gone. With ``fmt`` set to a connector format (for example an
    Elasticsearch data source where installed) each batch is instead written
    through that connector with ``options``; such an index de-duplicates by
    passing ``doc_id`` as the document id option of the connector.
    """

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None):
        self.spark = spark
        self.path = path
        self.fmt = fmt
        self.options = dict(options or {})
        self.writes = CompactedWrites(spark, path, path + "/_snapshots", _STORED, "batch_id")
        self.deletions = Deletions(spark, path + "/_deleted_statuses")

    def create_if_absent(self, writer: str | None = None) -> None:
        """Create the index folder with its schema marker, and let ``writer`` join; existing documents are kept."""
        if self.fmt != "parquet":
            return
        if not path_exists(self.spark, self.path + "/_index"):
            (self.spark.createDataFrame([("documents",)], "kind string")
             .write.mode("overwrite").json(self.path + "/_index"))
        if writer is not None and not path_exists(self.spark, f"{self.path}/_writers/{writer}"):
            place = self._writers().count()
            self.spark.createDataFrame([(writer, place)], "name string, place int").coalesce(1).write.json(f"{self.path}/_writers/{writer}")

    def _writers(self) -> DataFrame:
        """The jobs of the index, numbered in the order in which they joined."""
        if not has_data(self.spark, self.path + "/_writers"):
            return self.spark.createDataFrame([], "name string, place int")
        return self.spark.read.schema("name string, place int").json(self.path + "/_writers/*")

    def write_batch(self, docs: DataFrame, batch_id: int, writer: str = "default") -> None:
        extra = [(F.col(c) if c in docs.columns else F.lit(None)).cast(t).alias(c) for c, t in {**_ARRIVAL, "status_id": "bigint"}.items()]
        out = docs.select("doc_id", "json", *extra)
        if self.fmt != "parquet":
            out.write.format(self.fmt).options(**self.options).mode("append").save()
            return
        self.create_if_absent(writer)
        out.write.mode("overwrite").parquet(f"{self.path}/writer={writer}/batch_id={int(batch_id)}")

    def read(self) -> DataFrame:
        """One row per doc_id: of the job that joined last, the version that arrived last."""
        return self._latest(self.writes.rows(), ["doc_id"]).select("doc_id", "json")

    def _latest(self, stored: DataFrame, keys: list[str]) -> DataFrame:
        placed = self.deletions.remaining(stored).join(self._writers(), F.col("writer") == F.col("name"), "left")
        order = F.struct("place", *_ARRIVAL, "batch_id", "writer")
        return placed.groupBy(*keys).agg(F.max_by(F.struct(*stored.columns), order).alias("d")).select("d.*")

    def compact(self, per_status: bool = False) -> None:
        """Keep the current version of each document only (of each status with ``per_status``), while jobs go on writing."""
        self.writes.compact(lambda stored: self._latest(stored, ["doc_id", *(["status_id"] if per_status else [])]))

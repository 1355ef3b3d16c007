"""Statuses deleted from a sink: ids kept beside its data, so that copies sent later stay deleted too."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.sinks.storage import has_data


class Deletions:
    """Deleted status ids under ``path/writer=W/batch_id=N``; a retried batch replaces its own folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write_batch(self, ids: DataFrame, batch_id: int, writer: str) -> None:
        ids.select("status_id").write.mode("overwrite").parquet(f"{self.path}/writer={writer}/batch_id={int(batch_id)}")

    def remaining(self, versions: DataFrame) -> DataFrame:
        """The versions whose status isn't deleted; those without a status id always stay."""
        if not has_data(self.spark, self.path):
            return versions
        ids = self.spark.read.schema("status_id bigint").parquet(self.path + "/writer=*/batch_id=*")
        return versions.join(ids.select(F.col("status_id").alias("deleted")).distinct(), F.col("status_id") == F.col("deleted"), "left_anti")

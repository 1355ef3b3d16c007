"""Publishing message values to a topic: Kafka where available, else a folder.

The folder form uses Spark's file sink, whose commit log makes each record
appear exactly once across restarts; reading the folder back reads the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


class TopicSink:
    def __init__(self, topic: str, path: str | None = None, bootstrap_servers: str | None = None,
                 options: dict | None = None):
        if path is None and bootstrap_servers is None:
            raise ValueError("a topic sink needs a folder or Kafka servers")
        self.topic = topic
        self.path = path
        self.bootstrap_servers = bootstrap_servers
        self.options = dict(options or {})

    def records(self, values: DataFrame) -> DataFrame:
        """Unkeyed records carrying the value unchanged."""
        return values.select(F.lit(None).cast("string").alias("key"), F.col("value"),
                             F.lit(self.topic).alias("topic"))

    def start(self, values: DataFrame, checkpoint: str, trigger: dict, name: str | None = None) -> StreamingQuery:
        recs = self.records(values)
        if self.bootstrap_servers:
            writer = (recs.writeStream.format("kafka")
                      .option("kafka.bootstrap.servers", self.bootstrap_servers)
                      .option("topic", self.topic).options(**self.options))
        else:
            writer = recs.writeStream.format("parquet").option("path", self.path)
        writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
        if name:
            writer = writer.queryName(name)
        return writer.trigger(**trigger).start()

    def read(self, spark: SparkSession) -> DataFrame:
        """Records published to the folder form of the topic: topic, value."""
        return spark.read.parquet(self.path).select("topic", "value")

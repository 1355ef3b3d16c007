"""Streaming message sources: landed Parquet folders or Kafka topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.messages import CONTROL_MEMBER, KIND_POST
from streamlens.operators.messages import decode_messages
from streamlens.schemas import RAW_MESSAGE
from streamlens.sources.tables import kafka_records
from streamlens.streaming.deliveries import first_deliveries


def landed_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                          max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Raw messages landing as Parquet files under ``path`` (a folder or glob).

    A trigger takes whole files, as many as either bound allows and at least one. Only one bound can be set.
    """
    reader = spark.readStream.schema(RAW_MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader.parquet(path)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                         max_offsets_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Raw messages from Kafka topics, in the landed-record shape (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .options(**(options or {})))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return kafka_records(reader.load())


def unique_stream_messages(stream: DataFrame, columns: Sequence[str], control: str = CONTROL_MEMBER) -> DataFrame:
    """The named ``columns`` of decoded messages, each (topic, partition_id, msg_offset) once.

    The offsets seen stay in checkpointed state for good, as a bit each: a message is never
    discarded for arriving late or out of order, however the files land. ``value`` is null for
    posts, whose fields are decoded.
    """
    decoded = decode_messages(stream, control, dedupe=False)
    return first_deliveries(decoded.withColumn("value", F.when(F.col("kind") != KIND_POST, F.col("value"))), columns)

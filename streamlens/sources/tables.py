"""Landed tables in a folder, one Parquet table per name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.schemas import MESSAGE_COORDINATES, RAW_MESSAGE

INPUT_PARTITIONS = "streamlens.input.partitions"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (Parquet; filters and columns push down)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed message-bus records with the declared column types.

    Decoding runs in the scan's tasks. Where a table has few large row groups, the
    session setting ``streamlens.input.partitions`` spreads its rows first, by message.
    """
    df = read_table(spark, tables_dir, "raw_messages")
    rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_MESSAGE.fields])
    partitions = spark.conf.get(INPUT_PARTITIONS, None)
    return rows.repartition(int(partitions), *MESSAGE_COORDINATES) if partitions else rows


def kafka_records(df: DataFrame) -> DataFrame:
    """Map Kafka source columns to the landed-record shape.

    ``df`` is what ``spark.read[Stream].format("kafka")`` returns; the key is
    kept as text and the value decoded as UTF-8.
    """
    return df.select(
        F.col("topic"),
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )

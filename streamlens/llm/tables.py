"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.session import run_dir


def written(spark: SparkSession, frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` once and read it back: a short lineage that outlives lost executors."""
    path = run_dir(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)

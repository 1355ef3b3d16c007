"""Counts of a stream that are published once their time has come, and never lose an occurrence.

Every counted occurrence gets the time at which it is due: the close of its window where it
arrived by then. That is a rule for each row alone, so it doesn't matter how micro-batches
fall. What is due once the arrivals of a batch have passed that time is published with the batch;
the rest waits, already added up, for a later one. An occurrence that lands after its window was
published is published in the next batch, as an addition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.sinks.storage import has_data


def _interval(expr: str) -> Column:
    return F.expr(f"INTERVAL {expr}")


def with_window(df: DataFrame, time_col: str, width: str) -> DataFrame:
    w = F.window(time_col, width)
    return df.withColumn("window_start", w["start"]).withColumn("window_end", w["end"])


def due_at_close(lateness: str) -> Column:
    """The window's end plus ``lateness``; null for what arrived later than that."""
    close = F.col("window_end") + _interval(lateness)
    return F.when(F.col("received_at") < close, close)


def due_at_close_or_next_hour(lateness: str) -> Column:
    """As ``due_at_close``, but what arrived later is due at the next full hour."""
    return F.coalesce(due_at_close(lateness), F.date_trunc("hour", "received_at") + _interval("1 hour"))


class PublishedCounts:
    """Counts per window and ``by`` under ``path/batch_id=N/published=true|false``.

    The rows with ``published=false`` are those still waiting after batch N. A retried batch
    replaces its own folder, and reads only that of the batch before it.
    """

    def __init__(self, spark: SparkSession, path: str, by: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = ["window_start", "window_end", *by, "due_at"]
        columns = [f"`{key}` {'string' if key in by else 'timestamp'}" for key in self.keys]
        self._schema = ", ".join([*columns, "n bigint", "batch_id bigint", "published boolean"])

    def _rows(self) -> DataFrame:
        if not has_data(self.spark, self.path):
            return self.spark.createDataFrame([], self._schema)
        return self.spark.read.schema(self._schema).parquet(self.path)

    def _waiting(self, batch_id: int) -> DataFrame:
        folder = f"{self.path}/batch_id={batch_id}/published=false"
        if not has_data(self.spark, folder):
            return self.spark.createDataFrame([], self._schema).select(*self.keys, "n")
        return self.spark.read.schema(self._schema).parquet(folder).select(*self.keys, "n")

    def write_batch(self, occurrences: DataFrame, batch_id: int, arrived_until: int | None) -> None:
        """Add one batch and publish what is due at ``arrived_until`` (microseconds; None publishes everything)."""
        counts = occurrences.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("n"))
        self._write(self._waiting(batch_id - 1).unionByName(counts), batch_id, arrived_until)

    def _write(self, counts: DataFrame, batch_id: int, arrived_until: int | None) -> None:
        due = F.lit(True) if arrived_until is None else F.unix_micros("due_at") <= arrived_until
        (counts.groupBy(*self.keys).agg(F.sum("n").alias("n")).withColumn("published", due)
         .write.mode("overwrite").partitionBy("published").parquet(f"{self.path}/batch_id={batch_id}"))

    def finish(self) -> None:
        """Close all windows, as the stream has ended. Should it go on, its next batch replaces this one."""
        last = self._rows().agg(F.max("batch_id")).first()[0]
        if last is not None:
            self._write(self._waiting(last), last + 1, None)

    def published_by(self, batch_id: int) -> DataFrame:
        return self._rows().filter(F.col("published") & (F.col("batch_id") == batch_id)).select(*self.keys, "n")

    def windows(self) -> DataFrame:
        """Published counts per window."""
        keys = self.keys[:-1]
        return self._rows().filter("published").groupBy(*keys).agg(F.sum("n").alias("n"))

    def corrections(self) -> DataFrame:
        """Each publication of a window: what it added (``n_new``) and the count from then on (``n``)."""
        added = self._rows().filter("published").groupBy(*self.keys).agg(F.sum("n").alias("n_new"))
        so_far = Window.partitionBy(*self.keys[:-1]).orderBy("due_at")
        return added.withColumn("n", F.sum("n_new").over(so_far)).withColumnRenamed("due_at", "published_at")


def start_published_counts(rows: DataFrame, occurrences: Callable[[DataFrame], DataFrame], counts: PublishedCounts,
                           checkpoint: str, trigger: dict, late_dir: str | None = None, late_columns: Sequence[str] = (),
                           show_rows: int = 0) -> StreamingQuery:
    """Count the ``occurrences`` of each batch of ``rows``; those without ``due_at`` go to ``late_dir``.

    All ``rows`` move the time on, so a window also closes when nothing more is counted in it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            arrived_until = batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
            found = occurrences(batch)
            if late_dir:
                found.filter("due_at is null").select(*late_columns).write.mode("overwrite").parquet(f"{late_dir}/batch_id={batch_id}")
            # Without arrivals nothing falls due.
            counts.write_batch(found.filter("due_at is not null"), batch_id, arrived_until or 0)
            if show_rows:
                counts.published_by(batch_id).drop("due_at").orderBy("window_start", F.col("n").desc()).show(show_rows, truncate=False)
        finally:
            batch.unpersist()

    return rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(**trigger).start()

"""Dashboard queries over indexed posts: volumes, top values, search, distinct users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import matches_terms
from streamlens.operators.ranking import top_k


def histogram(docs: DataFrame, time_col: str = "created_at", by: str = "language",
              width: str = "1 hour") -> DataFrame:
    """Documents per epoch-aligned time bucket and ``by`` value."""
    return (docs.groupBy(F.window(time_col, width).alias("w"), by)
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("bucket_start"), by, "n"))


def top_values(docs: DataFrame, field: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of ``field``: position, value, n; ties by value."""
    counts = docs.groupBy(field).agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col(field).asc()], k).select("position", field, "n")


def matches(terms: Sequence[str], start: str, end: str, time_col: str = "created_at") -> Column:
    """Whether a row's text holds any of the terms and ``start <= time < end``."""
    return (matches_terms(F.col("text"), terms)
            & (F.col(time_col) >= F.lit(start).cast("timestamp"))
            & (F.col(time_col) < F.lit(end).cast("timestamp")))


def search(docs: DataFrame, terms: Sequence[str], start: str, end: str, k: int = 20,
           time_col: str = "created_at") -> DataFrame:
    """Newest ``k`` documents matching ``terms`` with ``start <= time < end``."""
    hits = docs.filter(matches(terms, start, end, time_col))
    return top_k(hits, [F.col(time_col).desc(), F.col("doc_id").asc()], k) \
        .select("position", "doc_id", "user", "text", F.col(time_col).alias("created_at"))


def hourly_users(posts_df: DataFrame) -> DataFrame:
    """Posts and exact distinct user names per creation hour."""
    return posts_df.groupBy(F.date_trunc("hour", "created_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("user").alias("n_users"))


def hourly_users_estimate(posts_df: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct user names per creation hour; small counts are exact."""
    return posts_df.groupBy(F.date_trunc("hour", "created_at").alias("hour_start")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "user"), precision)).alias("users_est"))

"""Tracked-term filtering and hashtag statistics over posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.text import matches_terms, plain_words, text_hashtags
from streamlens.schemas import MESSAGE_COORDINATES
from streamlens.session import checkpoint_root


def track(posts_df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Posts whose text holds a token matching any tracked term, ignoring case.

    Tokens are maximal runs of letters, digits and '_' with the one '#' or '@'
    directly before them; ``#t`` matches only ``#t``, bare ``t`` matches ``t``,
    ``#t`` and ``@t``.
    """
    return posts_df.filter(matches_terms(F.col("text"), terms))


def explode_tags(posts_df: DataFrame, keep: Sequence[str] = MESSAGE_COORDINATES) -> DataFrame:
    """One row per hashtag occurrence: ``keep`` columns, position (0-based) and tag."""
    return posts_df.select(*keep, F.posexplode("tags").alias("position", "tag"))


def co_tags(posts_df: DataFrame, terms: Sequence[str], excluded: Sequence[str],
            keep: Sequence[str] = ()) -> DataFrame:
    """Hashtag occurrences on posts tracking ``terms``, without the ``excluded`` tags."""
    return without_tags(explode_tags(track(posts_df, terms), keep), excluded)


def without_tags(occ: DataFrame, excluded: Sequence[str]) -> DataFrame:
    excluded_lower = [t.lower() for t in excluded]
    return occ.filter(~F.col("tag").isin(excluded_lower)) if excluded_lower else occ


def tag_counts(occurrences: DataFrame) -> DataFrame:
    """Occurrences per tag (a tag twice in a post counts twice)."""
    return occurrences.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def windowed_tag_counts(occurrences: DataFrame, time_col: str, width: str = "1 hour") -> DataFrame:
    """Occurrences per tumbling, epoch-aligned window of ``time_col`` and tag."""
    return (occurrences.groupBy(F.window(time_col, width).alias("w"), "tag")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "tag", "n"))


def cooccurrence(posts_df: DataFrame) -> DataFrame:
    """Posts holding each unordered pair of different tags (tag_a < tag_b).

    Pairs are formed inside each post's own distinct tag set with array
    functions, so no join is needed; counting is aggregated map-side first.
    """
    tags = F.array_sort(F.array_distinct("tags"))
    per_post = posts_df.select(tags.alias("tags")).filter(F.size("tags") >= 2)
    pairs = per_post.select(F.explode(F.flatten(F.transform(
        F.sequence(F.lit(1), F.size("tags") - 1),
        lambda i: F.transform(F.slice("tags", i + 1, F.size("tags")),
                              lambda b: F.struct(F.element_at("tags", i).alias("tag_a"), b.alias("tag_b")))),
    )).alias("p"))
    return (pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("n_posts")))


def rising_tags(posts_df: DataFrame, k: int = 10) -> DataFrame:
    """Per creation hour, the ``k`` tags that rise most above their level of the 24 hours before.

    ``rise`` is 24 times the hour's occurrences less those of the 24 hours before; hours without
    the tag count as zero. Hours less than a day after the first post are left out. Posts
    are reduced to one row per hour and tag first, so a window holds a tag's hours only.
    """
    # A post without tags gives a row without one, which marks its hour.
    counts = (posts_df.select(F.date_trunc("hour", "created_at").alias("hour_start"), F.explode_outer("tags").alias("tag"))
              .groupBy("hour_start", "tag").agg(F.count(F.lit(1)).alias("n")))
    first_hour = counts.agg(F.min("hour_start")).scalar()
    day_before = Window.partitionBy("tag").orderBy(F.unix_seconds("hour_start")).rangeBetween(-24 * 3600, -3600)
    n_before = F.coalesce(F.sum("n").over(day_before), F.lit(0))
    rises = (counts.filter(F.col("tag").isNotNull()).withColumn("n_before", n_before)
             .withColumn("rise", 24 * F.col("n") - F.col("n_before"))
             .filter((F.col("rise") > 0) & (F.col("hour_start") >= first_hour + F.expr("INTERVAL 24 HOURS"))))
    best = Window.partitionBy("hour_start").orderBy(F.col("rise").desc(), "tag")
    return (rises.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("hour_start", "rank", "tag", "n", "n_before", "rise"))


def significant_words(docs: DataFrame, k: int = 10, min_docs: int = 3) -> DataFrame:
    """Per hashtag, the ``k`` words that set the documents holding it apart from all others.

    With p the share of a tag's documents that hold a word and q that of all documents, the
    score is (p - q) * p / q. Pairs in fewer than ``min_docs`` documents are left out.
    """
    tags = F.array_distinct(F.transform(text_hashtags(F.col("text")), F.lower))
    # A null among the tags stands for the document itself, and one among the words for the tag.
    none = F.array(F.lit(None).cast("string"))
    found = docs.select(F.explode(F.concat(none, tags)).alias("hashtag"), F.concat(none, plain_words(F.col("text"))).alias("words"))
    counts = found.select("hashtag", F.explode("words").alias("word")).groupBy("hashtag", "word").agg(F.count(F.lit(1)).alias("n"))
    checkpoint_root(docs.sparkSession)
    counts = counts.checkpoint()
    n_docs = counts.filter("hashtag is null and word is null").agg(F.max("n")).scalar()
    of_tag = counts.filter("hashtag is not null and word is null").select("hashtag", F.col("n").alias("n_tag"))
    of_word = counts.filter("hashtag is null and word is not null").select("word", F.col("n").alias("n_word"))
    pairs = counts.filter(F.col("n") >= min_docs).withColumnRenamed("n", "n_both").join(of_tag, "hashtag").join(of_word, "word")
    p, q = F.col("n_both") / F.col("n_tag"), F.col("n_word") / n_docs
    scored = pairs.withColumn("score", F.round((p - q) * p / q, 6)).filter("score > 0")
    best = Window.partitionBy("hashtag").orderBy(F.col("score").desc(), "word")
    return (scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("hashtag", "rank", "word", "n_both", "n_word", "score"))


def top_per_group(counts: DataFrame, group_col: str, k: int, value_col: str = "tag",
                  count_col: str = "n", rank_col: str = "rank") -> DataFrame:
    """The ``k`` largest counts per group, ties by value in code-point order.

    Counts are already aggregated, so a group holds at most one row per value;
    the rank filter is pushed below the window exchange by Spark.
    """
    w = Window.partitionBy(group_col).orderBy(F.col(count_col).desc(), F.col(value_col).asc())
    return (counts.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k)
            .select(group_col, rank_col, value_col, count_col))


def heavy_hitters(occurrences: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tags holding at least ``min_share`` of all occurrences, with their counts.

    Counts are exact (so within any error allowance); their total is a scalar
    subquery over the same counts, so no data is gathered in one place.
    """
    counts = tag_counts(occurrences)
    total = counts.agg(F.sum("n")).scalar()
    return (counts.filter(F.col("n") >= F.lit(min_share) * total)
            .select("tag", F.col("n").alias("n_est")))


def user_activity(posts_df: DataFrame) -> DataFrame:
    """Per user name: posts, first and last creation time, distinct tags and languages."""
    # One row without a tag stands for the post itself, so one aggregation counts both.
    tags = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("tags"))).alias("tag")
    return (posts_df.select("user", "created_at", "language", tags).groupBy("user").agg(
        F.count_if(F.col("tag").isNull()).alias("n_posts"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
        F.count_distinct("tag").alias("n_tags"),
        F.count_distinct("language").alias("n_languages")))

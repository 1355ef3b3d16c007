"""Rising hashtags and page titles against plain definitions on hand-built rows."""

import datetime as dt
import os
import random
import re
from collections import Counter
from urllib.parse import unquote_to_bytes

from pyspark.sql import functions as F

from streamlens.functions.text import percent_decoded
from streamlens.operators import delimited, explore, hashtags
from streamlens.plans import batch
from streamlens.session import prepare


def plain_rises(posts, k):
    hours = [t.replace(minute=0, second=0) for t, _ in posts]
    counts = Counter((hour, tag) for hour, (_, tags) in zip(hours, posts, strict=True) for tag in tags)
    found = {}
    for (hour, tag), n in counts.items():
        before = sum(counts[hour - dt.timedelta(hours=i), tag] for i in range(1, 25))
        if hour >= min(hours) + dt.timedelta(hours=24) and 24 * n > before:
            found.setdefault(hour, []).append((before - 24 * n, tag, n, before))
    return sorted((hour, rank, tag, n, before, -rise) for hour, rows in found.items() for rank, (rise, tag, n, before) in enumerate(sorted(rows)[:k], 1))


def test_rising_tags_count_absent_hours_as_zero(spark):
    prepare(spark)
    rnd, start = random.Random(1), dt.datetime(2026, 3, 2, 5)
    posts = [(start, [])]  # the first hour has a post without tags
    for _ in range(900):
        hour = rnd.choice([0, 3, 4, 23, 24, 25, 26, 27, 48, 49, 51, 75, 99, 100])
        posts.append((start + dt.timedelta(hours=hour, seconds=rnd.randrange(3600)), rnd.choices(["a", "b", "c", "é", "z", "A"], k=rnd.randint(0, 3))))
    frame = spark.createDataFrame(posts, "created_at timestamp, tags array<string>")
    got = hashtags.rising_tags(frame, 3).withColumn("hour_start", F.date_format("hour_start", "yyyy-MM-dd HH")).collect()
    want = [(hour.strftime("%Y-%m-%d %H"), *rest) for hour, *rest in plain_rises(posts, 3)]
    assert want and sorted(map(tuple, got)) == want


def plain_title(title):
    data = re.sub(r"%(?![0-9A-Fa-f]{2})", "%25", title)
    try:
        return unquote_to_bytes(data).decode()
    except UnicodeDecodeError:
        return title


def test_percent_encoded_titles(spark):
    rnd = random.Random(2)
    titles = ["Café", "Caf%C3%A9", "caf%c3%a9", "Caf%E9", "100%", "%%41", "a+b_c", "%2B", "%EF%BF%BD", "�%C3", "%C3é", "%F0%EF%BF%BD", "%ED%A0%80", "%C0%80", "", None, "%00"]
    titles += ["".join(rnd.choice(["%C3", "%A9", "%EF", "%BF", "%BD", "%F0", "%9F", "%98", "%80", "%", "4", "A", "+", "é", "�", "%41"]) for _ in range(rnd.randint(1, 6))) for _ in range(3000)]
    frame = spark.createDataFrame([(t,) for t in titles], "title string").select("title", percent_decoded(F.col("title")).alias("decoded"))
    for row in frame.collect():
        assert row.decoded == (None if row.title is None else plain_title(row.title)), row.title


def test_titles_spelt_differently_are_added_up(spark):
    rows = [("en", "Caf%C3%A9", 5), ("en", "Café", 7), ("en", "café", 20), ("de", "", 1), ("en", "B", 12), ("en", "A", 12)]
    totals = delimited.title_totals(spark.createDataFrame(rows, "project string, title string, views bigint"))
    best = hashtags.top_per_group(totals, "project", 3, "title", "views").orderBy("project", "rank")
    assert [tuple(r) for r in best.collect()] == [("de", 1, "", 1), ("en", 1, "café", 20), ("en", 2, "A", 12), ("en", 3, "B", 12)]


def test_top_titles_of_a_table_hold_each_projects_views(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    every = batch.pageview_top_titles(spark, tables, k=10**9).groupBy("project").agg(F.sum("views").alias("views"))
    assert sorted(map(tuple, every.collect())) == sorted(map(tuple, batch.pageview_totals(spark, tables).collect()))


def test_empty_titles_are_counted(spark):
    rows = [("x", ""), ("x", "a"), ("y", ""), ("y", "")]
    found = delimited.distinct_titles(spark.createDataFrame(rows, "project string, title string"))
    assert sorted(map(tuple, found.collect())) == [("x", 2), ("y", 1)]


def test_search_and_histogram_of_made_up_posts(spark):
    prepare(spark)
    day = dt.datetime(2026, 3, 5, 10)
    posts = [(day, "en", "Ann"), (day + dt.timedelta(minutes=59), "en", ""), (day + dt.timedelta(hours=1), "en", "Ann"), (day, None, "Bo")]
    frame = spark.createDataFrame(posts, "created_at timestamp, language string, user string")
    assert sorted(r[-1] for r in explore.histogram(frame).collect()) == [1, 1, 2]

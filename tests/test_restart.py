"""Stream jobs stopped and restarted from their checkpoint neither lose nor repeat rows."""

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from streamlens.operators import hashtags, messages
from streamlens.plans import batch
from streamlens.schemas import MESSAGE_COORDINATES
from streamlens.session import prepare
from streamlens.streaming import jobs
from streamlens.streaming.sources import landed_message_stream
from streamlens.streaming.windows import PublishedCounts

REPLAY = {"availableNow": True}


def _land_in_parts(spark, tables_dir, landing, parts=3):
    raw = spark.read.parquet(os.path.join(tables_dir, "raw_messages.parquet"))
    bounds = raw.selectExpr(f"percentile_approx(unix_micros(received_at), array({', '.join(str((i + 1) / parts) for i in range(parts - 1))}))").first()[0]
    edges = [None, *bounds, None]
    out = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.unix_micros("received_at") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.unix_micros("received_at") <= edges[i + 1])
        out.append(raw.filter(cond))
    return out


def plain_corrections(occurrences):
    hour = dt.timedelta(hours=1)
    added = Counter()
    for tag, created, received in occurrences:
        start = created.replace(minute=0, second=0, microsecond=0)
        close = start + hour + dt.timedelta(minutes=10)
        added[start, tag, close if received < close else received.replace(minute=0, second=0, microsecond=0) + hour] += 1
    return sorted((*key, n, sum(m for other, m in added.items() if other[:2] == key[:2] and other[2] <= key[2])) for key, n in added.items())


def test_ingest_and_windows_survive_restarts(spark, data_root):
    prepare(spark)
    tables_dir = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="restart-")
    landing = os.path.join(root, "landing")
    parts = _land_in_parts(spark, tables_dir, landing)
    counts, corrected = PublishedCounts(spark, f"{root}/win", ["tag"]), PublishedCounts(spark, f"{root}/corrected", ["tag"])
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
        stream = landed_message_stream(spark, os.path.join(landing, "*"))
        jobs.start_ingest(stream, f"{root}/posts", f"{root}/rejects", f"{root}/ckpt-ingest", REPLAY) \
            .awaitTermination()
        jobs.start_hashtag_windows(stream, counts, f"{root}/late", f"{root}/ckpt-win", trigger=REPLAY).awaitTermination()
        jobs.start_corrected_hashtag_windows(stream, corrected, f"{root}/ckpt-corrected", trigger=REPLAY).awaitTermination()
        if i == 1:
            counts.finish()  # too early: the stream goes on

    posts = spark.read.option("basePath", f"{root}/posts").parquet(f"{root}/posts/batch_id=*").drop("batch_id")
    want = batch.parse_posts(spark, tables_dir)
    assert posts.count() == want.count()
    assert posts.select(*MESSAGE_COORDINATES).distinct().count() == posts.count()
    assert sorted(map(tuple, posts.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))

    assert counts.windows().count() > 0  # windows close while the stream runs
    counts.finish()
    corrected.finish()
    # A window is published once: no (window, tag) twice across batches.
    emitted = spark.read.parquet(f"{root}/win").filter("published = 'true'")
    assert emitted.groupBy("window_start", "tag").count().filter("count > 1").count() == 0
    final = counts.windows()
    occ = hashtags.co_tags(messages.posts(batch.decoded(spark, tables_dir), ["tags"]), ["#android"],
                           ["android"], ["created_at", "received_at"])
    w = F.window("created_at", "1 hour")
    on_time = F.col("received_at") < w.end + F.expr("INTERVAL 10 minutes")
    expected = occ.filter(on_time).groupBy(w.start.alias("window_start"), w.end.alias("window_end"), "tag") \
        .agg(F.count(F.lit(1)).alias("n"))
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, expected.collect()))
    published = corrected.corrections().select("window_start", "tag", "published_at", "n_new", "n")
    assert sorted(map(tuple, published.collect())) == plain_corrections(occ.select("tag", "created_at", "received_at").collect())


def _landed_with_one_topic_last(spark, tables_dir, landing, parts=20):
    """The messages as files that land in order of arrival, but all of one topic after the others."""
    raw = spark.read.parquet(os.path.join(tables_dir, "raw_messages.parquet"))
    for topic in ("status_backfill", "status_stream"):
        own = raw.filter(F.col("topic") == topic).repartitionByRange(parts // 2, "received_at")
        for part in range(parts // 2):
            (own.filter(F.spark_partition_id() == part).coalesce(1)
             .write.mode("append").parquet(landing))
    return landed_message_stream(spark, landing, max_files_per_trigger=1)


def test_no_job_loses_messages_that_land_late(spark, data_root):
    from streamlens.sinks.documents import DocumentIndex

    prepare(spark)
    tables_dir = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="late-")
    stream = _landed_with_one_topic_last(spark, tables_dir, f"{root}/landing")
    index, counts = DocumentIndex(spark, f"{root}/index"), PublishedCounts(spark, f"{root}/win", ["tag"])
    queries = [
        jobs.start_ingest(stream, f"{root}/posts", f"{root}/rejects", f"{root}/ckpt-ingest", REPLAY),
        jobs.start_document_sink(stream, index, f"{root}/ckpt-index", REPLAY),
        jobs.start_hashtag_windows(stream, counts, f"{root}/late", f"{root}/ckpt-win", trigger=REPLAY),
    ]
    for query in queries:
        query.awaitTermination()
    posts = spark.read.option("basePath", f"{root}/posts").parquet(f"{root}/posts/batch_id=*")
    want = batch.parse_posts(spark, tables_dir)
    assert sorted(map(tuple, posts.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
    assert sorted(map(tuple, index.read().collect())) == sorted(map(tuple, batch.post_documents(spark, tables_dir).select("doc_id", "json").collect()))
    counts.finish()
    counted = counts.windows().agg(F.sum("n")).first()[0] or 0
    late = spark.read.parquet(f"{root}/late").count()
    assert counted + late == batch.hashtag_trends(spark, tables_dir).agg(F.sum("n")).first()[0]


def test_second_job_on_an_index_keeps_the_first_ones_documents(spark):
    from streamlens.sinks.documents import DocumentIndex

    index = DocumentIndex(spark, tempfile.mkdtemp(prefix="two-jobs-") + "/index")
    def docs(*rows):
        return spark.createDataFrame(rows, "doc_id string, json string, s long").selectExpr("doc_id", "json", "timestamp_seconds(s) received_at")

    index.write_batch(docs(("a", "old", 1), ("b", "kept", 1), ("c", "first job", 9)), 0, "one")
    index.write_batch(docs(("a", "new", 2), ("c", "second job", 3)), 0, "two")
    assert dict(map(tuple, index.read().collect())) == {"a": "new", "b": "kept", "c": "second job"}


def test_replayed_batch_changes_nothing(spark, data_root):
    from streamlens.sinks.documents import DocumentIndex
    from streamlens.operators import documents
    prepare(spark)
    tables_dir = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="replay-")
    index = DocumentIndex(spark, f"{root}/index")
    index.create_if_absent()
    docs = documents.latest_documents(batch.post_frame(spark, tables_dir)).select("doc_id", "json")
    index.write_batch(docs, 0)
    first = sorted(map(tuple, index.read().collect()))
    index.write_batch(docs, 0)
    assert sorted(map(tuple, index.read().collect())) == first
    index.write_batch(docs, 1)
    assert sorted(map(tuple, index.read().collect())) == first

"""Stream jobs replayed over a landed table give what their batch definitions give."""

from pyspark.sql import functions as F

from streamlens.plans import batch, streams
from streamlens.schemas import MESSAGE_COORDINATES


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_ingest_equals_parse_posts(spark, tables_dir):
    assert _rows(streams.stream_ingest(spark, tables_dir).select(*batch.parse_posts(spark, tables_dir).columns)) \
        == _rows(batch.parse_posts(spark, tables_dir))


def test_document_sink_and_fanout_equal_post_documents(spark, tables_dir):
    want = _rows(batch.post_documents(spark, tables_dir))
    assert _rows(streams.document_sink(spark, tables_dir)) == want
    assert _rows(streams.stream_ingest_fanout(spark, tables_dir)) == want


def test_keyed_upsert_stream_equals_batch_merge(spark, tables_dir):
    got = streams.keyed_upsert_stream(spark, tables_dir)
    want = batch.keyed_upsert(spark, tables_dir)
    assert _rows(got) == _rows(want.select(*got.columns))
    existing = batch.keyed_table_latest(spark, tables_dir)
    untouched = existing.join(got.filter(F.col("source") == "new"), ["row_key", "family", "qualifier"], "left_anti")
    assert untouched.count() == got.filter(F.col("source") == "existing").count()


def _trend_rows_with_lateness(spark, tables_dir, lateness_minutes=10):
    posts = batch.tagged_posts(spark, tables_dir)
    from streamlens.operators import hashtags
    occ = hashtags.co_tags(posts, ["#android"], ["android"], [*MESSAGE_COORDINATES, "created_at", "received_at"])
    w = F.window("created_at", "1 hour")
    occ = occ.withColumn("window_start", w.start).withColumn("window_end", w.end)
    on_time = F.col("received_at") < F.col("window_end") + F.expr(f"INTERVAL {lateness_minutes} minutes")
    return occ, on_time


def test_stream_trends_count_on_time_rows_and_late_rows_complete_them(spark, tables_dir):
    occ, on_time = _trend_rows_with_lateness(spark, tables_dir)
    want = (occ.filter(on_time).groupBy("window_start", "window_end", "tag").agg(F.count(F.lit(1)).alias("n")))
    assert _rows(streams.stream_hashtag_trends(spark, tables_dir)) == _rows(want)
    late = streams.late_occurrences(spark, tables_dir)
    assert _rows(late) == _rows(occ.filter(~on_time).select(
        *MESSAGE_COORDINATES, "position", "tag", "window_start", "received_at"))
    counted = _rows(streams.stream_hashtag_trends(spark, tables_dir).select("window_start", "tag", "n"))
    total = sum(r[2] for r in counted) + late.count()
    assert total == batch.hashtag_trends(spark, tables_dir).agg(F.sum("n")).first()[0]


def test_stream_histogram_counts_on_time_posts(spark, tables_dir):
    p = batch.post_frame(spark, tables_dir)
    w = F.window("created_at", "1 hour")
    on_time = F.col("received_at") < w.end + F.expr("INTERVAL 10 minutes")
    want = p.filter(on_time).groupBy(w.start.alias("window_start"), w.end.alias("window_end"), "language") \
        .agg(F.count(F.lit(1)).alias("n"))
    assert _rows(streams.stream_post_histogram(spark, tables_dir)) == _rows(want)


def test_arrival_batches_are_five_second_arrival_buckets(spark, tables_dir):
    from streamlens.operators import hashtags
    occ = hashtags.co_tags(batch.tagged_posts(spark, tables_dir), ["#android"], ["android"], ["received_at"])
    bucket = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 5) * 5)
    want = occ.groupBy(bucket.alias("batch_start"), "tag").agg(F.count(F.lit(1)).alias("n"))
    assert _rows(streams.android_hashtag_batch_counts(spark, tables_dir)) == _rows(want)


def test_dedupe_stream_equals_batch_first_arrivals(spark, tables_dir):
    assert _rows(streams.dedupe_statuses_stream(spark, tables_dir)) == \
        _rows(batch.dedupe_statuses(spark, tables_dir))


def test_roundtrip_republishes_every_message_value(spark, tables_dir):
    raw = spark.read.parquet(f"{tables_dir}/raw_messages.parquet").dropDuplicates(MESSAGE_COORDINATES)
    want = sorted(r[0] for r in raw.select("value").collect())
    got = streams.message_roundtrip(spark, tables_dir)
    assert sorted(r[0] for r in got.select("value").collect()) == want
    assert {r[0] for r in got.select("topic").distinct().collect()} == {"status_copy"}


def test_relay_keeps_statuses_matching_the_term(spark, tables_dir):
    p = batch.decoded(spark, tables_dir)
    from streamlens.functions.text import matches_terms
    want = p.filter(F.col("text").isNotNull() & matches_terms(F.col("text"), ["a"])
                    & F.col("value").rlike(r"^\s*\{"))
    got = streams.relay_tracked_messages(spark, tables_dir)
    assert sorted(r[0] for r in got.collect()) == sorted(r[0] for r in want.select("value").collect())


def test_relay_is_bounded_by_bytes_and_not_by_files(spark, tmp_path, monkeypatch):
    # Statuses made up for the test, one file each.
    rows = [("s", 0, i, "2026-03-02 00:00:00", None, f'{{"text": "a {i}"}}') for i in range(4)]
    frame = spark.createDataFrame(rows, "topic string, partition_id int, msg_offset bigint, received_at string, msg_key string, value string")
    frame.withColumn("received_at", F.col("received_at").cast("timestamp")).repartitionByRange(4, "msg_offset").write.parquet(f"{tmp_path}/raw_messages.parquet")
    batches = []
    monkeypatch.setattr(streams, "_await", lambda query: (query.awaitTermination(), batches.append(sum(p.numInputRows > 0 for p in query.recentProgress))))
    for most in (streams.RELAY_BYTES, 1):
        monkeypatch.setattr(streams, "RELAY_BYTES", most)
        assert _rows(streams.relay_tracked_messages(spark, str(tmp_path))) == sorted((r[-1],) for r in rows)
    assert batches == [1, 4]


def test_detect_and_index_labels_tracked_statuses(spark, tables_dir):
    got = streams.detect_and_index(spark, tables_dir)
    posts = batch.track_filter(spark, tables_dir, ["#election"])
    detected = batch.detect_language(spark, tables_dir)
    want = posts.join(detected.withColumnRenamed("language", "detected"), MESSAGE_COORDINATES)
    assert got.select("doc_id").distinct().count() == got.count()
    want_pairs = {(r[0], r[1]) for r in want.select("text", "detected").collect()}
    got_pairs = {(r[0], r[1]) for r in got.select(F.get_json_object("json", "$.text"), "language").collect()}
    assert want_pairs <= got_pairs

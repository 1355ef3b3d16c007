"""Long-running jobs on the message stream.

Each ``start_*`` function wires a streaming frame of raw messages (from
``streaming.sources``) to its sinks and returns the started queries. All keep
progress in ``checkpoint``; a restart resumes after the last committed batch,
and every sink either commits atomically (file sink) or replaces the batch's
own folder, so a replayed batch changes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.functions.messages import KIND_POST, decode_status, is_json_object, string_member
from streamlens.functions.text import matches_terms
from streamlens.operators import documents, language, messages
from streamlens.operators.hashtags import explode_tags
from streamlens.schemas import MESSAGE_COORDINATES, POST_COLUMNS
from streamlens.sinks.documents import DocumentIndex
from streamlens.sinks.keyed import KeyedTable
from streamlens.sinks.topics import TopicSink
from streamlens.streaming.deliveries import first_deliveries
from streamlens.streaming.sources import unique_stream_messages
from streamlens.streaming.windows import (
    PublishedCounts, due_at_close, due_at_close_or_next_hour, start_published_counts, with_window,
)

DEFAULT_TRIGGER = {"processingTime": "3 seconds"}
#: What posts, control notices and rejects are written from.
ROUTED_COLUMNS = [*POST_COLUMNS, "kind", "reason", "value"]


def writer_id(checkpoint: str) -> str:
    """Name under which a job writes to a shared sink: the same after every restart."""
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


# --- ingest and fan-out -------------------------------------------------------------

def start_ingest(stream: DataFrame, posts_dir: str, rejects_dir: str, checkpoint: str,
                 trigger: dict = DEFAULT_TRIGGER) -> StreamingQuery:
    """Route each message once; append posts to ``posts_dir`` and rejects with a reason to ``rejects_dir``."""
    msgs = unique_stream_messages(stream, ROUTED_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _overwrite_batch(messages.posts(batch), posts_dir, batch_id)
            _overwrite_batch(messages.rejects(batch), rejects_dir, batch_id)
        finally:
            batch.unpersist()

    return (msgs.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(**trigger).start())


def start_fanout(stream: DataFrame, table: KeyedTable, index: DocumentIndex, rejects_dir: str,
                 checkpoint: str, trigger: dict = DEFAULT_TRIGGER, placeholder: bool = False,
                 show_rows: int = 20) -> StreamingQuery:
    """Posts to the keyed table (cells upserted) and the document index; rejects quarantined.

    Each micro-batch is persisted once and written to every sink; control
    notices are dropped unless ``placeholder`` puts the fixed placeholder
    document on the index.
    """
    table.create_if_absent()
    index.create_if_absent(writer_id(checkpoint))
    msgs = unique_stream_messages(stream, ROUTED_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            post_rows = messages.posts(batch)
            table.upsert(documents.post_cells(post_rows, collapse=False), batch_id, writer_id(checkpoint))
            docs = documents.latest_documents(post_rows)
            if placeholder:
                docs = docs.unionByName(
                    documents.placeholder_documents(messages.controls(batch)).select("doc_id", "json")
                    .dropDuplicates(["doc_id"]), allowMissingColumns=True)
            if show_rows:
                docs.select("doc_id", "json").show(show_rows, truncate=False)
            index.write_batch(docs, batch_id, writer_id(checkpoint))
            _overwrite_batch(messages.rejects(batch), rejects_dir, batch_id)
        finally:
            batch.unpersist()

    return (msgs.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(**trigger).start())


def start_ingest_with_deletions(stream: DataFrame, table: KeyedTable, index: DocumentIndex, checkpoint: str,
                                trigger: dict = DEFAULT_TRIGGER) -> StreamingQuery:
    """Posts to the keyed table and the document index, without those that delete notices name.

    Every status keeps versions of its own in both sinks, and deleted ids stay beside them.
    A notice therefore works whether it comes before or after its post, and a document that
    several statuses share stays while one of them does.
    """
    writer = writer_id(checkpoint)
    table.create_if_absent()
    index.create_if_absent(writer)
    # Both sinks keep one version per message, so messages met again change nothing and need no state.
    msgs = messages.decode_messages(stream, dedupe=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            # Deleted ids first: no reader then sees a post of this batch that the batch itself deletes.
            deleted = messages.deleted_statuses(batch)
            index.deletions.write_batch(deleted, batch_id, writer)
            table.deletions.write_batch(deleted, batch_id, writer)
            post_rows = messages.posts(batch)
            table.upsert(documents.post_cells(post_rows, collapse=False), batch_id, writer)
            index.write_batch(documents.latest_documents(post_rows, per_status=True), batch_id, writer)
        finally:
            batch.unpersist()

    return (msgs.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(**trigger).start())


def start_cell_upsert(stream: DataFrame, table: KeyedTable, checkpoint: str, trigger: dict = DEFAULT_TRIGGER) -> StreamingQuery:
    """Upsert the cells of each batch's posts into the keyed table (one write per batch)."""
    table.create_if_absent()
    # The table keeps one value per cell, so a message met again in a later batch changes nothing.
    msgs = messages.decode_messages(stream, dedupe=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(documents.post_cells(messages.posts(batch), collapse=False), batch_id, writer_id(checkpoint))

    return (msgs.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(**trigger).start())


def start_document_sink(stream: DataFrame, index: DocumentIndex, checkpoint: str,
                        trigger: dict = DEFAULT_TRIGGER) -> StreamingQuery:
    """Append the documents of each batch's posts to the index."""
    index.create_if_absent(writer_id(checkpoint))
    msgs = messages.decode_messages(stream, dedupe=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        index.write_batch(documents.latest_documents(messages.posts(batch)), batch_id, writer_id(checkpoint))

    return (msgs.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(**trigger).start())


def start_detect_and_index(stream: DataFrame, model: DataFrame, index: DocumentIndex, checkpoint: str,
                           terms: Sequence[str] = ("#election",), trigger: dict = {"processingTime": "5 seconds"},
                           show_rows: int = 20, max_chars: int | None = None) -> StreamingQuery:
    """Statuses tracking ``terms`` labelled with a detected language, then indexed.

    A status qualifies when created_at, user.name and text are valid; its
    supplied language is ignored. The model is weighted and materialised once
    and reused by every batch; ``max_chars`` limits detection to the start of a text.
    """
    index.create_if_absent(writer_id(checkpoint))
    weights = language.wide_model(language.weighted_model(model))
    # The index keeps one version per document, so a message met again in a later batch changes nothing.
    msgs = messages.decode_messages(stream, dedupe=False)
    valid = (msgs.filter(F.col("created_at").isNotNull() & F.col("user").isNotNull()
                         & F.col("text").isNotNull() & ~F.col("kind").eqNullSafe("control"))
             .filter(~F.col("reason").eqNullSafe("bad_json") & matches_terms(F.col("text"), terms))
             .select(*MESSAGE_COORDINATES, "received_at", "user", "text", "created_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = messages.unique(batch).persist()
        try:
            labels = language.detect(batch, weights, MESSAGE_COORDINATES, max_chars=max_chars, weighted=True)
            labelled = batch.join(labels, MESSAGE_COORDINATES)
            docs = documents.latest_documents(labelled)
            if show_rows:
                docs.select("doc_id", "json").show(show_rows, truncate=False)
            index.write_batch(docs, batch_id, writer_id(checkpoint))
        finally:
            batch.unpersist()

    return (valid.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(**trigger).start())


# --- windows ------------------------------------------------------------------------

def _tracked_tags(stream: DataFrame, terms: Sequence[str], excluded: Sequence[str]) -> DataFrame:
    """One row per message with its hashtags to count: none unless it is a post tracking ``terms``."""
    tracked = (F.col("kind") == KIND_POST) & matches_terms(F.col("text"), terms)
    # Positions count all tags of the post, so excluded ones are blanked out instead of removed.
    tags = F.transform("tags", lambda tag: F.when(~tag.isin([term.lower() for term in excluded]), tag))
    needed = [*MESSAGE_COORDINATES, "received_at", "created_at"]
    decoded = messages.decode_messages(stream, dedupe=False)
    return first_deliveries(decoded.select(*needed, F.when(tracked, tags).alias("tags")), [*needed, "tags"])


def _tag_occurrences(batch: DataFrame) -> DataFrame:
    return explode_tags(batch, [*MESSAGE_COORDINATES, "received_at", "created_at"]).filter(F.col("tag").isNotNull())


def start_hashtag_windows(stream: DataFrame, counts: PublishedCounts, late_dir: str, checkpoint: str,
                          terms: Sequence[str] = ("#android",), excluded: Sequence[str] = ("android",),
                          width: str = "1 hour", lateness: str = "10 minutes",
                          trigger: dict = {"processingTime": "5 seconds"}) -> StreamingQuery:
    """Hourly co-hashtag counts on creation time, published when a window closes.

    A window closes ``lateness`` after its end; occurrences that arrived later go to ``late_dir``.
    """
    def occurrences(batch: DataFrame) -> DataFrame:
        return with_window(_tag_occurrences(batch), "created_at", width).withColumn("due_at", due_at_close(lateness))

    return start_published_counts(_tracked_tags(stream, terms, excluded), occurrences, counts, checkpoint, trigger, late_dir,
                                  [*MESSAGE_COORDINATES, "position", "tag", "window_start", "received_at"])


def start_corrected_hashtag_windows(stream: DataFrame, counts: PublishedCounts, checkpoint: str,
                                    terms: Sequence[str] = ("#android",), excluded: Sequence[str] = ("android",),
                                    width: str = "1 hour", lateness: str = "10 minutes",
                                    trigger: dict = {"processingTime": "5 seconds"}) -> StreamingQuery:
    """As ``start_hashtag_windows``, but late occurrences correct their window at the next full hour."""
    def occurrences(batch: DataFrame) -> DataFrame:
        return with_window(_tag_occurrences(batch), "created_at", width).withColumn("due_at", due_at_close_or_next_hour(lateness))

    return start_published_counts(_tracked_tags(stream, terms, excluded), occurrences, counts, checkpoint, trigger)


def start_post_histogram(stream: DataFrame, counts: PublishedCounts, checkpoint: str, width: str = "1 hour",
                         lateness: str = "10 minutes", trigger: dict = {"processingTime": "5 seconds"}) -> StreamingQuery:
    """Posts per creation hour and supplied language, late posts dropped."""
    rows = unique_stream_messages(stream, ["received_at", "kind", "created_at", "language"]).select(
        "received_at", F.when(F.col("kind") == KIND_POST, F.col("created_at")).alias("created_at"), "language")

    def occurrences(batch: DataFrame) -> DataFrame:
        return with_window(batch.filter("created_at is not null"), "created_at", width).withColumn("due_at", due_at_close(lateness))

    return start_published_counts(rows, occurrences, counts, checkpoint, trigger)


def start_arrival_batches(stream: DataFrame, counts: PublishedCounts, checkpoint: str,
                          terms: Sequence[str] = ("#android",), excluded: Sequence[str] = ("android",),
                          batch_width: str = "5 seconds", trigger: dict = {"processingTime": "5 seconds"},
                          show_rows: int = 10) -> StreamingQuery:
    """Counts of the other hashtags on tracked posts per arrival batch, starting from zero.

    A batch is a tumbling ``batch_width`` window of arrival time, so counts
    never carry over and a replay gives the same batches. The first
    ``show_rows`` counts published at a time are printed.
    """
    def occurrences(batch: DataFrame) -> DataFrame:
        return with_window(_tag_occurrences(batch), "received_at", batch_width).withColumn("due_at", F.col("window_end"))

    return start_published_counts(_tracked_tags(stream, terms, excluded), occurrences, counts, checkpoint, trigger, show_rows=show_rows)


# --- status de-duplication ----------------------------------------------------------

def start_status_dedupe(stream: DataFrame, out_dir: str, checkpoint: str,
                        trigger: dict = DEFAULT_TRIGGER) -> StreamingQuery:
    """First arrival and copy count per status id, batch by batch; ``unique_statuses`` adds the batches up.

    A batch writes one row per status id that it holds, in its own folder, so a restart never
    counts a copy twice and nothing is remembered per status.
    """
    posts = messages.posts(unique_stream_messages(stream, [*POST_COLUMNS, "kind"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(messages.first_arrivals(batch), out_dir, batch_id)

    return (posts.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(**trigger).start())


def unique_statuses(spark: SparkSession, out_dir: str) -> DataFrame:
    """First arrival and number of copies of every status that ``start_status_dedupe`` has written."""
    order = F.struct("received_at", "topic", "partition_id", "msg_offset")
    return (spark.read.parquet(f"{out_dir}/batch_id=*").groupBy("status_id")
            .agg(F.min(order).alias("first"), F.sum("n_copies").alias("n_copies"))
            .select("status_id", "first.topic", "first.partition_id", "first.msg_offset", "first.received_at", "n_copies"))


def start_first_arrivals(stream: DataFrame, out_dir: str, checkpoint: str,
                         trigger: dict = DEFAULT_TRIGGER) -> StreamingQuery:
    """Pass on each status in the batch that brings its first copy, and never again.

    Batches must arrive in order of ``received_at``. The state keeps the first copy of every
    status id. The time of a batch is part of its log and the same in a retry, so a status is new
    exactly when the first and the last batch that held it are one.
    """
    columns = [c for c in POST_COLUMNS if c != "status_id"]
    order = ["received_at", *MESSAGE_COORDINATES]
    posts = messages.posts(messages.decode_messages(stream, dedupe=False)).filter(F.col("status_id").isNotNull())
    first = F.struct(*order, *(c for c in columns if c not in order))
    statuses = posts.withColumn("batch_time", F.current_timestamp()).groupBy("status_id").agg(
        F.min(first).alias("first"), F.min("batch_time").alias("met"), F.max("batch_time").alias("met_again"))

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter("met = met_again").select("status_id", "first.*")
        _overwrite_batch(new.select(*POST_COLUMNS), out_dir, batch_id)

    return (statuses.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(**trigger).start())


# --- relays -------------------------------------------------------------------------

def start_roundtrip(stream: DataFrame, topics: Sequence[str], sink: TopicSink, checkpoint: str,
                    trigger: dict = DEFAULT_TRIGGER) -> StreamingQuery:
    """Republish every message of ``topics`` unchanged and unkeyed to the sink's topic."""
    return sink.start(first_deliveries(stream.filter(F.col("topic").isin(list(topics))), ["value"]), checkpoint, trigger)


def start_relay(stream: DataFrame, terms: Sequence[str], sink: TopicSink, checkpoint: str,
                trigger: dict = {"processingTime": "2 seconds"}) -> StreamingQuery:
    """Relay raw statuses whose text matches ``terms`` unchanged to the sink's topic.

    The pace is set by the trigger period together with the source's
    per-trigger bound (``maxOffsetsPerTrigger`` on Kafka, ``maxBytesPerTrigger``
    on landed files).
    """
    status = decode_status(F.col("value"))
    # Only what is relayed has to be remembered.
    qualifying = (stream.select(*MESSAGE_COORDINATES, "value", status.alias("s"))
                  .filter(is_json_object(F.col("value"), F.col("s"))
                          & matches_terms(string_member(F.col("s"), "text"), terms)))
    return sink.start(first_deliveries(qualifying.drop("s"), ["value"]), checkpoint, trigger)

"""Stream jobs replayed over a landed message table.

Each function runs the streaming job of ``streamlens.streaming.jobs`` over the
``raw_messages`` table with an ``availableNow`` trigger, into a fresh run
folder under the checkpoint root, and returns what its sink holds afterwards.
Windows still open at the end of the table are closed there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.plans.batch import EXCLUDED, PROFILED_CHARS, SEARCH_TERMS, TRACKED, profile_model
from streamlens.schemas import CELL
from streamlens.session import prepare, run_dir
from streamlens.sinks.documents import DocumentIndex
from streamlens.sinks.keyed import KeyedTable
from streamlens.sinks.topics import TopicSink
from streamlens.sources.tables import read_table, table_path
from streamlens.streaming import jobs
from streamlens.streaming.sources import landed_message_stream
from streamlens.streaming.windows import PublishedCounts

REPLAY = {"availableNow": True}
ROUNDTRIP_TOPICS = ("status_stream", "status_backfill")
COPY_TOPIC = "status_copy"
RELAY_TERMS = ("a",)
RELAY_TOPIC = "tracked_statuses"
#: Most that the relay reads per trigger. A bound on files would make many small ones as slow as large ones.
RELAY_BYTES = 256 << 20


def landed_glob(tables_dir: str, name: str) -> str:
    """A glob naming exactly the table's file(s), usable as a file-stream source."""
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def message_stream(spark: SparkSession, tables_dir: str, max_bytes_per_trigger: int | None = None) -> DataFrame:
    prepare(spark)
    return landed_message_stream(spark, landed_glob(tables_dir, "raw_messages"), max_bytes_per_trigger=max_bytes_per_trigger)


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts table after ingesting the whole stream (rejects quarantined beside it)."""
    root = run_dir(spark, "ingest")
    _await(jobs.start_ingest(message_stream(spark, tables_dir), f"{root}/posts", f"{root}/rejects",
                             f"{root}/checkpoint", REPLAY))
    return spark.read.option("basePath", f"{root}/posts").parquet(f"{root}/posts/batch_id=*").drop("batch_id")


def stream_ingest_fanout(spark: SparkSession, tables_dir: str, placeholder: bool = False) -> DataFrame:
    """Document index after routing the stream to keyed table, index and quarantine."""
    root = run_dir(spark, "fanout")
    table = KeyedTable(spark, f"{root}/keyed")
    table.create_if_absent(initial=read_table(spark, tables_dir, "cell_store"))
    index = DocumentIndex(spark, f"{root}/index")
    _await(jobs.start_fanout(message_stream(spark, tables_dir), table, index, f"{root}/rejects",
                             f"{root}/checkpoint", REPLAY, placeholder=placeholder))
    return index.read()


def document_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document index read back after appending every batch's documents."""
    root = run_dir(spark, "documents")
    index = DocumentIndex(spark, f"{root}/index")
    _await(jobs.start_document_sink(message_stream(spark, tables_dir), index, f"{root}/checkpoint", REPLAY))
    return index.read()


def keyed_upsert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed table state after upserting the stream's post cells over the existing cells."""
    root = run_dir(spark, "keyed")
    table = KeyedTable(spark, f"{root}/keyed")
    table.create_if_absent(initial=read_table(spark, tables_dir, "cell_store"))
    _await(jobs.start_cell_upsert(message_stream(spark, tables_dir), table, f"{root}/checkpoint", REPLAY))
    return table.current()


def keyed_table_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions the keyed table holds after the stream's upserts, compacted while they ran and after them."""
    root = run_dir(spark, "compaction")
    table = KeyedTable(spark, f"{root}/keyed")
    table.create_if_absent(initial=read_table(spark, tables_dir, "cell_store"))
    upserts = jobs.start_cell_upsert(message_stream(spark, tables_dir), table, f"{root}/checkpoint", REPLAY)
    table.compact()
    _await(upserts)
    table.compact()
    return table.cells().select(*CELL.fieldNames())


def detect_and_index(spark: SparkSession, tables_dir: str, terms: Sequence[str] = SEARCH_TERMS) -> DataFrame:
    """Indexed documents of statuses tracking ``terms`` with their detected language."""
    root = run_dir(spark, "detect")
    index = DocumentIndex(spark, f"{root}/index")
    _await(jobs.start_detect_and_index(message_stream(spark, tables_dir), profile_model(spark, tables_dir),
                                       index, f"{root}/checkpoint", terms, REPLAY, max_chars=PROFILED_CHARS))
    docs = index.read()
    return docs.select("doc_id", "json",
                       F.get_json_object("json", "$.language").alias("language"))


def apply_delete_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document index after the whole stream, without the statuses that delete notices name."""
    root = run_dir(spark, "deletions")
    index = DocumentIndex(spark, f"{root}/index")
    _await(jobs.start_ingest_with_deletions(message_stream(spark, tables_dir), KeyedTable(spark, f"{root}/keyed"),
                                            index, f"{root}/checkpoint", REPLAY))
    return index.read()


def shared_document_index(spark: SparkSession, tables_dir: str, terms: Sequence[str] = SEARCH_TERMS) -> DataFrame:
    """One index that the post ingest fills first, and the language detection of tracked posts after it."""
    root = run_dir(spark, "shared")
    index = DocumentIndex(spark, f"{root}/index")
    _await(jobs.start_document_sink(message_stream(spark, tables_dir), index, f"{root}/checkpoint/ingest", REPLAY))
    _await(jobs.start_detect_and_index(message_stream(spark, tables_dir), profile_model(spark, tables_dir),
                                       index, f"{root}/checkpoint/detect", terms, REPLAY, max_chars=PROFILED_CHARS))
    return index.read()


def stream_status_first_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first copy of every status, passed on once."""
    root = run_dir(spark, "first-arrivals")
    _await(jobs.start_first_arrivals(message_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint", REPLAY))
    return spark.read.option("basePath", f"{root}/out").parquet(f"{root}/out/batch_id=*").drop("batch_id")


def stream_hashtag_trends(spark: SparkSession, tables_dir: str, lateness: str = "10 minutes") -> DataFrame:
    """Hourly co-hashtag counts of the stream, late occurrences dropped."""
    root = run_dir(spark, "trends")
    counts = PublishedCounts(spark, f"{root}/windows", ["tag"])
    _await(jobs.start_hashtag_windows(message_stream(spark, tables_dir), counts, f"{root}/late", f"{root}/checkpoint",
                                      TRACKED, EXCLUDED, lateness=lateness, trigger=REPLAY))
    counts.finish()
    return counts.windows()


def late_occurrences(spark: SparkSession, tables_dir: str, lateness: str = "10 minutes") -> DataFrame:
    """Tracked-post hashtag occurrences that arrived too late to be counted."""
    root = run_dir(spark, "late")
    counts = PublishedCounts(spark, f"{root}/windows", ["tag"])
    _await(jobs.start_hashtag_windows(message_stream(spark, tables_dir), counts, f"{root}/late", f"{root}/checkpoint",
                                      TRACKED, EXCLUDED, lateness=lateness, trigger=REPLAY))
    return spark.read.option("basePath", f"{root}/late").parquet(f"{root}/late/batch_id=*").drop("batch_id")


def hashtag_trend_corrections(spark: SparkSession, tables_dir: str, lateness: str = "10 minutes") -> DataFrame:
    """Every publication of the hourly co-hashtag counts: the first at a window's close, then corrections by late posts."""
    root = run_dir(spark, "corrections")
    counts = PublishedCounts(spark, f"{root}/windows", ["tag"])
    _await(jobs.start_corrected_hashtag_windows(message_stream(spark, tables_dir), counts, f"{root}/checkpoint",
                                                TRACKED, EXCLUDED, lateness=lateness, trigger=REPLAY))
    counts.finish()
    return counts.corrections().select("window_start", "tag", "published_at", "n_new", "n")


def stream_post_histogram(spark: SparkSession, tables_dir: str, lateness: str = "10 minutes") -> DataFrame:
    """Posts per creation hour and language on the stream, late posts dropped."""
    root = run_dir(spark, "histogram")
    counts = PublishedCounts(spark, f"{root}/windows", ["language"])
    _await(jobs.start_post_histogram(message_stream(spark, tables_dir), counts, f"{root}/checkpoint", lateness=lateness, trigger=REPLAY))
    counts.finish()
    return counts.windows()


def android_hashtag_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Other hashtags on #android posts per five-second arrival batch."""
    root = run_dir(spark, "batches")
    counts = PublishedCounts(spark, f"{root}/batches", ["tag"])
    _await(jobs.start_arrival_batches(message_stream(spark, tables_dir), counts, f"{root}/checkpoint", TRACKED, EXCLUDED, trigger=REPLAY))
    counts.finish()
    return counts.windows().select(F.col("window_start").alias("batch_start"), "tag", "n")


def dedupe_statuses_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrival and copies per status id, added up over the stream's batches."""
    root = run_dir(spark, "dedupe")
    _await(jobs.start_status_dedupe(message_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint", REPLAY))
    return jobs.unique_statuses(spark, f"{root}/out")


def message_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the copy topic after republishing every subscribed message."""
    root = run_dir(spark, "roundtrip")
    sink = TopicSink(COPY_TOPIC, path=f"{root}/topic")
    _await(jobs.start_roundtrip(message_stream(spark, tables_dir), ROUNDTRIP_TOPICS, sink,
                                f"{root}/checkpoint", REPLAY))
    return sink.read(spark)


def relay_tracked_messages(spark: SparkSession, tables_dir: str, terms: Sequence[str] = RELAY_TERMS) -> DataFrame:
    """Values relayed to the outgoing topic for statuses matching ``terms``."""
    root = run_dir(spark, "relay")
    sink = TopicSink(RELAY_TOPIC, path=f"{root}/topic")
    _await(jobs.start_relay(message_stream(spark, tables_dir, max_bytes_per_trigger=RELAY_BYTES), terms, sink,
                            f"{root}/checkpoint", REPLAY))
    return sink.read(spark).select("value")

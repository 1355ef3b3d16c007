"""Deletions, shared indexes and first arrivals: the same result for any cut into batches, and after restarts."""

import json
import os

import pytest
from pyspark.sql import functions as F

from streamlens.operators import documents, messages
from streamlens.plans import batch, streams
from streamlens.schemas import MESSAGE_COORDINATES, POST_COLUMNS, RAW_MESSAGE
from streamlens.session import prepare
from streamlens.sinks.documents import DocumentIndex
from streamlens.sinks.keyed import KeyedTable
from streamlens.streaming import jobs
from streamlens.streaming.sources import landed_message_stream

REPLAY = {"availableNow": True}


def status(number, text="Hi", lang="en", user="Ann"):
    """A made-up status."""
    return json.dumps({"id": number, "created_at": "Thu Mar 05 17:08:00 +0000 2026", "user": {"name": user}, "text": text, "lang": lang})


def notice(number):
    return json.dumps({"delete": {"status": {"id": number, "id_str": str(number)}}})


def land(spark, folder, name, values, start):
    """Land values as messages of one file; their offsets are their arrival seconds."""
    rows = [("live", 0, start + i, None, value) for i, value in enumerate(values)]
    frame = spark.createDataFrame(rows, "topic string, partition_id int, msg_offset bigint, msg_key string, value string")
    frame = frame.withColumn("received_at", F.timestamp_seconds(F.col("msg_offset") + 1_772_730_000)).select(*RAW_MESSAGE.fieldNames())
    frame.coalesce(1).write.parquet(os.path.join(folder, name))


@pytest.mark.parametrize("cuts", [[6], [1, 2, 3, 4, 5, 6], [3, 6]])
@pytest.mark.parametrize("backwards", [False, True])
def test_deleted_statuses_leave_index_and_table(spark, tmp_path, cuts, backwards):
    prepare(spark)
    # 1 is deleted after its post, 2 before it; 3 shares its document with 1 and stays, in its own language.
    values = [notice(2), status(3, "same", "fr"), status(1, "same", "en"), status(2, "gone"), notice(1), status(2, "gone", "de")]
    index, table = DocumentIndex(spark, f"{tmp_path}/index"), KeyedTable(spark, f"{tmp_path}/keyed")
    pieces = [(a, values[a:b]) for a, b in zip([0, *cuts], cuts, strict=False)]
    for start, piece in reversed(pieces) if backwards else pieces:
        land(spark, f"{tmp_path}/landing", f"part{start}", piece, start)
        jobs.start_ingest_with_deletions(landed_message_stream(spark, f"{tmp_path}/landing/*"), table, index, f"{tmp_path}/checkpoint", REPLAY).awaitTermination()
    found = [json.loads(row.json) for row in index.read().collect()]
    assert [(doc["text"], doc["language"]) for doc in found] == [("same", "fr")]
    assert {(r.qualifier, r.cell_value) for r in table.current().collect()} == {("name", "Ann"), ("text", "same"), ("createdAt", "2026-03-05T17:08:00"), ("language", "fr")}


def test_index_equals_the_documents_of_remaining_posts(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    decoded = batch.decoded(spark, tables)
    deleted = messages.deleted_statuses(decoded)
    posts = messages.posts(decoded).join(deleted, "status_id", "left_anti").select(*POST_COLUMNS)
    want = documents.latest_documents(posts.unionByName(messages.posts(decoded).filter("status_id is null"))).select("doc_id", "json").distinct()
    assert deleted.count() > 0
    assert sorted(map(tuple, streams.apply_delete_notices(spark, tables).collect())) == sorted(map(tuple, want.collect()))


def test_the_job_that_joined_last_wins(spark, tmp_path):
    index = DocumentIndex(spark, f"{tmp_path}/index")

    def docs(rows):
        return spark.createDataFrame(rows, "doc_id string, json string, msg_offset bigint")

    index.write_batch(docs([("a", "1", 1), ("b", "1", 1)]), 0, "zeta")
    index.write_batch(docs([("b", "2", 0), ("c", "2", 0)]), 0, "alpha")
    index.write_batch(docs([("a", "3", 5), ("b", "3", 5)]), 1, "zeta")
    index.write_batch(docs([("a", "3", 5), ("b", "3", 5)]), 1, "zeta")
    assert sorted(map(tuple, index.read().collect())) == [("a", "3"), ("b", "2"), ("c", "2")]


def test_shared_index_holds_both_jobs_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    first = dict(map(tuple, batch.post_documents(spark, tables).select("doc_id", "json").collect()))
    second = {r.doc_id: r.json for r in streams.detect_and_index(spark, tables).collect()}
    assert dict(map(tuple, streams.shared_document_index(spark, tables).collect())) == first | second


@pytest.mark.parametrize("cuts", [[7], [2, 4, 7], [1, 2, 3, 4, 5, 6, 7]])
def test_statuses_pass_once_with_their_first_copy(spark, tmp_path, cuts):
    prepare(spark)
    values = [status(1, "one"), status(2, "two"), status(1, "changed"), "junk", status(None), status(2, "two"), status(3)]
    for start, end in zip([0, *cuts], cuts, strict=False):
        land(spark, f"{tmp_path}/landing", f"part{start}", values[start:end], start)
        jobs.start_first_arrivals(landed_message_stream(spark, f"{tmp_path}/landing/*"), f"{tmp_path}/out", f"{tmp_path}/checkpoint", REPLAY).awaitTermination()
    passed = spark.read.option("basePath", f"{tmp_path}/out").parquet(f"{tmp_path}/out/batch_id=*")
    assert sorted((r.status_id, r.msg_offset, r.text) for r in passed.collect()) == [(1, 0, "one"), (2, 1, "two"), (3, 6, "Hi")]


def test_first_arrivals_of_a_landed_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    got = streams.stream_status_first_arrivals(spark, tables)
    want = messages.first_arrivals(batch.parse_posts(spark, tables)).select("status_id", *MESSAGE_COORDINATES)
    assert sorted(map(tuple, got.select("status_id", *MESSAGE_COORDINATES).collect())) == sorted(map(tuple, want.collect()))


def test_only_whole_json_objects_are_posts(spark):
    prepare(spark)
    good = status(1)
    values = [good, f" {good}\n", good + "] junk", good + "],[1]", good + ",{}", good + ",1", f"[{good}]", good + "}", good[:-1], "", "1]", None]
    rows = [("t", 0, i, None, None, value) for i, value in enumerate(values)]
    decoded = messages.decode_messages(spark.createDataFrame(rows, RAW_MESSAGE))
    assert {r.msg_offset for r in messages.posts(decoded).collect()} == {0, 1}
    assert {r.reason for r in messages.rejects(decoded).collect()} == {"bad_json"}

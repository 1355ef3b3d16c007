"""Compaction changes no current value, whenever it runs, and leaves one version of each."""

import datetime as dt
import os

from streamlens.plans import batch, streams
from streamlens.session import prepare
from streamlens.sinks.documents import DocumentIndex
from streamlens.sinks.keyed import KeyedTable

START = dt.datetime(2026, 3, 5)


def cells(spark, rows):
    frame = [(key, "prof_details", "text", value, START + dt.timedelta(seconds=second), "t", 0, second, status) for key, value, second, status in rows]
    return spark.createDataFrame(frame, "row_key string, family string, qualifier string, cell_value string, version_ts timestamp, topic string, partition_id int, msg_offset bigint, status_id bigint")


def current(table):
    return {r.row_key: (r.cell_value, r.source) for r in table.current().collect()}


def test_current_cells_stay_as_they_are(spark, tmp_path):
    prepare(spark)
    plain, compacted = KeyedTable(spark, f"{tmp_path}/plain"), KeyedTable(spark, f"{tmp_path}/compacted")
    compacted.create_if_absent()
    compacted.compact()  # nothing is stored yet
    batches = [("one", 0, [("a", "a1", 5, 1), ("b", "b1", 5, 2)]), ("two", 0, [("a", "a0", 3, 3), ("c", "c1", 1, 4)]),
               ("one", 1, [("b", "b2", 9, 2), ("c", "c0", 0, 5)]), ("one", 1, [("b", "b2", 9, 2), ("c", "c0", 0, 5)]), ("two", 1, [("a", "a2", 6, 1)])]
    for table in (plain, compacted):
        table.create_if_absent()
        for writer, number, rows in batches:
            table.upsert(cells(spark, rows), number, writer)
            if table is compacted:
                before = current(table)
                table.compact()
                assert current(table) == before
                assert table.cells().count() == len(before)
    assert current(plain) == current(compacted)


def test_a_broken_off_compaction_is_not_read(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/keyed")
    table.create_if_absent()
    table.upsert(cells(spark, [("a", "old", 1, 1)]), 0)
    table.upsert(cells(spark, [("a", "new", 2, 1)]), 1)
    # Rows without the list of covered writes, as a lost job would leave them.
    table.writes.rows().limit(0).write.parquet(f"{tmp_path}/keyed/_snapshots/id=1/rows")
    assert current(table) == {"a": ("new", "new")} and table.cells().count() == 2
    table.compact()
    assert current(table) == {"a": ("new", "new")} and table.cells().count() == 1


def test_deletion_after_compaction_brings_back_the_other_status(spark, tmp_path):
    table, index = KeyedTable(spark, f"{tmp_path}/keyed"), DocumentIndex(spark, f"{tmp_path}/index")
    table.create_if_absent()
    table.upsert(cells(spark, [("a", "first", 1, 1), ("a", "second", 2, 2), ("a", "second", 3, 2)]), 0)
    index.write_batch(spark.createDataFrame([("a", "first", 1, 1), ("a", "second", 2, 2)], "doc_id string, json string, msg_offset bigint, status_id bigint"), 0)
    deleted = spark.createDataFrame([(2,)], "status_id bigint")
    for sink in (table, index):
        sink.compact(per_status=True)
        sink.deletions.write_batch(deleted, 0, "notices")
    assert table.writes.rows().count() == index.writes.rows().count() == 2
    assert current(table) == {"a": ("first", "new")} and dict(map(tuple, index.read().collect())) == {"a": "first"}


def test_compacted_index_keeps_the_order_of_jobs(spark, tmp_path):
    index = DocumentIndex(spark, f"{tmp_path}/index")
    for number, (writer, json) in enumerate([("zeta", "1"), ("alpha", "2"), ("zeta", "3")]):
        index.write_batch(spark.createDataFrame([("a", json), (writer, json)], "doc_id string, json string"), number, writer)
        index.compact()
        assert index.writes.rows().count() == index.read().count()
    assert dict(map(tuple, index.read().collect())) == {"a": "2", "alpha": "2", "zeta": "3"}


def test_table_compacted_under_the_stream_equals_the_merge(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    want = batch.keyed_upsert(spark, tables)
    got = streams.keyed_table_compaction(spark, tables)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))

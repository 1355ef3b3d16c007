"""Readers and mappings of incoming records, on small made-up inputs."""

import datetime as dt

from streamlens.sources.lines import read_text_lines
from streamlens.sources.tables import kafka_records


def test_kafka_columns_become_landed_records(spark):
    when = dt.datetime(2026, 3, 5, 12, 0)
    rows = [(None, bytearray("é".encode()), "s", 2, 7, when, 0), (bytearray(b"k"), None, "s", 0, 8, when, 0)]
    frame = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    assert [tuple(r) for r in kafka_records(frame).orderBy("msg_offset").collect()] == [("s", 2, 7, when, None, "é"), ("s", 0, 8, when, "k", None)]


def test_text_files_by_glob(spark, tmp_path):
    (tmp_path / "counts-1").write_text("en A 1 1\n\nfr B 2 2\n")
    (tmp_path / "counts-2").write_text("de C 3 3")
    (tmp_path / "other").write_text("no")
    rows = read_text_lines(spark, f"{tmp_path}/counts-*").orderBy("file_name", "line_id").collect()
    assert [(r.file_name, r.value) for r in rows] == [("counts-1", "en A 1 1"), ("counts-1", ""), ("counts-1", "fr B 2 2"), ("counts-2", "de C 3 3")]
    assert len({r.line_id for r in rows}) == 4

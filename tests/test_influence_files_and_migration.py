"""Influence, completeness, significant words, table migration and text-file reports against plain definitions."""

import datetime as dt
import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from streamlens.operators import graph, hashtags, messages, migration
from streamlens.plans import batch, reports
from streamlens.schemas import CELL
from streamlens.session import prepare
from streamlens.sources.lines import read_numbered_lines


def plain_influence(nodes, links):
    targets = {node: [b for a, b in links if a == node] for node in nodes}
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(400):
        idle = sum(rank[node] for node in nodes if not targets[node])
        new = dict.fromkeys(nodes, (0.15 + 0.85 * idle) / len(nodes))
        for node in nodes:
            for target in targets[node]:
                new[target] += 0.85 * rank[node] / len(targets[node])
        rank = new
    return rank


def random_links(seed, n, m):
    rnd = random.Random(seed)
    return {(a, b) for a, b in ((f"n{rnd.randrange(n)}", f"n{int(rnd.random() ** 3 * n)}") for _ in range(m)) if a != b}


@pytest.mark.parametrize("links", [
    set(), {("n0", "n1")}, {("n0", "n1"), ("n1", "n0")}, {("n0", "n1"), ("n1", "n2"), ("n2", "n0"), ("n3", "n4"), ("n4", "n3"), ("n5", "n3")},
    {(f"n{i}", "n0") for i in range(1, 40)} | {("n0", "n1")}, random_links(1, 60, 150),
], ids=["none", "one", "pair", "two rings", "star", "random"])
def test_influence_is_within_one_percent(spark, links):
    nodes = [f"n{i}" for i in range(60)]
    found = graph.influence(spark.createDataFrame([(n,) for n in nodes], "node string"), spark.createDataFrame(list(links), "src string, dst string"))
    got, want = dict(map(tuple, found.collect())), plain_influence(nodes, links)
    assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[node] / want[node] - 1) < 0.01 for node in nodes)


def test_withheld_posts_follow_the_notices_in_order(spark):
    prepare(spark)
    rnd, start = random.Random(3), 1_772_409_600_000
    notices = [(start + rnd.choice([0, 1, 2, 5, 6, 30]) * 3_600_000 + rnd.randrange(5) * 1000, rnd.randrange(50)) for _ in range(80)]
    frame = spark.createDataFrame([*notices, *notices[:9], (None, 4), (start, None)], "limit_ms bigint, limit_track bigint")
    want, before = Counter(), 0
    for ms, track in sorted(set(notices)):
        want[ms // 3_600_000] += track - before if track >= before else track
        before = track
    got = messages.withheld_posts(frame).select(F.unix_millis("hour_start") / 3_600_000, "n_withheld").collect()
    assert {int(hour): n for hour, n in got} == dict(want)


def plain_significant(texts, k, least):
    tags = [{t.lower() for t in re.findall(r"(?<![\w&/#])#(\w*[^\W\d_]\w*)", text)} for text in texts]
    words = [{w for sign, w in re.findall(r"([#@]?)(\w+)", text.lower()) if not sign} for text in texts]
    rows = []
    for tag in set().union(*tags):
        holding = [w for t, w in zip(tags, words, strict=True) if tag in t]
        scores = []
        for word in set().union(*holding):
            both, of_word = sum(word in w for w in holding), sum(word in w for w in words)
            p, q = both / len(holding), of_word / len(texts)
            score = round((p - q) * p / q, 6)
            if both >= least and score > 0:
                scores.append((-score, word, both, of_word))
        rows += [(tag, rank, word, both, of_word, -score) for rank, (score, word, both, of_word) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_significant_words_match_their_definition(spark):
    rnd = random.Random(4)
    parts = ["#Android", "#android", "#éa", "#12", "sun", "Sun,", "moon", "star_1", "@sun", "a#b", "éa", "rain", "x", "."]
    texts = [" ".join(rnd.choices(parts, k=rnd.randint(0, 7))) for _ in range(120)]
    got = hashtags.significant_words(spark.createDataFrame([(t,) for t in texts], "text string"), 4, 3)
    got, want = sorted(map(tuple, got.collect())), plain_significant(texts, 4, 3)
    assert want and [r[:5] for r in got] == [r[:5] for r in want]
    assert all(abs(a[5] - b[5]) < 2e-6 for a, b in zip(got, want, strict=True))


def key(name, created, text):
    return hashlib.sha256("\x1f".join([name, created, text]).encode()).hexdigest()


def test_keyed_records_move_with_corrected_times(spark):
    """The stored records are made up; some have minutes in place of the month, as an old writer left them."""
    prepare(spark)
    written = dt.datetime(2026, 3, 5, 12)
    settled = key("Ed", "2025-01-05T10:01:00", "own")
    stored = {
        "minutes": ("Ann", "hi", "2026-45-05T10:45:00", "en"),
        "later": ("Ann", "hi", "2026-03-05T10:45:00", "de"),
        "day31": ("Bo", "yo", "2026-07-31T10:07:00", None),
        "feb30": ("Bo", "yo", "2026-02-30T10:07:00", "en"),
        "early": ("Cy", "yo", "2027-07-31T10:07:00", "en"),
        "text": ("Cy", None, "2026-01-01T10:07:00", "en"),
        "name": (None, "yo", "2026-01-01T10:07:00", "en"),
        "date": ("Cy", "yo", None, "en"),
        settled: ("Ed", "own", "2025-01-05T10:01:00", "fr"),
    }
    cells = []
    for i, (row, (name, text, created, language)) in enumerate(stored.items()):
        for family, qualifier, value in (("personal_details", "name", name), ("prof_details", "text", text), ("prof_details", "createdAt", created), ("prof_details", "language", language)):
            if value is not None:
                cells += [(row, family, qualifier, "old", written - dt.timedelta(days=90)), (row, family, qualifier, value, written + dt.timedelta(seconds=i))]
    records = migration.records_to_move(spark.createDataFrame(cells, CELL))
    reasons = {r.row_key: r.reason for r in records.collect() if r.reason}
    assert reasons == {"feb30": "no_date", "early": "no_date", "text": "no_text", "name": "no_name", "date": "no_date"}
    moved = migration.moved_cells(records, "more")
    got = {(r.row_key, r.family, r.qualifier): r.cell_value for r in moved.collect()}
    want = {}
    for name, created, text, language in (("Ann", "2026-03-05T10:45:00", "hi", "de"), ("Bo", "2026-01-31T10:07:00", "yo", None), ("Ed", "2025-01-05T10:01:00", "own", "fr")):
        row = key(name, created, text)
        want |= {(row, "personal_details", "name"): name, (row, "more", "text"): text, (row, "more", "createdAt"): created}
        want |= {(row, "more", "language"): language} if language else {}
    assert got == want and (settled, "more", "text") in got


def test_migration_can_be_repeated(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    first = sorted(map(tuple, reports.keyed_table_migration(spark, tables, out_dir=f"{tmp_path}/new").collect()))
    assert first and first == sorted(map(tuple, reports.keyed_table_migration(spark, tables, out_dir=f"{tmp_path}/new").collect()))


@pytest.fixture
def logs(tmp_path):
    (tmp_path / "pages-1").write_bytes(b"en A 1 1\r\nDe B 2 2\rde C 3 3\n")
    (tmp_path / "pages-2").write_bytes(b"en D 4 1\nbad\nfr E x 1\n")
    (tmp_path / "other").write_bytes(b"en Z 100 1\n")
    return tmp_path


def test_page_views_from_text_files_to_text_files(spark, logs):
    rows = reports.pageview_report_files(spark, f"{logs}/pages-*", f"{logs}/out", k=2).collect()
    found = {name: [(r.line_no, r.line) for r in sorted(rows, key=lambda r: r.line_no or 0) if r.listing == name] for name in {r.listing for r in rows}}
    assert found["by_key"] == [(1, "De -> 2"), (2, "de -> 3"), (3, "en -> 5")] == found["by_key_ci"]
    assert found["top10"] == [(1, "en -> 5"), (2, "de -> 3")]
    assert sorted(found["totals"]) == [(None, "De -> 2"), (None, "de -> 3"), (None, "en -> 5")]
    assert sorted(r.value for r in spark.read.parquet(f"{logs}/out/rejects").collect()) == ["bad", "fr E x 1"]


def test_strict_reports_stop_at_a_bad_line(spark, logs):
    with pytest.raises(PySparkException, match="bad line in pages-2"):
        reports.pageview_report_files(spark, f"{logs}/pages-*", f"{logs}/out", strict=True)
    assert reports.pageview_report_files(spark, f"{logs}/pages-1", f"{logs}/out", strict=True).count() == 12


def test_tree_summary_from_text_files(spark, tmp_path):
    (tmp_path / "trees-1").write_text("geom;species;x;height\np;oak;1;2.5\np;elm;1;-3\np;elm;1;0.5\n")
    (tmp_path / "trees-2").write_text("p;oak\n")
    assert tuple(reports.tree_summary_files(spark, f"{tmp_path}/trees-*", f"{tmp_path}/out").first()) == (3.0, 2, 1.5)
    assert [r.value for r in spark.read.text(f"{tmp_path}/out/summary").collect()] == ["total: 3.0", "count: 2", "average: 1.5"]
    assert tuple(reports.tree_summary_files(spark, f"{tmp_path}/trees-1", f"{tmp_path}/out", strict=True).first()) == (3.0, 2, 1.5)
    with pytest.raises(PySparkException, match="bad line in trees-2"):
        reports.tree_summary_files(spark, f"{tmp_path}/trees-*", f"{tmp_path}/out", strict=True)


def test_lines_of_several_files_are_numbered_in_order(spark, tmp_path):
    lines = [f"line {i:05d}" for i in range(3000)]
    spark.createDataFrame([(x,) for x in lines], "value string").repartitionByRange(7, "value").sortWithinPartitions("value").write.text(f"{tmp_path}/out")
    assert [tuple(r) for r in read_numbered_lines(spark, f"{tmp_path}/out").orderBy("line_no").collect()] == list(enumerate(lines, 1))


def test_ranks_are_never_broadcast(spark, monkeypatch):
    plans, frames = [], type(spark.range(1))
    checkpoint = frames.checkpoint

    def recorded(frame, *args, **kwargs):
        result = checkpoint(frame, *args, **kwargs)
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return result

    links = spark.createDataFrame(sorted(random_links(3, 20, 60)), "src string, dst string")
    nodes = links.selectExpr("explode(array(src, dst)) as node").distinct()
    monkeypatch.setattr(frames, "checkpoint", recorded)
    assert graph.influence(nodes, links).count() == nodes.count()
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)


def test_every_account_of_the_stream_has_influence(spark, data_root):
    found = batch.mention_influence(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len({r.screen_name for r in found}) == len(found) > 0
    assert abs(sum(r.influence for r in found) - 1) < 1e-9

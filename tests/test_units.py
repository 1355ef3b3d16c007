"""Operators on small hand-built rows, one case per parsing decision."""

import json
import math

import pytest
import regex
from pyspark.sql import functions as F

from streamlens.functions.messages import CONTROL_SUBSTRING
from streamlens.functions.text import status_hashtags
from streamlens.operators import delimited, documents, hashtags, messages
from streamlens.operators.ranking import with_positions
from streamlens.session import prepare

RAW = "topic string, partition_id int, msg_offset bigint, received_at timestamp, msg_key string, value string"

# Made-up status messages for the test, with malformed and control lines.
MESSAGES = [
    '{"created_at":"Mon Jan 01 10:26:01 +0000 2024","user":{"name":"Ada"},"text":"#Android #Spark #spark",'
    '"lang":"en","entities":{"hashtags":[{"text":"Android"},{"text":"Spark"},{"text":"spark"}]}}',
    '{"created_at":"Mon Jan 01 12:26:06 +0200 2024","user":{"name":"Zoé"},"text":"#android #Été","lang":"fr"}',
    '{"created_at":"Mon Jan 01 10:26:07 +0000 2024","user":{"name":"Bo"},"text":"unlimited #AndroidDev","lang":"en"}',
    '{"limit":{"track":12}}',
    '{"delete":{"status":{"id":1}}}',
    '{"created_at":"Mon Jan 32 10:26:08 +0000 2024","user":{"name":"Cy"},"text":"bad date","lang":"en"}',
    '{"created_at":',
]


def _raw(spark, values, copies=()):
    rows = [("s", 0, i, None, None, v) for i, v in enumerate(values)]
    rows += [rows[i] for i in copies]
    return spark.createDataFrame(rows, RAW).withColumn("received_at", F.lit("2024-01-01 11:00:00").cast("timestamp"))


def test_kinds_default_and_substring(spark):
    prepare(spark)
    raw = _raw(spark, MESSAGES, copies=[0, 3])
    kinds = [r.kind for r in messages.route(messages.decode_messages(raw)).orderBy("msg_offset").collect()]
    assert kinds == ["post", "post", "post", "control", "reject", "reject", "reject"]
    sub = messages.route(messages.decode_messages(raw, CONTROL_SUBSTRING)).orderBy("msg_offset").collect()
    assert [r.kind for r in sub] == ["post", "post", "control", "control", "reject", "reject", "reject"]


def test_reject_reasons_and_parsed_time(spark):
    prepare(spark)
    m = messages.decode_messages(_raw(spark, MESSAGES + ["", "   ", "keep-alive", '{"text":"x"}']))
    reasons = {r.msg_offset: r.reason for r in messages.rejects(m).collect()}
    assert reasons == {4: "missing_field", 5: "bad_date", 6: "bad_json", 7: "bad_json", 8: "bad_json",
                       9: "bad_json", 10: "missing_field"}
    post = messages.posts(m).filter("msg_offset = 1").first()
    assert post.created_at.isoformat() == "2024-01-01T10:26:06"
    assert post.user == "Zoé"


@pytest.mark.parametrize(("value", "reason"), [
    # Made-up statuses with members of unexpected types, and text around the object.
    ('{"created_at":"%s","id":7,"user":{"name":"A"},"text":"t","lang":"en"}', None),
    ('{"created_at":"%s","id":"7","user":{"name":"A"},"text":"t","text":"u","lang":""}', None),
    ('{"created_at":1,"user":{"name":"A"},"text":"t","lang":"en"}', "missing_field"),
    ('{"created_at":"%s","user":{"name":"A"},"text":5,"lang":"en"}', "missing_field"),
    ('{"created_at":"%s","user":{"name":"A"},"text":{"a":1},"lang":"en"}', "missing_field"),
    ('{"created_at":"%s","user":{"name":"A"},"text":"t","lang":true}', "missing_field"),
    ('{"created_at":"%s","user":{"name":1},"text":"t","lang":"en"}', "missing_field"),
    ('{"created_at":"%s","user":"A","text":"t","lang":"en"}', "missing_field"),
    ('{"created_at":"%s","user":{"name":"A"},"text":"t","lang":"en"} junk', "bad_json"),
    ('{"created_at":"%s","user":{"name":"A"},"text":"t","lang":"en"},{}', "bad_json"),
    ('[{"created_at":"%s","user":{"name":"A"},"text":"t","lang":"en"}]', "bad_json"),
])
def test_member_types(spark, value, reason):
    prepare(spark)
    row = messages.decode_messages(_raw(spark, [value.replace("%s", "Mon Jan 01 10:26:01 +0000 2024")])).first()
    assert (row.kind, row.reason) == (("reject", reason) if reason else ("post", None))
    assert row.status_id == (7 if '"id":7' in value else None)


def test_other_hashtags_on_android_posts(spark):
    prepare(spark)
    p = messages.posts(messages.decode_messages(_raw(spark, MESSAGES)), ["tags"])
    counts = {r.tag: r.n for r in hashtags.tag_counts(hashtags.co_tags(p, ["#android"], ["android"])).collect()}
    assert counts == {"spark": 2, "été": 1}


@pytest.mark.parametrize("text,terms,keep", [
    ("I love #ANDROID", ["#android"], True),
    ("#AndroidDev rocks", ["#android"], False),
    ("#Androïd", ["#android"], False),
    ("android alone", ["#android"], False),
    ("a#android glued", ["#android"], True),
    ("bare a word", ["a"], True),
    ("@a handle", ["a"], True),
    ("abc", ["a"], False),
    (None, ["a"], False),
])
def test_track_rule(spark, text, terms, keep):
    df = spark.createDataFrame([(text,)], "text string")
    assert hashtags.track(df, terms).count() == (1 if keep else 0)


def _tags_python(text):
    # Independent statement of the hashtag rule, with the regex module's look-behind.
    found = regex.findall(r"(?<![\p{L}\p{N}_&/#])#([\p{L}\p{M}\p{N}_]*\p{L}[\p{L}\p{M}\p{N}_]*)", text)
    return [t.lower() for t in found]


@pytest.mark.parametrize("text", [
    "#a#b glued", "x/#top fragment", "&#39; entity", "#123 digits only #1a mixed", "#Été and #Été",
    "tabs\t#tab\nnew #line", "émoji 🎉#party", "#_under", "Café #café nfd",
])
def test_text_hashtags_match_rule(spark, text):
    df = spark.createDataFrame([(text, None)], "text string, entities struct<hashtags:array<struct<text:string>>>")
    got = df.select(status_hashtags(F.col("entities"), F.col("text")).alias("t")).first().t
    assert got == _tags_python(text)


def test_measure_lines(spark):
    # Made-up inventory lines with headers, bad numbers and short rows.
    lines = ["geom;species;girth;height", "48.1,2.1;plane;120;10.0", "48.2,2.2;lime;80;5.5", "48.3,2.3;oak;0;0.0",
             "48.4,2.4;elm;10;-1", "geom;species;girth;height", "48.5,2.5;ash;95; 14.5", "48.6,2.6;yew;40;NaN",
             "48.7,2.7;fir;40;", "short;row", "Geom;x;y;2e1", "a;b;c;12,5"]
    df = spark.createDataFrame([(i, "f", v) for i, v in enumerate(lines)], "line_id bigint, file_name string, value string")
    s = delimited.height_summary(df).first()
    assert (s.n_positive, s.total_height, s.mean_height) == (4, 50.0, 12.5)
    rej = {r.line_id: r.reason for r in delimited.tree_rejects(df).collect()}
    assert rej == {8: "bad_number", 9: "short_line", 11: "bad_number"}
    rows = {r.line_id: r.height for r in delimited.tree_rows(df).collect()}
    assert math.isnan(rows[7]) and rows[4] == -1.0 and rows[10] == 20.0
    empty = delimited.height_summary(df.filter("false")).first()
    assert (empty.n_positive, empty.total_height, empty.mean_height) == (0, None, None)


def test_page_lines_and_orders(spark):
    # Made-up page-count lines, with short rows and bad numbers.
    prepare(spark)
    lines = ["en Main_Page 10 1000", "fr Accueil 7 700", "en Spark 5 500", "De Start 7 70", "de Start 2 20",
             "Zu Ikhasi 1 10", "en x 1.5e3 1", "en y", "", "en  3 3", "en z +4 1", "en w  7 1"]
    df = spark.createDataFrame([(i, "p", v) for i, v in enumerate(lines)], "line_id bigint, file_name string, value string")
    totals = delimited.project_totals(delimited.page_rows(df))
    assert {r.project: r.views for r in totals.collect()} == {"en": 22, "fr": 7, "De": 7, "de": 2, "Zu": 1}
    by_key = [r.project for r in with_positions(totals, [F.col("project")]).orderBy("position").collect()]
    assert by_key == ["De", "Zu", "de", "en", "fr"]
    ci = with_positions(totals, [F.lower("project"), F.col("project")]).orderBy("position").collect()
    assert [r.project for r in ci] == ["De", "de", "en", "fr", "Zu"]
    rej = {r.line_id: r.reason for r in delimited.page_rejects(df).collect()}
    assert rej == {6: "bad_number", 7: "short_line", 8: "short_line", 11: "bad_number"}


def test_document_and_cells(spark):
    prepare(spark)
    p = messages.posts(messages.decode_messages(_raw(spark, MESSAGES[:1])))
    doc = documents.latest_documents(p).first()
    assert json.loads(doc.json) == {"user": "Ada", "text": "#Android #Spark #spark",
                                    "createdAt": "2024-01-01T10:26:01", "language": "en"}
    cells = {(r.family, r.qualifier): r.cell_value for r in documents.post_cells(p).collect()}
    assert cells[("prof_details", "createdAt")] == "2024-01-01T10:26:01"
    legacy = documents.post_cells(p, "yyyy-mm-dd'T'HH:mm:ss").filter("qualifier = 'createdAt'").first()
    assert legacy.cell_value == "2024-26-01T10:26:01"


# Made-up two-language profiles for the test.
PROFILES = ['{"name":"xa","n_words":[10,4,2],"freq":{"a":8,"A":1,"b":1," a":4," aa":2}}',
            '{"name":"xb","n_words":[10,4,2],"freq":{"b":8,"B":1,"a":1," b":4," bb":2}}']


def _grams_python(text, max_chars=280):
    grams = []
    for w in regex.findall(r"\p{L}+", text[:max_chars]):
        pw = f" {w} "
        for n in (1, 2, 3):
            grams += [pw[i:i + n] for i in range(len(pw) - n + 1)]
    return [g for g in grams if g != " "]


def _detect_python(text, model):
    scores = {}
    for g in _grams_python(text):
        for lang, grams in model.items():
            if g in grams:
                freq, total = grams[g]
                x = 1e6 * math.log1p((freq / total) / 5e-5)
                w = math.floor(x + 0.5)
                scores[lang] = scores.get(lang, 0) + w
    if not scores:
        return "und", None
    best = min(scores.items(), key=lambda kv: (-kv[1], kv[0]))
    return best


def test_pageview_report_listings_and_files(spark, tables_dir, tmp_path):
    from streamlens.plans import batch, reports
    out = str(tmp_path / "report")
    rep = reports.pageview_report(spark, tables_dir, out_dir=out)
    totals = {r.project: r.views for r in batch.pageview_totals(spark, tables_dir).collect()}
    for name in reports.LISTINGS[:3]:
        part = rep.filter(F.col("listing") == name).collect()
        assert {r.project: r.views for r in part} == totals
        assert all(r.line == f"{r.project} -> {r.views}" for r in part)
    by_key = [r.project for r in rep.filter("listing = 'by_key'").orderBy("position").collect()]
    assert by_key == sorted(totals, key=lambda p: p.encode("utf-8"))
    top = [r.project for r in rep.filter("listing = 'top10'").orderBy("position").collect()]
    assert top == sorted(totals, key=lambda p: (-totals[p], p.encode("utf-8")))[:10]
    written = spark.read.text(f"{out}/listing=top10").collect()
    assert len(written) == len(top)
    assert spark.read.parquet(f"{out}/rejects").count() == batch.pagecount_rejects(spark, tables_dir).count()


def test_tree_summary_lines(spark, tables_dir, tmp_path):
    from streamlens.plans import reports
    out = str(tmp_path / "trees")
    s = reports.tree_height_summary(spark, tables_dir, out_dir=out).first()
    lines = [r.value for r in spark.read.text(f"{out}/summary").collect()]
    assert sorted(lines) == sorted([f"total: {s.total_height}", f"count: {s.n_positive}",
                                    f"average: {s.mean_height}"])

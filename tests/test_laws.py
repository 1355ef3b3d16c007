"""Conservation laws on the tables with nulls, repeated rows and repeated keys."""

from pyspark.sql import functions as F

from streamlens.plans import batch
from streamlens.schemas import MESSAGE_COORDINATES


def test_every_message_routed_once(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/raw_messages.parquet")
    n_messages = raw.select(*MESSAGE_COORDINATES).distinct().count()
    kinds = batch.route_messages(spark, odd_dir)
    assert kinds.count() == n_messages
    assert kinds.select(*MESSAGE_COORDINATES).distinct().count() == n_messages
    counts = {r.kind: r["count"] for r in kinds.groupBy("kind").count().collect()}
    assert counts.get("post", 0) == batch.parse_posts(spark, odd_dir).count()
    assert counts.get("reject", 0) == batch.message_rejects(spark, odd_dir).count()
    assert counts.get("control", 0) == batch.placeholder_documents(spark, odd_dir).count()


def test_page_rows_and_rejects_partition_the_day(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/pagecount_lines.parquet")
    day = lines.filter(F.col("file_name").startswith("pagecounts-20260305-"))
    rows = batch.pagecount_rows(spark, odd_dir).select("line_id")
    rejects = batch.pagecount_rejects(spark, odd_dir).select("line_id")
    assert rows.count() + rejects.count() == day.count()
    assert rows.union(rejects).distinct().count() == day.count()
    summary = batch.pagecount_file_summary(spark, odd_dir)
    assert summary.agg(F.sum("n_lines")).first()[0] == lines.count()


def test_tree_rows_rejects_and_headers_cover_all_lines(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/tree_lines.parquet")
    headers = lines.filter(F.col("value").startswith("geom")).count()
    rows = batch.tree_rows(spark, odd_dir).count()
    rejects = batch.tree_rejects(spark, odd_dir).count()
    assert headers + rows + rejects == lines.count()
    per_file = batch.tree_height_by_file(spark, odd_dir).agg(
        F.sum("n_lines"), F.sum("n_headers"), F.sum("n_rejects"), F.sum("n_positive")).first()
    assert tuple(per_file)[:3] == (lines.count(), headers, rejects)
    assert per_file[3] == batch.tree_height_count(spark, odd_dir).first()[0]


def test_documents_and_cells_agree(spark, odd_dir):
    docs = batch.post_documents(spark, odd_dir)
    cells = batch.post_cells(spark, odd_dir)
    assert docs.select("doc_id").distinct().count() == docs.count()
    assert cells.select("row_key").distinct().count() == docs.count()
    assert cells.count() == 4 * docs.count()


def test_accuracy_and_confusion_count_the_held_out_posts(spark, odd_dir):
    scored = batch.detect_language_trained(spark, odd_dir)
    n = scored.count()
    assert batch.language_confusion(spark, odd_dir).agg(F.sum("n")).first()[0] == n
    overall = batch.language_accuracy(spark, odd_dir).filter("language = '*'").first()
    assert overall.n == scored.filter("supplied <> 'und'").count()

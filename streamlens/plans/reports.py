"""Whole batch jobs that also write their reports and rejects as files.

Each job computes its result once, writes the text listings and the set-aside
rejects under ``out_dir`` (a fresh run folder under the checkpoint root when
not given) and returns the result as a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators import delimited, migration
from streamlens.operators.documents import PERSONAL_FAMILY
from streamlens.operators.ranking import top_k, with_positions
from streamlens.plans.batch import DAY_FILES, cell_store, page_lines, tree_lines
from streamlens.session import checkpoint_root, prepare, run_dir
from streamlens.sinks.keyed import KeyedTable
from streamlens.sources.lines import read_numbered_lines, read_text_lines

LISTINGS = ("totals", "by_key", "by_key_ci", "top10")


def _listing(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(name).alias("listing"), F.col("position").cast("int").alias("position"),
                     "project", "views",
                     F.concat_ws(" -> ", F.col("project"), F.col("views").cast("string")).alias("line"))


def pageview_report(spark: SparkSession, tables_dir: str, files: str = DAY_FILES, k: int = 10,
                    out_dir: str | None = None) -> DataFrame:
    """Views per project listed unsorted, by key, by lower-cased key and top ``k``.

    Totals are computed once, written to the shared checkpoint folder, and
    reused by all four listings; each listing is written as text lines under
    ``out_dir/listing=NAME`` and rejected lines under ``out_dir/rejects``.
    """
    out_dir = out_dir or run_dir(spark, "pageview-report")
    checkpoint_root(spark)
    lines = page_lines(spark, tables_dir, files)
    totals = delimited.project_totals(delimited.page_rows(lines)).checkpoint()
    report = (_listing(totals.withColumn("position", F.lit(None)), "totals")
              .unionByName(_listing(with_positions(totals, [F.col("project").asc()]), "by_key"))
              .unionByName(_listing(with_positions(
                  totals, [F.lower("project").asc(), F.col("project").asc(), F.col("views").asc()]), "by_key_ci"))
              .unionByName(_listing(top_k(totals, [F.col("views").desc(), F.col("project").asc()], k), "top10")))
    for name in LISTINGS:
        (report.filter(F.col("listing") == name).orderBy(F.col("position").asc_nulls_first(), "project")
         .select("line").write.mode("overwrite").text(f"{out_dir}/listing={name}"))
    delimited.page_rejects(lines).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return report


def pageview_report_files(spark: SparkSession, log_files: str, out_dir: str, k: int = 10, strict: bool = False) -> DataFrame:
    """The page-view listings from text files to text files, read back as (listing, line_no, line).

    ``log_files`` is a path pattern naming the hourly files. Each listing is a folder of plain lines
    under ``out_dir``; ``totals`` has no order and so no line numbers. Bad lines go to
    ``out_dir/rejects``; with ``strict`` the first one ends the job instead.
    """
    prepare(spark)
    checkpoint_root(spark)
    lines = read_text_lines(spark, log_files)
    totals = delimited.project_totals(delimited.page_rows(lines, strict)).checkpoint()
    by_views = [F.col("views").desc(), F.col("project").asc()]
    listings = {"totals": totals, "by_key": totals.orderBy("project"), "by_key_ci": totals.orderBy(F.lower("project"), "project"),
                "top10": totals.orderBy(*by_views).limit(k).coalesce(1).sortWithinPartitions(*by_views)}
    if not strict:
        delimited.page_rejects(lines).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    written = []
    for name, rows in listings.items():
        rows.select(F.concat_ws(" -> ", "project", F.col("views").cast("string"))).write.mode("overwrite").text(f"{out_dir}/{name}")
        read = read_numbered_lines(spark, f"{out_dir}/{name}")
        written.append(read.select(F.lit(name).alias("listing"), (F.lit(None).cast("bigint") if name == "totals" else F.col("line_no")).alias("line_no"), "line"))
    return reduce(DataFrame.unionByName, written)


def tree_summary_files(spark: SparkSession, inventory_files: str, out_dir: str, strict: bool = False) -> DataFrame:
    """Total, count and mean of positive tree heights from text files, written as labelled lines under ``out_dir/summary``.

    Bad lines go to ``out_dir/rejects``; with ``strict`` the first one ends the job instead.
    """
    prepare(spark)
    checkpoint_root(spark)
    lines = read_text_lines(spark, inventory_files)
    summary = delimited.height_summary(lines, strict).checkpoint()
    if not strict:
        delimited.tree_rejects(lines).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    delimited.summary_lines(summary).coalesce(1).sortWithinPartitions("position").select("line").write.mode("overwrite").text(f"{out_dir}/summary")
    return summary


def keyed_table_migration(spark: SparkSession, tables_dir: str, family: str = "comment_details", out_dir: str | None = None) -> DataFrame:
    """The keyed post table moved to content-derived keys, with corrected times and another second family.

    The new table is created under ``out_dir/keyed`` if absent, and running the job again changes
    nothing. Records that can't be moved go to ``out_dir/set_aside`` with a reason.
    """
    out_dir = out_dir or run_dir(spark, "migration")
    checkpoint_root(spark)
    records = migration.records_to_move(cell_store(spark, tables_dir)).checkpoint()
    table = KeyedTable(spark, f"{out_dir}/keyed", (PERSONAL_FAMILY, family))
    table.create_if_absent()
    table.upsert(migration.moved_cells(records, family), 0, "migration")
    values = [F.col(f"{name}.value").alias(name) for name in ("name", "text", "createdAt", "language")]
    records.filter("reason is not null").select("row_key", *values, "reason").write.mode("overwrite").parquet(f"{out_dir}/set_aside")
    return table.current().select("row_key", "family", "qualifier", "cell_value")


def tree_height_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trees with a strictly positive height; rejected lines set aside with their line_id."""
    out_dir = out_dir or run_dir(spark, "tree-count")
    lines = tree_lines(spark, tables_dir)
    delimited.tree_rejects(lines).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return delimited.height_count(lines)


def tree_height_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total, count and mean of positive heights, also written as labelled lines."""
    out_dir = out_dir or run_dir(spark, "tree-summary")
    checkpoint_root(spark)
    summary = delimited.height_summary(tree_lines(spark, tables_dir)).checkpoint()
    delimited.summary_lines(summary).orderBy("position").select("line") \
        .write.mode("overwrite").text(f"{out_dir}/summary")
    return summary.select("total_height", "n_positive", "mean_height")

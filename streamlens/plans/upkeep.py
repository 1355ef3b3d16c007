"""Upkeep of a keyed post table: writing lost cells again, and naming languages that are missing.

Both jobs report what they change. They write a version just above the current one under a name of
their own for each run, so later posts still replace it, and a second run finds nothing to do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.operators import documents, language
from streamlens.plans.batch import PROFILED_CHARS, post_frame, profile_model
from streamlens.schemas import CELL, CELL_COORDINATES
from streamlens.session import checkpoint_root, run_dir
from streamlens.sinks.documents import DocumentIndex
from streamlens.sinks.keyed import KeyedTable
from streamlens.sources.tables import read_table

NO_LANGUAGE = ("", "und")
_STEP = "INTERVAL 1 MICROSECOND"


def repair_cells(table: KeyedTable, posts: DataFrame) -> DataFrame:
    """Write the cells of ``posts`` that the table lacks or holds with another value, and report them.

    ``problem`` is ``lost_post`` where none of a post's cells is stored, ``lost_cell`` where only some
    are missing, and ``other_value``. Cells that no post expects stay.
    """
    checkpoint_root(table.spark)
    expected = documents.post_cells(posts).withColumnRenamed("cell_value", "expected_value")
    stored = table.current().select(*CELL_COORDINATES, F.col("cell_value").alias("stored_value"), F.col("version_ts").alias("stored_ts"))
    known = F.max(F.col("stored_ts").isNotNull()).over(Window.partitionBy("row_key"))
    problem = (F.when(~F.col("known"), "lost_post").when(F.col("stored_ts").isNull(), "lost_cell")
               .when(~F.col("stored_value").eqNullSafe(F.col("expected_value")), "other_value"))
    found = (expected.join(stored, CELL_COORDINATES, "left").withColumn("known", known)
             .withColumn("problem", problem).filter("problem is not null").checkpoint())
    version = F.greatest("version_ts", F.col("stored_ts") + F.expr(_STEP))
    table.upsert(found.select(*CELL_COORDINATES, F.col("expected_value").alias("cell_value"), version.alias("version_ts")), 0, _run_name("repair"))
    return found.select(*CELL_COORDINATES, "problem", "stored_value", "expected_value")


def fill_languages(table: KeyedTable, index: DocumentIndex, model: DataFrame, max_chars: int | None = None) -> DataFrame:
    """Detect the language of stored posts that name none, write it to table and index, and report it.

    Texts without a detectable language stay as they are.
    """
    checkpoint_root(table.spark)
    of_post = table.current().filter(F.col("family") == documents.POST_FAMILY)
    records = of_post.filter(F.col("qualifier").isin("text", "language")).groupBy("row_key").agg(
        F.max(F.when(F.col("qualifier") == "text", F.col("cell_value"))).alias("text"),
        F.max(F.when(F.col("qualifier") == "language", F.col("cell_value"))).alias("old_language"),
        F.max("version_ts").alias("newest"))
    open_records = records.filter(F.col("text").isNotNull() & (F.col("old_language").isNull() | F.col("old_language").isin(*NO_LANGUAGE))).checkpoint()
    labels = language.detect(open_records, model, ["row_key"], max_chars=max_chars).select("row_key", "language").filter("language != 'und'")
    named = open_records.join(labels, "row_key").checkpoint()
    cells = named.select("row_key", F.lit(documents.POST_FAMILY).alias("family"), F.lit("language").alias("qualifier"),
                         F.col("language").alias("cell_value"), (F.col("newest") + F.expr(_STEP)).alias("version_ts"))
    run = _run_name("languages")
    table.upsert(cells, 0, run)
    changed = table.current().join(named.select("row_key"), "row_key", "left_semi")
    index.write_batch(documents.rows_to_documents(documents.cell_rows(changed)), 0, run)
    return named.select("row_key", "old_language", "language")


def _run_name(job: str) -> str:
    return f"{job}-{uuid.uuid4().hex[:12]}"


def stored_table(spark: SparkSession, tables_dir: str, path: str) -> KeyedTable:
    """A keyed table created with the cells of ``cell_store``."""
    table = KeyedTable(spark, path)
    table.create_if_absent(initial=read_table(spark, tables_dir, "cell_store").select(*CELL.fieldNames()))
    return table


def keyed_table_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of the stream's posts that the stored table lacked or held with another value, now written again."""
    posts = post_frame(spark, tables_dir)
    return repair_cells(stored_table(spark, tables_dir, run_dir(spark, "repair") + "/keyed"), posts)


def stored_language_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts that named no language, with the one detected."""
    model = profile_model(spark, tables_dir)
    root = run_dir(spark, "languages")
    table, index = stored_table(spark, tables_dir, f"{root}/keyed"), DocumentIndex(spark, f"{root}/index")
    index.write_batch(documents.rows_to_documents(documents.cell_rows(table.current())), 0, "stored")
    return fill_languages(table, index, model, PROFILED_CHARS)

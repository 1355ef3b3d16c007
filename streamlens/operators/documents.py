"""Posts as search documents and wide-column cells, and the keyed cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.dates import DOCUMENT_TIME_PATTERN, format_utc
from streamlens.functions.keys import content_key
from streamlens.schemas import CELL_COORDINATES

PERSONAL_FAMILY = "personal_details"
POST_FAMILY = "prof_details"

# The fixed record the legacy ingest wrote for each control notice.
PLACEHOLDER_POST = {"user": "BigDataTechnologies", "text": "BDT",
                    "createdAt": "2018-10-22T03:20:20", "language": "en"}

_LATEST_ORDER = ["received_at", "topic", "partition_id", "msg_offset"]


def document_json(user, text, created_text, language):
    """JSON object with members user, text, createdAt, language; nulls written as null."""
    return F.to_json(F.struct(user.alias("user"), text.alias("text"),
                              created_text.alias("createdAt"), language.alias("language")),
                     {"ignoreNullFields": "false"})


def with_doc_id(posts_df: DataFrame) -> DataFrame:
    """Add ``created_text`` (UTC, to the second) and ``doc_id`` (content key)."""
    created_text = format_utc(F.col("created_at"), DOCUMENT_TIME_PATTERN)
    return (posts_df.withColumn("created_text", created_text)
            .withColumn("doc_id", content_key(F.col("user"), F.col("created_text"), F.col("text"))))


def latest_documents(posts_df: DataFrame, per_status: bool = False) -> DataFrame:
    """One document per doc_id: doc_id, user, text, created_at, language, json, and when its message arrived.

    Posts equal in user, second and text share a document; where they differ
    in language, the latest (received_at, topic, partition_id, msg_offset) wins. With
    ``per_status`` each status keeps a version of its own, so that it can be deleted alone.
    """
    keyed = with_doc_id(posts_df)
    order = F.struct(*_LATEST_ORDER)
    status = ["status_id"] if per_status else []
    best = keyed.groupBy("doc_id", *status).agg(
        F.max_by(F.struct("user", "text", "created_at", "created_text", "language", *_LATEST_ORDER), order).alias("d"))
    return best.select(
        "doc_id", "d.user", "d.text", "d.created_at", "d.language",
        document_json(F.col("d.user"), F.col("d.text"), F.col("d.created_text"), F.col("d.language")).alias("json"),
        *(f"d.{c}" for c in _LATEST_ORDER), *status)


def placeholder_documents(control_df: DataFrame, placeholder: dict | None = None) -> DataFrame:
    """Replace each control notice with the fixed placeholder document (one shared doc_id)."""
    p = placeholder or PLACEHOLDER_POST
    user, text, created, lang = (F.lit(p["user"]), F.lit(p["text"]), F.lit(p["createdAt"]), F.lit(p["language"]))
    return control_df.select(
        "topic", "partition_id", "msg_offset",
        content_key(user, created, text).alias("doc_id"),
        document_json(user, text, created, lang).alias("json"))


def cell(family: str, qualifier: str, value):
    return F.struct(F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"),
                    value.alias("cell_value")).cast("struct<family:string,qualifier:string,cell_value:string>")


def post_cells(posts_df: DataFrame, created_pattern: str = DOCUMENT_TIME_PATTERN,
               collapse: bool = True) -> DataFrame:
    """Four cells per post under its content key: name, text, createdAt, language.

    ``created_pattern`` formats the createdAt cell (the legacy writer's
    pattern put minutes in the month slot). With ``collapse`` the cells of posts
    sharing a row key are merged, the latest post winning; ``version_ts`` is the
    received_at of the post that supplied the cell.
    """
    keyed = with_doc_id(posts_df)
    cells = keyed.select(
        F.col("doc_id").alias("row_key"), *_LATEST_ORDER, "status_id",
        F.inline(F.array(
            cell(PERSONAL_FAMILY, "name", F.col("user")),
            cell(POST_FAMILY, "text", F.col("text")),
            cell(POST_FAMILY, "createdAt", format_utc(F.col("created_at"), created_pattern)),
            cell(POST_FAMILY, "language", F.col("language")),
        )))
    if not collapse:
        return cells.select(*CELL_COORDINATES, "cell_value", F.col("received_at").alias("version_ts"),
                            "topic", "partition_id", "msg_offset", "status_id")
    return (cells.groupBy(*CELL_COORDINATES)
            .agg(F.max_by(F.struct("cell_value", "received_at"), F.struct(*_LATEST_ORDER)).alias("c"))
            .select(*CELL_COORDINATES, "c.cell_value", F.col("c.received_at").alias("version_ts")))


def latest_cells(cells: DataFrame) -> DataFrame:
    """Current state of a cell table: the version with the greatest version_ts per coordinate."""
    return (cells.groupBy(*CELL_COORDINATES)
            .agg(F.max_by(F.struct("cell_value", "version_ts"), F.col("version_ts")).alias("c"))
            .select(*CELL_COORDINATES, "c.cell_value", "c.version_ts"))


def cell_rows(cells: DataFrame) -> DataFrame:
    """One record per row key with the four post fields from their latest versions.

    A single aggregation on row_key picks, per field, the value with the
    greatest version_ts among that field's cells; other cells are ignored.
    """
    def field(family: str, qualifier: str):
        is_field = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        return F.max_by(F.col("cell_value"), F.when(is_field, F.col("version_ts")))

    return cells.groupBy("row_key").agg(
        field(PERSONAL_FAMILY, "name").alias("name"),
        field(POST_FAMILY, "text").alias("text"),
        field(POST_FAMILY, "createdAt").alias("created_at_text"),
        field(POST_FAMILY, "language").alias("language"),
    )


def rows_to_documents(rows: DataFrame) -> DataFrame:
    """Complete keyed rows as documents under their row key, values as stored."""
    complete = rows.filter(F.col("name").isNotNull() & F.col("text").isNotNull()
                           & F.col("created_at_text").isNotNull() & F.col("language").isNotNull())
    return complete.select(
        F.col("row_key").alias("doc_id"),
        document_json(F.col("name"), F.col("text"), F.col("created_at_text"), F.col("language")).alias("json"))


def upsert_cells(existing: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Merge new cells over an existing cell table; a new write replaces the old value.

    ``existing`` holds (possibly several) versions per coordinate; ``new_cells``
    holds new writes with their version_ts and a write ``order`` struct. New
    writes are applied after all existing ones whatever their timestamps. One
    aggregation on the coordinate resolves both the old versions and the new
    writes. Output adds ``source`` = new or existing.
    """
    old = existing.select(*CELL_COORDINATES, "cell_value", "version_ts",
                          F.struct(F.lit(0).alias("tier"), F.col("version_ts").alias("ts"),
                                   F.lit(None).cast("string").alias("t"), F.lit(None).cast("int").alias("p"),
                                   F.lit(None).cast("bigint").alias("o")).alias("rank"),
                          F.lit("existing").alias("source"))
    new = new_cells.select(*CELL_COORDINATES, "cell_value", "version_ts",
                           F.struct(F.lit(1).alias("tier"), F.col("version_ts").alias("ts"),
                                    F.col("topic").alias("t"), F.col("partition_id").alias("p"),
                                    F.col("msg_offset").alias("o")).alias("rank"),
                           F.lit("new").alias("source"))
    return (old.unionByName(new).groupBy(*CELL_COORDINATES)
            .agg(F.max_by(F.struct("cell_value", "version_ts", "source"), F.col("rank")).alias("c"))
            .select(*CELL_COORDINATES, "c.cell_value", "c.version_ts", "c.source"))

"""Text files read as one row per line, with file name and line order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.ranking import with_positions
from streamlens.session import checkpoint_root


def read_text_lines(spark: SparkSession, path_glob: str) -> DataFrame:
    """Read every file matching ``path_glob`` as lines: line_id, file_name, value.

    ``line_id`` is unique and rises with the order of lines within a file; the
    file name is the last path element. Text sources are not splittable by
    line number, so ids come from ``monotonically_increasing_id`` per split.
    """
    df = spark.read.text(path_glob)
    return df.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
        F.col("value"),
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a folder's files with their place, ``line_no`` from 1, in order of file name and line."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"), F.col("value").alias("line"))
    checkpoint_root(spark)
    placed = with_positions(lines, [F.col("_file"), F.col("_block"), F.col("_line")], "line_no")
    return placed.select(F.col("line_no").cast("bigint").alias("line_no"), "line")


def select_files(lines: DataFrame, name_glob: str | None) -> DataFrame:
    """Keep the lines of files whose name matches a shell-style glob."""
    if name_glob is None:
        return lines
    return lines.filter(F.col("file_name").like(glob_to_like(name_glob)))


def glob_to_like(name_glob: str) -> str:
    """Translate a file glob with ``*`` and ``?`` to a SQL LIKE pattern."""
    out = []
    for ch in name_glob:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)

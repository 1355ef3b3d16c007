"""Delimited text lines: tree inventories (';') and page-count logs (' ').

Lines are split with the literal separator; quotes mean nothing, adjacent
separators give empty fields and trailing empty fields are kept. Bad lines are
never fatal: each parser returns good rows and the rejects with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import percent_decoded

HEADER_PREFIX = "geom"
TREE_SEPARATOR = ";"
HEIGHT_FIELD = 3
SPECIES_FIELD = 1

PAGE_SEPARATOR = " "
PROJECT_FIELD = 0
TITLE_FIELD = 1
VIEWS_FIELD = 2

# A decimal number in plain or exponent form with optional sign, or NaN/Infinity.
DECIMAL_SHAPE = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)$|^NaN$"
# A signed 64-bit integer: digits with an optional sign, nothing else.
INTEGER_SHAPE = r"^[+-]?[0-9]+\z"


def split_fields(value: Column, separator: str) -> Column:
    """Split on a literal separator, keeping empty and trailing fields."""
    import re
    return F.split(value, re.escape(separator), -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field, null when the line is shorter."""
    return F.get(fields, index)


def parse_decimal(text: Column) -> Column:
    """Trimmed decimal text as a double, null when not a number."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(DECIMAL_SHAPE), trimmed.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Strict signed 64-bit integer, null when malformed or out of range."""
    return F.when(text.rlike(INTEGER_SHAPE), text.try_cast("bigint"))


def or_fail(good: Column, parsed: Column) -> Column:
    """``parsed`` of a good line; any other line ends the job with an error that names it."""
    message = F.concat(F.lit("bad line in "), F.col("file_name"), F.lit(": "), F.col("value"))
    return F.when(good, parsed).otherwise(F.raise_error(message))


# --- tree inventories -------------------------------------------------------------

def tree_fields(lines: DataFrame, header_prefix: str = HEADER_PREFIX) -> DataFrame:
    """Lines with header flag, field count, height and species (one projection)."""
    fields = split_fields(F.col("value"), TREE_SEPARATOR)
    return lines.select(
        "line_id", "file_name", "value",
        F.col("value").startswith(header_prefix).alias("is_header"),
        F.size(fields).alias("n_fields"),
        parse_decimal(field(fields, HEIGHT_FIELD)).alias("height"),
        field(fields, SPECIES_FIELD).alias("species"),
    )


def _tree_ok() -> Column:
    return (F.col("n_fields") > HEIGHT_FIELD) & F.col("height").isNotNull()


def tree_rows(lines: DataFrame, header_prefix: str = HEADER_PREFIX) -> DataFrame:
    """Data lines with a parseable height: line_id, file_name, height (any sign, NaN kept)."""
    parsed = tree_fields(lines, header_prefix)
    return parsed.filter(~F.col("is_header") & _tree_ok()).select("line_id", "file_name", "height")


def tree_rejects(lines: DataFrame, header_prefix: str = HEADER_PREFIX) -> DataFrame:
    """Non-header lines without a parseable height, with reason short_line or bad_number."""
    parsed = tree_fields(lines, header_prefix)
    reason = F.when(F.col("n_fields") <= HEIGHT_FIELD, F.lit("short_line")).otherwise(F.lit("bad_number"))
    return (parsed.filter(~F.col("is_header") & ~_tree_ok())
            .select("line_id", "file_name", "value", reason.alias("reason")))


def positive(height: Column) -> Column:
    """Strictly positive; NaN is not (Spark orders NaN above every number)."""
    return (height > 0) & ~F.isnan(height)


def positive_heights(lines: DataFrame, header_prefix: str = HEADER_PREFIX, strict: bool = False) -> DataFrame:
    parsed = tree_fields(lines, header_prefix)
    if strict:
        parsed = parsed.filter(~F.col("is_header")).withColumn("height", or_fail(_tree_ok(), F.col("height")))
        return parsed.filter(positive(F.col("height")))
    return parsed.filter(~F.col("is_header") & _tree_ok() & positive(F.col("height")))


def height_count(lines: DataFrame) -> DataFrame:
    """Number of parsed lines with a strictly positive height (0 when none)."""
    return positive_heights(lines).agg(F.count(F.lit(1)).alias("n_positive"))


def height_summary(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Total, count and mean of the strictly positive heights, in one aggregation."""
    return positive_heights(lines, strict=strict).agg(
        F.sum("height").alias("total_height"),
        F.count(F.lit(1)).alias("n_positive"),
        F.avg("height").alias("mean_height"),
    )


def summary_lines(summary: DataFrame) -> DataFrame:
    """The three summary values as labelled text lines: total, count, average."""
    def labelled(i: int, label: str, col: str):
        text = F.concat(F.lit(label), F.coalesce(F.col(col).cast("string"), F.lit("")))
        return F.struct(F.lit(i).alias("position"), text.alias("line")).cast("struct<position:int,line:string>")

    s = summary.select(F.explode(F.array(
        labelled(1, "total: ", "total_height"), labelled(2, "count: ", "n_positive"),
        labelled(3, "average: ", "mean_height"))).alias("x"))
    return s.select("x.position", "x.line")


def heights_by_species(lines: DataFrame) -> DataFrame:
    """Count, total and mean of positive heights per species (field 1, as written)."""
    return (positive_heights(lines).groupBy("species")
            .agg(F.count(F.lit(1)).alias("n_positive"), F.sum("height").alias("total_height"))
            .select("species", "n_positive", "total_height",
                    (F.col("total_height") / F.col("n_positive")).alias("mean_height")))


def heights_by_file(lines: DataFrame, header_prefix: str = HEADER_PREFIX) -> DataFrame:
    """Per file: lines, headers, rejects, positive heights and their mean, in one aggregation."""
    parsed = tree_fields(lines, header_prefix)
    data = ~F.col("is_header")
    ok = data & _tree_ok()
    pos = ok & positive(F.col("height"))
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("is_header")).alias("n_headers"),
        F.count_if(data & ~_tree_ok()).alias("n_rejects"),
        F.count_if(pos).alias("n_positive"),
        F.avg(F.when(pos, F.col("height"))).alias("mean_height"),
    )


# --- page-count logs --------------------------------------------------------------

def page_fields(lines: DataFrame) -> DataFrame:
    fields = split_fields(F.col("value"), PAGE_SEPARATOR)
    return lines.select(
        "line_id", "file_name", "value",
        F.size(fields).alias("n_fields"),
        field(fields, PROJECT_FIELD).alias("project"),
        field(fields, TITLE_FIELD).alias("title"),
        parse_integer(field(fields, VIEWS_FIELD)).alias("views"),
    )


def _page_ok() -> Column:
    return (F.col("n_fields") > VIEWS_FIELD) & F.col("views").isNotNull()


def page_rows(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Well-formed lines: line_id, file_name, project (as is), title, views. With ``strict`` a bad line is an error."""
    fields = page_fields(lines)
    good = fields.withColumn("views", or_fail(_page_ok(), F.col("views"))) if strict else fields.filter(_page_ok())
    return good.select("line_id", "file_name", "project", "title", "views")


def page_rejects(lines: DataFrame) -> DataFrame:
    """Lines without a views field (short_line) or with a non-integer one (bad_number)."""
    reason = F.when(F.col("n_fields") <= VIEWS_FIELD, F.lit("short_line")).otherwise(F.lit("bad_number"))
    return (page_fields(lines).filter(~_page_ok())
            .select("line_id", "file_name", "value", reason.alias("reason")))


def project_totals(rows: DataFrame) -> DataFrame:
    """Views per project, case-sensitive; an overflowing total raises (ANSI sum)."""
    return rows.groupBy("project").agg(F.sum("views").alias("views"))


def hourly_totals(rows: DataFrame) -> DataFrame:
    """Views and parsed lines per hour of the file name and project."""
    hour = F.regexp_extract("file_name", r"-\d{8}-(\d{2})\d{4}", 1).cast("int")
    return rows.groupBy(hour.alias("hour"), "project").agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("n_lines"))


def file_summary(lines: DataFrame, selected_like: str) -> DataFrame:
    """Per file: lines, rejects, total views of good lines, and whether it is selected."""
    parsed = page_fields(lines)
    ok = _page_ok()
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~ok).alias("n_rejects"),
        F.coalesce(F.sum(F.when(ok, F.col("views"))), F.lit(0)).cast("bigint").alias("views"),
    ).withColumn("selected", F.col("file_name").like(selected_like))


def title_totals(rows: DataFrame) -> DataFrame:
    """Views per project and page title; spellings that differ in percent-encoding only are one title."""
    return rows.groupBy("project", percent_decoded(F.col("title")).alias("title")).agg(F.sum("views").alias("views"))


def distinct_titles(rows: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct titles per project; small counts are exact (sketches merged map-side)."""
    # Sketches leave out empty strings, so each title gets a character in front.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), "title"), precision)
    return rows.groupBy("project").agg(F.hll_sketch_estimate(sketch).alias("titles_est"))

"""Moving a keyed post table to content-derived keys, with its old creation times corrected.

An old writer put the minutes of a creation time where its month belongs. The month is searched
for: it is the latest one that gives a real date before the cell was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.dates import DOCUMENT_TIME_PATTERN
from streamlens.functions.keys import content_key
from streamlens.operators.documents import PERSONAL_FAMILY, POST_FAMILY, cell

CREATED_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _instant(text: Column) -> Column:
    return F.when(text.rlike(CREATED_SHAPE), F.try_to_timestamp(text, F.lit(DOCUMENT_TIME_PATTERN)))


def corrected_time(created: Column, written_at: Column) -> Column:
    """A stored creation time with its real month; null if there is none.

    Only a month that reads like the minutes is doubted.
    """
    months = F.array(*(F.lit(f"{month:02d}") for month in range(12, 0, -1)))
    dates = F.transform(months, lambda month: F.concat(F.substring(created, 1, 5), month, F.substring(created, 8, 12)))
    latest = F.get(F.filter(dates, lambda date: _instant(date) <= written_at), F.lit(0))
    doubted = created.rlike(CREATED_SHAPE) & (F.substring(created, 6, 2) == F.substring(created, 15, 2))
    return F.when(doubted, latest).when(_instant(created).isNotNull(), created)


def records_to_move(cells: DataFrame) -> DataFrame:
    """One record per old row key with its corrected time, its new key, and the reason if it can't be moved.

    Reasons: ``no_name``, ``no_text``, ``no_date`` (missing, or not a real date). A record whose key
    already comes from its content keeps key and time.
    """
    def stored(family: str, qualifier: str) -> Column:
        wanted = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        return F.max_by(F.struct(F.col("cell_value").alias("value"), "version_ts"), F.when(wanted, F.col("version_ts"))).alias(qualifier)

    records = cells.groupBy("row_key").agg(
        stored(PERSONAL_FAMILY, "name"), *(stored(POST_FAMILY, qualifier) for qualifier in ("text", "createdAt", "language")))
    name, text, created = F.col("name.value"), F.col("text.value"), F.col("createdAt.value")
    settled = (F.col("row_key") == content_key(name, created, text)) & _instant(created).isNotNull()
    records = records.withColumn("created", F.when(settled, created).otherwise(corrected_time(created, F.col("createdAt.version_ts"))))
    reason = F.when(name.isNull(), "no_name").when(text.isNull(), "no_text").when(F.col("created").isNull(), "no_date")
    return records.withColumns({"new_key": content_key(name, F.col("created"), text), "reason": reason})


def moved_cells(records: DataFrame, family: str) -> DataFrame:
    """Cells of the new table; all but the name go to ``family``.

    Records that meet under one key have all but their language in common; the language written last stays.
    """
    language = F.when(F.col("language").isNotNull(), F.struct("language.version_ts", "language.value"))
    merged = records.filter("reason is null").groupBy(F.col("new_key").alias("row_key")).agg(
        F.max("name.value").alias("name"), F.max("text.value").alias("text"), F.max("created").alias("created"),
        F.max(language)["value"].alias("language"),
        F.max(F.greatest("name.version_ts", "text.version_ts", "createdAt.version_ts", "language.version_ts")).alias("version_ts"))
    cells = F.array(cell(PERSONAL_FAMILY, "name", F.col("name")), cell(family, "text", F.col("text")),
                    cell(family, "createdAt", F.col("created")), cell(family, "language", F.col("language")))
    return merged.select("row_key", "version_ts", F.inline(cells)).filter(F.col("cell_value").isNotNull())

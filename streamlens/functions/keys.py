"""Content-derived keys for documents and cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "\u001f"


def content_key(user: Column, created_text: Column, text: Column) -> Column:
    """Lower-case hex SHA-256 of user, createdAt text and text joined by U+001F.

    Rewriting the same post yields the same key, so sinks keyed on it are
    idempotent.
    """
    sep = F.lit(KEY_SEPARATOR)
    return F.sha2(F.concat(user, sep, created_text, sep, text), 256)

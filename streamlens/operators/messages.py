"""Routing raw messages: decode once, keep one row per message, split by kind.

Every message is identified by (topic, partition_id, msg_offset); rows that
repeat those coordinates are redeliveries of one message. Decoding runs before
de-duplication so that the shuffle on the coordinates carries the few decoded
columns rather than the full JSON text, and every later per-message step stays
partitioned on the coordinates without another exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.messages import (
    CONTROL_MEMBER, KIND_CONTROL, KIND_POST, KIND_REJECT, checked_members, decode_status, further_columns, message_kind, status_columns,
)
from streamlens.schemas import MESSAGE_COORDINATES, POST_COLUMNS


def decode_messages(raw: DataFrame, control: str = CONTROL_MEMBER, dedupe: bool = True, further: Sequence[str] = ()) -> DataFrame:
    """One row per message with its kind and decoded status fields.

    Output: coordinates, received_at, value, kind, reason (reject reason or
    null), status_id, deleted_id (the status that a delete notice names), user, text,
    created_at, language, tags (lower-cased hashtags). Columns a
    caller does not select are pruned by the optimizer. With ``dedupe=False`` the
    caller can filter first and drop repeated messages afterwards with ``unique``.
    ``further`` names columns of ``further_columns`` to add.
    """
    carried = [*MESSAGE_COORDINATES, "received_at", "value"]
    parsed = raw.select(*carried, decode_status(F.col("value")).alias("status"))
    decoded = parsed.select(*carried, "status", checked_members(F.col("value"), F.col("status")).alias("m"))
    cols = status_columns(F.col("status"), F.col("m"))
    out = decoded.select(
        *carried,
        message_kind(F.col("value"), F.col("m.has_limit"), cols["reason"], control).alias("kind"),
        *[c.alias(n) for n, c in cols.items()],
        *[further_columns(F.col("status"))[n].alias(n) for n in further],
    )
    out = out.withColumn("reason", F.when(F.col("kind") == KIND_REJECT, F.col("reason")))
    return unique(out) if dedupe else out


def unique(rows: DataFrame) -> DataFrame:
    """One row per message; all copies of a message are equal."""
    return rows.dropDuplicates(MESSAGE_COORDINATES)


def route(messages: DataFrame) -> DataFrame:
    """Coordinates and kind of every message."""
    return messages.select(*MESSAGE_COORDINATES, "kind")


def rejects(messages: DataFrame) -> DataFrame:
    """Messages that are neither posts nor control notices, with the raw value and reason.

    Reasons: ``bad_json`` (not a JSON object), ``missing_field`` (created_at,
    user.name, text or lang absent or null), ``bad_date`` (created_at not a real
    date in the status time form).
    """
    return (messages.filter(F.col("kind") == KIND_REJECT)
            .select(*MESSAGE_COORDINATES, "value", "reason"))


def deleted_statuses(messages: DataFrame) -> DataFrame:
    """The status ids that delete notices name, as ``status_id``."""
    return messages.filter(F.col("deleted_id").isNotNull()).select(F.col("deleted_id").alias("status_id")).distinct()


def controls(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("kind") == KIND_CONTROL)


def posts(messages: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Post records: coordinates, received_at, status_id, user, text, created_at, language."""
    return messages.filter(F.col("kind") == KIND_POST).select(*POST_COLUMNS, *extra)


def kind_counts(messages: DataFrame, late_after: str = "1 hour") -> DataFrame:
    """Messages per arrival hour, topic and kind, with posts delivered late.

    n_late counts posts whose received_at is more than ``late_after`` after
    their creation time.
    """
    late = ((F.col("kind") == KIND_POST)
            & (F.col("received_at") > F.col("created_at") + F.expr(f"INTERVAL {late_after}")))
    return (messages
            .groupBy(F.date_trunc("hour", "received_at").alias("hour_start"), "topic", "kind")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("n_late")))


def first_arrivals(posts_df: DataFrame) -> DataFrame:
    """One row per status id: its first copy by arrival and the number of copies.

    The first copy is the smallest (received_at, topic, partition_id,
    msg_offset). Posts without a status id are left out.
    """
    order = F.struct("received_at", "topic", "partition_id", "msg_offset")
    return (posts_df.filter(F.col("status_id").isNotNull())
            .groupBy("status_id")
            .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n_copies"))
            .select("status_id", "first.topic", "first.partition_id", "first.msg_offset",
                    "first.received_at", "n_copies"))


def withheld_posts(notices: DataFrame) -> DataFrame:
    """Posts withheld per hour according to limit notices (``limit_ms``, ``limit_track``).

    ``limit_track`` counts the posts withheld since the connection opened, so each notice adds
    its rise over the notice before, or all of it where the count fell or there is none before.
    Notices are compared within their hour; only one row per hour meets the hour before.
    """
    def added(track: str, before: str) -> Column:
        return F.col(track) - F.when(F.col(before) <= F.col(track), F.col(before)).otherwise(0)

    order = ["limit_ms", "limit_track"]
    hour = F.date_trunc("hour", F.timestamp_millis("limit_ms")).alias("hour_start")
    rows = notices.filter(F.col("limit_ms").isNotNull() & F.col("limit_track").isNotNull()).select(*order).distinct().select(*order, hour)
    rows = rows.withColumn("before", F.lag("limit_track").over(Window.partitionBy("hour_start").orderBy(*order)))
    hours = rows.groupBy("hour_start").agg(
        F.coalesce(F.sum(F.when(F.col("before").isNotNull(), added("limit_track", "before"))), F.lit(0)).alias("later"),
        F.min_by("limit_track", F.struct(*order)).alias("first"),
        F.max_by("limit_track", F.struct(*order)).alias("last"))
    hours = hours.withColumn("before", F.lag("last").over(Window.orderBy("hour_start")))
    return hours.select("hour_start", (F.col("later") + added("first", "before")).alias("n_withheld"))


def completeness(messages: DataFrame) -> DataFrame:
    """Per hour, the statuses received, by creation time, and those withheld by the source.

    Hours without posts or without notices count zero of them. Repeated messages change nothing.
    """
    received = (messages.filter((F.col("kind") == KIND_POST) & F.col("status_id").isNotNull())
                .groupBy(F.date_trunc("hour", "created_at").alias("hour_start"))
                .agg(F.count_distinct("status_id").alias("n_received")))
    both = received.unionByName(withheld_posts(controls(messages)), allowMissingColumns=True)
    return both.groupBy("hour_start").agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("n_received", "n_withheld")))


def arrival_lag_quantiles(posts_df: DataFrame, levels: Sequence[float] = (0.5, 0.9, 0.99),
                          accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of delivery lag (received_at - created_at, seconds) per topic.

    ``percentile_approx`` merges per-partition sketches, so a topic holding most
    rows is still aggregated map-side; rank error is about 1/accuracy.
    """
    lag = (F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(1e6)
    qs = F.array(*[F.lit(float(q)) for q in levels])
    per_topic = posts_df.groupBy("topic").agg(
        F.percentile_approx(lag, qs, accuracy).alias("values"))
    return per_topic.select("topic", F.posexplode("values").alias("i", "lag_seconds")).select(
        "topic", F.element_at(qs, F.col("i") + 1).alias("q"),
        F.col("lag_seconds").cast("double").alias("lag_seconds"))

"""Decoding of raw message values: JSON status fields, kind and reject reason."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamlens.functions.dates import parse_status_time
from streamlens.functions.text import status_hashtags

KIND_POST = "post"
KIND_CONTROL = "control"
KIND_REJECT = "reject"

CONTROL_MEMBER = "member"      # a non-null top-level "limit" member
CONTROL_SUBSTRING = "substring"  # the text "limit" anywhere in the raw value

ENTITIES = "struct<hashtags:array<struct<text:string>>>"


def decode_status(value: Column) -> Column:
    """Parse a raw value as JSON; null where it isn't JSON.

    The value is parsed as the first of two members of an array, since a parser that reads
    one value would stop at its end and not see what follows. The second is a hash of the value,
    which no value can hold itself. Exploding the one result keeps
    Spark from moving later filters below the parser, which would run it once per member.
    """
    return F.explode(F.array(F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), F.xxhash64(value).cast("string"), F.lit("]")))))


def is_json_object(value: Column, status: Column) -> Column:
    """True when the raw value is one JSON object and nothing else."""
    return F.coalesce(value.rlike(r"^\s*\{") & (_member(status, "$[1]", "bigint") == F.xxhash64(value)), F.lit(False))


def _member(status: Column, path: str, kind: str = "variant") -> Column:
    return F.try_variant_get(status, path, kind)


def string_member(status: Column, name: str) -> Column:
    """A member that is a JSON string; null for any other type."""
    path = f"$[0].{name}"
    return F.when(F.schema_of_variant(_member(status, path)) == "STRING", _member(status, path, "string"))


def _integer_member(status: Column, name: str) -> Column:
    path = f"$[0].{name}"
    return F.when(F.schema_of_variant(_member(status, path)) == "BIGINT", _member(status, path, "bigint"))


def checked_members(value: Column, status: Column) -> Column:
    """The members that decide what kind of message this is, as one exploded struct.

    Like the parsed value, they are worked out once however many later filters use them.
    """
    created_text = string_member(status, "created_at")
    is_object = is_json_object(value, status)
    return F.explode(F.array(F.struct(
        is_object.alias("is_object"),
        (is_object & _given(status, "limit")).alias("has_limit"),
        created_text.isNotNull().alias("dated"),
        parse_status_time(created_text).alias("created_at"),
        *(string_member(status, path).alias(name) for name, path in (("user", "user.name"), ("text", "text"), ("language", "lang"))))))


def status_columns(status: Column, members: Column) -> dict[str, Column]:
    """The decoded columns every message-level operator builds on."""
    present = members["dated"] & members["user"].isNotNull() & members["text"].isNotNull() & members["language"].isNotNull()
    reason = (F.when(~members["is_object"], F.lit("bad_json"))
              .when(~present, F.lit("missing_field"))
              .when(members["created_at"].isNull(), F.lit("bad_date")))
    return {
        "reason": reason,
        "status_id": _integer_member(status, "id"),
        "deleted_id": F.when(members["is_object"], _integer_member(status, "delete.status.id")),
        "user": members["user"],
        "text": members["text"],
        "created_at": members["created_at"],
        "language": members["language"],
        "tags": status_hashtags(_member(status, "$[0].entities", ENTITIES), members["text"]),
    }


def _whole_number(status: Column, name: str) -> Column:
    """A member that is an integer, written as a number or as a string."""
    text = string_member(status, name)
    return F.coalesce(_integer_member(status, name), F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint")))


def further_columns(status: Column) -> dict[str, Column]:
    """Members that only some reports need: the author's account and what a limit notice says."""
    return {
        "screen_name": string_member(status, "user.screen_name"),
        "limit_track": _whole_number(status, "limit.track"),
        "limit_ms": _whole_number(status, "limit.timestamp_ms"),
    }


def _given(status: Column, name: str) -> Column:
    """Whether the object has this member with a value other than null."""
    member = _member(status, f"$[0].{name}")
    return member.isNotNull() & ~F.is_variant_null(member)


def message_kind(value: Column, has_limit: Column, reason: Column,
                 control: str = CONTROL_MEMBER) -> Column:
    """post / control / reject for one message.

    ``control="member"`` (default) makes a message a control notice when its
    JSON object has a non-null top-level ``limit``. ``control="substring"``
    reproduces the legacy test: the raw text contains ``limit`` anywhere,
    which also catches posts mentioning "unlimited".
    """
    if control == CONTROL_SUBSTRING:
        is_control = F.coalesce(value.contains("limit"), F.lit(False))
    elif control == CONTROL_MEMBER:
        is_control = has_limit
    else:
        raise ValueError(f"unknown control rule: {control!r}")
    return (F.when(is_control, F.lit(KIND_CONTROL))
            .when(reason.isNull(), F.lit(KIND_POST))
            .otherwise(F.lit(KIND_REJECT)))

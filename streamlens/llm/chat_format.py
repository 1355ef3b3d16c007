"""Bring conversations of any known layout into one chat template, with a loss mask.

The nested field paths of a table are hashed to a fingerprint, and the fingerprint selects
the mapping that turns its rows into canonical turns. Each turn is written as

    <turn ROLE>
    TEXT</turn>

ROLE is URL-encoded. Where a text itself holds ``<turn`` or ``</turn``, a backslash is put
behind the ``<`` (one more if there are some already), so reading back is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"
_END = "</turn>\n"


def fingerprint(paths: Iterable[str]) -> str:
    """Hash of a set of nested field paths; their order doesn't matter."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _turn(role: Column | str, text: Column | str) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(role.alias("role"), (F.col(text) if isinstance(text, str) else text).alias("text"))


def _pair(asked: Column | str, answered: str) -> Column:
    return F.array(_turn("user", asked), _turn("assistant", answered))


def _share_role(name: Column) -> Column:
    return F.when(name == "human", "user").when(name == "gpt", "assistant").otherwise(name)


#: Field paths of each layout and how its row becomes turns. ``None``: one row is one turn.
LAYOUTS: dict[tuple[str, ...], Callable[[], Column] | None] = {
    ("conv_id", "turn", "role", "text"): None,
    ("messages[].role", "messages[].content"): lambda: F.transform("messages", lambda m: _turn(m["role"], m["content"])),
    ("conversations[].from", "conversations[].value"): lambda: F.transform(
        "conversations", lambda m: _turn(_share_role(m["from"]), m["value"])
    ),
    ("prompt", "response"): lambda: _pair("prompt", "response"),
    ("prompt", "completion"): lambda: _pair("prompt", "completion"),
    ("question", "answer"): lambda: _pair("question", "answer"),
    ("instruction", "output"): lambda: _pair("instruction", "output"),
    ("instruction", "input", "output"): lambda: _pair(
        F.concat_ws("\n\n", "instruction", F.when(F.length("input") > 0, F.col("input"))), "output"
    ),
}
_KNOWN_PATHS = {path for paths in LAYOUTS for path in paths}
_BY_FINGERPRINT = {fingerprint(paths): made for paths, made in LAYOUTS.items()}


def field_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """Paths of all leaves of a schema: ``a.b`` for fields, ``a[]`` for elements."""
    if isinstance(kind, T.StructType):
        start = f"{prefix}." if prefix else ""
        return [path for f in kind.fields for path in field_paths(f.dataType, start + f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return [prefix]


def canonical_turns(table: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``id_col`` and ``turns`` (array of role and text) of every conversation.

    Columns that no layout knows are ignored; a table whose known columns fit no layout
    raises ValueError. Null roles and texts are empty. Where one row is one turn, rows of a
    conversation are ordered by turn number, then role and text; repeated rows stay.
    """
    paths = [path for path in field_paths(table.schema) if path in _KNOWN_PATHS and (path != "conv_id" or "turn" in table.columns)]
    if fingerprint(paths) not in _BY_FINGERPRINT:
        raise ValueError(f"no chat layout has the fields {sorted(paths)}")
    made = _BY_FINGERPRINT[fingerprint(paths)]
    if made:
        found = table.select(id_col, made().cast(TURNS).alias("turns"))
    else:
        rows = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
        found = table.groupBy(id_col).agg(F.transform(rows, lambda r: _turn(r["role"], r["text"])).alias("turns"))
    filled = F.transform(F.coalesce("turns", F.expr(f"cast(array() as {TURNS})")), lambda t: _turn(_text(t["role"]), _text(t["text"])))
    return found.select(id_col, filled.alias("turns"))


def _text(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", r"<$1")


def format_chats(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` to the result of ``canonical_turns``.

    ``loss_spans`` holds start and length, in characters of ``formatted``, of each assistant
    text. A conversation without turns gives an empty text and no spans.
    """
    parts = F.transform(
        "turns",
        lambda t: F.struct(F.concat(F.lit("<turn "), F.url_encode(t["role"]), F.lit(">\n")).alias("head"), escaped(t["text"]).alias("body"), (t["role"] == "assistant").alias("loss")),
    )
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))

    def step(acc: Column, part: Column) -> Column:
        at, size = acc["at"] + F.length(part["head"]), F.length(part["body"])
        span = F.array(F.struct(at.alias("start"), size.alias("length")))
        return F.struct((at + size + len(_END)).alias("at"), F.when(part["loss"], F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(_END))), "")
    return conversations.withColumn("parts", parts).select(
        id_col, text.alias("formatted"), F.aggregate("parts", start, step, lambda acc: acc["spans"]).alias("loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted text, as they were before formatting."""
    parts = F.split(formatted, _END)
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda p: _turn(F.url_decode(F.regexp_extract(p, r"^<turn ([^>]*)>\n", 1)), unescaped(F.regexp_replace(p, r"^<turn [^>]*>\n", ""))),
    )


def read_loss_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"])))


def chat_digests(table: DataFrame) -> DataFrame:
    """Format every conversation, read the result back, and reduce it to counts and digests."""
    turns, losses = read_turns(F.col("formatted")), read_loss_texts(F.col("formatted"), F.col("loss_spans"))
    read = format_chats(canonical_turns(table)).select("conv_id", "formatted", turns.alias("turns"), F.array_join(losses, "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )

"""Token counts that follow edits without encoding the text again.

A document is cut into segments at white space, and a tree over them holds the characters
and tokens of every range. ``segment_table`` encodes every text once and returns the trees as a
table to be stored; ``edit_segments`` takes that table through a round of edits, and its result
through the next. An edit encodes only the words it touches, up to the white space
around them, and corrects the sums on the way to the root.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.tables import written
from streamlens.llm.token_files import word_encoder

#: Least characters of a segment.
SEGMENT = 512
_BREAK = re.compile(r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
_SPACES = " \t\n\x0b\x0c\r"

#: A stored tree: its segments, and the characters and tokens below every node.
TREE = "struct<texts:array<string>,chars:array<bigint>,tokens:array<bigint>>"
_TREE = pa.struct([("texts", pa.list_(pa.string())), ("chars", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64()))])
_COUNTS = ("n_tokens", "n_edits", "n_tokens_edited", "n_chars_encoded")

#: Start, end (in characters of the original text) and new text.
Edit = tuple[int, int, str]


class TokenTree:
    """Segments of one text with sums of characters and tokens over them.

    Node ``i`` has the children ``2i`` and ``2i + 1``; the segments are the last level, filled
    up with empty ones to a power of two. Each segment but the last ends in white space, so no
    word crosses two of them.
    """

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count = count
        cuts = [0]
        while cut := _BREAK.search(text, cuts[-1] + SEGMENT):
            cuts.append(cut.start())
        self.segments = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]
        self.leaves = 1 << (len(cuts) - 1).bit_length()
        self.segments += [""] * (self.leaves - len(cuts))
        self.chars = [0] * self.leaves + [len(s) for s in self.segments]
        self.tokens = [0] * self.leaves + [count(s) if s else 0 for s in self.segments]
        for node in range(self.leaves - 1, 0, -1):
            self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
            self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]
        self.encoded_chars = 0

    @classmethod
    def stored(cls, tree: dict[str, list], count: Callable[[str], int]) -> TokenTree:
        """The tree that ``state`` gave; nothing is encoded."""
        self = cls.__new__(cls)
        self.count, self.encoded_chars, self.leaves = count, 0, len(tree["texts"])
        self.segments, self.chars, self.tokens = tree["texts"], tree["chars"], tree["tokens"]
        return self

    def state(self) -> dict[str, list]:
        return {"texts": self.segments, "chars": self.chars, "tokens": self.tokens}

    def _find(self, place: int) -> tuple[int, int]:
        """Segment that holds the character at ``place``, and where in it; the end of the text is in the last."""
        node = 1
        while node < self.leaves:
            node *= 2
            if place >= self.chars[node] and self.chars[node + 1]:
                place -= self.chars[node]
                node += 1
        return node - self.leaves, place

    def _set(self, segment: int, text: str, tokens: int) -> None:
        node = segment + self.leaves
        chars, tokens = len(text) - self.chars[node], tokens - self.tokens[node]
        self.segments[segment] = text
        while node:
            self.chars[node] += chars
            self.tokens[node] += tokens
            node //= 2

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to ``end`` of the present text."""
        first, a = self._find(start)
        last, b = self._find(end)
        text = "".join(self.segments[first : last + 1])
        b += sum(map(len, self.segments[first:last]))
        left = a
        while left and text[left - 1] not in _SPACES:
            left -= 1
        right = b
        while right < len(text) and text[right] not in _SPACES:
            right += 1
        old, changed = text[left:right], text[left:a] + new + text[b:right]
        self.encoded_chars += len(old) + len(changed)
        tokens = sum(self.tokens[self.leaves + first : self.leaves + last + 1]) + self.count(changed) - self.count(old)
        for segment in range(first + 1, last + 1):
            self._set(segment, "", 0)
        self._set(first, text[:left] + changed + text[right:], tokens)

    def text(self) -> str:
        return "".join(self.segments)


def masks(patterns: dict[str, str]) -> Callable[[str], list[Edit]]:
    """Edits that put the name of a pattern, in brackets, in place of each match."""

    def edits(text: str) -> list[Edit]:
        return [(*m.span(), f"[{name}]") for name, pattern in patterns.items() for m in re.finditer(pattern, text)]

    return edits


def segment_table(docs: DataFrame, tokenizer_file: str, *, text_col: str = "text") -> DataFrame:
    """Each text encoded once, as a tree of counted segments in the column ``segments``, which replaces the text.

    The tokenizer must drop white space and never merge across it. A null text is empty and has
    no tokens. All rows and other columns stay; a column named ``segments`` is replaced.
    """
    rows = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "segments")), F.col(text_col).cast("string").alias("segments"))
    schema = rows.withColumn("segments", F.lit(None).cast(TREE)).schema

    def segmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer_file)
        for batch in batches:
            trees = [TokenTree(text.as_py() or "", count).state() for text in batch.column("segments")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(trees, _TREE)], names=batch.schema.names)

    return rows.mapInArrow(segmented, schema)


def edit_segments(table: DataFrame, edits_of: Callable[[str], list[Edit]], tokenizer_file: str) -> DataFrame:
    """Apply a round of edits to a segment table, encoding only what they touch.

    The result is a segment table again, ready for the next round, with the counts of this one:
    ``n_tokens`` before the edits, ``n_edits``, ``n_tokens_edited`` and ``n_chars_encoded`` (the
    characters that the edits had encoded). ``edits_of`` gives the edits of a text in any
    order; one that begins before the end of an earlier one is left out. All rows and other
    columns stay; those with the names of the counts are replaced.
    """
    rows = table.select(*(F.col(f"`{c}`") for c in table.columns if c not in (*_COUNTS, "segments")), "segments")
    schema = rows.select("*", *(F.lit(0).cast("bigint").alias(n) for n in _COUNTS)).schema

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer_file)
        for batch in batches:
            trees, counts = [], []
            for stored in batch.column("segments"):
                tree = TokenTree.stored(stored.as_py(), count)
                before, chosen = tree.tokens[1], separate(edits_of(tree.text()))
                for start, end, new in reversed(chosen):
                    tree.edit(start, end, new)
                trees.append(tree.state())
                counts.append((before, len(chosen), tree.tokens[1], tree.encoded_chars))
            new = [pa.array([row[i] for row in counts], pa.int64()) for i in range(len(_COUNTS))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(trees, _TREE), *new], names=[*batch.schema.names, *_COUNTS])

    return rows.mapInArrow(edited, schema)


def segments_text() -> Column:
    """The text that a row of a segment table stands for."""
    return F.array_join("segments.texts", "")


def recount(docs: DataFrame, edits_of: Callable[[str], list[Edit]], tokenizer_file: str, *, text_col: str = "text") -> DataFrame:
    """Store the segment table of ``docs`` and apply one round of edits to it (see ``edit_segments``)."""
    table = written(docs.sparkSession, segment_table(docs, tokenizer_file, text_col=text_col), "segments")
    return edit_segments(table, edits_of, tokenizer_file)


def _counter(tokenizer_file: str) -> Callable[[str], int]:
    encoder = word_encoder(tokenizer_file)
    return lambda text: len(encoder.encode(text))


def separate(edits: list[Edit]) -> list[Edit]:
    """Edits in order, without those that begin before the end of an earlier one."""
    chosen: list[Edit] = []
    for edit in sorted(edits):
        if not chosen or edit[0] >= chosen[-1][1]:
            chosen.append(edit)
    return chosen

"""Find benchmark passages inside training documents.

All windows of the benchmark texts go into one Aho-Corasick automaton over word
numbers; each document is scanned once, and the hits are mapped back to character
offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of a benchmark text that must follow each other in a document to count.
WINDOW_WORDS = 13
#: A document is contaminated when at least one in this many of its words is hit.
HIT_SHARE = 20
#: Benchmark text held in one automaton; a larger benchmark is scanned in several blocks.
BLOCK_CHARS = 4_000_000

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_ASCII_LOWER = {c: c + 32 for c in range(65, 91)}
#: Bytes that end a word become spaces; every byte of a non-ASCII character belongs to a word.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)

HITS = "array<struct<first_word:int,end_word:int,start:int,end:int,item_ids:array<string>>>"


def words_of(text: str | None) -> list[bytes]:
    """Normalised words: ASCII letters in lower case, digits and non-ASCII characters."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class WindowScanner:
    """Aho-Corasick automaton over the word windows of benchmark items."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for start in range(max(1, len(ids) - window + 1) if ids else 0):
                windows.setdefault(tuple(ids[start : start + window]), set()).add(item_id)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for ids, owners in windows.items():
            self.automaton.add_word(ids, (len(ids), owners))
        if windows:
            self.automaton.make_automaton()
        self.shortest = min(map(len, windows), default=0)

    def hits(self, words: list[bytes]) -> list[tuple[int, int, set[str]]]:
        """Maximal hit runs as (first word, end word, items whose windows lie in it)."""
        if not self.shortest or len(words) < self.shortest:
            return []
        number = self.numbers.get
        ids = np.array([number(w, 0) for w in words])
        # An unknown word takes the automaton back to its root, so only runs of known words can hold a window.
        bounds = np.concatenate([[-1], np.flatnonzero(ids == 0), [len(ids)]])
        found = [
            (start + end + 1 - size, start + end + 1, owners)
            for k in np.flatnonzero(np.diff(bounds) > self.shortest)
            for start in [int(bounds[k]) + 1]
            for end, (size, owners) in self.automaton.iter(tuple(ids[start : bounds[k + 1]].tolist()))
        ]
        runs: list[tuple[int, int, set[str]]] = []
        for first, end, owners in sorted(found, key=lambda hit: hit[:2]):
            if runs and first <= runs[-1][1]:
                runs[-1] = (runs[-1][0], max(end, runs[-1][1]), runs[-1][2] | owners)
            else:
                runs.append((first, end, set(owners)))
        return runs


def _item_blocks(benchmark: DataFrame, text_col: str, id_col: str, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("item_text")).where(
        "item is not null and item_text is not null"
    )
    chars = items.agg(F.coalesce(F.sum(F.length("item_text")), F.lit(0))).first()[0]
    blocks = max(1, -(-chars // block_chars))
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item", "item_text"), F.lit(blocks)) == block)
        yield [(row.item, row.item_text) for row in part.collect()]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    item_text_col: str = "text",
    item_id_col: str = "item_id",
    window: int = WINDOW_WORDS,
    hit_share: int = HIT_SHARE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hits`` and ``contaminated`` to every row of ``docs``.

    A window is ``window`` consecutive words of an item; an item with fewer words is one
    window. ``hits`` lists maximal runs of hit words with their word and character
    offsets in the original text and the items found in them. A row is contaminated when
    ``n_hit > 0`` and ``hit_share * n_hit >= n_words``.

    Null and empty texts have no words and are clean. Items without id or words are
    ignored; repeated items count once. Rows, repeated ones too, and all other columns
    stay as they are; columns with the names of the new ones are replaced. The benchmark
    is read in blocks of about ``block_chars`` characters, so a task never holds more.
    """
    new = ("n_words", "hits")
    kept = [c for c in docs.columns if c not in (*new, "n_hit", "contaminated")]
    context = docs.sparkSession.sparkContext
    scanned = docs.select(*kept, F.lit(0).cast("bigint").alias("n_words"), F.expr(f"cast(array() as {HITS})").alias("hits"))
    for items in _item_blocks(benchmark, item_text_col, item_id_col, block_chars):
        scanned = scanned.mapInArrow(_scan(context.broadcast(items), text_col, window), scanned.schema)
    n_hit = _union_size(F.col("hits"))
    return scanned.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * hit_share >= F.col("n_words"))
    )


def _union_size(hits: Column) -> Column:
    """Words under sorted runs that may overlap when they come from different blocks."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        F.array_sort(hits),
        start,
        lambda acc, hit: F.struct(
            (acc["n"] + F.greatest(F.lit(0), hit["end_word"] - F.greatest(hit["first_word"], acc["end"]))).alias("n"),
            F.greatest(acc["end"], hit["end_word"]).alias("end"),
        ),
        lambda acc: acc["n"],
    )


def _scan(items, text_col: str, window: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WindowScanner(items.value, window)
        for batch in batches:
            names = batch.schema.names
            counts, hits = [], []
            for value, earlier in zip(batch.column(text_col), batch.column("hits"), strict=True):
                text = value.as_py() or ""
                words = words_of(text)
                counts.append(len(words))
                runs = scanner.hits(words)
                spans = [m.span() for m in WORD.finditer(text.translate(_ASCII_LOWER))] if runs else []
                hits.append(list(chain(earlier.as_py(), (
                    {"first_word": a, "end_word": b, "start": spans[a][0], "end": spans[b - 1][1], "item_ids": sorted(owners)}
                    for a, b, owners in runs
                ))))
            columns = [batch.column(name) for name in names]
            columns[names.index("n_words")] = pa.array(counts, pa.int64())
            columns[names.index("hits")] = pa.array(hits, batch.schema.field("hits").type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return scan


def items_found(hits: Column) -> Column:
    """Sorted ids of the items with a window in the document."""
    return F.array_sort(F.array_distinct(F.flatten(F.transform(hits, lambda hit: hit["item_ids"]))))

"""Remove passages that an earlier document already has, keeping the first copy.

A byte goes when it lies in a string of ``min_bytes`` that also starts in a document with a
smaller id. Such strings are brought together without shuffling every position:

1. The least hash of the 24-byte strings in a window is its anchor. Equal windows have equal
   anchors, so only anchors found in several different texts matter.
2. The windows around those anchors are sorted by their ``min_bytes`` bytes. Equal ones are
   neighbours then, and the smallest id of each group tells which others have an earlier copy.
   How much longer a match is doesn't matter, as the next windows match too.
3. The windows with a match in an earlier document are merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.words import mixed, texts_as_bytes

MIN_BYTES = 50
#: Bytes of an anchor: three words of eight.
ANCHOR = 24
#: Bytes of text handled at once within a document; less than 2**20.
CHUNK = 1_000_000
#: Bytes of input text for each task that compares anchors or windows.
TASK_BYTES = 24_000_000
#: Parts of such a task in which windows are sorted, one after the other.
WINDOW_PARTS = 12
_KEY = np.uint64((1 << 40) - 1)


def _words(data: bytes, kind: str) -> np.ndarray:
    """A view of the eight bytes from every position on, as numbers."""
    return np.ndarray(max(0, len(data) - 7), kind, data, 0, (1,))


def anchors(data: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first window and end window (exclusive) of each anchor of a text.

    Every window (``min_bytes`` from one position on) belongs to exactly one anchor: the
    leftmost of those with the least hash.
    """
    parts = []
    for at in range(0, len(data) - min_bytes + 1, CHUNK):
        words = _words(data[at : at + CHUNK + min_bytes - 1], "<u8").astype(np.uint64)
        n = len(words) - 16
        hashes = mixed(words[:n] * np.uint64(0x9E3779B97F4A7C15) + words[8 : n + 8] * np.uint64(0xC2B2AE3D27D4EB4F) + words[16:] * np.uint64(0x165667B19E3779F9))
        # The place in the low bits makes the leftmost of equal hashes the least.
        least = (hashes & ~np.uint64(0xFFFFF)) | np.arange(n, dtype=np.uint64)
        width, left = 1, min_bytes - ANCHOR + 1
        while width < left:
            step = min(width, left - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        place = (least & np.uint64(0xFFFFF)).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1])
        parts.append((hashes[place[first]], first + at, np.append(first[1:], len(place)) + at))
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def earlier_matches(data: bytes, starts: np.ndarray, docs: np.ndarray, min_bytes: int) -> np.ndarray:
    """Whether the ``min_bytes`` from each start on also start in a document with a smaller id."""
    words = _words(data, ">u8")
    offsets = [*range(0, min_bytes - 7, 8), *([min_bytes - 8] if min_bytes % 8 else [])]
    keys = [words[starts + offset].astype(np.uint64) for offset in offsets]
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        own = key[order]
        new[1:] |= own[1:] != own[:-1]
    classes = np.flatnonzero(new)
    found = np.zeros(len(order), bool)
    if len(order):
        earliest = np.minimum.reduceat(docs[order], classes)
        found[order] = docs[order] > np.repeat(earliest, np.diff(np.append(classes, len(order))))
    return found


def _pack(*arrays: np.ndarray) -> bytes:
    data = [np.ascontiguousarray(a).tobytes() for a in arrays]
    return zstandard.compress(b"".join([np.array(list(map(len, data)), "<u4").tobytes(), *data]), 1)


def _unpack(packed: bytes, *kinds: str) -> list[np.ndarray]:
    data = zstandard.decompress(packed)
    ends = 4 * len(kinds) + np.cumsum([0, *np.frombuffer(data, "<u4", len(kinds))], dtype=np.int64)
    return [np.frombuffer(data[a:b], kind) for kind, a, b in zip(kinds, ends[:-1], ends[1:], strict=True)]


def _by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of each bucket, in their order."""
    order = np.argsort(buckets, kind="stable")
    cuts = np.flatnonzero(np.diff(buckets[order])) + 1
    for rows in np.split(order, cuts) if len(order) else []:
        yield int(buckets[rows[0]]), rows


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)


_PACKED = "bucket int, data binary"


def _batch(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(*c) for c in columns], names=names.split())


def repeated_spans(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """``doc_id, data, removed``: the UTF-8 bytes of every text and the spans to remove.

    ``removed`` lists maximal byte spans (start, end) in order. Spans are judged on the input,
    not on what is left, and matches never cross documents. Null texts are empty, and texts
    shorter than ``min_bytes`` (at least 40) stay whole. Rows with the same id count as one
    document's texts: none is earlier than the other, and the spans found in any are removed
    from each; ids should be unique. Rows without id stay whole. Other columns are not read.
    """
    if min_bytes < 40:
        raise ValueError("min_bytes must be at least 40")
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("data"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("data")), F.lit(0))).first()[0]
    buckets = max(1, -(-size // TASK_BYTES))

    known = rows.where("doc_id is not null")
    met = known.mapInArrow(_anchor_rows(min_bytes, buckets), _PACKED).repartition(buckets, "bucket").mapInArrow(_shared_anchors, "id bigint, key bigint")
    shared = met.groupBy(F.col("id").alias("doc_id")).agg(F.collect_list("key").alias("keys"))
    windows = known.join(shared, "doc_id").mapInArrow(_window_rows(min_bytes, WINDOW_PARTS * buckets), _PACKED)
    spans = windows.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(_matched_windows(min_bytes), "id bigint, span bigint")

    digests = known.where(F.octet_length("data") >= min_bytes).select("doc_id", F.md5("data").alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    copies = digests.join(firsts, "digest").where("first < doc_id").select(F.col("doc_id").alias("id"), F.lit(None).cast("bigint").alias("span"))
    found = spans.union(copies).groupBy(F.col("id").alias("doc_id")).agg(F.collect_list("span").alias("spans"), F.bool_or(F.isnull("span")).alias("copy"))
    result = "doc_id bigint, data binary, removed array<struct<start:int,end:int>>"
    nameless = rows.where("doc_id is null").withColumn("removed", F.expr(f"cast(array() as {result.split()[-1]})"))
    return known.join(found, "doc_id", "left").mapInArrow(_merged, result).union(nameless)


def _anchor_rows(min_bytes: int, buckets: int):
    """Anchors of many texts, packed by bucket: 40 bits of each hash, and per text its id, digest and number."""

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(texts_as_bytes(batch.column("data")))
            found = [np.unique(anchors(text, min_bytes)[0]) for text in texts]
            ids = batch.column("doc_id").to_numpy()
            digests = np.array([xxhash.xxh3_64_intdigest(text) for text in texts], np.uint64)
            hashes = np.concatenate([np.zeros(0, np.uint64), *found])
            owner = np.repeat(np.arange(len(found)), list(map(len, found)))
            for bucket, own in _by_bucket(_bucket_of(hashes, buckets)):
                docs, counts = np.unique(owner[own], return_counts=True)
                keys = (hashes[own] & _KEY).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
                data = _pack(ids[docs], digests[docs], counts.astype("<u4"), keys)
                yield _batch("bucket data", ([bucket], pa.int32()), ([data], pa.binary()))

    return anchor_rows


def _key_values(packed: np.ndarray) -> np.ndarray:
    """Numbers of five bytes each."""
    wide = np.zeros((len(packed) // 5, 8), np.uint8)
    wide[:, :5] = packed.reshape(-1, 5)
    return wide.view("<u8")[:, 0]


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document, its anchors that some other text has too. Of equal texts, only the first counts."""
    parts = []
    for batch in batches:
        for data in batch.column("data"):
            ids, digests, counts, keys = _unpack(data.as_py(), "<i8", "<u8", "<u4", "u1")
            parts.append((np.repeat(ids, counts), np.repeat(digests, counts), _key_values(keys)))
    if not parts:
        return
    ids, digests, keys = (np.concatenate(column) for column in zip(*parts, strict=True))
    del parts
    order = np.lexsort((ids, digests, keys))
    ids, digests, keys = ids[order], digests[order], keys[order]
    same_key = keys[1:] == keys[:-1]
    first = np.concatenate([[True], ~(same_key & (digests[1:] == digests[:-1]))])
    ids, keys = ids[first], keys[first]
    same_key = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
    shared = same_key[1:] | same_key[:-1]
    yield from _sliced("id key", ids[shared], keys[shared].view(np.int64))


def _sliced(names: str, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(columns[0]), 100_000):
        yield _batch(names, *((column[at : at + 100_000], pa.int64()) for column in columns))


def _window_rows(min_bytes: int, buckets: int):
    """Text under the windows of shared anchors, packed by the bucket of the anchor, equal pieces once."""

    def window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4000):
                yield from packed(batch.slice(at, 4000))

    def packed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts, ids, columns = [], batch.column("doc_id").to_numpy(), []
        for row, (text, keys) in enumerate(zip(texts_as_bytes(batch.column("data")), batch.column("keys"), strict=True)):
            hashes, first, end = anchors(text, min_bytes)
            shared = np.isin(hashes & _KEY, keys.values.to_numpy().view(np.uint64))
            columns.append((np.full(int(shared.sum()), row), hashes[shared], first[shared], end[shared]))
            texts.append(text)
        row, hashes, first, end = (np.concatenate(column) for column in zip(*columns, strict=True))
        for bucket, own in _by_bucket(_bucket_of(hashes, buckets)):
            pieces = [texts[r][a : b + min_bytes - 1] for r, a, b in zip(row[own].tolist(), first[own].tolist(), end[own].tolist(), strict=True)]
            texts_of: dict[bytes, int] = {}
            number = np.array([texts_of.setdefault(piece, len(texts_of)) for piece in pieces], "<u4")
            lengths = np.array(list(map(len, texts_of)), "<u2")
            data = _pack(ids[row[own]], first[own].astype("<u4"), number, lengths, np.frombuffer(b"".join(texts_of), np.uint8))
            yield _batch("bucket data", ([bucket], pa.int32()), ([data], pa.binary()))

    return window_rows


def _matched_windows(min_bytes: int):
    """Byte spans of each document that an earlier document has too."""

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((bucket, data.as_py()) for batch in batches for bucket, data in zip(batch.column("bucket").to_pylist(), batch.column("data"), strict=True))
        for _, own in groupby(rows, itemgetter(0)):
            yield from spans_of(data for _, data in own)

    def spans_of(packed: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = {}
        parts = []
        for data in packed:
            ids, first, number, lengths, text = _unpack(data, "<i8", "<u4", "<u4", "<u2", "u1")
            ends, joined = np.cumsum(lengths, dtype=np.int64).tolist(), text.tobytes()
            known = [numbers.setdefault(joined[a:b], len(numbers)) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
            parts.append((ids, first.astype(np.int64), np.array(known, np.uint32)[number]))
        ids, first, number = (np.concatenate(column) for column in zip(*parts, strict=True))
        lengths = np.array(list(map(len, numbers)), np.int64)
        earliest = np.full(len(lengths), np.iinfo(np.int64).max)
        np.minimum.at(earliest, number, ids)

        # Within the first owner of a piece, each window is looked up in the pieces of other documents.
        counts = lengths - min_bytes + 1
        piece = np.repeat(np.arange(len(counts)), counts)
        inside = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
        found = earlier_matches(b"".join(numbers), (np.cumsum(lengths) - lengths)[piece] + inside, earliest[piece], min_bytes)
        piece, inside = piece[found], inside[found]
        opens = np.concatenate([[True], (piece[1:] != piece[:-1]) | (inside[1:] != inside[:-1] + 1)])[: len(piece)]
        runs, closes = np.flatnonzero(opens), np.flatnonzero(np.append(opens[1:], True)[: len(piece)])
        run_piece, run_start, run_end = piece[runs], inside[runs], inside[closes] + min_bytes

        # A later owner of the same piece has all of it from the first one.
        later = ids > earliest[number]
        docs, starts, ends = [ids[later]], [first[later]], [first[later] + lengths[number[later]]]
        own = np.flatnonzero(~later)
        low, high = (np.searchsorted(run_piece, number[own], side) for side in ("left", "right"))
        owner = np.repeat(own, high - low)
        run = np.arange(len(owner)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
        docs.append(ids[owner])
        starts.append(first[owner] + run_start[run])
        ends.append(first[owner] + run_end[run])
        yield from _sliced("id span", np.concatenate(docs), np.concatenate(starts) << 32 | np.concatenate(ends))

    return matched


def merged_spans(spans: np.ndarray) -> np.ndarray:
    """Union of (start, end) rows as maximal spans in order."""
    if not len(spans):
        return spans
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    opens = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    at = np.flatnonzero(opens)
    return np.stack([spans[at, 0], reach[np.append(at[1:], len(spans)) - 1]], axis=1)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        removed = []
        for data, spans, copy in zip(*(batch.column(c) for c in ("data", "spans", "copy")), strict=True):
            size = len(data.as_py())
            packed = np.array([size]) if copy.as_py() else spans.values.to_numpy() if spans.is_valid else np.zeros(0, np.int64)
            found = np.stack([packed >> 32, np.minimum(packed & 0xFFFFFFFF, size)], axis=1)
            removed.append([{"start": a, "end": b} for a, b in merged_spans(found).tolist() if a < b])
        yield _batch("doc_id data removed", (batch.column("doc_id"),), (batch.column("data"),), (removed, kind))


def without_spans(found: DataFrame) -> DataFrame:
    """Add ``kept``, the bytes outside the removed spans, to the result of ``repeated_spans``."""
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<binary>)").alias("parts"))
    kept = F.aggregate(
        "removed",
        start,
        lambda acc, s: F.struct(s["end"].alias("at"), F.concat(acc["parts"], F.array(F.substring("data", acc["at"] + 1, s["start"] - acc["at"]))).alias("parts")),
        lambda acc: F.concat(acc["parts"], F.array(F.substring("data", acc["at"] + 1, F.octet_length("data")))),
    )
    return found.withColumn("kept", F.aggregate(kept, F.lit(b""), lambda a, b: F.concat(a, b)))

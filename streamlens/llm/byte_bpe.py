"""Byte-level BPE: encode texts by a file of token ranks, and decode the ids.

The vocabulary is written as a sentencepiece model. Every byte is mapped to a printable
character, a piece's score is its negative rank, and texts are not normalised, so merges come
in the order of the ranks. Texts are split into pre-tokens first; a character outside the
vocabulary stands between them, so one call encodes many, and nothing merges across it.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: How texts are split; no merge crosses a split.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters for the 256 bytes: Latin letters and signs with accents, none of them white space.
BYTE_CHARACTERS = "".join(chr(0x100 + byte) for byte in range(256))
BETWEEN = "␀"
#: A worker forgets the pre-tokens it has met once they and their ids take about this many bytes.
MEMORY_BYTES = 96_000_000
_ENTRY_BYTES = 160
#: Characters of pre-tokens encoded by one call.
CALL_CHARACTERS = 1_000_000
SLICE_ROWS = 250
#: Kinds of pieces and models in the sentencepiece format.
_NORMAL, _UNKNOWN, _BPE = 1, 2, 2


@lru_cache(maxsize=1)
def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file (base64 token, blank, rank on each line) in order of rank."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(None, map(bytes.strip, file)))}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"ranks in {path} don't run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol-buffer message."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def piece_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model with these tokens as pieces 0 to n-1; piece n stands for anything unknown."""
    pieces = [_field(1, token.decode("latin-1").translate(BYTE_CHARACTERS).encode()) + _field(2, -float(rank)) + _field(3, _NORMAL) for rank, token in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, _UNKNOWN))
    trainer = _field(3, _BPE) + _field(40, len(tokens))
    as_it_is = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, as_it_is)


class Splitter:
    """Cuts texts into pre-tokens exactly as tiktoken does.

    ``regex`` and tiktoken know different versions of Unicode, so characters assigned of late may
    be letters to one and not to the other. tiktoken is asked once for each character met, and
    where they differ a plain character of the right kind stands in while the text is split.
    """

    #: A character of each kind that the pattern tells apart: letters, numbers, others, white space.
    KINDS = "a1!\t"

    def __init__(self):
        self.find = regex.compile(PRE_TOKENS).findall
        pairs = [kind.encode() + bytes([byte]) for kind in self.KINDS[:3] for byte in range(256)]
        ranks = {token: rank for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *pairs])}
        self.judge = tiktoken.Encoding("kinds", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self.usual = set(map(chr, range(128)))
        self.stand_ins: dict[int, str] = {}

    def split(self, text: str) -> list[str]:
        if text.isascii() or not (strange := set(text) - self.usual):
            return self.find(text)
        for character in strange:
            if (kind := self._kind(character)) == self._own_kind(character):
                self.usual.add(character)
            else:
                self.stand_ins[ord(character)] = kind
        ends = np.cumsum([0, *map(len, self.find(text.translate(self.stand_ins)))]).tolist()
        return [text[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def _kind(self, character: str) -> str:
        """The kind after which the character goes on the same pre-token, so that their bytes merge."""
        apart = 1 + len(character.encode())
        return next((kind for kind in self.KINDS[:3] if len(self.judge.encode_ordinary(kind + character)) < apart), self.KINDS[3])

    def _own_kind(self, character: str) -> str:
        return next((kind for kind in self.KINDS[:3] if len(self.find(kind + character)) == 1), self.KINDS[3])


class ByteBpe:
    """Encoder and decoder for one list of tokens."""

    def __init__(self, tokens: list[bytes], memory_bytes: int = MEMORY_BYTES):
        self.tokens = tokens
        self.processor = SentencePieceProcessor(model_proto=piece_model(tokens))
        self.split = Splitter().split
        # A pre-token that is itself in the vocabulary is that token, whatever merges would give.
        self.whole = {token: np.array([rank], "<i4").tobytes() for rank, token in enumerate(tokens)}
        self.memory_bytes = memory_bytes
        self.known: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as 32-bit integers."""
        return [np.frombuffer(self._ids(text), "<i4") for text in texts]

    def _ids(self, text: str) -> bytes:
        parts = self.split(text)
        known = self.known
        if missing := [part for part in dict.fromkeys(parts) if part not in known]:
            if self.held > self.memory_bytes:
                known.clear()
                self.held, missing = 0, list(dict.fromkeys(parts))
            self._learn(missing)
        return b"".join(map(known.__getitem__, parts))

    def _learn(self, parts: list[str]) -> None:
        unmet, size = [], 0
        for part in parts:
            data = part.encode()
            if (ids := self.whole.get(data)) is not None:
                self._keep(part, ids)
                continue
            unmet.append((part, data.decode("latin-1").translate(BYTE_CHARACTERS)))
            size += len(data)
            if size > CALL_CHARACTERS:
                self._merge(unmet)
                unmet, size = [], 0
        if unmet:
            self._merge(unmet)

    def _merge(self, parts: list[tuple[str, str]]) -> None:
        ids = np.array(self.processor.encode(BETWEEN.join(mapped for _, mapped in parts)), "<i4")
        ends = np.flatnonzero(ids == len(self.tokens))
        data = ids.tobytes()
        for (part, _), start, end in zip(parts, [0, *(ends + 1).tolist()], [*ends.tolist(), len(ids)], strict=True):
            self._keep(part, data[4 * start : 4 * end])

    def _keep(self, part: str, ids: bytes) -> None:
        self.known[part] = ids
        self.held += _ENTRY_BYTES + 2 * len(part) + len(ids)


def decode(tokens: list[bytes], ids: list[int]) -> bytes:
    """The bytes that ids stand for; they need not be whole characters."""
    return b"".join(map(tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder per worker process, so that later tasks know the pre-tokens of earlier ones."""
    return ByteBpe(read_ranks(path))


def _in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time: ids take more room than the texts they come from."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def encode_texts(docs: DataFrame, ranks_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` of every row of ``docs``.

    A null or empty text has no ids. Strings that name special tokens are ordinary text.
    Repeated rows are encoded like any others; other columns are not read.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks_file)
        for batch in _in_slices(batches):
            ids = bpe.encode([text or "" for text in batch.column("text").to_pylist()])
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encoded, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``data``, the bytes that the ids of each row stand for, to ``doc_id, ids``; null ids are none."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = read_ranks(ranks_file)
        for batch in _in_slices(batches):
            data = [decode(tokens, ids.as_py() or []) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], names=["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id bigint, ids array<int>, data binary")

"""Token ids of a corpus in a compact binary format, in document order.

Ids are cut into blocks of fixed size; each block is transposed into bit planes
(bit 0 of every id, then bit 1, ...), and every plane is compressed with zstandard.
A section holds whole documents and a chunk index, so any part can be read alone.
Sections are rows of a Parquet table: Spark's writers commit them on any store.

Section layout (little endian): ``TPL1``, block size, number of ids and number of
planes as unsigned 32-bit integers, then the byte length of every plane of every
block as unsigned 32-bit integers (the chunk index), then the compressed planes.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress
from operator import not_
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from streamlens.llm.words import LOWER_ASCII

MAGIC = b"TPL1"
#: Ids in one block; a multiple of eight.
BLOCK_IDS = 65_536
#: A section is closed at the first document end after this many ids.
SECTION_IDS = 1_000_000
END_ID = 1
#: A worker forgets words not met lately: those of the last two spans in which new words filled this many bytes stay.
MEMORY_BYTES = 70_000_000
_ENTRY_BYTES = 140
#: Bytes of text whose new words are encoded together.
GROUP_BYTES = 1_000_000
LINE_WORDS = 200
#: ASCII signs that are a piece of their own behind letters; an apostrophe may begin an ending such as 's.
SIGNS = b"""!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"""
#: Texts are range-partitioned so that a task sorts about this many bytes.
TASK_BYTES = 32_000_000

SECTION_SCHEMA = "first_doc bigint, last_doc bigint, doc_ids array<bigint>, doc_sizes array<int>, n_ids bigint, data binary"


def pack_ids(ids: np.ndarray, block_ids: int = BLOCK_IDS, level: int = 3) -> bytes:
    """Encode unsigned 32-bit ids as compressed bit planes with a chunk index."""
    ids = np.ascontiguousarray(ids, "<u4")
    planes = max(1, int(ids.max()).bit_length()) if len(ids) else 0
    compress = zstandard.ZstdCompressor(level=level).compress
    chunks = []
    for start in range(0, len(ids), block_ids):
        block = ids[start : start + block_ids]
        chunks += [compress(np.packbits((block >> np.uint32(p)).astype(np.uint8) & 1).tobytes()) for p in range(planes)]
    header = np.array([block_ids, len(ids), planes, *map(len, chunks)], "<u4")
    return b"".join([MAGIC, header.tobytes(), *chunks])


def unpack_ids(data: bytes, start: int = 0, end: int | None = None) -> np.ndarray:
    """Decode ids ``start`` to ``end``; only the blocks that hold them are decompressed."""
    if data[:4] != MAGIC:
        raise ValueError("not a section of token ids")
    block_ids, n, planes = (int(x) for x in np.frombuffer(data, "<u4", 3, 4))
    end = n if end is None else min(end, n)
    blocks = -(-n // block_ids)
    sizes = np.frombuffer(data, "<u4", blocks * planes, 16)
    at = 16 + 4 * len(sizes) + np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    decompress = zstandard.ZstdDecompressor().decompress
    parts, first = [], start // block_ids
    for block in range(first, -(-end // block_ids) if end > start else first):
        size = min(block_ids, n - block * block_ids)
        ids = np.zeros(size, np.uint32)
        for p in range(planes):
            k = block * planes + p
            bits = np.unpackbits(np.frombuffer(decompress(data[at[k] : at[k + 1]]), np.uint8), count=size)
            ids |= bits.astype(np.uint32) << np.uint32(p)
        parts.append(ids)
    ids = np.concatenate(parts) if parts else np.zeros(0, np.uint32)
    return ids[start - first * block_ids : end - first * block_ids]


class WordEncoder:
    """Token ids of white-space separated words, each different word encoded once while it is remembered.

    Only for tokenizers that ignore ASCII case, drop white space, split letters from other
    characters, and mark the last token of each such piece with ``</w>``.
    """

    def __init__(self, path: str, memory_bytes: int = MEMORY_BYTES):
        self.tokenizer = Tokenizer.from_file(path)
        # Lower-case words of letters need no normalisation and are one piece each.
        self.for_letters = Tokenizer.from_file(path)
        self.for_letters.normalizer = None
        self.for_letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_piece[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.memory_bytes = memory_bytes
        # Words met since the last change of generation, and those of the generation before it.
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.held = 0
        self.letters: set[str] = set()
        self.others: set[str] = set()

    def encode(self, text: str) -> np.ndarray:
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each text; new words are encoded for several texts at once."""
        group, size = [], 0
        for text in texts:
            data = text.encode()
            # Special tokens such as <|endoftext|> are the only strings whose case matters.
            group.append((data if b"<|" in data else data.translate(LOWER_ASCII)).split())
            size += len(data)
            if size > GROUP_BYTES:
                yield from self._encoded(group)
                group, size = [], 0
        yield from self._encoded(group)

    def _encoded(self, group: list[list[bytes]]) -> Iterator[np.ndarray]:
        if self.held > self.memory_bytes:
            self.older, self.known, self.held = self.known, {}, 0
        found = [list(map(self.known.get, words)) for words in group]
        missing = set()
        for words, ids in zip(group, found, strict=True):
            missing.update(compress(words, map(not_, ids)))
        older, known = self.older, self.known
        self._keep({word: older[word] for word in missing if word in older})
        self._learn([word for word in missing if word not in older])
        for words, ids in zip(group, found, strict=True):
            yield np.frombuffer(b"".join([own or known[word] for own, word in zip(ids, words, strict=True)]), "<u4")

    def _keep(self, ids: dict[bytes, bytes]) -> None:
        self.known.update(ids)
        self.held += _ENTRY_BYTES * len(ids) + sum(map(len, ids)) + sum(map(len, ids.values()))

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words; letters with signs behind them are two pieces, and most are met apart as well."""
        letters, signs, others, joint = set(), set(), [], []
        for word in words:
            base = word.rstrip(SIGNS)
            if not base:
                signs.add(word)
            elif not (base.isalpha() or self._only_letters(base.decode())):
                others.append(word)
            else:
                letters.add(base)
                if len(base) < len(word):
                    signs.add(word[len(base) :])
                    joint.append((word, base, word[len(base) :]))
        known = self.known
        letters, others = [w for w in letters if w not in known], others + [w for w in signs if w not in known]
        self._keep(dict(zip(letters, self._by_piece_end([w.decode() for w in letters]), strict=True)))
        self._keep(dict(zip(others, self._by_offset([w.decode() for w in others]), strict=True)))
        self._keep({word: known[base] + known[sign] for word, base, sign in joint})

    def _only_letters(self, text: str) -> bool:
        """Whether the tokenizer splits signs from every character of the text, as it does from letters."""
        if self.letters.issuperset(text):
            return True
        for character in set(text) - self.letters - self.others:
            apart = self._ids(character) + self._ids(".") == self._ids(character + ".")
            (self.letters if apart and character.isalpha() else self.others).add(character)
        return self.letters.issuperset(text)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _by_piece_end(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters only: each ends with the one token that ends a piece."""
        text = " ".join(words)
        if text != text.lower() or not is_normalized("NFC", text):
            plain = [word == word.lower() and is_normalized("NFC", word) for word in words]
            rest = iter(self._by_offset([word for word, is_plain in zip(words, plain, strict=True) if not is_plain]))
            done = iter(self._by_piece_end([word for word, is_plain in zip(words, plain, strict=True) if is_plain]))
            return [next(done if is_plain else rest) for is_plain in plain]
        lines = [" ".join(words[at : at + LINE_WORDS]) for at in range(0, len(words), LINE_WORDS)]
        ids = np.concatenate([np.zeros(0, "<u4"), *(np.array(e.ids, "<u4") for e in self.for_letters.encode_batch_fast(lines, add_special_tokens=False))])
        ends = np.flatnonzero(self.ends_piece[ids]) + 1
        data, ends = ids.tobytes(), [0, *(4 * ends).tolist()]
        return [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def _by_offset(self, words: list[str]) -> list[bytes]:
        """Ids of any words: a token belongs to the word it starts in."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        first = np.cumsum([0, *(len(w) + 1 for w in words)])
        cuts = np.searchsorted(np.array([start for start, _ in found.offsets], np.int64), first)
        return [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process, so that later tasks know the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_ID,
    block_ids: int = BLOCK_IDS,
    section_ids: int = SECTION_IDS,
) -> None:
    """Encode every text, append ``end_id``, and write sections in ascending id order.

    A null text is an empty one: its document is the end id alone. Rows with the same id
    are all written, ordered by text; null ids come first. Other columns are not read.
    An empty table gives a table without sections.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    (
        rows.repartitionByRange(max(1, -(-size // TASK_BYTES)), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(_sections(tokenizer_file, end_id, block_ids, section_ids), SECTION_SCHEMA)
        .write.option("compression", "none")
        .parquet(path)
    )


def _sections(tokenizer_file: str, end_id: int, block_ids: int, section_ids: int):
    def sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        end = np.array([end_id], "<u4")
        schema = pa.schema([
            ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("doc_sizes", pa.list_(pa.int32())), ("n_ids", pa.int64()), ("data", pa.binary()),
        ])
        docs: list[int | None] = []
        sizes: list[int] = []
        parts: list[np.ndarray] = []

        def closed() -> pa.RecordBatch:
            row = [docs[0], docs[-1], docs, sizes, sum(sizes), pack_ids(np.concatenate(parts), block_ids)]
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema, strict=True)], schema=schema)

        total = 0
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id"), encoder.encode_all(text.as_py() or "" for text in batch.column("text")), strict=True):
                docs.append(doc.as_py())
                sizes.append(len(ids) + 1)
                parts += (ids, end)
                total += len(ids) + 1
                if total >= section_ids:
                    yield closed()
                    docs, sizes, parts, total = [], [], [], 0
        if docs:
            yield closed()

    return sections


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: ``doc_id, start, n_tokens, ids`` with ``start`` counted over all documents before."""
    return _decoded(spark, path, "ids array<bigint>", lambda ids: ids.astype(np.int64))


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back and keep only the CRC-32 of each document's ids (``ids_crc32``)."""
    return _decoded(spark, path, "ids_crc32 bigint", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def _decoded(spark: SparkSession, path: str, column: str, made) -> DataFrame:
    sections = spark.read.parquet(path).withColumn("part", F.col("_metadata.file_path")).withColumn("at", F.col("_metadata.row_index"))
    return _with_starts(sections).mapInArrow(_documents(column.split()[0], made), f"doc_id bigint, start bigint, n_tokens bigint, {column}")


def _with_starts(sections: DataFrame) -> DataFrame:
    """First position of each section: one small row per section is ordered, never the ids."""
    order = Window.orderBy(F.col("first_doc").asc_nulls_first(), F.col("last_doc").asc_nulls_first(), "part", "at")
    starts = sections.select("part", "at", (F.sum("n_ids").over(order) - F.col("n_ids")).alias("start"))
    return sections.join(starts, ["part", "at"]).select("doc_ids", "doc_sizes", "data", "start")


def _documents(name: str, made):
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                docs, sizes, data, start = (batch.column(c)[row].as_py() for c in ("doc_ids", "doc_sizes", "data", "start"))
                ids = unpack_ids(data)
                ends = np.cumsum(sizes, dtype=np.int64)
                values = [made(ids[end - size : end]) for end, size in zip(ends, sizes, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(docs, pa.int64()), "start": pa.array(ends - sizes + start, pa.int64()),
                    "n_tokens": pa.array(sizes, pa.int64()), name: pa.array(values),
                })

    return documents

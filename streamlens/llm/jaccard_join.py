"""Near-duplicate texts: exact Jaccard similarity join over word shingles.

Shingles are hashed into groups. Two similar sets differ in few shingles, so at least one
of enough groups is the same in both, and its content is the block key under which they
meet. Within a block an R-tree over group counts finds the pairs worth comparing: the sum
of coordinate minima bounds their overlap. Survivors are compared on their whole texts.

A large block is first tried against one member, and the sets linked so far count as one;
the R-tree then looks only for links between different ones. It first gives each set its most
promising partner where there are many, and then, with those linked too, the pairs that are left. A pair that
shares several blocks is found in one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.tables import written
from streamlens.llm.words import LOWER_ASCII, mixed, shingles, texts_as_bytes, word_hashes
from streamlens.operators.graph import connected_components

WIDTH = 5
#: Least similarity in percent.
PERCENT = 80
#: A point counts shingles in at least this many groups, and in as many as the set has shingles.
#: Differences of two sets then seldom fall into one group, where they would cancel out.
COUNTS = 64
LEAF = 32
#: Members of a block that one task compares with as many others.
TILE = 2048
#: Bits of the filter that texts pass before a shuffle. With more ids than bits, it only lets more texts through.
FILTER_BITS = 1 << 25
#: Sizes of one level differ by this factor at most and share one number of groups.
_LEVEL = 1.5


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text, ASCII letters in lower case."""
    found = np.sort(shingles(word_hashes(text.translate(LOWER_ASCII).split()), width))
    return found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


class Blocks:
    """Block keys under which every pair of sets with the wanted similarity meets."""

    def __init__(self, percent: int):
        self.percent = percent
        starts = [1]
        while starts[-1] < 1 << 40:
            starts.append(int(starts[-1] * _LEVEL) + 1)
        self.starts = np.array(starts)

    def _difference(self, size: int) -> int:
        """Most shingles that are in one only of a set of ``size`` and a similar set."""
        total = size + 100 * size // self.percent
        return total * (100 - self.percent) // (100 + self.percent)

    def keys(self, found: np.ndarray) -> np.ndarray:
        size, own = len(found), int(np.searchsorted(self.starts, len(found), "right")) - 1
        needed = self._difference(size) + 1
        if needed == 1:
            return found[:0]  # similar means equal
        largest = int(np.searchsorted(self.starts, 100 * size // self.percent, "right")) - 1  # level of the largest similar set
        return np.concatenate([self._level_keys(found, level, needed) for level in range(own, largest + 1)])

    def _level_keys(self, found: np.ndarray, level: int, needed: int) -> np.ndarray:
        """Contents of the first ``needed`` groups that aren't empty, or of all groups if there are fewer."""
        most = self._difference(int(self.starts[level + 1])) + 1
        groups = most + most // 16 + 4
        group = ((found >> np.uint64(24)) % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        filled, first = np.unique(group[order], return_index=True)
        content = np.zeros(groups, np.uint64)
        content[filled] = np.add.reduceat(found[order], first)
        chosen = filled[:needed] if len(filled) >= needed else np.arange(groups)
        return mixed(content[chosen] + mixed(np.uint64(level << 32) + chosen.astype(np.uint64)))


def point(found: np.ndarray) -> bytes:
    """Number of shingles in each group, after a byte that says how many bits a number takes: 4 or, rarely, 8.

    The number of groups is a power of two.
    """
    groups = max(COUNTS, 1 << (len(found) - 1).bit_length())
    counts = np.bincount((found & np.uint64(groups - 1)).astype(np.int64), minlength=groups).astype(np.uint8)
    return b"\x08" + counts.tobytes() if counts.max() > 15 else b"\x04" + (counts[::2] | counts[1::2] << 4).tobytes()


def _counts(value: bytes) -> np.ndarray:
    data = np.frombuffer(value, np.uint8, offset=1)
    return data if value[0] == 8 else np.stack([data & 15, data >> 4], axis=1).ravel()


def points(values: list[bytes]) -> np.ndarray:
    """Counts of points as rows; larger ones are folded, so that all have the groups of the smallest."""
    counts = list(map(_counts, values))
    groups = min(map(len, counts), default=COUNTS)
    return np.stack([c if len(c) == groups else c.reshape(-1, groups).sum(axis=0, dtype=np.uint8) for c in counts])


def summed_minima(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Bounds of the overlaps of sets: sums of coordinate minima of every point in ``one`` with every point in ``two``.

    A minimum is the number of levels that both counts reach, so a matrix product for each level adds them up.
    """
    highest = min(one.max(initial=0), two.max(initial=0))
    total = np.zeros((len(one), len(two)), np.float32)
    for level in range(1, int(highest) + 1):
        total += (one >= level).astype(np.float32) @ (two >= level).astype(np.float32).T
    return total


class CountTree:
    """R-tree over count vectors: boxes of ``LEAF`` points, cut along their widest coordinates."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, labels: np.ndarray, percent: int):
        self.counts, self.sizes, self.labels, self.percent = counts, sizes, labels, percent
        self.leaves = self._cut(np.arange(len(counts)))
        self.tops = [counts[leaf].max(axis=0) for leaf in self.leaves]
        self.least = [sizes[leaf].min() for leaf in self.leaves]
        self.only = [labels[leaf[0]] if (labels[leaf] == labels[leaf[0]]).all() else None for leaf in self.leaves]

    def _cut(self, rows: np.ndarray) -> list[np.ndarray]:
        if len(rows) <= LEAF:
            return [rows]
        own = self.counts[rows]
        widest = np.argmax(own.max(axis=0) - own.min(axis=0))
        rows = rows[np.argsort(own[:, widest], kind="stable")]
        return self._cut(rows[: len(rows) // 2]) + self._cut(rows[len(rows) // 2 :])

    def search(self, counts: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs (query, point) with different labels whose summed minima allow the similarity, and these as shares of both sizes."""
        queries, found, shares = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0)]
        for leaf, top, least, only in zip(self.leaves, self.tops, self.least, self.only, strict=True):
            alive = may_be_similar(summed_minima(counts, top[None])[:, 0], sizes, least, self.percent)
            if only is not None:
                alive &= labels != only
            rows = np.flatnonzero(alive)
            if not len(rows):
                continue
            minima = summed_minima(counts[rows], self.counts[leaf])
            alive = may_be_similar(minima, sizes[rows, None], self.sizes[leaf], self.percent) & (labels[rows, None] != self.labels[leaf])
            q, p = np.nonzero(alive)
            queries.append(rows[q])
            found.append(leaf[p])
            shares.append(minima[q, p] / (sizes[rows[q]] + self.sizes[leaf[p]]))
        return np.concatenate(queries), np.concatenate(found), np.concatenate(shares)


def may_be_similar(overlap, size, other, percent: int):
    """Whether sets of these sizes are similar if they share ``overlap`` shingles."""
    return (100 + percent) * overlap.astype(np.int64) >= percent * (size + other)


def similar_documents(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, percent: int = PERCENT
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    A text's set holds its distinct shingles of ``width`` words; a text with fewer words has
    one shingle, an empty or null one has none and is linked with nothing. Texts are linked
    when their sets have a Jaccard similarity of ``percent`` or more, and the component is
    named after the smallest id that links lead to. Repeated rows are linked
    like any copies; different texts must have different ids. Other columns are not read; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    features = written(spark, rows.mapInArrow(_features(width), _FEATURES), "shingle-sets")
    sets = features.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_doc"))

    keys = rows.mapInArrow(_block_keys(width, percent), "set_id bigint, key bigint")
    members = keys.repartition("key").sortWithinPartitions("key", "set_id").mapInArrow(_shared_blocks, "set_id bigint, key bigint, pivot bigint")
    members = written(spark, members, "shingle-blocks")
    # Written, so that Spark knows how few these are before it shuffles any text to join them.
    in_blocks = written(spark, members.select("set_id").distinct().join(sets, "set_id"), "shingle-members")
    likely = _likely(rows, in_blocks.select("first_doc"))
    texts = likely.join(in_blocks, likely.doc_id == in_blocks.first_doc).select("set_id", "text")
    texts = written(spark, texts, "shingle-texts")
    shapes = written(spark, texts.mapInArrow(_points(width), "set_id bigint, n_shingles bigint, point binary").dropDuplicates(["set_id"]), "shingle-points")

    tried = written(spark, _surviving(members.where("set_id != pivot").select("set_id", F.col("pivot").alias("other")).distinct(), shapes, percent), "shingle-pivots")
    links = written(spark, _verified(tried, texts, width, percent), "shingle-links")
    for nearest in (True, False):
        tiles = _open_tiles(members, _labels(links), shapes)
        found = written(spark, tiles.mapInArrow(_tree_pairs(percent, nearest), "set_id bigint, other bigint, unfinished bigint"), "shingle-pairs")
        others = found.select("set_id", "other").join(tried, ["set_id", "other"], "left_anti")
        links = links.union(written(spark, _verified(others, texts, width, percent), "shingle-links"))
        tried = tried.union(others)
        members = members.join(found.select(F.col("unfinished").alias("key")).distinct(), "key", "left_semi")

    named = sets.join(_labels(links), "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    names = named.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    components = named.join(names, "label").select("set_id", "component_id")
    return features.join(components, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _likely(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is among ``ids``, and few others.

    The ids are marked in bitmaps of ``FILTER_BITS`` bits in all, which are small enough to broadcast
    whatever the number of ids. So texts that nobody asks for are dropped where they are read.
    """

    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))

    marks = ids.select(F.bitmap_bucket_number(place(ids.columns[0])).alias("bucket"), F.bitmap_bit_position(place(ids.columns[0])).alias("bit"))
    bitmaps = marks.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bit = F.bitmap_bit_position(place("doc_id"))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    marked = (F.bitmap_bucket_number(place("doc_id")) == F.col("bucket")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    return rows.join(F.broadcast(bitmaps), marked).select(*rows.columns)


def _open_tiles(members: DataFrame, labels: DataFrame, shapes: DataFrame) -> DataFrame:
    """Members of the blocks that hold several labels, for each pair of tiles together.

    ``keys`` lists such blocks of a set that come before this one: a pair is found in the first block that both are in.
    """
    labelled = members.drop("pivot").join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    # Similar texts share many groups, so most blocks have the members of another: one of these is enough.
    alike = [F.bit_xor(F.xxhash64("set_id", F.lit(i))).alias(f"sum_{i}") for i in range(2)]
    open_blocks = (
        labelled.groupBy("key")
        .agg(F.count("*").alias("size"), F.min("label").alias("a"), F.max("label").alias("b"), *alike)
        .where("a < b")
        .groupBy("size", "sum_0", "sum_1")
        .agg(F.min("key").alias("key"))
        .select("key", "size")
    )
    opened = written(members.sparkSession, labelled.join(open_blocks, "key"), "shingle-open")
    shapes = shapes.join(opened.groupBy("set_id").agg(F.collect_list("key").alias("keys")), "set_id")
    tiles = F.ceil(F.col("size") / TILE)
    tile = F.pmod(F.xxhash64("set_id"), tiles)
    return (
        opened.withColumns({"tiles": tiles, "tile": tile})
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("key", F.least("tile", "with").alias("left"), F.greatest("tile", "with").alias("right"), "tile", "set_id", "label")
        .join(shapes, "set_id")
        .withColumn("keys", F.filter("keys", lambda k: k < F.col("key")))
        .repartition("key", "left", "right")
        .sortWithinPartitions("key", "left", "right")
    )


_FEATURES = "doc_id bigint, n_shingles bigint, set_id bigint"


def set_id(found: np.ndarray) -> int | None:
    """Number of a set, the same wherever it is met; none for the empty set."""
    return int(mixed(mixed(found).sum(keepdims=True) + np.uint64(len(found)))[0].astype(np.int64)) if len(found) else None


def _features(width: int):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [(len(found), set_id(found)) for text in texts_as_bytes(batch.column("text")) for found in [shingle_set(text, width)]]
            sizes, ids = zip(*values, strict=True) if values else ([], [])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())], names=["doc_id", "n_shingles", "set_id"])

    return features


def _points(width: int):
    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, width) for text in texts_as_bytes(batch.column("text"))]
            columns = [batch.column("set_id"), pa.array(map(len, sets), pa.int64()), pa.array(map(point, sets), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["set_id", "n_shingles", "point"])

    return shapes


def _block_keys(width: int, percent: int):
    """One row per set and block key; copies met in one task give theirs once."""

    def block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, met = Blocks(percent), set()
        for batch in batches:
            keys = {}
            for text in texts_as_bytes(batch.column("text")):
                found = shingle_set(text, width)
                if len(found) and (number := set_id(found)) not in met:
                    met.add(number)
                    keys[number] = blocks.keys(found).view(np.int64)
            if keys:
                owners = np.repeat(np.array(list(keys)), list(map(len, keys.values())))
                yield from _slices(owners, np.concatenate(list(keys.values())), names=["set_id", "key"])

    return block_keys


def _slices(*columns: np.ndarray, names: list[str]) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(columns[0]), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(c[at : at + 100_000]) for c in columns], names=names)


def _shared_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the blocks that hold several sets, each with the block's first set as pivot.

    Rows come sorted by key and set; a block of any size passes through without being held.
    """
    key = pivot = last = None
    shown = False  # whether the pivot's own row has gone out
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, sets = (batch.column(c).to_numpy() for c in ("key", "set_id"))
        starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
        block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(keys))))
        pivots, goes_on = sets[starts], key is not None and keys[0] == key
        repeated = np.concatenate([[goes_on and sets[0] == last], (keys[1:] == keys[:-1]) & (sets[1:] == sets[:-1])])
        if goes_on:
            pivots = np.concatenate([[pivot], pivots[1:]])
        others = np.flatnonzero((sets != pivots[block]) & ~repeated)
        opened = np.unique(block[others])
        if goes_on and shown:
            opened = opened[opened > 0]
        yield from _slices(
            np.concatenate([pivots[opened], sets[others]]),
            np.concatenate([keys[starts[opened]], keys[others]]),
            np.concatenate([pivots[opened], pivots[block[others]]]),
            names=["set_id", "key", "pivot"],
        )
        in_last = len(others) > 0 and block[others[-1]] == block[-1]
        shown = in_last or (shown and goes_on and len(starts) == 1)
        key, pivot, last = keys[-1], pivots[-1], sets[-1]


def _with_both(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join the values of both sets of a pair; those of the second get ``other_`` names."""
    names = [c for c in values.columns if c != "set_id"]
    second = values.select(F.col("set_id").alias("other"), *(F.col(c).alias(f"other_{c}") for c in names))
    return pairs.join(values, "set_id").join(second, "other")


def _surviving(pairs: DataFrame, shapes: DataFrame, percent: int) -> DataFrame:
    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = (points([one.as_py(), two.as_py()]) for one, two in zip(batch.column("point"), batch.column("other_point"), strict=True))
            overlaps = np.fromiter((pair.min(axis=0).sum() for pair in pairs), np.int64, batch.num_rows)
            alive = may_be_similar(overlaps, batch.column("n_shingles").to_numpy(), batch.column("other_n_shingles").to_numpy(), percent)
            yield batch.select(["set_id", "other"]).filter(pa.array(alive))

    return _with_both(pairs, shapes).mapInArrow(bounded, "set_id bigint, other bigint")


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, second = None, None
        for batch in batches:
            alive = []
            for other, text, other_text in zip(*(batch.column(c) for c in ("other", "text", "other_text")), strict=True):
                if other != last:
                    last, second = other, shingle_set(other_text.as_py().encode(), width)
                first = shingle_set(text.as_py().encode(), width)
                both = np.concatenate([first, second])
                both.sort(kind="stable")
                overlap = np.count_nonzero(both[1:] == both[:-1])
                alive.append(100 * overlap >= percent * (len(both) - overlap))
            yield batch.select(["set_id", "other"]).filter(pa.array(alive, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("set_id", "other")).alias("set_id")).distinct()
    return _with_both(pairs, texts.join(wanted, "set_id", "left_semi")).mapInArrow(verified, "set_id bigint, other bigint")


def _labels(links: DataFrame) -> DataFrame:
    return connected_components(links, "set_id", "other").select(F.col("node").alias("set_id"), F.col("cluster").alias("label"))


def _tree_pairs(percent: int, nearest: bool):
    """Pairs that may be similar, each from one block; with ``nearest`` at most the best one of each set in a tile.

    Where that leaves out pairs, ``unfinished`` names the block.
    """
    columns = ("tile", "set_id", "label", "n_shingles")

    def pairs_of(block: pa.Table, diagonal: bool) -> pa.RecordBatch:
        tile, ids, labels, sizes = (block.column(c).to_numpy() for c in columns)
        counts = points(block.column("point").to_pylist())
        one = np.flatnonzero(tile == tile[0])
        two = one if diagonal else np.flatnonzero(tile != tile[0])
        tree = CountTree(counts[one], sizes[one], labels[one], percent)
        q, p, shares = tree.search(counts[two], sizes[two], labels[two])
        q, p = two[q], one[p]
        key = block.column("key")[0].as_py()
        earlier = list(map(frozenset, block.column("keys").to_pylist())) if len(q) else []
        here = np.fromiter((earlier[a].isdisjoint(earlier[b]) for a, b in zip(q.tolist(), p.tolist(), strict=True)), bool, len(q))
        keep = np.flatnonzero(here & (ids[q] > ids[p]) if diagonal else here)
        met = len(keep)
        if nearest and met > len(ids):
            keep = keep[np.argsort(-shares[keep], kind="stable")]
            keep = keep[np.union1d(*(np.unique(ends[keep], return_index=True)[1] for ends in (q, p)))]
        a, b = ids[q[keep]], ids[p[keep]]
        unfinished = pa.array([key if len(keep) < met else None] * len(keep), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b)), unfinished], names=["set_id", "other", "unfinished"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            rows = pa.Table.from_batches(held)
            yield from closed(rows.slice(0, cut := _last_start(rows)))
            held = rows.slice(cut).combine_chunks().to_batches()
        if held:
            yield from closed(pa.Table.from_batches(held))

    def closed(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        starts = np.append(_starts(rows), rows.num_rows)
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            block = rows.slice(a, b - a)
            yield pairs_of(block, block.column("left")[0] == block.column("right")[0])

    return pairs


def _starts(rows: pa.Table) -> np.ndarray:
    """Row numbers at which another (block, tile, tile) begins."""
    if not rows.num_rows:
        return np.zeros(0, np.int64)
    ids = np.stack([rows.column(c).to_numpy() for c in ("key", "left", "right")])
    return np.concatenate([[0], np.flatnonzero((ids[:, 1:] != ids[:, :-1]).any(axis=0)) + 1])


def _last_start(rows: pa.Table) -> int:
    return int(_starts(rows)[-1]) if rows.num_rows else 0

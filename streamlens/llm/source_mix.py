"""Mix sources to target weights, in fixed-length blocks of words.

The texts of a source, in id order, form one stream that is cut into blocks. All slots of
the mix are numbered, and pseudorandom permutations of whole numbers say which source and
which of its blocks a slot takes. The source counts of a shard are thus multinomial draws
under the condition that all shards together meet the targets exactly, and every slot is
known from its number alone: a lost task draws the same again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.tables import written

#: Weights of the sources in ascending order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a share of all words.
MIX_SHARE = 1.5
#: Most times that a source may be used.
MAX_PASSES = 2.0
BLOCK_WORDS = 128
#: Blocks in one shard of the mix, on average.
SHARD_BLOCKS = 4096
#: Parts into which every source is cut to number its words; fixed, so that reruns agree.
PARTS = 1024
#: Slots numbered from one row.
RUN = 100_000

_WORD = r"[^\x20\x09-\x0D]+"
#: A word with the white space behind it; the first one also has what stands before it.
_PIECE = r"(?:^[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
#: A prime that does not divide n steps through all of 0..n-1 before it repeats.
_PRIMES = (1_073_741_789, 1_073_741_783)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], mix_share: float, max_passes: float) -> DataFrame:
    """Add ``source_no`` and ``target``, the words to take, to one row per source.

    ``sizes`` has ``source`` and ``source_size``. No target exceeds ``max_passes`` times the
    source; what is cut off goes to the other sources by weight. Taken in order of size for
    each unit of weight, the cut sources come first, so running sums find all of them.
    """
    everything, by_name = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    numbered = sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    total = F.sum("source_size").over(everything) * mix_share
    left = F.col("total") - F.coalesce(F.sum("cap").over(by_need), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_need), F.lit(0.0))
    cut, cap, own = F.col("cut"), F.col("cap"), F.col("weight")
    level = (F.col("total") - F.sum(F.when(cut, cap).otherwise(0.0)).over(everything)) / F.sum(F.when(~cut, own)).over(everything)
    return (
        numbered.withColumns({"weight": weight, "cap": F.col("source_size") * F.lit(float(max_passes)), "total": total})
        .withColumn("cut", own * left >= cap * weight_left)
        .withColumn("target", F.when(cut, cap).otherwise(F.least(cap, own * level)))
        .select("source", "source_no", "source_size", "target")
    )


def plan_mix(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    mix_share: float = MIX_SHARE,
    max_passes: float = MAX_PASSES,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """Decide which words of which document the mix takes, and where they go.

    Returns the documents (``doc_id, source, text_hash, size, source_size, target, row_no``)
    and the shards of the mix, written as lists of the pieces to take from them (``row_no, shard,
    slot, pass, first_word, n_words``; the first word counts from 0 within the document). Every shard
    stands in one file, in the order of its slots. A block is never taken more than
    ``max_passes`` times, rounded up. A null or empty text has no words and gives no piece; a null source is a
    source of its own and comes last. Repeated rows are documents of their own. An empty
    table gives empty results. Other columns are not read.
    """
    spark = docs.sparkSession
    text = F.col(text_col)
    words = F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), F.xxhash64(text).alias("text_hash"), words.alias("size")
    )
    rows = written(spark, rows, "mix-sizes").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"), F.count("*").alias("part_rows"))
    sizes = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    blocks = F.ceil(F.col("source_size") / block_words)
    sources = written(
        spark,
        source_targets(sizes, weights, mix_share, max_passes)
        .withColumn("blocks", blocks)
        .withColumn("slots", F.least(F.ceil(blocks * max_passes), F.coalesce(F.round(blocks * F.try_divide("target", "source_size")), F.lit(0))).cast("bigint")),
        "mix-sources",
    )

    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        F.col("source").alias("s"), F.col("part").alias("p"), *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("part_size", "part_rows"))
    )
    inside = Window.partitionBy("source", "part").orderBy("doc_id", "text_hash", "size")
    numbered = (
        rows.withColumns({"start": F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"), "nth": F.row_number().over(inside)})
        .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
        .withColumns({"start": F.col("start") + F.col("part_size"), "nth": F.col("nth") + F.col("part_rows")})
        .drop("s", "p", "part_size", "part_rows", "part")
        .join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .withColumn("row_no", F.struct("source_no", "nth"))
    )

    spans = F.when(F.col("size") > 0, F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}")))
    pieces = numbered.select("row_no", "source_no", "start", "size", F.explode(spans).alias("block"))
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    pieces = pieces.withColumns({"first_word": first - F.col("start"), "n_words": end - first}).drop("start", "size")
    taken = pieces.join(_slots(sources, shard_blocks, seed).hint("merge"), ["source_no", "block"]).select("row_no", "shard", "slot", "pass", "first_word", "n_words")
    shards = written(spark, taken.repartition("shard").sortWithinPartitions("shard", "slot", "row_no"), "mix-shards")
    return numbered.select("doc_id", "source", "text_hash", "size", "source_size", "target", "row_no"), shards


def _slots(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """One row per slot of the mix: its shard, its place there, and the block it takes."""
    shards = F.greatest(F.lit(1), F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_blocks))
    runs = (
        sources.withColumn("shards", shards)
        .where("slots > 0")
        .select("source_no", "blocks", "slots", "shards", F.explode(F.sequence(F.lit(0), F.col("slots") - 1, F.lit(RUN))).alias("run"))
        .repartition("source_no", "run")
    )
    n = F.col("blocks")
    wide = "decimal(19,0)"  # the product below may need more than 64 bits
    prime = F.when(n % _PRIMES[0] != 0, _PRIMES[0]).otherwise(_PRIMES[1])
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_no"), n)
    draw = F.xxhash64(F.lit(seed + 1), "source_no", "turn")
    return runs.withColumn("turn", F.explode(F.sequence(F.col("run"), F.least(F.col("run") + RUN, F.col("slots")) - 1))).select(
        "source_no",
        (((F.col("turn") % n).cast(wide) * prime.cast("decimal(10,0)") + offset) % n.cast(wide)).cast("bigint").alias("block"),
        F.expr("turn div blocks").alias("pass"),
        F.pmod(draw, F.col("shards")).alias("shard"),
        draw.alias("slot"),
    )


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """Per document: ``doc_id, source, size, source_size, target`` and ``taken``, repeats counted."""
    rows, pieces = plan_mix(docs, **options)
    taken = pieces.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
    return rows.join(taken, "row_no", "left").select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix as documents: each pass over a document gives a row for every unbroken run of words it takes.

    All columns of ``docs`` are kept; only the text is cut to the run, with its own white
    space, and never joined across words left out. A document taken twice is there twice,
    one not taken is absent. Of rows with equal id, source and text, one gives the other columns.
    """
    rows, pieces = plan_mix(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options)
    keys = ["_id", "_source", "_hash"]
    passes = pieces.groupBy("row_no", "pass").agg(F.array_sort(F.collect_list(F.struct("first_word", "n_words"))).alias("_taken"))
    plan = rows.join(passes, "row_no").select(
        F.col("doc_id").alias("_id"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"), F.col("text_hash").alias("_hash"), F.col("size").alias("_size"), _unbroken("_taken").alias("_runs")
    )
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    texts = docs.select("*", F.col(id_col).alias("_id"), source.alias("_source"), F.xxhash64(text_col).alias("_hash")).dropDuplicates(keys)
    pieces_of_text = F.array(F.regexp_extract_all(F.col(text_col), F.lit(_PIECE), F.lit(0)))  # bound by the outer transform, so found once
    cut = F.transform(pieces_of_text, lambda found: F.transform("_runs", lambda run: F.array_join(F.slice(found, run["first"] + 1, run["end"] - run["first"]), "")))
    whole = F.col("_runs")[0]["end"] - F.col("_runs")[0]["first"] == F.col("_size")
    mixed = texts.join(plan, keys).withColumn("_text", F.explode(F.when(whole, F.array(text_col)).otherwise(cut[0])))
    return mixed.select(*(F.col("_text").alias(c) if c == text_col else F.col(c) for c in docs.columns))


def _unbroken(taken: str) -> Column:
    """Runs (``first, end``) of words that follow each other, from pieces in their order."""

    def end(piece: Column) -> Column:
        return piece["first_word"] + piece["n_words"]

    firsts = F.filter(taken, lambda piece, i: (i == 0) | (end(F.get(taken, i - 1)) != piece["first_word"]))
    lasts = F.filter(taken, lambda piece, i: (i == F.size(taken) - 1) | (F.get(taken, i + 1)["first_word"] != end(piece)))
    return F.zip_with(firsts, lasts, lambda a, b: F.struct(a["first_word"].cast("int").alias("first"), end(b).cast("int").alias("end")))

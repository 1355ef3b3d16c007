"""Slots of a mix that is far larger than any test table."""

from pyspark.sql import functions as F
from streamlens.llm.source_mix import _slots, plan_mix


def test_blocks_of_a_source_with_twenty_billion(spark):
    blocks = 20_000_000_000
    sources = spark.createDataFrame([(0, blocks, 150_000), (1, 7, 14)], "source_no int, blocks bigint, slots bigint")
    slots = _slots(sources, shard_blocks=1000, seed=17)
    large = slots.where("source_no = 0").agg(F.count_distinct("block"), F.min("block"), F.max("block"), F.count_distinct("shard")).first()
    assert large[0] == 150_000
    assert 0 <= large[1] and blocks * 0.9 < large[2] < blocks
    assert large[3] == 151
    assert sorted(r.block for r in slots.where("source_no = 1").collect()) == sorted([*range(7)] * 2)


def test_source_counts_of_a_shard_follow_the_mix(spark):
    sources = spark.createDataFrame([(0, 90_000, 60_000), (1, 90_000, 30_000)], "source_no int, blocks bigint, slots bigint")
    shards = _slots(sources, shard_blocks=3000, seed=5).groupBy("shard").agg(F.count("*").alias("n"), F.sum("source_no").alias("ones")).collect()
    assert len(shards) == 30
    # Five standard deviations of a binomial draw with chance one third.
    assert all(abs(s.ones - s.n / 3) < 5 * (s.n * 2 / 9) ** 0.5 for s in shards)


def test_every_shard_is_written_whole_and_in_order(spark):
    docs = spark.range(300).selectExpr("id as doc_id", "repeat('word ', cast(id % 50 as int)) as text", "if(id % 3 = 0, 'a', 'b') as source")
    rows, shards = plan_mix(docs, block_words=8, shard_blocks=20)
    files = {}
    for row in shards.select("*", "_metadata.file_path", "_metadata.row_index").orderBy("file_path", "row_index").collect():
        files.setdefault(row.shard, []).append(row)
    assert len(files) > 20
    for shard in files.values():
        assert len({row.file_path for row in shard}) == 1
        assert [row.slot for row in shard] == sorted(row.slot for row in shard)
        assert shard[-1].row_index - shard[0].row_index == len(shard) - 1
    total = sum(row.source_size for row in rows.select("source", "source_size").distinct().collect())
    assert abs(sum(row.n_words for shard in files.values() for row in shard) - 1.5 * total) <= 16

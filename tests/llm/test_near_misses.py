"""The Jaccard join on groups whose members are just short of similar."""

import random

import numpy as np
import pyarrow as pa
from streamlens.llm import jaccard_join
from streamlens.llm.jaccard_join import point, points, shingle_set, similar_documents, summed_minima


def test_summed_minima_bound_every_overlap():
    rng = np.random.default_rng(1)
    for _ in range(200):
        pool = rng.integers(0, 1 << 63, rng.integers(1, 900), dtype=np.uint64)
        sets = [np.unique(rng.choice(pool, rng.integers(1, len(pool) + 1))) for _ in range(4)]
        counts = points([point(found) for found in sets])
        bounds = summed_minima(counts[:2], counts[2:])
        for i, one in enumerate(sets[:2]):
            for j, two in enumerate(sets[2:]):
                assert len(np.intersect1d(one, two)) <= bounds[i, j] <= min(len(one), len(two))


def test_groups_around_the_threshold_equal_all_pairs(spark):
    # Made-up words: copies of one text, each with a few words of its own, so that similarities lie around 0.9.
    rnd = random.Random(2)
    words = [f"w{rnd.randrange(10**6)}" for _ in range(300)]
    rows = []
    for doc in range(150):
        own = list(words)
        for place in rnd.sample(range(300), rnd.choice([2, 5, 6, 7])):
            own[place] = f"x{doc}-{place}"
        rows.append((doc, " ".join(own)))
    sets = [set(shingle_set(text.encode(), 3).tolist()) for _, text in rows]
    group = list(range(len(rows)))
    links = 0
    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            if 100 * len(one & two) >= 90 * len(one | two):
                links += 1
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    assert 0 < links < 5000
    found = similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), width=3, percent=90)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def crowded_blocks(n_sets, n_blocks):
    """The same ``n_sets`` sets, each alike and under its own label, in every block."""
    found = np.arange(1, 200, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    rows = [
        {"key": key, "left": 0, "right": 0, "tile": 0, "set_id": i, "label": i, "n_shingles": len(found), "point": point(found), "keys": list(range(key))}
        for key in range(n_blocks)
        for i in range(n_sets)
    ]
    return pa.Table.from_pylist(rows).to_batches(max_chunksize=70)


def test_a_pair_in_several_blocks_is_found_once():
    pairs = pa.Table.from_batches(jaccard_join._tree_pairs(90, False)(iter(crowded_blocks(40, 5)))).to_pylist()
    assert sorted((r["set_id"], r["other"]) for r in pairs) == [(a, b) for a in range(40) for b in range(a)]


def test_a_crowded_block_gives_each_set_one_partner_first():
    pairs = pa.Table.from_batches(jaccard_join._tree_pairs(90, True)(iter(crowded_blocks(100, 3)))).to_pylist()
    assert {i for r in pairs for i in (r["set_id"], r["other"])} == set(range(100))
    assert len(pairs) <= 200 and {r["unfinished"] for r in pairs} == {0}


def test_texts_that_nobody_asks_for_are_dropped_before_a_shuffle(spark):
    rows = spark.range(-5000, 5000).selectExpr("id as doc_id", "string(id) as text")
    wanted = rows.where("doc_id % 50 = 0").selectExpr("doc_id as first_doc")
    kept = {r.doc_id for r in jaccard_join._likely(rows, wanted).collect()}
    assert {i for i in range(-5000, 5000) if i % 50 == 0} <= kept
    assert len(kept) < 210

"""Periodic runs against a plain search over all periods."""

import random

import numpy as np
from streamlens.llm.word_runs import find_word_runs, periodic_runs, run_digests
from streamlens.llm.words import word_hashes


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start, length = at - period, end - at + period
            part = words[start:end]
            if length >= max(24, 3 * period) and not any(part[p:] == part[:-p] for p in range(1, period)):
                found.append((start, length, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_those_of_a_plain_search():
    rnd, met = random.Random(6), 0
    for _ in range(600):
        words = [str(rnd.randrange(rnd.choice([1, 2, 3, 40]))) for _ in range(rnd.randint(0, 220))]
        for _ in range(rnd.randint(0, 3) if len(words) > 5 else 0):
            start = rnd.randrange(len(words))
            period = rnd.randint(1, max(1, (len(words) - start) // rnd.randint(2, 6)))
            for i in range(start, rnd.randint(start, len(words))):
                words[i] = words[start + (i - start) % period]
        expected = plain_runs(words)
        met += len(expected)
        assert sorted(periodic_runs(word_hashes([w.encode() for w in words])), key=lambda run: (run[0], run[2])) == expected
    assert met > 200


def test_one_word_a_hundred_thousand_times():
    words = word_hashes([b"no"] * 100_000)
    assert list(periodic_runs(words)) == [(0, 100_000, 1)]
    assert not list(periodic_runs(np.arange(100_000, dtype=np.uint64)))


def test_repeats_are_dropped_and_odd_rows_kept(spark):
    rows = [(1, "go " + "a b c\n" * 9 + "end", "x"), (2, None, "x"), (2, "", None), (3, "a " * 23, "x"), (3, "a " * 24, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    got = sorted((r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in find_word_runs(docs).collect())
    assert got == [(1, [(1, 27, 3)], "go a b c end"), (2, [], ""), (2, [], ""), (3, [], " ".join("a" * 23)), (3, [(0, 24, 1)], "a")]
    assert find_word_runs(docs.limit(0)).count() == 0


def test_the_most_repetitive_run_is_reported(spark):
    text = "x y " * 12 + "end " + "u v w " * 12 + "stop " + "p q " * 18
    row = run_digests(spark.createDataFrame([(1, text), (2, "none")], "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert row[0][1:6] == (3, 62, 36, 2, 18_000)
    assert row[1][1:6] == (0, None, None, None, None)

"""Find stretches of words that repeat with a period, and drop the repeats.

Words are read in order. An earlier occurrence at distance ``lag`` opens a diagonal, which
grows by one for each further word that equals the word ``lag`` before it. A diagonal that
ends is a run if it is long enough, and is given out at once.

Which earlier occurrences count keeps the diagonals few. A word is looked up together with the
words behind it, and only its latest earlier occurrence opens a diagonal. For a run of smallest
period ``p`` and windows longer than ``p``, that occurrence is ``p`` words back: a nearer one
would give the run a smaller period. Windows of 16, 32, 64, ... words thus find periods below
16, from 16, from 32, ..., and every run is long enough to hold such a window and its copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.words import mixed, texts_as_bytes, word_hashes

#: Words in the shortest run, and repetitions of its period in the least repetitive one.
MIN_WORDS = 24
MIN_PERIODS = 3
#: Words of the shortest window looked up. A run has this many words that equal those a period earlier.
WINDOW = 16
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def openings(words: np.ndarray) -> dict[int, list[int]]:
    """Lags to open by word number: of each window's latest earlier copy, if its size fits the lag."""
    found: dict[int, list[int]] = {}
    windows, size, shortest_lag = words, 1, 1
    while size < WINDOW:
        windows, size = _doubled(windows, size), 2 * size
    while len(windows) > 1 and MIN_PERIODS * shortest_lag <= len(words):
        order = np.argsort(windows, kind="stable")
        again = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
        if not len(again):
            break  # a longer window can't be there twice either
        at, lags = order[again + 1], order[again + 1] - order[again]
        fits = (lags >= shortest_lag) & (lags < size)
        for i, lag in zip(at[fits].tolist(), lags[fits].tolist(), strict=True):
            found.setdefault(i, []).append(lag)
        windows, size, shortest_lag = _doubled(windows, size), 2 * size, size
    return found


def _doubled(windows: np.ndarray, size: int) -> np.ndarray:
    """Hashes of windows of twice the size."""
    return mixed(windows[:-size] * _FACTOR + windows[size:]) if len(windows) > size else windows[:0]


def periodic_runs(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs ``(start, length, period)`` of a sequence of word hashes, in the order in which they end."""
    if not (opened := openings(words)):
        return
    values = words.tolist()
    active: dict[int, int] = {}  # length of the match so far, by lag
    places = sorted(opened)
    following = dict(zip(places, [*places[1:], len(values)], strict=True))
    for place in places:
        for lag in opened[place]:
            active.setdefault(lag, 0)
        at = place
        while active and at < following[place]:
            word = values[at]
            for lag in [lag for lag in active if values[at - lag] != word]:
                yield from _closed(at, lag, active.pop(lag))
            for lag in active:
                active[lag] += 1
            at += 1
    for lag, matched in active.items():
        yield from _closed(len(values), lag, matched)


def _closed(end: int, lag: int, matched: int) -> Iterator[tuple[int, int, int]]:
    length = matched + lag
    if length >= max(MIN_WORDS, MIN_PERIODS * lag):
        yield end - length, length, lag


def without_repeats(n_words: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Whether each word stays: of every run only the first period does, unless another run drops it."""
    stays = np.ones(n_words, bool)
    for start, length, period in runs:
        stays[start + period : start + length] = False
    return stays


def find_word_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, runs, collapsed`` of every row of ``docs``.

    Words are what stands between ASCII white space, compared with case. ``runs`` lists start
    (word number from 0), length and period of every maximal run by start, then period, and
    ``collapsed`` holds the words left, joined by single spaces. A null or empty text has no runs and
    collapses to an empty one. Each row is judged alone; other columns are not read.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, left = [], []
            for text in texts_as_bytes(batch.column("text")):
                words = text.split()
                own = sorted(periodic_runs(word_hashes(words)), key=lambda run: (run[0], run[2])) if len(words) >= MIN_WORDS else []
                if own:
                    words = [words[i] for i in np.flatnonzero(without_repeats(len(words), own)).tolist()]
                runs.append([{"start": start, "length": length, "period": period} for start, length, period in own])
                left.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, _RUNS), pa.array(left, pa.string())], names=["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(found, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the most repetitive one, and checksums.

    Of runs with equal exponent (length by period) the first counts, then the one of the shortest period.
    ``runs_sha256`` is taken of ``start,length,period`` lines, ``collapsed_sha256`` of the text without repeats.
    """
    found = find_word_runs(docs)
    top = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"].cast("string"), run["length"].cast("string"), run["period"].cast("string")))
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *(F.col("top")[name].alias(name) for name in ("start", "length", "period")),
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

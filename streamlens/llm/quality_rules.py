"""Quality rules whose cutoffs are certified on labelled documents.

Fixed rules reject texts that are too short or repeat themselves. Two more scores, the
share of noise characters and the share of repeated lines, get a cutoff per stratum
(language by default). A cutoff is used only where an exact binomial test on the
labelled documents shows that it rejects few good ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.words import shingles, texts_as_bytes

MIN_WORDS = 10
#: Most words, in percent, that may lie in repeated windows of five words.
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
#: Most good documents of a stratum that the certified cutoffs together may reject.
MAX_FALSE_REJECTION = 0.05
#: Chance that this is exceeded in any stratum at all.
RISK = 0.05
#: Among certified cutoffs, one good document rejected weighs as much as so many bad ones missed.
GOOD_WEIGHT = 20.0

SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\r\x0b\x0c"
_UPPER_AND_MARKS = bytes(c for c in range(33, 127) if not (48 <= c <= 57 or 97 <= c <= 122))
RULES = ("noise", "dup_lines")

MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, noise int, dup_lines int"


def measures(text: bytes) -> tuple[int, ...]:
    """The columns of ``MEASURES`` for one UTF-8 text; shares are in thousandths."""
    words = text.split()
    n = len(words)
    if not n:
        return (0,) * 7
    chars = len(text.decode()) - sum(text.count(c) for c in _SPACES)
    lines = [line for line in text.split(b"\n") if not line.isspace() and line]
    repeated_lines = len(lines) - len(set(lines))
    noise = len(text) - len(text.translate(None, _UPPER_AND_MARKS))
    return (
        n,
        chars,
        sum(text.count(c) for c in SYMBOLS),
        repeated_lines,
        _words_in_repeated_windows(words),
        1000 * noise // chars,
        1000 * repeated_lines // len(lines),
    )


def _words_in_repeated_windows(words: list[bytes]) -> int:
    if len(words) <= REPEAT_WINDOW:
        return 0
    # Python's own hash is enough: windows are compared within one text only.
    windows = shingles(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), REPEAT_WINDOW)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    covered = np.zeros(len(words), bool)
    for i in range(REPEAT_WINDOW):
        covered[starts + i] = True
    return int(covered.sum())


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the columns of ``MEASURES`` to every row; columns of these names are replaced."""
    names = [part.split()[0] for part in MEASURES.split(", ")]
    kept = docs.select(*(c for c in docs.columns if c not in names))
    types = {"bigint": pa.int64(), "int": pa.int32()}
    kinds = [types[part.split()[1]] for part in MEASURES.split(", ")]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measures(text) for text in texts_as_bytes(batch.column(text_col))]
            new = zip(*rows, strict=True) if rows else [[]] * len(names)
            columns = [*batch.columns, *(pa.array(values, kind) for values, kind in zip(new, kinds, strict=True))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *names])

    for part in MEASURES.split(", "):
        name, kind = part.split()
        docs = docs.withColumn(name, F.lit(0).cast(kind))
    schema = docs.select(*kept.columns, *names).schema
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return kept.mapInArrow(measured, schema).withColumn("base_failed", base_failed)


def log_binomial_tail(n: int, most: int, share: float) -> np.ndarray:
    """log P(X <= k) for k = 0..most, X binomial with ``n`` trials of probability ``share``."""
    terms = [lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(share) + (n - k) * log1p(-share) for k in range(most + 1)]
    return np.logaddexp.accumulate(terms)


def certified_cutoff(score: np.ndarray, good: np.ndarray, bad: np.ndarray, share: float, risk: float) -> int | None:
    """Best cutoff ("reject above it") that rejects at most ``share`` of all good documents.

    ``score`` is ascending; ``good`` and ``bad`` count labelled documents with that score.
    Cutoffs are tested from the highest down and testing ends at the first failure, so all
    tests together keep the one ``risk``. None if no cutoff passes or none removes bad ones.
    """
    n, n_bad = int(good.sum()), int(bad.sum())
    if not n or not n_bad:
        return None
    lost, caught = (np.concatenate([np.cumsum(x[::-1])[::-1][1:], [0]]) for x in (good, bad))
    most = int(min(n * share, lost.max()))
    passed = log_binomial_tail(n, most, share) <= log(risk)
    best, cutoff = 0.0, None
    for k in range(len(score) - 1, -1, -1):
        if lost[k] > most or not passed[lost[k]]:
            break
        gain = caught[k] / n_bad - GOOD_WEIGHT * lost[k] / n
        if gain > best:
            best, cutoff = gain, int(score[k])
    return cutoff


def fit_cutoffs(measured: DataFrame, labels: DataFrame, *, id_col: str, stratum_col: str, label_col: str, share: float, risk: float) -> DataFrame:
    """One row per stratum with labels: the certified cutoff of each rule, or null."""
    labelled = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("labelled_id")).agg(F.min(label_col).alias("label"))
    rows = measured.where("not base_failed").select(F.col(id_col).alias("labelled_id"), F.col(stratum_col).cast("string").alias("stratum"), *RULES)
    scores = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.col(r).alias("score")) for r in RULES)))
    counts = (
        rows.join(labelled, "labelled_id")
        .select("stratum", "label", scores.alias("s"))
        .groupBy("stratum", "s.rule", "s.score")
        .agg(F.count_if(F.col("label") > 0).alias("good"), F.count_if(F.col("label") <= 0).alias("bad"))
    )
    strata = counts.agg(F.count_distinct(F.coalesce(F.concat(F.lit("="), "stratum"), F.lit(""))).alias("strata"))

    def fitted(table: pa.Table) -> pa.Table:
        frame = table.to_pandas().sort_values("score")
        tests = len(RULES) * int(frame["strata"].iloc[0])
        found = {}
        for rule in RULES:
            own = frame[frame["rule"] == rule]
            cutoff = certified_cutoff(*(own[c].to_numpy() for c in ("score", "good", "bad")), share / len(RULES), risk / tests)
            found[f"max_{rule}"] = pa.array([cutoff], pa.int32())
        return pa.table({"stratum": table.column("stratum").slice(0, 1).combine_chunks(), **found})

    schema = ", ".join(["stratum string", *(f"max_{r} int" for r in RULES)])
    return counts.crossJoin(F.broadcast(strata)).groupBy("stratum").applyInArrow(fitted, schema)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    label_col: str = "quality",
    max_false_rejection: float = MAX_FALSE_REJECTION,
    risk: float = RISK,
) -> DataFrame:
    """Add the measures, ``base_failed`` and the verdict ``kept`` to every row of ``docs``.

    Labels are joined on ``id_col``; a label above 0 means good, and contradicting labels of
    one document count as bad. Of the good documents of each stratum, the certified cutoffs
    reject at most ``max_false_rejection``; the chance that any stratum exceeds this is at
    most ``risk``. Strata with too few labels, and an empty label table, get no cutoff.
    Null and empty texts have no words and fail the fixed rules. A null stratum is a stratum
    of its own. Repeated rows are judged alike, and other columns stay as they are.
    """
    measured = with_measures(docs, text_col)
    cutoffs = fit_cutoffs(
        with_measures(docs.select(*dict.fromkeys((id_col, stratum_col, text_col))), text_col).drop(text_col),
        labels, id_col=id_col, stratum_col=stratum_col, label_col=label_col, share=max_false_rejection, risk=risk,
    ).withColumnRenamed("stratum", "_stratum")
    over = [F.coalesce(F.col(r) > F.col(f"max_{r}"), F.lit(False)) for r in RULES]
    # A cutoff takes dozens of labelled documents, so the strata that have one are few.
    cutoffs = F.broadcast(cutoffs.where(F.coalesce(*(F.col(f"max_{r}") for r in RULES)).isNotNull()))
    joined = measured.join(cutoffs, F.col(stratum_col).cast("string").eqNullSafe(F.col("_stratum")), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & ~over[0] & ~over[1]).drop("_stratum", *(f"max_{r}" for r in RULES))

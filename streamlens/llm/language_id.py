"""Language of web pages from all evidence there is, as Bayesian posteriors.

The text gives likelihoods under byte-trigram models learnt from labelled documents. The
markup's declared language adds its own likelihood, counted over all pages. The prior comes
from other pages of the same host, smoothed towards its domain, the address suffix and all
pages in turn. Everything but the text model is a grouped sum over the whole table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.tables import written
from streamlens.llm.words import texts_as_bytes

#: About so many labelled documents teach the text model: as many of each language, chosen by their hash.
TRAINING_DOCS = 20_000
#: A label on fewer documents than this, of all there are, is too little to learn a language from.
MIN_LABEL_DOCS = 5
BUCKETS = 1 << 14
#: Pages of evidence that each wider level of the address counts for.
PRIOR_PAGES = 5.0
#: A byte is part of three trigrams, and neighbouring trigrams tell much the same.
TRIGRAM_WEIGHT = 0.2

_HIDDEN = re.compile(r"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else 32 if c < 65 or 90 < c < 97 or 122 < c < 128 else c for c in range(256))


def visible_text(html: str) -> str:
    """Text of a page without markup, scripts, styles and navigation."""
    return unescape(_HIDDEN.sub(" ", html))


def trigrams(text: bytes) -> np.ndarray:
    """Bucket numbers of all byte trigrams; characters but letters are spaces, and runs of them are one."""
    data = np.frombuffer(b" " + b" ".join(text.translate(_LOWER).split()) + b" ", np.uint8).astype(np.uint32)
    if len(data) < 3:
        return data[:0]
    mixed = (data[:-2] * np.uint32(0x9E3779B1)) ^ (data[1:-1] * np.uint32(0x85EBCA77)) ^ (data[2:] * np.uint32(0xC2B2AE3D))
    return (mixed ^ (mixed >> np.uint32(15))) % np.uint32(BUCKETS)


def train_text_model(labelled: DataFrame, *, text_col: str, label_col: str, training_docs: int) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probability of each trigram bucket."""
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text"))
    totals = {row["label"]: row["n"] for row in rows.groupBy("label").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_LABEL_DOCS).collect()}
    languages = sorted(totals)
    if not languages:
        raise ValueError("no labelled documents to learn languages from")
    share = max(MIN_LABEL_DOCS, training_docs // len(languages))
    known = F.create_map(*(F.lit(x) for item in totals.items() for x in item))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.try_element_at(known, F.col("label"))) < share)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        number = {language: i for i, language in enumerate(languages)}
        for batch in batches:
            for label, text in zip(batch.column("label").to_pylist(), texts_as_bytes(batch.column("text")), strict=True):
                counts[number[label]] += np.bincount(trigrams(text), minlength=BUCKETS)
        language, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(bucket), pa.array(counts[language, bucket])], names=["language", "bucket", "n"])

    grams = sample.mapInArrow(counted, "language bigint, bucket bigint, n bigint").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[grams["language"].to_numpy(), grams["bucket"].to_numpy()] += grams["n"].to_numpy()
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def _evidence(languages: list[str], model: np.ndarray, html_col: str):
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = []
            for value in batch.column(html_col):
                found = trigrams(visible_text(value.as_py() or "").encode(errors="replace"))
                logs.append(TRIGRAM_WEIGHT * model[:, found].sum(axis=1))
            logs = np.array(logs).reshape(-1, len(languages))
            shares = np.exp(logs - logs.max(axis=1, keepdims=True)) if len(logs) else logs
            shares = shares / shares.sum(axis=1, keepdims=True)
            lists = [pa.array(list(x), pa.list_(pa.float64())) for x in (logs, shares)]
            yield pa.RecordBatch.from_arrays([*(c for c, n in zip(batch.columns, batch.schema.names, strict=True) if n != html_col), *lists], names=[*(n for n in batch.schema.names if n != html_col), "logs", "shares"])

    return scored


def identify_languages(
    pages: DataFrame,
    labelled: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    text_col: str = "text",
    label_col: str = "lang",
    training_docs: int = TRAINING_DOCS,
) -> DataFrame:
    """``page_id, host, declared, text_language, language, confidence`` of every page.

    A page's own text never counts for its prior. A page without text, address or
    declaration is judged by the evidence that is left; ties go to the first language in
    name order. Repeated rows are pages of their own. Every label on at least
    ``MIN_LABEL_DOCS`` documents is a language, however small its share; without any there is
    nothing to tell apart, which raises ValueError. Other columns are not read.
    """
    languages, model = train_text_model(labelled, text_col=text_col, label_col=label_col, training_docs=training_docs)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce(F.col(html_col), F.lit("")), r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), declared.alias("declared"), F.col(html_col).alias("html"))
    schema = rows.drop("html").selectExpr("*", "cast(array() as array<double>) as logs", "cast(array() as array<double>) as shares").schema
    evidence = written(pages.sparkSession, rows.mapInArrow(_evidence(languages, model, "html"), schema), "language-evidence")

    n = len(languages)

    def summed(column: str) -> Column:
        return F.array(*(F.sum(F.col(column)[i]) for i in range(n)))

    hosts = evidence.groupBy("host").agg(summed("shares").alias("of_host"))
    hosts = hosts.withColumns({"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)})
    domains = hosts.groupBy("domain", "suffix").agg(summed("of_host").alias("of_domain"))
    suffixes = domains.groupBy("suffix").agg(summed("of_domain").alias("of_suffix"))
    overall = suffixes.agg(summed("of_suffix").alias("of_all"))  # one row
    known = hosts.join(domains.drop("suffix"), "domain").join(suffixes, "suffix").drop("domain", "suffix").crossJoin(F.broadcast(overall))
    declarations = evidence.groupBy("declared").agg(summed("shares").alias("of_declared"))

    judged = evidence.join(known, "host").join(declarations, "declared").withColumn("prior", F.array_repeat(F.lit(1.0 / n), n))
    for level in ("of_all", "of_suffix", "of_domain", "of_host"):
        judged = judged.withColumn("prior", _smoothed(level, n))

    def log_posterior(i: Column) -> Column:
        declared_share = (_others("of_declared", i) + 0.5) / (_others("of_all", i) + PRIOR_PAGES)
        return F.col("logs")[i] + F.log(F.col("prior")[i]) + F.log(declared_share)

    best = F.array_max("posterior")
    names = F.array(*map(F.lit, languages))
    return judged.withColumn("posterior", _each(n, log_posterior)).select(
        "page_id",
        "host",
        F.nullif("declared", F.lit("")).alias("declared"),
        names[F.array_position("logs", F.array_max("logs")).cast("int") - 1].alias("text_language"),
        names[F.array_position("posterior", best).cast("int") - 1].alias("language"),
        (1 / F.aggregate("posterior", F.lit(0.0), lambda total, x: total + F.exp(x - best))).alias("confidence"),
    )


def _each(n: int, made) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), made)


def _others(level: str, i: Column) -> Column:
    """Evidence for language ``i`` from the other pages of a level."""
    return F.greatest(F.lit(0.0), F.col(level)[i] - F.col("shares")[i])


def _smoothed(level: str, n: int) -> Column:
    """Language shares among the other pages of a level, drawn towards the wider level's."""
    pages = F.aggregate(level, F.lit(0.0), lambda total, x: total + x) - 1
    return _each(n, lambda i: (_others(level, i) + PRIOR_PAGES * F.col("prior")[i]) / (F.greatest(F.lit(0.0), pages) + PRIOR_PAGES))

"""Prepare a document corpus for language-model training, from raw texts to token files.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and returns
the documents that go on; the last one returns what it wrote. ``run`` applies them to the
``documents`` table, writing the result of each step before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.decontaminate import find_contamination
from streamlens.llm.jaccard_join import similar_documents
from streamlens.llm.quality_rules import apply_quality_rules
from streamlens.llm.queries import tokenizer_file
from streamlens.llm.source_mix import mixed_documents
from streamlens.llm.tables import written
from streamlens.llm.token_files import read_token_digests, write_token_files
from streamlens.session import prepare, run_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    labels = prepare(spark).read.parquet(f"{tables_dir}/labels.parquet")
    return apply_quality_rules(docs, labels).where("kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id."""
    copies = written(spark, similar_documents(docs).where("component_id < doc_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return find_contamination(docs, benchmark).where("not contaminated").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source as often as its weight asks for; a document may appear twice, or in several parts."""
    mixed = mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files; return position, length and checksum of each document in them."""
    path = run_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"))
    return read_token_digests(spark, path)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark", drop_contaminated),
    ("mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = prepare(spark).read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)

"""The operators applied to whole tables: one function ``(spark, tables_dir)`` for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import byte_bpe, decontaminate, jaccard_join, language_id, license_scan, quality_rules, repeated_text, source_mix, token_edits, token_files
from streamlens.session import prepare, run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = decontaminate.find_contamination(_table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark"))
    items = decontaminate.items_found(F.col("hits"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated"
    )


def mixed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from each document."""
    return source_mix.words_taken(_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and read back position, length and checksum of each document."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_digests(spark, path)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    judged = quality_rules.apply_quality_rules(docs, _table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their three-word shingles."""
    return jaccard_join.similar_documents(_table(spark, tables_dir, "documents"), width=3, percent=90)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones."""
    found = repeated_text.without_spans(repeated_text.repeated_spans(_table(spark, tables_dir, "documents")))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.octet_length("data").cast("bigint").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every page from its text, markup and address."""
    return language_id.identify_languages(_table(spark, tables_dir, "pages"), _table(spark, tables_dir, "documents"))


def license_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence text or notice in the documents, one row each."""
    found = license_scan.find_licenses(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.inline("licenses"))


#: Personal data that is masked before training.
PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "phone": r"\+\d{1,3} ?\(\d{2,4}\) ?\d{3}-\d{4}",
}


def token_counts_after_masking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document before and after personal data is masked."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_edits.recount(docs, token_edits.masks(PERSONAL), tokenizer_file("word_bpe_49k.json")).drop("segments")


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level token ids of every document, as count and checksum, and a checksum of what they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(_table(spark, tables_dir, "documents"), ranks)
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )

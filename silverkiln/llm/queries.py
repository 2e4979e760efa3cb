"""The corpus operators applied to whole tables of a folder: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverkiln.llm import (decontamination, infilling, licenses, line_cleaning, mixing, ngram_join, passages, secrets, sharding,
                            token_counts, warc)
from silverkiln.sources.tables import read_table

SHARD_BYTES = 64 << 20
TOKENIZER = "byte_bpe_50k.json"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives, read them back and report what each record holds."""
    chunks = warc.read_chunks(warc.write_archives(read_table(spark, tables_dir, "pages")))
    page = lambda c: warc.page_of(c).cast("bigint")
    return warc.payload_summary(chunks).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "n_chunks")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per format, a digest of those spans, and all spans."""
    found = secrets.find_secrets(documents(spark, tables_dir))
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in secrets.FORMATS],
                        F.sha2(secrets.span_list(known), 256).alias("base_sha256"), secrets.span_list(F.col("spans")).alias("spans"),
                        F.size(of("random")).cast("bigint").alias("n_random"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item."""
    return decontamination.benchmark_leaks(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents name or quote."""
    return licenses.find_licenses(documents(spark, tables_dir))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share a passage of fifty words or more, each with the first that has it."""
    return passages.shared_passages(documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    mix = mixing.mix_sources(documents(spark, tables_dir))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level BPE vocabulary in the folder $TOKENIZER_DIR."""
    return token_counts.token_counts(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, cleaned line by line."""
    return line_cleaning.judge_lines(documents(spark, tables_dir)).drop("clean_text")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    docs = documents(spark, tables_dir)
    return sharding.assign_shards(docs, SHARD_BYTES).select(
        "doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "shard_bytes")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with similar shingle sets."""
    return ngram_join.similar_documents(documents(spark, tables_dir))


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is arranged for infilling, with digests of the result and of the text rebuilt from it."""
    back = infilling.restore_documents(infilling.arrange_documents(documents(spark, tables_dir)))
    return back.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256",
                       F.col("text_sha256").alias("restored_sha256"))

"""One entry point per training-data operator, taking ``(spark, tables_dir)``.

``tables_dir`` holds ``documents``, ``labels`` and ``pages`` as
``<name>.parquet``; vocabulary files lie in the folder ``TOKENIZER_DIR`` names. Each function applies its operator with production
parameters to the whole table and returns one compact row per document, page
or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (collocations, exact_dedup, host_rules, mixing, packing,
                            prefix_tokens, quality_model, repeats, simhash, spelling, warc)
from ledgerlens.llm.common import documents, fold, shared_path, stored


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score per document, learned from the labels outside the held-out fifth."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = quality_model.learn(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    return docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
                       quality_model.score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def host_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document passes the quality rules, given how its host fares."""
    judged = host_rules.judge(documents(spark, tables_dir).select("doc_id", "text", "source"))
    return judged.select(
        "doc_id", *(f"quality.{c}" for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "failures", "host_failure_rate")))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of each document, and which one stays."""
    return exact_dedup.copy_groups(documents(spark, tables_dir))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of each document and its group of near-duplicates."""
    groups = simhash.near_groups(documents(spark, tables_dir), shingle=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         "component_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes, epochs included."""
    mixed = mixing.mix_sources(documents(spark, tables_dir).select("doc_id", "text", "source"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of each document, and how much of it fits a window of 512."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = documents(spark, tables_dir).select(
        "doc_id", prefix_tokens.prefix_tokens(F.col("text"), path, budget=512).alias("t"))
    return counted.select("doc_id", "t.n_bytes", "t.n_tokens",
                          (F.col("t.n_tokens") > 512).alias("over_limit"), "t.fit_bytes")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(documents(spark, tables_dir), path, capacity=4096, end_id=1)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back, equal payloads stored once."""
    path = shared_path(spark, "archives")
    warc.write_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    archives = stored(warc.read_archives(spark, path, payloads=False), "archive-records")
    # What could not be read is kept beside the archives.
    warc.gaps(archives).write.parquet(f"{path}-gaps")
    return archives.where("problem is null").select(
        warc.page_id("record_id").alias("page_id"), "payload_bytes",
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"),
        warc.page_id("refers_to").alias("refers_to"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of all documents, each with its more frequent spelling, if it has one."""
    words = spelling.count_words(documents(spark, tables_dir))
    return spelling.spelling_forms(words).select("word", "form", "root", "n", "n_near", "form_n")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(documents(spark, tables_dir))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left without passages of 400 bytes that occur elsewhere."""
    cleaned = repeats.remove_repeats(documents(spark, tables_dir), length=400)
    return cleaned.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))

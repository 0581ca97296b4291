"""Runnable jobs: each applies one operator to the tables of a data folder, taking (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm import (contamination, jaccard_join, licences, line_chunks, near_duplicates, packing, quality, sentence_spans,
                          shards, toxicity, url_rules, whitening)
from innsight.llm.tables import read


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept."""
    return quality.quality_verdicts(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the multi-line chunks that an earlier document has."""
    return line_chunks.remove_repeated_chunks(read(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(read(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of how many items."""
    found = contamination.benchmark_overlap(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"), byte_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def byte_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def repeated_sentence_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the sentence spans that an earlier document has."""
    return sentence_spans.remove_repeated_spans(read(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page's URL."""
    rules = [url_rules.host_rule("block", "net", "/"), url_rules.host_rule("allow", "example.net", "/en/"),
             url_rules.host_rule("block", "example.com", "/de/"), url_rules.host_rule("allow", "org", "/fr/")]
    judged = url_rules.judge_urls(read(spark, data_dir, "pages").select("page_id", "url"), rules + url_rules.UNWANTED)
    by_host = ~F.col("rule").startswith("word:")
    return judged.select("page_id", "host", "path", F.when(by_host, F.col("rule")).alias("rule"), "verdict",
                         F.when(~by_host, F.substring("rule", 6, 100)).alias("unwanted_word"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that state a licence."""
    return licences.licence_notices(read(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of nearly equal bytes."""
    return shards.balanced_shards(read(spark, data_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    known = labels.where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.score(docs, toxicity.train(docs, known))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest whitened components of every embedding."""
    return whitening.whiten(read(spark, data_dir, "embeddings"))


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents joined by shared runs of four words, at a Jaccard similarity of 0.85."""
    return jaccard_join.similar_document_classes(read(spark, data_dir, "documents"))

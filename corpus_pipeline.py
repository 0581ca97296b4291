"""Corpus preparation from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns what it keeps of ``docs``; it is written as Parquet
and read again before the next one starts, so a failed run can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.contamination import benchmark_overlap
from innsight.llm.jobs import byte_tokenizer
from innsight.llm.line_chunks import remove_repeated_chunks
from innsight.llm.near_duplicates import one_per_class
from innsight.llm.packing import pack_documents
from innsight.llm.quality import quality_verdicts
from innsight.llm.tables import read, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return docs.join(quality_verdicts(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without line chunks that an earlier document has; a document that has nothing else goes."""
    shorter = remove_repeated_chunks(docs).where("removed_lines = 0 or trim(text) != ''")
    changed = F.when(F.col("removed_lines") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return shorter.withColumn("n_chars", changed).drop("removed_lines")


def keep_one_per_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return one_per_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passages, or hardly any."""
    hit = benchmark_overlap(docs, read(spark, data_dir, "benchmark")).where("contaminated").select("doc_id")
    return docs.join(hit, "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of 1024 tokens, one row per piece of a document."""
    return pack_documents(docs, byte_tokenizer())


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_per_class),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

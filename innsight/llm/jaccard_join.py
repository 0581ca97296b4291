"""Documents linked by the Jaccard similarity of their word n-grams, all links exact.

1. Every text becomes the set of its distinct shingles (runs of words) as 64-bit hashes. Texts with equal sets are linked
   and represented by one of them. Besides, hashed counts of all shingles are added up in a table of fixed size.
2. In an order shared by all documents, two linked sets must meet among their first elements: with so many leading
   elements missing, the rest is too small. The order puts shingles first that the counts show as rare, so copies with
   too many changes, which are rare shingles, don't meet at all. Documents that meet are a family of candidates.
3. Families are compared in tiles, by bitmaps first and what is left by exact intersection (see ``similar_sets``).
4. The connected components of all links are the classes.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.components import connected_components
from innsight.llm.similar_sets import bitmap, links_of_meetings
from innsight.llm.tables import column, stored
from innsight.llm.words import Words, hash_words, mix, shingle_sets

COUNT_BITS = 24  # the table of hashed counts has 2^24 bytes, whatever the corpus
CHUNK = 1 << 18
LONG_WORD = 256  # bytes from which a word gets a cryptographic hash, since polynomial ones can collide on long regular words

_LETTERS = np.arange(1, 257, dtype=np.uint16)  # any byte but blanks is part of a word; ASCII letters count in lower case
_LETTERS[65:91] += 32
_LETTERS[[32, *range(9, 14)]] = 0


def blank_separated(data: np.ndarray, offsets: np.ndarray) -> Words:
    words = hash_words(data, offsets, _LETTERS)
    for i in np.flatnonzero(words.ends - words.starts >= LONG_WORD):
        lowered = (_LETTERS[data[words.starts[i]:words.ends[i]]] - 1).astype(np.uint8).tobytes()
        words.hashes[i] = int.from_bytes(hashlib.blake2b(lowered, digest_size=8).digest(), "little")
    return words


def places(found: np.ndarray) -> np.ndarray:
    """Where hashes are counted."""
    return (found >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How many documents have shingles that are counted at each place, on a logarithmic scale of a byte (steps of 9 %)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.uint32)
        for batch in batches:
            for found in shingle_sets(batch.column("text"), size, blank_separated):
                counts[places(found)] += 1
        chunks = [zlib.compress(chunk.tobytes(), 1) for chunk in counts.reshape(-1, CHUNK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(chunks)), pa.int32()), pa.array(chunks)], ["chunk", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CHUNK)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(zlib.decompress(counts.as_buffer()), np.uint32)
        steps = np.minimum(np.round(np.log1p(total) / math.log(1.09)), 255).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([steps.tobytes()])], ["chunk", "counts"])

    added = texts.select("text").mapInArrow(count, "chunk int, counts binary").groupBy("chunk").applyInArrow(add, "chunk int, counts binary")
    counts = np.zeros(1 << COUNT_BITS, np.uint8)
    for row in added.collect():
        counts[row["chunk"] * CHUNK:(row["chunk"] + 1) * CHUNK] = np.frombuffer(row["counts"], np.uint8)
    return counts


def similar_document_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.85,
                             shingle_words: int = 4) -> DataFrame:
    """One row per document: its id, ``n_shingles`` (the size of its set) and ``component_id``, the smallest id that
    links lead to, its own included.

    Words are what blanks, tabs and line breaks separate; A to Z count in lower case. A text of fewer words than a shingle
    is one shingle. Texts without words and null texts have empty sets and no links. Rows that share an id are one document
    with the links of each row and the size of the largest set; rows without an id are left out. An empty table gives no rows.
    """
    texts = docs.where(column(id_col).isNotNull()).select(column(id_col).alias("id"), column(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    counts = shingle_counts(texts, shingle_words)
    # A smaller set can't have a partner other than an equal one.
    least = similarity / (1 - similarity) - 1e-9 if similarity < 1 else math.inf

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, marks, marks2, keys, maps = [], [], [], [], []
            for found in shingle_sets(batch.column("text"), shingle_words, blank_separated):
                sizes.append(len(found))
                marks.append(np.add.reduce(found, dtype=np.uint64))
                marks2.append(np.bitwise_xor.reduce(mix(found + np.uint64(1)), initial=np.uint64(0)))
                first = len(found) - math.ceil(similarity * len(found) - 1e-9) + 1 if len(found) >= least else 0
                maps.append(bitmap(found).tobytes() if first else None)
                if first:
                    seen = counts[places(found)].astype(np.uint64)
                    # Ties are broken by further bits of the hash, the same way in every document.
                    found = found[np.argpartition((seen << np.uint64(40)) | (found & np.uint64((1 << 40) - 1)), first - 1)[:first]]
                keys.append(found[:first].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(np.array(marks, np.uint64).view(np.int64)),
                 pa.array(np.array(marks2, np.uint64).view(np.int64)), pa.array(keys, pa.list_(pa.int64())), pa.array(maps, pa.binary())],
                ["id", "n", "mark", "mark2", "keys", "bitmap"])

    signed = stored(texts.mapInArrow(lead, f"id {id_type}, n bigint, mark bigint, mark2 bigint, keys array<bigint>, bitmap binary"), "leading-shingles")
    same = ["n", "mark", "mark2"]
    firsts = signed.where("n > 0").groupBy(*same).agg(F.min("id").alias("first"))
    copies = signed.select("id", *same).join(firsts, same).where("id != first").select("id", "first")
    keyed = signed.select("id", F.explode("keys").alias("key"))
    meeting = keyed.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("documents")).where("documents > 1")
    met = keyed.join(meeting.select("key", "first"), "key").where("id != first").select("id", "first").distinct()
    # Of equal sets the first is in all their meetings and stands for the others.
    met = stored(met.join(copies.select("id"), "id", "left_anti"), "meetings")
    found = links_of_meetings(met, signed.select("id", "n", "bitmap").where("bitmap is not null"), texts, shingle_words, similarity, blank_separated)
    links = stored(found.unionByName(copies.select(F.col("id").alias("a"), F.col("first").alias("b"))), "links")
    classes = connected_components(links, "a", "b")
    return (signed.groupBy("id").agg(F.max("n").alias("n_shingles")).join(classes, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")))

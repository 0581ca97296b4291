"""Near-duplicate classes by ProbMinHash signatures, banding and exact verification.

1. Every text gets a signature of its word shingles. A shingle arrives at the signature's positions
   by a Poisson process whose rate is its weight (1 + ln of its count in the text); a position keeps
   the shingle that arrives first. The process of a shingle ends once it can't be first anywhere.
   Two signatures agree at a position with the probability Jaccard similarity of the weighted texts.
2. Texts that agree in a whole band of positions meet. Texts that meet, directly or over others, are a family of candidates.
3. Families are compared by bitmaps and then by exact intersection (see ``similar_sets``). A link is a pair whose sets of shingles
   have the given Jaccard similarity. Classes are the connected components of the links and of equal texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.components import connected_components
from innsight.llm.similar_sets import bitmap, links_of_meetings
from innsight.llm.tables import column, stored
from innsight.llm.words import Words, hash_words, mix, shingle_sets, shingles, text_slices


def signatures(elements: np.ndarray, weights: np.ndarray, texts: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """ProbMinHash signatures of many texts: for each position, the element that arrives there first.

    ``texts`` is the number of the text that each element belongs to.
    """
    first, owner = np.full(n_texts * size, np.inf), np.zeros(n_texts * size, np.uint64)
    now, step = np.zeros(len(elements)), 0
    while len(elements):
        step += 1
        draws = mix(elements + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64)))
        now = now - np.log(((draws >> np.uint64(12)) + np.float64(0.5)) * 2.0 ** -52) / weights
        places = texts * size + (((draws & np.uint64(0xFFF)) * np.uint64(size)) >> np.uint64(12)).astype(np.int64)
        np.minimum.at(first, places, now)
        won = now == first[places]
        owner[places[won]] = elements[won]
        alive = now < first.reshape(n_texts, size).max(axis=1)[texts]
        elements, weights, texts, now = elements[alive], weights[alive], texts[alive], now[alive]
    return owner.reshape(n_texts, size)


def band_hashes(words: Words, shingle_words: int, bands: int, rows: int) -> list[np.ndarray | None]:
    """Per text one hash for each band of its signature, or None for a text without words."""
    found, texts = shingles(words, shingle_words)
    n = len(words.bounds) - 1
    keys, counts = np.unique((texts.astype(np.uint64) << np.uint64(47)) | (found >> np.uint64(17)), return_counts=True)
    texts = (keys >> np.uint64(47)).astype(np.int64)
    values = signatures(keys & np.uint64((1 << 47) - 1), 1 + np.log(counts), texts, n, bands * rows).reshape(n, bands, rows)
    out = np.zeros((n, bands), np.uint64)
    for k in range(rows):
        out = mix(out + values[:, :, k])
    some = np.diff(words.bounds) > 0
    return [row if has else None for row, has in zip(out.view(np.int64), some)]


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8,
                           shingle_words: int = 5, bands: int = 16, rows: int = 4) -> DataFrame:
    """One row per document: its id and ``class_id``, the smallest id of its class.

    With the defaults a pair at the threshold misses every band with a probability of 0.0002.
    Equal texts are always in one class; a null text counts as empty. A text of fewer words than a
    shingle is one shingle; texts without words are in a class only with equal ones. An id that
    occurs on several rows is one document with the links of each; rows without an id are left out.
    """
    texts = docs.where(column(id_col).isNotNull()).select(
        column(id_col).alias("id"), F.coalesce(column(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, end, data, offsets in text_slices(batch.column("text")):
                found += band_hashes(hash_words(data, offsets), shingle_words, bands, rows)
            sets = list(shingle_sets(batch.column("text"), shingle_words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("same"), batch.column("same2"), pa.array(found, pa.list_(pa.int64())),
                 pa.array([len(x) for x in sets], pa.int64()), pa.array([bitmap(x).tobytes() for x in sets], pa.binary())],
                ["id", "same", "same2", "bands", "n", "bitmap"])

    signed = stored(texts.select("id", F.xxhash64("text").alias("same"), F.hash("text", F.length("text")).alias("same2"), "text")
                    .mapInArrow(sign, f"id {id_type}, same bigint, same2 int, bands array<bigint>, n bigint, bitmap binary"), "signatures")
    firsts = signed.groupBy("same", "same2").agg(F.min("id").alias("first"))
    copies = signed.select("id", "same", "same2").join(firsts, ["same", "same2"]).where("id != first").select("id", "first")
    banded = signed.select("id", F.posexplode("bands").alias("band", "hash"))
    meeting = banded.groupBy("band", "hash").agg(F.min("id").alias("first"), F.count("*").alias("documents")).where("documents > 1")
    met = banded.join(meeting.drop("documents"), ["band", "hash"]).where("id != first").select("id", "first").distinct()
    # Of equal texts the first is in all their meetings and stands for the others.
    met = stored(met.join(copies.select("id"), "id", "left_anti"), "meetings")
    found = links_of_meetings(met, signed.select("id", "n", "bitmap").where("n > 0"), texts, shingle_words, similarity, hash_words)
    links = stored(found.unionByName(copies.select(F.col("id").alias("a"), F.col("first").alias("b"))), "links")
    classes = connected_components(links, "a", "b")
    return (signed.select("id").distinct().join(classes, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("component", "id").alias("class_id")))


def one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents whose id is the smallest of their near-duplicate class, all columns kept."""
    classes = near_duplicate_classes(docs, id_col, text_col, **options)
    kept = classes.where(column(id_col) == F.col("class_id")).select(column(id_col))
    return docs.join(kept, id_col, "left_semi")

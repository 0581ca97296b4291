"""Links between similar sets inside families of candidates, found tile by tile.

A family is any group of sets that may be alike; a set can be in several. A family that is too large for one task is cut into bands of
similar size (only sets of one band or of neighbouring ones can be alike) and these into blocks; a tile holds two
blocks. Every set has a bitmap of hashed elements. Elements with a bit that the other bitmap lacks can't be shared, so
bit counts bound the overlap from above. Families are compared by bitmaps alone first, and what they can't rule out are
the families whose sorted elements are intersected. Sets that earlier links join already aren't compared again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.components import connected_components
from innsight.llm.tables import stored
from innsight.llm.words import Words, shingle_sets

TILE_BYTES = 16_000_000  # in one block
TILE_SETS = 4000
MOST_BITS = 1 << 13


def bitmap(elements: np.ndarray) -> np.ndarray:
    """Bits of a set of mixed hashes, at least twice as many as elements if the limit allows."""
    bits = np.zeros(min(MOST_BITS, max(64, 1 << int(2 * len(elements) - 1).bit_length())), bool)
    bits[(elements & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits).view(np.uint64)


def tile_links(sizes: np.ndarray, bitmaps: list[np.ndarray], sides: np.ndarray, similarity: float,
               sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Pairs of places that join whatever links of a Jaccard similarity join, without needless pairs.

    Without ``sets`` (sorted arrays of distinct mixed hashes), a link is a pair that the bitmaps don't rule out. If ``sides``
    has two values, only sets of different sides are compared.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, sides, widths = sizes[order], sides[order], np.array([len(bitmaps[i]) for i in order])
    if sets:
        flat, ends = np.concatenate([sets[i] for i in order]), np.cumsum(sizes)

    def shared(i: int, others: np.ndarray) -> np.ndarray:
        own, lengths = flat[ends[i] - sizes[i]:ends[i]], sizes[others]
        starts = np.cumsum(lengths) - lengths
        elements = flat[np.arange(lengths.sum()) + np.repeat(ends[others] - lengths - starts, lengths)]
        return np.add.reduceat(own[np.minimum(np.searchsorted(own, elements), len(own) - 1)] == elements, starts, dtype=np.int64)

    two_sided, labels, links = sides.min() != sides.max(), np.arange(len(sizes)), []
    last = np.searchsorted(sizes, sizes / similarity + 1e-9, "right")
    for width in np.unique(widths):
        # Larger sets may have the next width; the halves of their bitmaps are laid over each other.
        here = np.flatnonzero((widths == width) | (widths == 2 * width))
        maps = np.stack([m if len(m) == width else m[:width] | m[width:] for m in (bitmaps[i] for i in order[here])])
        for k in range(np.count_nonzero(widths == width)):
            i = here[k]
            near = np.arange(k + 1, np.searchsorted(here, last[i]))
            near = near[labels[here[near]] != labels[i]]
            if two_sided:
                near = near[sides[here[near]] != sides[i]]
            others = here[near]
            needed = similarity / (1 + similarity) * (sizes[i] + sizes[others]) - 1e-9
            most = np.minimum(sizes[i] - np.bitwise_count(maps[k] & ~maps[near]).sum(axis=1, dtype=np.int64),
                              sizes[others] - np.bitwise_count(maps[near] & ~maps[k]).sum(axis=1, dtype=np.int64))
            others, needed = others[most >= needed], needed[most >= needed]
            if sets and len(others):
                others = others[shared(i, others) >= needed]
            joined, first = np.unique(labels[others], return_index=True)
            links += [(int(order[i]), int(order[j])) for j in others[first]]
            labels[np.isin(labels, joined)] = labels[i]
    return links


def links_in_families(sets: DataFrame, similarity: float, payload: str, tile_bytes: int = TILE_BYTES, tile_sets: int = TILE_SETS) -> DataFrame:
    """Pairs ``a``, ``b`` of ids that join all sets of a family linked by Jaccard similarity, directly or over others.

    ``sets``: ``id``, ``family``, ``n`` (elements, at least 1) and, as bytes, either ``elements`` (sorted unsigned 64-bit hashes) or
    ``bitmap``; ``payload`` says which. Links by bitmaps are those that can't be ruled out. ``sets`` is read twice.
    """
    id_type = sets.schema["id"].dataType.simpleString()
    size = F.greatest(F.ceil(F.sum(F.length(payload)) / tile_bytes), F.ceil(F.count("*") / tile_sets)).cast("int")
    bands = sets.groupBy("family", F.floor(F.log("n") / -math.log(similarity)).cast("int").alias("band")).agg(
        size.alias("blocks"), F.sum(F.length(payload)).alias("bytes"), F.count("*").alias("sets"))
    family = Window.partitionBy("family")
    near = lambda k: F.coalesce(F.sum("blocks").over(family.orderBy("band").rangeBetween(k, k)), F.lit(0))
    fits = (F.sum("bytes").over(family) <= tile_bytes) & (F.sum("sets").over(family) <= tile_sets)
    bands = bands.select("family", "band", "blocks", fits.alias("fits"), near(-1).alias("before"), near(1).alias("after"))

    def tile(band, block, other_band, other_block, side) -> F.Column:
        return F.struct(band.alias("band"), block.cast("long").alias("block"), other_band.alias("other_band"),
                        other_block.cast("long").alias("other_block"), F.lit(side).alias("side"))

    def blocks(n: str, use) -> F.Column:
        return F.when(F.col(n) > 0, F.transform(F.sequence(F.lit(0), F.col(n) - 1), use)).otherwise(F.array())

    band, zero = F.col("band"), F.lit(0)
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    same = blocks("blocks", lambda k: F.when(k < block, tile(band, k, band, block, 1)).otherwise(tile(band, block, band, k, 0)))
    tiles = F.when(F.col("fits"), F.array(tile(zero, zero, zero, zero, 0))).otherwise(F.concat(
        same, blocks("after", lambda k: tile(band, block, band + 1, k, 0)), blocks("before", lambda k: tile(band - 1, k, band, block, 1))))
    dealt = (sets.withColumn("band", F.floor(F.log("n") / -math.log(similarity)).cast("int")).join(bands, ["family", "band"])
             .select("id", "family", "n", payload, F.explode(tiles).alias("tile")).select("id", "family", "n", payload, "tile.*"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        found = [np.frombuffer(x.as_buffer(), np.uint64) for x in table[payload]]
        exact = payload == "elements"
        links = tile_links(table["n"].to_numpy(), [bitmap(x) for x in found] if exact else found, table["side"].to_numpy(), similarity,
                           found if exact else None)
        ids = table["id"]
        return pa.table({"a": ids.take(pa.array([i for i, _ in links], pa.int64())), "b": ids.take(pa.array([j for _, j in links], pa.int64()))})

    # A tile of two blocks has rows of one side only if the other block is empty; its sets meet in their own tile.
    return dealt.groupBy("family", "band", "block", "other_band", "other_block").applyInArrow(compare, f"a {id_type}, b {id_type}")


def links_of_meetings(meetings: DataFrame, bitmaps: DataFrame, texts: DataFrame, shingle_words: int, similarity: float,
                      split: Callable[[np.ndarray, np.ndarray], Words]) -> DataFrame:
    """Links as from ``links_in_families`` between texts' sets of shingles.

    ``meetings`` (``id``, ``first``) has a row for every text and each text that it met at: two texts that may be alike have a ``first``
    in common, or one is the other's. ``bitmaps`` has ``id``, ``n`` and ``bitmap`` of them, ``texts`` has ``id`` and ``text``. ``meetings``
    is read several times.

    A family is what met at one text, not all that is joined over others: in a large corpus chance meetings join most texts.
    """
    id_type = texts.schema["id"].dataType.simpleString()
    families = (meetings.select("id", F.col("first").alias("family"))
                .unionByName(meetings.select(F.col("first").alias("id"), F.col("first").alias("family"))).distinct())
    possible = stored(links_in_families(bitmaps.join(families, "id"), similarity, "bitmap"), "possible-links")
    families = connected_components(possible, "a", "b").withColumnRenamed("component", "family")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column("text"), shingle_words, split))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("family"), pa.array([len(x) for x in found], pa.int64()),
                                              pa.array([x.tobytes() for x in found], pa.binary())], ["id", "family", "n", "elements"])

    sets = stored(texts.join(families, "id").mapInArrow(gather, f"id {id_type}, family {id_type}, n bigint, elements binary"), "shingle-sets")
    return links_in_families(sets.where("n > 0"), similarity, "elements")

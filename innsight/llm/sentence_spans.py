"""Removal of sentence spans that repeat across a corpus.

Texts are cut into sentences, and these at commas and the like, so that one changed word spares the rest of a
long sentence. From every part on, the shortest run of consecutive parts that is long enough is hashed. A
global join finds the runs that occur more than once; the first occurrence (smallest id, then position) stays,
and everything that any other occurrence covers is removed. Runs slide by one part, so a copied passage is
found wherever it stands. Runs are told apart by 96 bits of a hash of their characters without blanks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.tables import column, repeated_ids, stored, whole_row
from innsight.llm.words import text_slices

PARTS = 2  # least number of parts in a span
MIN_BYTES = 100  # least length of a span; repeated headings and set phrases are mostly shorter

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 13, 32]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".!?,;:")] = True


def spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All spans of a slice of texts: text, first byte and end in the text, and hash in two parts."""
    blank = _BLANK[data]
    begins = np.zeros(len(data) + 1, bool)
    # A part begins after a line break, or after a blank that follows a stop.
    begins[1:-1] = ~blank[1:] & (data[:-1] == 10)
    begins[2:-1] |= ~blank[2:] & blank[1:-1] & _STOP[data[:-2]]
    begins[offsets] = True
    starts = np.flatnonzero(begins)  # each text's end is the next one's start
    bounds = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    first = starts[:-1] if len(starts) else starts
    end = np.maximum(np.arange(len(first)) + PARTS, np.searchsorted(starts, first + MIN_BYTES))
    whole = end <= bounds[text + 1]
    text, first, end = text[whole], first[whole], starts[end[whole]]
    kept = np.concatenate(([0], np.cumsum(~blank)))
    visible = data[~blank].tobytes()
    hashes = b"".join([xxhash.xxh3_128_digest(visible[a:b]) for a, b in zip(kept[first].tolist(), kept[end].tolist())])
    parts = np.frombuffer(hashes, np.int32).reshape(-1, 4)
    return text, first - offsets[text], end - offsets[text], np.ascontiguousarray(parts[:, :2]).view(np.int64).ravel(), np.ascontiguousarray(parts[:, 2])


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated spans removed from the text, and ``removed_bytes``, their UTF-8 length.

    A text that repeats nothing stays as it is, byte for byte; null texts stay null. Rows that share an id, and rows
    without one, stay as they are; other texts can repeat them.
    Of a repeated passage less than MIN_BYTES may stay at its end, too short for a span of its own.
    """
    texts = docs.select(column(id_col).alias("id"), column(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_slices(batch.column("text")):
                text, first, end, hashes, checks = spans(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(text + row)), pa.array(hashes), pa.array(checks),
                     pa.array(first.astype(np.int32)), pa.array(end.astype(np.int32))], ["id", "hash", "check", "first", "end"])

    found = texts.mapInArrow(find, f"id {id_type}, hash bigint, check int, first int, end int")
    repeated = found.groupBy("hash", "check").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = stored(found.join(repeated, ["hash", "check"]), "repeated-spans")
    originals = copies.where("id = first_id").groupBy("hash", "check").agg(F.min("first").alias("original"))
    gone = (copies.join(originals, ["hash", "check"]).where("id != first_id or first != original")
            .groupBy("id").agg(F.sort_array(F.collect_set(F.struct("first", "end"))).alias("gone")))

    gone = gone.join(repeated_ids(docs, id_col), "id", "left_anti")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, removed = [], []
            for text, gone in zip(batch.column("text"), batch.column("gone")):
                text, kept, at = text.as_py().encode(), [], 0
                for span in gone.as_py():
                    kept.append(text[at:max(at, span["first"])])
                    at = max(at, span["end"])
                kept = b"".join([*kept, text[at:]])
                left.append(kept.decode())
                removed.append(len(text) - len(kept))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(left, pa.string()), pa.array(removed, pa.int32())],
                                             ["row", "text", "removed_bytes"])

    rows = docs.select(column(id_col).alias("id"), whole_row(docs).alias("row"), column(text_col).cast("string").alias("text"))
    joined = rows.join(gone, "id", "left")
    shorter = joined.where("gone is not null").select("row", "text", "gone").mapInArrow(
        cut, f"row {joined.schema['row'].dataType.simpleString()}, text string, removed_bytes int")
    same = joined.where("gone is null").select("row", "text", F.lit(0).alias("removed_bytes"))
    return same.unionByName(shorter).select(
        *[F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns if c != "removed_bytes"],
        "removed_bytes")

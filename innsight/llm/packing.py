"""Packing of documents into token sequences of fixed length, with similar documents side by side.

Every document becomes a vector: its tokens, hashed to random directions in a few dimensions, are averaged.
A Hilbert curve through that space gives a key under which near vectors are mostly near each other.
Documents are range-sorted by the key and laid end to end along the curve; the line of tokens is cut every
``length`` tokens. Only the last sequence of each range can be short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.tables import column, stored
from innsight.llm.tokens import PieceTokenizer
from innsight.llm.words import mix, text_slices

DIMENSIONS, BITS = 4, 12
TEXT_AT_ONCE = 8 << 20  # bytes encoded together; more text has fewer distinct words a byte
SPREAD = 4.0  # average directions are mostly shorter than 1 / SPREAD


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of integer points (n, dimensions) below 2**bits."""
    x = points.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):  # undo the turns of the curve, from the largest cells down
        low = (1 << level) - 1
        for axis in x:
            upper = (axis >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level) & 1
    return key


def directions(vocabulary: int) -> np.ndarray:
    """A random direction for each token id: on each of DIMENSIONS axes -1 or 1."""
    hashed = mix(np.arange(1, vocabulary + 1, dtype=np.uint64))
    return np.stack([((hashed >> np.uint64(k)) & np.uint64(1)).astype(np.int8) * 2 - 1 for k in range(DIMENSIONS)])


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 1024, end_token: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: id, ``start`` and ``length`` in the document's tokens, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``tokens``, the ids as little-endian unsigned 32-bit values.

    ``end_token`` follows every document, so a null or empty text is that token alone. ``tokenizer_path`` is
    a vocabulary file (see ``tokens``) that all executors have.
    """
    texts = docs.select(column(id_col).alias("id"), column(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = PieceTokenizer(tokenizer_path)
        direction = directions(tokenizer.size)
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text"), TEXT_AT_ONCE):
                ids, bounds = tokenizer.encode(data, offsets)
                sums = [np.concatenate(([0], np.cumsum(axis[ids], dtype=np.int64))) for axis in direction]
                means = np.stack([x[bounds[1:]] - x[bounds[:-1]] for x in sums], axis=1) / np.maximum(1, np.diff(bounds))[:, None]
                cells = np.clip((means * SPREAD + 1) * (1 << BITS - 1), 0, (1 << BITS) - 1).astype(np.int64)
                small = ids.astype("<u2" if tokenizer.size <= 1 << 16 else "<u4")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, end - row), pa.array(hilbert_keys(cells, BITS)),
                     pa.array([small[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
                     pa.array([small.itemsize] * (end - row), pa.int32())], ["id", "key", "ids", "width"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, filled = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            out = []
            for doc, ids, width in zip(batch.column("id"), batch.column("ids"), batch.column("width")):
                tokens = np.append(np.frombuffer(ids.as_buffer(), f"<u{width.as_py()}"), end_token).astype("<u4")
                at = 0
                while at < len(tokens):
                    piece = tokens[at:at + length - filled]
                    out.append((doc.as_py(), at, len(piece), len(tokens), sequence, filled, piece.tobytes()))
                    at, filled = at + len(piece), filled + len(piece)
                    if filled == length:
                        sequence, filled = sequence + 1, 0
            columns = list(zip(*out)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.column("id").type), *(pa.array(c, pa.int64()) for c in columns[1:6]),
                 pa.array(columns[6], pa.binary())],
                ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])

    tokenized = stored(texts.mapInArrow(tokenize, f"id {id_type}, key bigint, ids binary, width int"), "tokens")
    along = tokenized.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    pieces = along.mapInArrow(pack, f"id {id_type}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
                                    "offset bigint, tokens binary")
    return pieces.withColumnRenamed("id", id_col)

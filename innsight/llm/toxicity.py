"""Toxicity scores by a factorization machine over hashed terms.

Terms are the words of a text and their beginnings, hashed to buckets. Beside a weight for each term the
model learns a short vector; the product of two terms' vectors is the weight of their meeting in one text,
so that an insult next to the mention of a group counts for more than the two alone. Training uses a bounded
sample of labelled texts and only terms that are clearly more frequent in one class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.tables import column
from innsight.llm.words import hash_words, mix, text_slices

BUCKETS = 1 << 20
PREFIX_BYTES = (4, 5, 6, 7)
MAX_TRAINING_ROWS = 6000  # of each class
MIN_EVIDENCE = 4.5  # standard errors between a term's shares of the classes
FACTORS, STEPS, RATE, DECAY = 4, 300, 0.05, 1e-3


def terms(data: np.ndarray, offsets: np.ndarray, slots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, bucket) of a slice, in order; with ``slots`` only buckets that have one, as that slot."""
    words = hash_words(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
    found = []
    for hashed in (words.hashes, *(words.prefixes(n) for n in PREFIX_BYTES)):
        bucket = (mix(hashed) % np.uint64(BUCKETS)).astype(np.int64)
        some = hashed != 0
        if slots is not None:
            bucket = slots[bucket]
            some &= bucket >= 0
        found.append(text[some] * BUCKETS + bucket[some])
    distinct = np.unique(np.concatenate(found))
    return distinct // BUCKETS, distinct % BUCKETS


@dataclass
class FactorizationMachine:
    slots: np.ndarray  # of each bucket, or -1
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, text: np.ndarray, slot: np.ndarray, n: int) -> np.ndarray:
        """Of ``n`` texts, given their terms: bias, weights and the products of all pairs of factors."""
        sums = np.stack([np.bincount(text, f[slot], n) for f in self.factors.T])
        squares = np.bincount(text, (self.factors ** 2).sum(axis=1)[slot], n)
        return self.bias + np.bincount(text, self.weights[slot], n) + ((sums ** 2).sum(axis=0) - squares) / 2

    def scores(self, text: np.ndarray, slot: np.ndarray, n: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(text, slot, n), -30, 30)))


def fit(rows: list[np.ndarray], labels: np.ndarray) -> FactorizationMachine:
    """Fit to texts given as arrays of buckets, by Adam on the logistic loss with weight decay. Without texts all scores are 0.5."""
    if not rows:
        return FactorizationMachine(np.full(BUCKETS, -1, np.int64), 0.0, np.zeros(0), np.zeros((0, FACTORS)))
    text = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    bucket = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    n1, n0 = max(1, int(labels.sum())), max(1, int((1 - labels).sum()))
    in1 = np.bincount(bucket, labels[text], BUCKETS)
    in0 = np.bincount(bucket, minlength=BUCKETS) - in1
    share = (in1 + in0 + 1) / (n1 + n0 + 2)
    evidence = np.abs(in1 / n1 - in0 / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))
    chosen = np.flatnonzero(evidence >= MIN_EVIDENCE)
    slots = np.full(BUCKETS, -1, np.int64)
    slots[chosen] = np.arange(len(chosen))
    used = slots[bucket] >= 0
    text, slot = text[used], slots[bucket[used]]

    state = [np.array([np.log(n1 / n0)]), np.zeros(len(chosen)), np.random.default_rng(0).normal(0, 0.05, (len(chosen), FACTORS))]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in state]
    for step in range(1, STEPS + 1):
        machine = FactorizationMachine(slots, float(state[0][0]), state[1], state[2])
        error = (machine.scores(text, slot, len(rows)) - labels) / len(rows)
        sums = np.stack([np.bincount(text, f[slot], len(rows)) for f in state[2].T], axis=1)
        pull = error[text]
        by_factor = np.stack([np.bincount(slot, pull * sums[text, k], len(chosen)) for k in range(FACTORS)], axis=1)
        by_weight = np.bincount(slot, pull, len(chosen))
        slopes = [np.array([error.sum()]), by_weight + DECAY / len(rows) * state[1],
                  by_factor - by_weight[:, None] * state[2] + DECAY * state[2]]
        for x, slope, (mean, square) in zip(state, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            x -= RATE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return FactorizationMachine(slots, float(state[0][0]), state[1], state[2])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "label") -> FactorizationMachine:
    """Fit to about MAX_TRAINING_ROWS texts of each class at most, chosen by a hash of the id.

    Labels without an id or a value are left out, as are ids that ``docs`` doesn't have.
    """
    rows = labels.select(column(id_col).alias("id"), column(label_col).cast("int").alias("label")).dropna()
    counts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("label") == 1, MAX_TRAINING_ROWS / max(1, counts.get(1, 0))).otherwise(MAX_TRAINING_ROWS / max(1, counts.get(0, 0)))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30))
    # The sample is bounded, so it goes to the texts and not the texts to it.
    chosen = (docs.select(column(id_col).alias("id"), F.coalesce(column(text_col), F.lit("")).alias("text"))
              .join(F.broadcast(sample), "id").select("text", "label"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, end, data, offsets in text_slices(batch.column("text")):
                text, bucket = terms(data, offsets)
                cuts = np.searchsorted(text, np.arange(end - row + 1))
                found += [bucket[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.binary())], ["label", "terms"])

    table = chosen.mapInArrow(encode, "label int, terms binary").toPandas()
    return fit([np.frombuffer(x, np.int32) for x in table["terms"]], table["label"].to_numpy(np.float64))


def score(docs: DataFrame, machine: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``score`` (0 to 1) of every text. A null or empty text gets the score of no terms."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)  # BUCKETS slots and the chosen terms
    texts = docs.select(column(id_col).alias("id"), column(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [model.scores(*terms(data, offsets, model.slots), end - row)
                     for row, end, data, offsets in text_slices(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.concatenate([*found, np.zeros(0)]))], ["id", "score"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)

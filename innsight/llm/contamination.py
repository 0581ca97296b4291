"""Benchmark decontamination: documents that contain passages of test questions and answers.

Benchmark items are cut into windows of 13 words. One Aho-Corasick automaton holds the windows of all
items and finds every one of them in a single scan of a document's normalised text. Hits are reported as
word ranges and as character ranges of the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.tables import column, stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # after A-Z are lower-cased
WINDOW = 13
BLOCK_WORDS = 400_000  # benchmark words held by one automaton (about 13 nodes of 55 bytes each); more make more automata

_HITS = "hits array<struct<item:string,first_word:int,end_word:int,start:int,end:int>>"


def lower_ascii(text: str) -> str:
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


class Finder:
    """Finds the windows of all (item id, text); an item shorter than a window is one window. Words are the symbols."""

    def __init__(self, items: list[tuple[str, str]]):
        windows = defaultdict(set)
        self.numbers: dict[str, int] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in WORD.findall(lower_ascii(text))]
            for i in range(max(1, len(words) - WINDOW + 1) if words else 0):
                windows[tuple(words[i:i + WINDOW])].add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE) if windows else None
        for words, owners in windows.items():
            self.automaton.add_word(words, (len(words), sorted(owners)))
        if windows:
            self.automaton.make_automaton()

    def matches(self, words: list[str]) -> list[tuple[int, tuple[int, list[str]]]]:
        """For each occurrence the place of its last word, its length and its items."""
        return list(self.automaton.iter(tuple([self.numbers.get(w, 0) for w in words]))) if self.automaton and words else []


def find_hits(text: str, finder: Finder) -> tuple[int, list[dict]]:
    """Number of words of ``text`` and its ranges of words that windows of an item cover."""
    lowered = lower_ascii(text)
    words = WORD.findall(lowered)
    matches = finder.matches(words)
    if not matches:
        return len(words), []
    ranges: dict[str, list[list[int]]] = defaultdict(list)
    for at, (size, owners) in matches:
        end = at + 1
        for item in owners:
            start, found = end - size, ranges[item]
            while found and found[-1][1] >= end - size:  # a long window can reach several earlier ranges
                start = min(start, found.pop()[0])
            found.append([start, end])
    places = [m.span() for m in WORD.finditer(lowered)]  # lower-casing ASCII keeps positions
    return len(words), [dict(item=item, first_word=a, end_word=b, start=places[a][0], end=places[b - 1][1])
                        for item, found in ranges.items() for a, b in found]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of bounded size, so that neither the driver nor a task holds more than one."""
    block, words = [], 0
    for item, text in benchmark.toLocalIterator():
        block.append((item, text))
        words += len(WORD.findall(text))
        if words >= BLOCK_WORDS:
            yield block
            block, words = [], 0
    yield block


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: id, n_words, ``hits`` (item, word range, character range), n_hit, items, contaminated.

    ``n_hit`` counts the words in any hit; a document is contaminated if they are at least a twentieth of
    its words. Null texts have no words. Items of the same id are one item; items without an id are left out.
    """
    texts = docs.select(column(id_col).alias("id"), F.coalesce(column(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    items = benchmark.select(column(item_col).cast("string").alias("item"), column(item_text_col).alias("text")).dropna()

    def scan(block: list[tuple[str, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)  # bounded by BLOCK_WORDS

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = Finder(shared.value)
            for batch in batches:
                found = [find_hits(text.as_py(), finder) for text in batch.column("text")]
                hits = pa.array([h for _, h in found], pa.list_(pa.struct(
                    [("item", pa.string()), *((k, pa.int32()) for k in ("first_word", "end_word", "start", "end"))])))
                yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), pa.array([n for n, _ in found], pa.int64()), hits],
                                                 ["row", "id", "n_words", "hits"])

        return texts.mapInArrow(run, f"row bigint, id {id_type}, n_words bigint, {_HITS}")

    blocks = _blocks(items)
    block, other = next(blocks), next(blocks, None)
    texts = texts.withColumn("row", F.monotonically_increasing_id())
    if other is None:
        found = scan(block)
    else:  # hits of every block, brought together for each row; the numbers are written, so that all scans see the same
        texts = stored(texts, "numbered-texts")
        found = stored(scan(block), "hits")
        for block in chain([other], blocks):
            found = found.unionByName(stored(scan(block), "hits"))
        found = found.groupBy("row").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"))
    found = found.drop("row")

    ordered = F.sort_array(F.transform("hits", lambda h: F.struct(h["first_word"].alias("a"), h["end_word"].alias("b"))))
    start = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).alias("end"))
    covered = F.aggregate(ordered, start, lambda acc, h: F.struct(
        (acc["covered"] + F.greatest(F.lit(0), h["b"] - F.greatest(acc["end"], h["a"]))).alias("covered"),
        F.greatest(acc["end"], h["b"]).alias("end")), lambda acc: acc["covered"])
    return (found.withColumn("n_hit", covered)
            .withColumn("items", F.sort_array(F.array_distinct(F.transform("hits", lambda h: h["item"]))))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words")))
            .withColumnRenamed("id", id_col))

"""The n-gram Jaccard join against all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from innsight.llm.jaccard_join import blank_separated, similar_document_classes
from innsight.llm.similar_sets import bitmap, links_in_families, tile_links
from innsight.llm.words import shingle_sets

SCHEMA = "doc_id long, text string, n long, family string"


def texts() -> list[str | None]:
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(400)]
    out: list[str | None] = [None, "", " \t\n", "one", "One", "one two", "A b c d", "a B c d", "a b c d e", " ", "x\x00y x\x00y"]
    for size in (7, 12, 40, 90, 200):
        base = [rng.choice(words) for _ in range(size)]
        for changes in (0, 0, 0, 1, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(changes * size // 90 + (changes > 0)):
                copy[rng.randrange(size)] = rng.choice(words)
            out.append(rng.choice([" ", "\n", "  "]).join(copy))
        out.append(" ".join(base[: size * 9 // 10]))
    out.append("a" * 5000 + " tail of a long word")
    return out


def brute_force(rows: list[tuple[int, str | None]], similarity: float) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) - 1e-9:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    return {i: (len(s), label[i]) for i, s in sets.items()}


@pytest.mark.parametrize("similarity", [0.85, 0.6])
def test_classes_match_brute_force(spark, similarity):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in rows] + [(None, "one", 1, "x")], SCHEMA)
    found = similar_document_classes(docs, similarity=similarity).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_force(rows, similarity)


def test_rows_of_one_id_are_one_document(spark):
    docs = spark.createDataFrame([(5, "a b c d e", 1, "x"), (5, "p q r s t", 1, "x"), (5, "p q r s t", 1, "x"), (3, "a b c d e", 1, "x"),
                                  (4, "p q r s t", 1, "x")], SCHEMA)
    assert {r["doc_id"]: r["component_id"] for r in similar_document_classes(docs).collect()} == {3: 3, 4: 3, 5: 3}
    assert similar_document_classes(docs.limit(0)).count() == 0


def test_a_family_cut_into_tiles_has_the_same_classes(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2 ** 63, 300, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(300) < share], rng.integers(0, 2 ** 63, extra, dtype=np.uint64)]))
            for share, extra in zip(rng.uniform(0.3, 1, 120), rng.integers(0, 20, 120))]

    def classes(links: list[tuple[int, int]]) -> dict[int, int]:
        label = {i: i for i in range(len(sets))}
        for a, b in links:
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {i: new if x == old else x for i, x in label.items()}
        return label

    pairs = [(a, b) for a in range(120) for b in range(a) if len(np.intersect1d(sets[a], sets[b])) >= 0.8 * len(np.union1d(sets[a], sets[b]))]
    sizes, maps = np.array([len(s) for s in sets]), [bitmap(s) for s in sets]
    assert classes(tile_links(sizes, maps, np.zeros(120, int), 0.8, sets)) == classes(pairs)
    possible = classes(tile_links(sizes, maps, np.zeros(120, int), 0.8))
    assert all(possible[a] == possible[b] for a, b in pairs) and len(set(possible.values())) > 1
    table = spark.createDataFrame([(i, "f", len(s), bytearray(s.tobytes())) for i, s in enumerate(sets)], "id long, family string, n long, elements binary")
    for tile_sets in (7, 40, 4000):
        found = [(r["a"], r["b"]) for r in links_in_families(table, 0.8, "elements", tile_sets=tile_sets).collect()]
        assert classes(found) == classes(pairs)


def test_long_regular_words_differ():
    # Thue-Morse words, on which polynomial hashes modulo 2^64 collide.
    bits = ["ab"[bin(i).count("1") % 2] for i in range(2048)]
    word, other = "".join(bits), "".join("ba"[c == "b"] for c in bits)
    first, second = shingle_sets(pa.array([word, other]), 4, blank_separated)
    assert first.tolist() != second.tolist()

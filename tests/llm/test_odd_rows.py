"""Shared ids, nulls, empty tables and hard cases of the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np

from innsight.llm import contamination, jobs, licences, line_chunks, packing, quality, sentence_spans, toxicity

SCHEMA = "doc_id long, text string, lang string, source string"


def table(spark, texts: list, ids: list | None = None, sources: list | None = None):
    n = len(texts)
    return spark.createDataFrame([(i, t, "en", s) for i, t, s in zip(ids or range(n), texts, sources or [None] * n)], SCHEMA)


def sentence(seed: int, words: int = 12) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdefgiklmnoprstu") for _ in range(rng.randint(3, 9))) for _ in range(words)).capitalize() + "."


def test_rows_of_one_id_lose_nothing(spark):
    passage = [sentence(k) for k in range(6)]
    one, two = "\n".join([sentence(20), *passage]), "\n".join([sentence(21), sentence(22), "é" * 400, sentence(23), sentence(24)])
    docs = table(spark, ["\n".join(passage), one, two, one, None], [1, 7, 7, 9, 7])
    for found in (line_chunks.remove_repeated_chunks(docs), sentence_spans.remove_repeated_spans(docs)):
        rows = [(r.doc_id, r.text) for r in found.collect()]
        assert {(7, one), (7, two), (7, None), (1, "\n".join(passage))} <= set(rows) and len(rows) == 5
        assert len(dict(r for r in rows if r[0] == 9)[9]) < len(one) / 2


def test_regular_texts_with_colliding_polynomial_hashes_both_stay(spark):
    bits = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    texts = [bits + ". A shared end, it is short.", bits.translate(str.maketrans("ab", "ba")) + ". A shared end, it is short."]
    assert [r.text for r in sentence_spans.remove_repeated_spans(table(spark, texts)).orderBy("doc_id").collect()] == texts


def test_quality_has_a_row_for_each_row_and_null_sources_are_a_group(spark):
    texts = [" ".join(sentence(100 * i + k) for k in range(5)) for i in range(240)]
    docs = table(spark, texts, [i // 2 for i in range(240)], [None if i < 120 else f"small{i}" for i in range(240)])
    found = quality.quality_verdicts(docs)
    assert found.count() == 240 and found.where("distance is null").count() == 0
    assert quality.quality_verdicts(docs.limit(0)).count() == 0


def test_toxicity_without_labels_and_by_pairs_of_terms(spark):
    docs = table(spark, ["some text", None, ""])
    none = toxicity.train(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert {r.score for r in toxicity.score(docs, none).collect()} == {0.5}
    assert toxicity.score(docs.limit(0), none).count() == 0


def test_contamination_has_a_row_for_each_row_however_large_the_benchmark(spark, monkeypatch):
    items = spark.createDataFrame([(i, sentence(i, 15)) for i in range(9)] + [(3, sentence(50, 14)), (None, "x"), (11, None)], "item_id long, text string")
    docs = table(spark, [sentence(3, 15), sentence(50, 14), sentence(3, 15), None, f"{sentence(1, 15)} {sentence(8, 15)}"], [1, 1, 1, 2, None])

    def rows():
        return sorted(((r.doc_id or 0, r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination.benchmark_overlap(docs, items).collect()), key=str)

    whole = rows()
    assert whole == sorted([(1, 15, 15, ["3"], True), (1, 14, 14, ["3"], True), (1, 15, 15, ["3"], True), (2, 0, 0, [], False), (0, 30, 30, ["1", "8"], True)], key=str)
    monkeypatch.setattr(contamination, "BLOCK_WORDS", 20)
    assert rows() == whole


def test_licences_match_brute_force_without_limits_of_length(spark):
    import re

    notice = "Released under the MIT License."
    texts = [f"{notice} {'=' * 1500}", f"{'-' * 3000}\n{notice}\n{'_' * 3000}", "Mitten under the table.", None, "", sentence(1)]
    texts += [text for _, text in licences.NOTICES] + [" ".join(w for k, w in enumerate(text.split()) if k % 11 != 5) for _, text in licences.NOTICES]
    found = {(r.doc_id, r.passage): (r.licence, round(r.similarity, 9)) for r in licences.licence_notices(table(spark, texts)).collect()}

    def pairs(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(words, words[1:]))

    want = {}
    for i, text in enumerate(texts):
        for passage in {*(text or "").split("\n"), *re.split(r"(?<=[.!?])\s+|\n[ \t\r]*\n", text or ""), text or ""}:
            scored = [(-2 * len(pairs(passage) & pairs(n)) / (len(pairs(passage)) + len(pairs(n))), name) for name, n in licences.NOTICES]
            if min(scored)[0] <= -0.8:
                want[i, passage] = (min(scored)[1], round(-min(scored)[0], 9))
    assert found == want and {0, 1} <= {i for i, _ in found}


def test_the_end_marker_in_a_text_is_one_token(spark):
    rows = packing.pack_documents(table(spark, ["<|endoftext|> x", "a<|endoftext|>"]), jobs.byte_tokenizer()).orderBy("doc_id").collect()
    assert np.frombuffer(rows[0].tokens, "<u4").tolist() == [50256, 2124, 0]
    assert np.frombuffer(rows[1].tokens, "<u4").tolist()[1:] == [50256, 0] and zlib.crc32(rows[1].tokens)

"""The corpus operators on small tables, against brute force where a result can be stated that way.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from innsight.llm import (contamination, licences, line_chunks, near_duplicates, packing, quality, sentence_spans, shards,
                          toxicity, url_rules)
from innsight.llm.tokens import PieceTokenizer
from innsight.llm.words import hash_words, shingles, text_slices

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, hash int"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    out = []
    for i in range(words):
        word = "".join(rng.choice("abcdefghilmnoprstuvé") for _ in range(rng.randint(2, 9)))
        out.append(word + ("." if i % 9 == 8 else "") + ("\n" if i % 27 == 26 else " "))
    return "".join(out).strip()


@pytest.fixture(scope="module")
def docs(spark):
    """Plain texts, copies, a near copy, a shared passage, null, empty and one-word texts; names that may clash."""
    texts = [prose(i, 120) for i in range(20)]
    texts += [texts[0], texts[0], texts[1].replace(texts[1].split()[60], "changed", 1), None, "", "", "one", " \n \n "]
    passage = prose(99, 81)
    texts += [f"{prose(50, 30)}\n{passage}\n{prose(51, 30)}", f"{prose(52, 45)}\n{passage}\n{prose(53, 20)}"]
    rows = [(i, t, None if i % 7 == 3 else "en", "s", None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_brute_force(docs, texts, empty):
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}

    def runs(text):
        words = re.findall(r"[^\W_]+", text or "")
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: runs(t) for i, t in texts.items()}
    for a in texts:
        for b in texts:
            alike = (texts[a] or "") == (texts[b] or "") or len(sets[a] & sets[b]) >= 0.8 * max(1, len(sets[a] | sets[b]))
            assert (found[a] == found[b]) == alike, (a, b)
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_near_duplicates_among_pages_of_one_template(spark):
    rng = random.Random(5)

    def edited(words, n):
        return [f"new{rng.random()}"[2:] if i in places else w for places in [set(rng.sample(range(400), n))] for i, w in enumerate(words)]

    template = [f"word{i}" for i in range(400)]
    pages = [edited(template, 6) for _ in range(60)]  # any two have a similarity of about 0.74
    pages += [edited(page, 4) for page in pages[:6]]  # 0.9 to the page that they come from
    docs = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(pages)], "doc_id int, text string")
    found = dict(near_duplicates.near_duplicate_classes(docs, bands=4, rows=1).collect())
    assert found == {i: i if i < 60 else i - 60 for i in range(66)}


def test_line_chunks_keep_one_copy_and_other_texts(docs, texts, empty):
    rows = line_chunks.remove_repeated_chunks(docs).collect()
    left = {r["doc_id"]: r["text"] for r in rows}
    assert left[20] == left[21] == "" and left[0] == texts[0] and left[23] is None
    assert all(left[r["doc_id"]] == texts[r["doc_id"]] for r in rows if not r["removed_lines"])
    lines = lambda found: {x for t in found.values() for x in (t or "").split("\n")}
    assert lines(texts) == lines(left)
    assert line_chunks.remove_repeated_chunks(empty).count() == 0


def test_short_passages_between_different_lines_are_removed_once(spark):
    line = lambda i: prose(i, 12).replace("\n", " ")
    texts = []
    for n in range(40):  # passages of 2 to 5 lines, each in two texts that share nothing else
        passage = [line(1000 + 10 * n + k) for k in range(2 + n % 4)]
        texts += ["\n".join([line(2000 + 10 * n + 4 * i), *passage, line(2001 + 10 * n + 4 * i)]) for i in range(2)]
    texts += ["a\na\na\na", f"{line(1)}\n\n{line(2)}", f"{line(3)}\n\n{line(1)}\n\n{line(4)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    left = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_chunks.remove_repeated_chunks(docs).collect()}
    for n in range(40):
        lines = texts[2 * n + 1].split("\n")
        assert left[2 * n] == (texts[2 * n], 0) and left[2 * n + 1] == (f"{lines[0]}\n{lines[-1]}", 2 + n % 4)
    assert left[80] == ("a\na", 2) and left[82] == (texts[82], 0)  # a single line isn't removed


def test_line_removal_matches_brute_force_over_all_pairs(spark):
    rng = random.Random(5)
    pool = [[f"line {n} {k}" for k in range(rng.randint(2, 40))] for n in range(12)]
    texts = []
    for i in range(60):  # passages, parts of passages and runs of one line, between lines of their own
        lines = []
        for j in range(rng.randint(0, 4)):
            passage = rng.choice(pool)
            a = rng.randrange(len(passage))
            lines += [f"own {i} {j}", *passage[a:a + rng.choice([2, 5, 50])], *[""] * rng.randint(0, 1), *["same"] * rng.choice([0, 0, 1, 5])]
        texts.append("\n".join(lines))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    seen, want = {}, {}
    for i, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        filled = [k for k, line in enumerate(lines) if line.strip()]
        for a, b in zip(filled, filled[1:]):
            doc, first = seen.setdefault("\n".join(lines[a:b + 1]), (i, a))
            gone |= set(range(a if doc < i else max(a, first + b - a + 1), b + 1)) if (doc, first) != (i, a) else set()
        kept = [k for k in range(len(lines)) if k not in gone]
        want[i] = "\n".join(lines[k] for k in kept) if not gone or any(lines[k].strip() for k in kept) else ""
    assert {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(docs).collect()} == want


def test_sentence_spans_remove_the_shared_passage_once(docs, texts, empty):
    rows = sentence_spans.remove_repeated_spans(docs).collect()
    left = {r["doc_id"]: r["text"] for r in rows}
    middle = prose(99, 81)[120:320]
    assert middle in left[28] and middle not in left[29] and left[29].startswith(prose(52, 36)[:150])
    assert len(left[20].encode()) < sentence_spans.MIN_BYTES  # what is too short for a span of its own
    assert all(left[i] == texts[i] for i in [*range(20), 23, 24, 26, 27])
    assert sentence_spans.remove_repeated_spans(empty).count() == 0


def test_contamination_reports_words_and_places(spark, docs, texts, empty):
    items = spark.createDataFrame([(7, " ".join(texts[3].upper().replace("É", "é").split()[10:40])), (8, "ONE"), (9, None), (10, "")],
                                  "item_id int, text string")
    rows = {r["doc_id"]: r for r in contamination.benchmark_overlap(docs, items).collect()}
    assert (rows[3]["n_hit"], rows[3]["items"], rows[3]["contaminated"]) == (30, ["7"], True)
    hit = rows[3]["hits"][0]
    assert texts[3][hit["start"]:hit["end"]].split()[0] == texts[3].split()[10].strip(".")
    assert rows[26]["items"] == ["8"] and rows[4]["n_hit"] == rows[23]["n_words"] == 0
    assert contamination.benchmark_overlap(empty, items).count() == 0
    assert contamination.benchmark_overlap(docs, items.limit(0)).where("contaminated").count() == 0


def test_a_window_around_shorter_matches_is_one_whole_range():
    words = "a b c d e f g h i j k l m".split()
    finder = contamination.Finder([("7", " ".join(words)), ("7", "b c"), ("7", "f g h")])
    n_words, hits = contamination.find_hits(" ".join(words), finder)
    assert n_words == 13 and [(h["first_word"], h["end_word"]) for h in hits] == [(0, 13)]


def test_contamination_in_several_blocks_is_the_same(spark, docs, texts, monkeypatch):
    items = spark.createDataFrame([(i, " ".join(texts[i].split()[5:35])) for i in range(4)], "item_id int, text string")
    rows = lambda: sorted((r["doc_id"], r["n_hit"], r["items"]) for r in contamination.benchmark_overlap(docs, items).collect())
    whole = rows()
    monkeypatch.setattr(contamination, "BLOCK_WORDS", 40)
    assert rows() == whole


def test_token_ids_are_those_of_whole_texts():
    whole = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    odd = ["", None, " ", "  a  b  ", "a\n\n b \n", "é è\u0085 x", "<|endoftext|> x", "日本 語 \t\r\n x", "a　b c  d", prose(1, 300)]
    _, _, data, offsets = next(text_slices(pa.array(odd)))
    ids, bounds = PieceTokenizer(f"{TOKENIZERS}/byte_bpe_50k.tiktoken").encode(data, offsets)
    for i, text in enumerate(odd):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_packing_lays_out_every_token_once(docs, texts, empty):
    path = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    rows = packing.pack_documents(docs, path, length=64).collect()
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: (r["start"], r["offset"])):
        assert r["start"] == len(by_doc.get(r["doc_id"], b"")) // 4
        by_doc[r["doc_id"]] = by_doc.get(r["doc_id"], b"") + bytes(r["tokens"])
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert by_doc.keys() == texts.keys() and by_doc[23] == b"\0" * 4
    for pieces in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack_documents(empty, path).count() == 0


def test_neighbours_on_the_hilbert_curve_are_neighbours_in_space():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_quality_counts_match_brute_force_and_junk_is_rejected(spark, empty):
    junk = lambda i: " ".join(f"{w}###" for w in prose(1000 + i, 60).split())
    texts = [prose(i, 80) for i in range(150)] + [junk(i) for i in range(20)] + [None, "", "a b", "a b c d e f " * 9, "x x\nx x\n\n" * 3]
    docs = spark.createDataFrame([(i, t, "en", "s", 0, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    for r in quality.quality_verdicts(docs).collect():
        text = texts[r["doc_id"]] or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if x.strip()]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert r["kept"] == (r["doc_id"] < 150)
    assert quality.quality_verdicts(empty).count() == 0


def test_shards_are_of_equal_size_with_a_hot_text(spark, empty):
    texts = [prose(i, 20 + i % 90) for i in range(400)] + ["the same text"] * 300 + [None, ""]
    docs = spark.createDataFrame([(i, t, "en", "s", 0, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    rows = shards.balanced_shards(docs, 8).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == len(texts) and len(sizes) == 8 and sizes.max() - sizes.min() <= 2 * rows["size"].max()
    assert all(sorted(x["slot"]) == list(range(len(x))) for _, x in rows.groupby("shard"))
    assert shards.balanced_shards(empty, 8).count() == 0


def test_licence_notices_are_found_and_other_lines_are_not(docs, spark):
    made = [(1, "Some words.\nReleased  under the MIT licence!\nLicensed under the Apache License, version 2.0"), (2, None), (3, ""), (4, "license")]
    found = licences.licence_notices(spark.createDataFrame(made, "doc_id int, text string")).collect()
    assert [(r["doc_id"], r["licence"]) for r in found] == [(1, "Apache-2.0")]
    assert licences.licence_notices(docs).count() == 0


def test_licence_sentences_are_found_within_lines_and_across_them(spark):
    texts = {"MIT": "Copyright (c) 2021 Example Corp. Released under the MIT License.",
             "GPL-3.0": "A tool. This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General "
                        "Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version. More.",
             "BSD-2-Clause": "All rights reserved.\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted "
                             "provided that the following conditions are met:\n\n1. Some.",
             "ISC": "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided "
                    "that the above\ncopyright notice and this permission notice appear in all copies."}
    found = licences.licence_notices(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert {(r["doc_id"], r["licence"]) for r in found} == {(k, k) for k in texts}


def test_the_longest_url_rule_wins(spark):
    rules = [url_rules.host_rule("block", "net", "/"), url_rules.host_rule("allow", "example.net", "/en/"), *url_rules.UNWANTED]
    urls = {"http://a.Example.NET/en/1?q#x": ("example.net/en/", "allow"), "http://example.net/EN/": ("net/", "block"), "http://net": (None, "allow"),
            "http://notexample.net/en/": ("net/", "block"), "https://a.org/Casino/x": ("word:casino", "block"), "plain": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate([*urls, "http://net"])], "page_id int, url string, path string")
    found = {r["page_id"]: r for r in url_rules.judge_urls(pages, rules).collect()}
    assert [(found[i]["rule"], found[i]["verdict"]) for i in range(len(urls))] == list(urls.values())
    assert (found[0]["host"], found[0]["path"]) == ("a.example.net", "/en/1") and len(found) == len(urls) + 1


def test_unwanted_addresses_of_every_category_are_blocked(spark):
    blocked = ["best-bets.example/a", "www.megacasino24.example", "sexy-chat.example/", "freeporn.example/x", "discount-meds.example",
               "ads.shop.example/b", "a.example/adclick/1", "tracking.example", "buy-backlinks.example", "a.example/viagra"]
    allowed = ["adult-education.example/", "a.example/ads/how-to", "a.example/tracking/parcel", "alphabet.example", "essex.example/pills", "badge.example"]
    pages = spark.createDataFrame([(f"http://{u}",) for u in blocked + allowed], "url string")
    found = {r["url"][7:]: r["verdict"] for r in url_rules.judge_urls(pages, url_rules.UNWANTED).collect()}
    assert found == dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")


def test_indexed_rules_judge_like_all_rules_on_every_url(spark):
    assert all(rule.words for rule in url_rules.UNWANTED)  # none has to run on every address
    rng = random.Random(3)
    parts = "free spins bets casino megacasino online-pharmacy sex education ads shop xxx news link exchange a porno no-deposit bonus".split()
    urls = [f"http://{rng.choice(parts)}{rng.choice('.-')}{rng.choice(parts)}.example/{rng.choice(parts)}{rng.choice('/-_')}{rng.choice(parts)}" for _ in range(400)]

    def best(url):
        fits = [(-rule.strength, rule.name, rule.verdict) for rule in url_rules.UNWANTED if re.search(rule.pattern, url[7:])]
        return min(fits)[1:] if fits else (None, "allow")

    found = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), url_rules.UNWANTED).collect()
    assert {r["url"]: (r["rule"], r["verdict"]) for r in found} == {u: best(u) for u in urls}


def test_toxicity_is_learned_for_held_out_texts(spark):
    insult = lambda i: prose(i, 60) + f" grumblor{'abcdefgh'[i % 8]} nastifax."  # made-up insults
    rows = [(i, insult(i) if i % 4 == 0 else prose(i, 60), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id int, text string, label int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.where("doc_id < 500").select("doc_id", "label"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert all((scores[i] >= 0.7) == bool(label) for i, _, label in rows[500:])
    assert 0 <= scores[900] == scores[901] < 0.7


def test_short_texts_are_one_shingle():
    _, _, data, offsets = next(text_slices(pa.array(["a b", None, "a b c d e f", "A, b"])))
    runs, text = shingles(hash_words(data, offsets), 5)
    assert text.tolist() == [0, 2, 2, 3] and runs[0] == runs[3]

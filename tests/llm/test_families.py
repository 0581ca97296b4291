"""Texts that met by chance are not compared with all that others met."""

from __future__ import annotations

from pyspark.sql import functions as F

from innsight.llm import similar_sets
from innsight.llm.words import hash_words


def test_chains_of_chance_meetings_are_no_large_family(spark, monkeypatch):
    largest, compare = [], similar_sets.links_in_families

    def watched(sets, *args):
        largest.append(max((r["count"] for r in sets.groupBy("family").count().collect()), default=0))
        return compare(sets, *args)

    monkeypatch.setattr(similar_sets, "links_in_families", watched)
    # Texts made up for the test: 40 different ones, of which the last two are alike but for a word at the end.
    words = [[f"w{i}x{k}" for k in range(60)] for i in range(39)]
    texts = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate([*words, words[38][:-1] + ["other"]])], "id long, text string")
    meetings = spark.createDataFrame([(i + 1, i) for i in range(39)], "id long, first long")
    shingles = {i: next(similar_sets.shingle_sets(batch, 4, hash_words)) for i, batch in
                ((r.id, similar_sets.pa.array([r.text])) for r in texts.collect())}
    maps = spark.createDataFrame([(i, len(s), bytearray(similar_sets.bitmap(s).tobytes())) for i, s in shingles.items()], "id long, n long, bitmap binary")
    links = similar_sets.links_of_meetings(meetings, maps, texts, 4, 0.85, hash_words)
    assert [sorted(r) for r in links.select(F.col("a"), F.col("b")).distinct().collect()] == [[38, 39]]
    assert largest[0] == 2

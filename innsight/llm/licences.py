"""Licence scans: passages of texts that say nearly the same as a licence notice.

Every line, sentence and paragraph is compared with the notices by the Dice coefficient of their sets of word
pairs. Two sets that are alike enough are of similar size, so a passage meets only the notices within these
bounds; the comparison joins on the size. A match also needs two thirds of the notice's word pairs, so texts and
passages without any of a few telling words are left aside unsplit. Only Spark's column functions are used.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.tables import column, let

SIMILARITY = 0.8

# Usual notices by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License v3.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "Licensed under the GNU General Public License v2.0."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    # Sentences by which the usual headers and full texts are known.
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                "the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
                "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
                "the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                     "following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                     "derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("Apache-2.0", "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, "
                   "non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, publicly "
                   "display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form."),
]


def _normal_words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def telling_words(notices: list[tuple[str, str]], similarity: float) -> list[str]:
    """Words of which every match of a notice has one, preferably long ones.

    A match lacks so few of a notice's pairs that, of any pairs more than these, one is there. Words are chosen until so
    many pairs of every notice hold one.
    """
    chosen: list[str] = []
    for _, text in sorted(notices, key=lambda n: len(n[1])):
        words = re.findall(r"[^\W_]+", text.lower())
        pairs = set(zip(words, words[1:]))
        enough = len(pairs) - math.ceil(similarity / (2 - similarity) * len(pairs) - 1e-9) + 1
        for word in sorted(set(words), key=lambda w: (-len(w), w)):
            if sum(any(w in chosen for w in pair) for pair in pairs) >= enough:
                break
            if word not in chosen:
                chosen.append(word)
    return chosen


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    notices: list[tuple[str, str]] | None = None, similarity: float = SIMILARITY) -> DataFrame:
    """One row per passage that matches: id, ``passage`` (as in the text), ``licence`` and ``similarity``.

    A passage gets the most similar notice, of equals the first by name. A passage that occurs twice in a
    text is reported once. Null and empty texts have no passages. ``notices`` is a list kept by hand.
    """
    book = docs.sparkSession.createDataFrame(notices or NOTICES, "licence string, notice string")
    book = book.select("licence", _normal_words(F.col("notice")).alias("words")).where("size(words) > 1")
    book = book.select("licence", _pairs(F.col("words")).alias("notice_pairs"))
    least = similarity / (2 - similarity)
    n = F.size("notice_pairs")
    by_size = book.select("licence", "notice_pairs", F.explode(F.sequence(
        F.greatest(F.lit(1), F.ceil(n * least - 1e-9).cast("int")), F.floor(n / least + 1e-9).cast("int"))).alias("size"))
    told = telling_words(notices or NOTICES, similarity)

    def may_match(c: Column) -> Column:
        return let(F.lower(c), lambda low: reduce(or_, [low.contains(w) for w in told], F.lit(False)))

    text = column(text_col)
    passages = F.array_distinct(F.concat(F.split(text, "\n"), F.split(text, r"\n[ \t\r]*\n"), F.split(text, r"(?<=[.!?])\s+|\n[ \t\r]*\n")))
    short = docs.where(may_match(text)).select(column(id_col).alias("id"), F.explode(F.filter(passages, may_match)).alias("passage"))
    paired = short.select("id", "passage", let(_normal_words(F.col("passage")), lambda w: F.when(F.size(w) > 1, _pairs(w))).alias("pairs"))
    compared = paired.withColumn("size", F.size("pairs")).join(F.broadcast(by_size), "size")  # a few hundred rows
    dice = 2 * F.size(F.array_intersect("pairs", "notice_pairs")) / (F.size("pairs") + F.size("notice_pairs"))
    best = (compared.withColumn("similarity", dice).where(F.col("similarity") >= similarity)
            .groupBy("id", "passage").agg(F.min(F.struct(-F.col("similarity"), F.col("licence"))).alias("best")))
    return best.select(F.col("id").alias(id_col), "passage", F.col("best.licence").alias("licence"),
                       (-F.col("best.col1")).alias("similarity"))

"""Removal of multi-line passages that repeat across a corpus.

A rolling hash over the hashes of three lines decides where chunks start, so a copied passage is cut at the same
lines wherever it stands, and long copies are found by few chunks. What lies at the edges of a copied chunk, and
passages too short to hold one, are found by pairs: every line and the next one that isn't blank. Of every chunk or
pair that occurs more than once the first occurrence (smallest id, then position) stays; the lines of the others go
once their bytes have been compared with it. Only Spark's column functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.tables import column, let, repeated_ids, stored, whole_row

CHUNK_LINES = 8  # the mean length of a chunk
ROLLED_LINES = 3


def _filled(lines: Column, numbers: Column) -> Column:
    """Those of the line ``numbers`` whose lines aren't blank."""
    return F.filter(numbers, lambda i: F.btrim(F.get(lines, i), F.lit(" \t\r\n")) != "")


def _numbers(lines: Column) -> Column:
    return F.sequence(F.lit(0), F.size(lines) - 1)


def _chunk(lines: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(lines, start + 1, size), "\n")


def _hashes(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.xxhash64(line))


def _starts(hashes: Column) -> Column:
    """Places where chunks start: the first, and those where the rolling hash of the lines from there on says so."""

    def rolled(k: Column) -> Column:
        turned = [F.shiftleft(h, i).bitwiseOR(F.shiftrightunsigned(h, 64 - i)) if i else h
                  for i, h in enumerate(F.coalesce(F.get(hashes, k + i), F.lit(0).cast("long")) for i in range(ROLLED_LINES))]
        return reduce(Column.bitwiseXOR, turned)

    return F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), lambda k: (k == 0) | (F.pmod(rolled(k), F.lit(CHUNK_LINES)) == 0))


def _chunks_and_pairs(lines: Column) -> Column:
    """``start``, ``size`` and ``hash`` of chunks of three lines or more (``whole``) and of all pairs; ``chunk`` says in which
    chunk they lie, null for a pair across two."""

    def cut(hashes: Column, filled: Column, starts: Column) -> Column:
        def run(first: Column, last: Column, chunk: Column, whole: bool = False) -> Column:
            return let(F.get(filled, first), lambda start: let(F.get(filled, last) - start + 1, lambda size: F.struct(
                start.alias("start"), size.alias("size"), F.xxhash64(F.slice(hashes, start + 1, size)).alias("hash"), chunk.cast("int").alias("chunk"),
                F.lit(whole).alias("whole"))))

        def of_chunk(first: Column, j: Column) -> Column:
            last = F.coalesce(F.get(starts, j + 1), F.size(filled)) - 1
            return let(last, lambda last: F.concat(
                F.when(last > first + 1, F.array(run(first, last, first, whole=True))).otherwise(F.array()),
                F.when(last > first, F.transform(F.sequence(first, last - 1), lambda k: run(k, k + 1, first))).otherwise(F.array()),
                F.when(last < F.size(filled) - 1, F.array(run(last, last + 1, F.lit(None)))).otherwise(F.array())))

        return F.flatten(F.transform(starts, of_chunk))

    return let(_hashes(lines), lambda hashes: let(_filled(lines, _numbers(lines)), lambda filled: F.when(F.size(filled) > 1, let(
        _starts(F.transform(filled, lambda i: F.get(hashes, i))), lambda starts: cut(hashes, filled, starts)))))


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated chunks removed from the text, and ``removed_lines``, their number of lines.

    A text that repeats nothing stays as it is, byte for byte; one whose lines are all repeated becomes
    empty. Null texts stay null. A single line is never removed for itself. The first occurrence of every
    line stays, but a passage that is first in a text can lose lines to a longer one that is copied there.
    Rows that share an id, and rows without one, stay as they are; other texts can repeat them.
    """
    texts = docs.select(column(id_col).alias("id"), F.split(column(text_col), "\n").alias("lines"))
    placed = (texts.select("id", F.explode(_chunks_and_pairs(F.col("lines"))).alias("c"))
              .select(F.struct("id", "c.start").alias("at"), "c.size", "c.hash", "c.chunk", "c.whole"))

    # Only hashes are shuffled until it is known which chunks repeat. Pairs in a chunk that is a copy go with it.
    firsts = placed.groupBy("hash").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").select("hash", "first")
    copied = F.max(F.col("whole") & (F.col("at") != F.col("first"))).over(Window.partitionBy("id", "chunk"))
    marked = (placed.join(firsts, "hash").withColumn("id", F.col("at.id")).repartition("id").withColumn("copied", copied)
              .where("whole or chunk is null or not copied")
              .groupBy("id").agg(F.collect_list(F.struct("at", "size", "hash", "first")).alias("marked")))
    copies = stored(texts.join(marked, "id").select("lines", F.explode("marked").alias("m"))
                    .select("m.*", _chunk(F.col("lines"), F.col("m.at.start"), F.col("m.size")).alias("chunk"))
                    .where(F.xxhash64(_hashes(F.split("chunk", "\n"))) == F.col("hash")), "repeated-chunks")
    originals = copies.where("at = first").select("hash", F.col("chunk").alias("original")).dropDuplicates(["hash"])
    # A copy that overlaps its original, as in a run of equal lines, loses only what lies behind it.
    start = F.when(F.col("at.id") == F.col("first.id"), F.greatest("at.start", F.col("first.start") + F.col("size"))).otherwise(F.col("at.start"))
    gone = (copies.where("at != first").join(originals, "hash").where("chunk = original")
            .groupBy(F.col("at.id").alias("id"))
            .agg(F.flatten(F.collect_list(F.sequence(start, F.col("at.start") + F.col("size") - 1))).alias("gone")))

    def without(lines: Column, gone: Column) -> Column:
        kept = F.array_except(_numbers(lines), gone)
        return let(kept, lambda kept: F.when(F.size(_filled(lines, kept)) > 0, F.transform(kept, lambda i: F.get(lines, i)))
                   .otherwise(F.array().cast("array<string>")))

    gone = gone.join(repeated_ids(docs, id_col), "id", "left_anti")
    rows = docs.select(column(id_col).alias("id"), whole_row(docs).alias("row")).join(gone, "id", "left")
    text = F.col("row").getField(text_col)
    left = F.when(F.col("gone").isNotNull(), let(F.split(text, "\n"), lambda lines: let(without(lines, F.col("gone")), lambda kept: F.struct(
        F.array_join(kept, "\n").alias("text"), (F.size(lines) - F.size(kept)).cast("long").alias("removed_lines")))))
    shorter = rows.select("row", left.alias("left")).select(
        "row", F.when(F.col("left").isNull(), text).otherwise(F.col("left.text")).alias("text"),
        F.coalesce("left.removed_lines", F.lit(0).cast("long")).alias("removed_lines"))
    return shorter.select(*[F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns if c != "removed_lines"],
                          "removed_lines")

"""Quality rules: fixed rules on word counts and repetition, then robust outliers per language and source.

Each text becomes a vector of transformed statistics. For every language and source the centre and
spread of its ordinary texts are estimated by minimum covariance determinant: starting from the half
of the texts nearest to the medians, each concentration step takes mean and covariance of the current
half and then the half nearest by Mahalanobis distance, which never raises the determinant. Junk that
makes up less than half of a source therefore can't shift the estimates. Texts far outside are rejected.

Everything is built from Spark's own column functions; groups only meet combinable aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.tables import column, let, stored

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

# The vector: transformed statistics, each with the least standard deviation it is given. Where all
# ordinary texts are alike in a statistic, small differences are then no outliers.
FEATURES = {
    "word_length": (lambda: F.log(F.col("word_chars") / F.col("n_words")), 0.15),
    "symbols": (lambda: F.sqrt(F.col("n_symbols") / F.col("word_chars")), 0.04),
    "capitals": (lambda: F.sqrt(F.col("n_capitals") / F.col("word_chars")), 0.06),
    "repeated_lines": (lambda: F.sqrt(F.col("n_dup_lines") / F.col("n_words")), 0.06),
    "repeated_words": (lambda: F.sqrt(F.col("n_repeat_words") / F.col("n_words")), 0.15),
}
MAX_DISTANCE = 6.0
CONCENTRATION_STEPS = 5
MIN_GROUP = 100


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs more than once among ``windows``."""
    in_order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Neighbours in hash order with equal hashes are repeats.
    marked = let(in_order, lambda placed: F.transform(placed, lambda x, k: F.when(
        (F.get(placed, k - 1)["h"] == x["h"]) | (F.get(placed, k + 1)["h"] == x["h"]), x["i"])))
    places = F.sort_array(F.array_compact(marked))
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    return F.aggregate(places, start, lambda acc, i: F.struct(
        (acc["covered"] + i + REPEAT_WINDOW - F.greatest(acc["end"], i)).alias("covered"),
        (i + REPEAT_WINDOW).alias("end")), lambda acc: acc["covered"])


def text_statistics(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``keep`` and the counts of every text. A null text has no words.

    n_words; word_chars: characters in words; n_symbols; n_capitals; n_dup_lines: lines with a word that
    equal an earlier line; n_repeat_words: words in windows of five that occur again in the text.
    """
    text = F.coalesce(column(text_col), F.lit(""))
    kept = F.struct(*[column(c) for c in keep]) if keep else F.struct(F.lit(1))
    split = docs.select(kept.alias("kept"), text.alias("text"),
                        F.split(F.btrim(text, F.lit(SPACE)), f"[{SPACE}]+").alias("words"),
                        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "").alias("lines"))
    some = F.col("words")[0] != ""
    hashed = split.select(
        "kept", F.when(some, F.size("words")).otherwise(0).cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    last = F.size("hashes") - REPEAT_WINDOW
    windows = hashed.withColumn("windows", F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(REPEAT_WINDOW)]))))
    repeated = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _repeated_words(F.col("windows"))).otherwise(0)
    return windows.select(*([f"kept.`{c}`" for c in keep]), "n_words", "word_chars", "n_symbols", "n_capitals", "n_dup_lines",
                          repeated.cast("long").alias("n_repeat_words"))


def _distance(vector: str, mean: str, factor: str) -> Column:
    """Squared Mahalanobis distance, by forward substitution with the Cholesky factor of the covariance.

    Each value of ``z`` is what the earlier ones leave over, divided by the diagonal of the factor.
    """
    d = len(FEATURES)

    def further(i: int, z: list[Column]) -> Column:
        if i == d:
            return sum((x * x for x in z), F.lit(0.0))
        known = sum((x * F.col(factor)[i * d + k] for k, x in enumerate(z)), F.lit(0.0))
        return let((F.col(vector)[i] - F.col(mean)[i] - known) / F.col(factor)[i * d + i], lambda x: further(i + 1, [*z, x]))

    return further(0, [])


def _centre_and_spread(rows: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance of ``vector`` for each ``part``."""
    d = len(FEATURES)
    x = [F.col("vector")[i] for i in range(d)]
    found = rows.groupBy("part").agg(
        F.array(*[F.avg(v) for v in x]).alias("mean"),
        F.array(*[F.covar_pop(x[i], x[j]) for i in range(d) for j in range(i + 1)]).alias("cov"))
    floors = [floor for _, floor in FEATURES.values()]
    for i in range(d):
        for j in range(i + 1):  # one entry of the factor after the other, row by row
            entry = F.col("cov")[i * (i + 1) // 2 + j] + (F.lit(floors[i] ** 2) if i == j else 0.0)
            entry = entry - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            found = found.withColumn(f"l{i}{j}", F.sqrt(entry) if i == j else entry / F.col(f"l{j}{j}"))
    return found.select("part", "mean", F.array(*[F.col(f"l{i}{j}") if j <= i else F.lit(0.0)
                                                  for i in range(d) for j in range(d)]).alias("factor"))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     source_col: str = "source") -> DataFrame:
    """One row for each row of ``docs``: its id, its counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than ten words, or over a fifth of them in repeated windows of five. The
    others are kept unless their distance from the ordinary texts of their language and source is above
    MAX_DISTANCE. Sources with fewer than MIN_GROUP texts in a language are judged together; a null
    language or source is a value of its own.
    """
    counts = text_statistics(docs.withColumns({}), text_col, keep=(id_col, lang_col, source_col))
    counts = counts.select(column(id_col).alias("id"), column(lang_col).alias("lang"), column(source_col).alias("source"),
                           "n_words", "word_chars", "n_symbols", "n_capitals", "n_dup_lines", "n_repeat_words")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    # Numbered once they are written, so that repeated ids don't meet each other.
    counts = stored(counts.withColumn("base_failed", failed).withColumn("row", F.monotonically_increasing_id()), "statistics")
    named = lambda g: F.to_json(g, {"ignoreNullFields": "false"})
    group = F.struct(F.col("lang"), F.col("source"))
    measured = counts.where("not base_failed")
    large = (measured.groupBy(group.alias("g")).agg(F.count("*").alias("n")).where(F.col("n") >= MIN_GROUP)
             .select(named("g").alias("part")))
    vectors = (measured.select("row", named(group).alias("own"), named(F.struct("lang")).alias("shared"),
                               F.array(*[make() for make, _ in FEATURES.values()]).alias("vector"))
               .join(large.withColumn("own", F.col("part")), "own", "left")
               .select("row", F.coalesce("part", "shared").alias("part"), "vector"))
    vectors = stored(vectors, "vectors")

    d = len(FEATURES)
    medians = vectors.groupBy("part").agg(F.array(*[F.percentile_approx(F.col("vector")[i], 0.5) for i in range(d)]).alias("mean"))
    scales = F.array(*[F.lit(floor if i == j else 0.0) for i, (_, floor) in enumerate(FEATURES.values()) for j in range(d)])
    fit = medians.withColumn("factor", scales)
    for _ in range(CONCENTRATION_STEPS):
        far = vectors.join(fit, "part").select("part", "vector", _distance("vector", "mean", "factor").alias("far"))
        half = far.groupBy("part").agg(F.percentile_approx("far", 0.5).alias("half"))
        fit = stored(_centre_and_spread(far.join(half, "part").where("far <= half")), "fit")
    distances = vectors.join(fit, "part").select("row", F.sqrt(_distance("vector", "mean", "factor")).alias("distance"))
    return (counts.join(distances, "row", "left")
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE))
            .drop("lang", "source", "row").withColumnRenamed("id", id_col))

"""Shards of nearly equal size, cut from the sorted records at sampled splitters.

Records are ordered by a hash of their text and then of their id, so equal texts are neighbours. A sample,
drawn with chances in proportion to size, gives splitters at equal steps of the sampled bytes. They cut the
order into many more ranges than shards. Ranges that turn out overfull are sampled again and subdivided. With
the exact bytes before every range known, each record's place in the whole order follows from a running sum
within its range, and the place decides the shard. No range grows with the data, a hot text included.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.tables import column, stored

RANGES_PER_SHARD = 8
RANGE_BYTES = 4 << 30  # a range covers at most about so much text, of which only ids and sizes are sorted
SAMPLES_PER_RANGE = 32
ROW_BYTES = 16  # counted for each record besides its text


def _splitters(records: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Keys that cut ``records`` into ``ranges`` of about equal bytes, from a size-weighted sample."""
    step = max(1.0, total / (ranges * SAMPLES_PER_RANGE))  # bytes that one sampled record stands for
    chance = (F.pmod(F.xxhash64("key", "id"), F.lit(1 << 30)) + 0.5) / (1 << 30)
    sample = records.where(chance * step < F.col("size")).select("key", "size").toPandas().sort_values("key")
    weight = np.maximum(sample["size"].to_numpy(np.float64), step).cumsum()
    if not len(weight):
        return np.zeros(0, np.int64)
    places = np.searchsorted(weight, weight[-1] * np.arange(1, ranges) / ranges)
    return np.unique(sample["key"].to_numpy(np.int64)[places])


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per record: id, ``size``, ``text_crc32``, ``shard`` and ``slot``, its place in the shard.

    ``size`` is the text's UTF-8 bytes and ROW_BYTES; a null text has none. Shards differ by the size of a
    record or two. Equal texts are in one shard or in shards that follow each other. Slots count from 0.
    """
    text = F.coalesce(column(text_col), F.lit(""))
    # 43 bits of the text's hash, then 20 of the id's, so that even a very frequent text has many keys.
    key = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 21), 20) + F.shiftrightunsigned(F.xxhash64(column(id_col)), 44)
    records = stored(docs.select(column(id_col).alias("id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                                 F.crc32(text.cast("binary")).alias("text_crc32"), key.alias("key")), "records")
    total = records.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    ranges = max(shards * RANGES_PER_SHARD, total // RANGE_BYTES)
    splitters = _splitters(records, total, ranges)

    def placed(splitters: np.ndarray) -> tuple[DataFrame, pd.DataFrame]:
        @F.pandas_udf("int")
        def range_of(key: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(splitters, key.to_numpy(), "right"))

        found = records.withColumn("range", range_of("key"))
        return found, found.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).toPandas().sort_values("range")

    found, filled = placed(splitters)
    overfull = filled[(filled["bytes"] > 2 * total / ranges) & (filled["rows"] > 1)]
    if len(overfull):
        inside = found.join(F.broadcast(docs.sparkSession.createDataFrame(overfull[["range"]].astype("int32"))), "range")
        more = _splitters(inside, int(overfull["bytes"].sum()), int(np.ceil(4 * overfull["bytes"].sum() * ranges / total)))
        found, filled = placed(np.union1d(splitters, more))

    before = pd.DataFrame({"range": filled["range"].astype("int32"), "bytes_before": filled["bytes"].cumsum() - filled["bytes"],
                           "rows_before": filled["rows"].cumsum() - filled["rows"]}).astype("int64")
    offsets = docs.sparkSession.createDataFrame(before, "range long, bytes_before long, rows_before long") if len(before) else \
        docs.sparkSession.createDataFrame([], "range long, bytes_before long, rows_before long")
    order = Window.partitionBy("range").orderBy("key", "id")
    middle = F.col("bytes_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    sharded = stored(
        found.join(F.broadcast(offsets), "range")  # one row per range
        .withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / max(1, total))).cast("int"))
        .withColumn("row", F.col("rows_before") + F.row_number().over(order) - 1)
        .select("id", "size", "text_crc32", "shard", "row"), "sharded")
    firsts = sharded.groupBy("shard").agg(F.min("row").alias("first"))
    return (sharded.join(F.broadcast(firsts), "shard")
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")))
